"""Payload types of the event-log topics and a loader for one topic's parsed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources import key_text, read_table, topic_messages, value_text

EVENT_LOG = "raw_messages"

PAYLOAD_DDL = {
    "clickstream": ("event_datetime string, user_id string, site_id string, "
                    "engagement struct<seconds_on_data: bigint, percent_viewed: double>"),
    "ticker": ("type string, sequence bigint, product_id string, price string, side string, "
               "time string, trade_id bigint, last_size string"),
    "flight_batches": (
        "flights array<struct<departure: struct<airport: string, iata: string, delay: int>, "
        "arrival: struct<airport: string, timezone: string, iata: string, gate: string, "
        "delay: int, estimated: string, actual: string>, "
        "airline: struct<name: string, iata: string>, flight: struct<number: string>, "
        "live: struct<updated: string, is_ground: boolean>>>"),
    "claim_batches": ("claim_date string, facility_id string, claims array<struct<member_id: "
                      "string, procedure_code: string, date_of_consultation: string>>"),
    "call_logs": "xml string",
    "site_sessions": ("event_timestamp string, user_id string, site_id string, "
                      "total_seconds_on_site int"),
    "geo_pings": "timestamp string, device_id string, advertising_id string, location_guid string",
    "pos_sales": "terminal_id string, terminal_location string, payer_id string, created_at string",
    "delivery_updates": "updated_at string, xml string",
    "pointer_bundles": (
        "app_id string, session_id string, user_id string, server_time_millis string, "
        "bundle struct<client_time: struct<wall_time_millis: string, timer_millis: string, "
        "timer_realtime_millis: string>, pointer_data: array<struct<determined_at: string, "
        "pos: struct<dx: double, dy: double>, radius_major: double, size: double>>>"),
    "device_readings": (
        "patient_id string, device_id string, measurement_type string, measured_at string, "
        "values array<struct<value: int, type: string>>, signal_strength_percentage int, "
        "battery_percentage int"),
    "parcel_tracking": (
        "tracking_number string, carrier_code string, status_description string, "
        "carrier_status_description string, events array<struct<occurred_at: string, "
        "description: string, city_locality: string, state_province: string, postal_code: "
        "string, country_code: string, latitude: double, longitude: double>>"),
    "match_events": "events array<struct<updated_at: string, type: string, detail: string>>",
    "inventory_requests": (
        "inventory_requests array<struct<adjustment: struct<id: bigint, datetime: string, "
        "reason: string, reason_id: int, reference_number: string, line_items: array<struct<"
        "id: bigint, item_id: bigint, quantity_adjusted: int, warehouse_id: bigint>>>>>"),
    "web_clicks": ("ip string, userid bigint, remote_user string, time string, request string, "
                   "status string, bytes string, referrer string, agent string"),
    "coin_quotes": ("id string, currency string, symbol string, name string, logo_url string, "
                    "status string, price string, price_date string, price_timestamp string, "
                    "circulating_supply string, max_supply string, market_cap_dominance string, "
                    "high string, high_timestamp string"),
    "retail_orders": ("orderId string, customerId string, orderNumber int, product string, "
                      "backordered boolean, cost float, description string, create_ts bigint, "
                      "creditCardNumber string, discountPercent int"),
    "retail_customers": "customerId string, name string, vip_status string",
    "fruit_intake": "name string, count int",
    "todos": "id bigint, text string, user_id bigint, due string",
    "baskets": ("customerId string, storeId string, products array<struct<productName: string, "
                "quantity: int, unitPrice: float, category: string>>, timestamp string"),
    "card_holders": ("id string, first_name string, last_name string, email string, "
                     "gender string, ip_address string, cc string"),
    "wiki_feed": ("id string, title string, link string, guidislink boolean, summary string, "
                  "published string, author string, comments string"),
    "item_changes": (
        "eventID string, eventName string, tableName string, dynamodb struct<"
        "ApproximateCreationDateTime: bigint, SequenceNumber: string, "
        "Keys: map<string, struct<S: string, N: string>>, "
        "NewImage: map<string, struct<S: string, N: string>>, "
        "OldImage: map<string, struct<S: string, N: string>>>"),
    "metric_records": ("_raw string, _time string, req_method string, req_path string, "
                       "req_proto string, req_flags string, resp_status string, resp_size string"),
}


def event_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENT_LOG)


def topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw messages of one topic (the filter reaches the Parquet scan)."""
    return topic_messages(event_log(spark, root), name)


def payloads(spark: SparkSession, root: str, name: str, ddl: str | None = None) -> DataFrame:
    """Messages of one topic with the JSON value parsed as ``v`` and the key as text ``k``.
    A value that is not JSON parses to nulls (``v`` fields null)."""
    msgs = topic(spark, root, name)
    return msgs.select("msg_offset", "msg_partition", "arrived_at",
                       key_text("msg_key").alias("k"),
                       F.from_json(value_text("msg_value"), ddl or PAYLOAD_DDL[name]).alias("v"))
