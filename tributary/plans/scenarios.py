"""Industry scenarios over the event log: clickstream, flights, claims, customer 360, trading,
deliveries, pointer telemetry, medical devices, parcels, matches and warehouse adjustments.

Each job flattens nested events and aggregates them in event-time windows. Windows are
``[start, start + size)``; all times are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import haversine_km, iso_timestamp, nullif_empty
from tributary.operators.windows import lag_columns, tumbling, window_bounds
from tributary.plans.messages import payloads
from tributary.plans.sql import sql_text
from tributary.session import work_path
from tributary.sources.log import CORRUPT
from tributary.streaming.click_windows import JUDGED

CLOCK = "yyyy-MM-dd HH:mm:ss"


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream messages with their event time."""
    p = payloads(spark, root, "clickstream")
    return p.select("msg_offset", "arrived_at",
                    F.try_to_timestamp(F.col("v.event_datetime"), F.lit(CLOCK)).alias("event_time"),
                    F.col("v.site_id").alias("site_id"), F.col("v.user_id").alias("user_id"),
                    F.col("v.engagement.seconds_on_data").alias("seconds"),
                    F.col("v.engagement.percent_viewed").alias("percent"))


def summarize_clicks(c: DataFrame) -> DataFrame:
    """Hourly pages, seconds and mean percent viewed per site and user. Works on a batch or a
    watermarked stream (the aggregate is partial before the shuffle either way)."""
    agg = (c.groupBy(F.window("event_time", "1 hour").alias("w"), "site_id", "user_id")
           .agg(F.count(F.lit(1)).alias("pages_visited"),
                F.sum("seconds").cast("bigint").alias("total_seconds_on_site"),
                F.avg("percent").alias("avg_percent_viewed")))
    return agg.select(*window_bounds("w"), "site_id", "user_id", "pages_visited",
                      "total_seconds_on_site", "avg_percent_viewed")


# Late deliveries arrive up to 1.5 hours after their event time; the streaming form waits
# longer than that before it forgets a window, so its final table equals the batch result.
CLICK_LATENESS = "2 hours"


def click_events(messages: DataFrame) -> DataFrame:
    """Raw clickstream messages (batch or stream) as click events with their event time."""
    from tributary.plans.messages import PAYLOAD_DDL
    from tributary.sources import value_text
    v = F.from_json(value_text("msg_value"), PAYLOAD_DDL["clickstream"])
    return messages.select(
        F.try_to_timestamp(v["event_datetime"], F.lit(CLOCK)).alias("event_time"),
        v["site_id"].alias("site_id"), v["user_id"].alias("user_id"),
        v["engagement"]["seconds_on_data"].alias("seconds"),
        v["engagement"]["percent_viewed"].alias("percent")).filter(F.col("event_time").isNotNull())


WINDOW_KEYS = ["window_start", "site_id", "user_id"]


def start_clickstream_summary(messages: DataFrame, target: str, checkpoint: str,
                              lateness: str = CLICK_LATENESS, interval: str | None = None):
    """Streaming form: hourly summaries of a stream of raw click messages, upserted into a
    table keyed by (window_start, site_id, user_id). The watermark bounds the aggregation state;
    update mode re-emits a window whenever a late click changes it."""
    from tributary.streaming.change_sets import keep_table
    agg = summarize_clicks(click_events(messages).withWatermark("event_time", lateness))

    def prepare(b: DataFrame, batch_id: int) -> DataFrame:
        return b.withColumn("_v", F.lit(batch_id).cast("bigint")).withColumn("_deleted", F.lit(False))

    return keep_table(agg, target, WINDOW_KEYS, prepare, checkpoint, interval, seq="_v", mode="update")


def clickstream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, site and user: pages visited, total seconds on the pages and mean percent viewed."""
    return summarize_clicks(clicks(spark, root).filter(F.col("event_time").isNotNull()))


def clickstream_summary_stream(spark: SparkSession, root: str, workdir: str | None = None, slices: int = 2,
                               delay_seconds: int = 30, late_seconds: int = 1800) -> DataFrame:
    """The hourly summary kept by a stream in order of arrival, each window's latest row.

    A click is on time while its window has not ended under the watermark, the greatest event time
    before it less ``delay_seconds``; then it is taken as late for ``late_seconds``. All rows told, in the
    order of the windows' changes, are in ``{workdir}/summaries``, and every click with its verdict, the
    dropped ones too, in ``{workdir}/clicks`` (see ``dropped_clicks``).
    """
    from tributary.streaming.click_windows import end_stream, judge_clicks, latest_summaries, summarize_judged
    from tributary.streaming.replay import landed_in_order, stream_of

    base = workdir or work_path(spark, "clickstream_summary_stream")
    source = clicks(spark, root).where(F.col("event_time").isNotNull())

    def drain(writer, name: str) -> None:
        writer.option("checkpointLocation", f"{base}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()

    def tell() -> None:
        judged = stream_of(spark, f"{base}/clicks", JUDGED)
        drain(summarize_judged(judged, delay_seconds, late_seconds).writeStream.format("parquet")
              .option("path", f"{base}/summaries"), "summaries")

    for _ in landed_in_order(source, f"{base}/landing", "arrived_at", slices):
        drain(stream_of(spark, f"{base}/landing", source.schema).writeStream.foreachBatch(
            judge_clicks(f"{base}/clicks", delay_seconds, late_seconds)), "clicks")
        tell()
    end_stream(spark, f"{base}/clicks", late_seconds)
    tell()
    return latest_summaries(spark.read.parquet(f"{base}/summaries"))


def dropped_clicks(spark: SparkSession, workdir: str) -> int:
    """Number of clicks that a run of ``clickstream_summary_stream`` in ``workdir`` dropped as too late."""
    judged = spark.read.schema(JUDGED).parquet(f"{workdir}/clicks")
    return judged.where("kind = 'dropped'").select("msg_offset").distinct().count()


def peak_engagement_window(spark: SparkSession, root: str) -> DataFrame:
    """For each user and site, the one-hour window (sliding every 15 minutes) with the most
    engagement seconds; ties go to the earliest window."""
    c = clicks(spark, root).filter(F.col("event_time").isNotNull())
    per_window = (c.groupBy(F.window("event_time", "1 hour", "15 minutes").alias("w"),
                            "site_id", "user_id")
                  .agg(F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("engagement"),
                       F.count(F.lit(1)).alias("pages_visited")))
    best = (per_window.groupBy("site_id", "user_id")
            .agg(F.max_by(F.struct("w", "engagement", "pages_visited"),
                          F.struct(F.col("engagement"),
                                   -F.unix_micros(F.col("w.start")))).alias("b")))
    return best.select("site_id", "user_id", F.col("b.w.start").alias("window_start"),
                       F.col("b.w.end").alias("window_end"), F.col("b.engagement").alias("engagement"),
                       F.col("b.pages_visited").alias("pages_visited"))


def flight_status(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported flight with times in the arrival zone, delay status and stage."""
    f = payloads(spark, root, "flight_batches").select(F.explode("v.flights").alias("f"))
    zone = F.col("f.arrival.timezone")

    def local(text):
        utc = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
        ntz = utc.cast("timestamp_ntz")
        return F.when(zone.isNotNull() & ntz.isNotNull(),
                      F.convert_timezone(F.lit("UTC"), zone, ntz))

    delayed = (F.col("f.departure.delay") + F.col("f.arrival.delay")) > 15
    actual = F.col("f.arrival.actual")
    stage = (F.when(F.col("f.live.is_ground") == F.lit(False), "IN FLIGHT")
             .when((F.col("f.live.is_ground") == F.lit(True)) & (actual.isNull() | (actual == "")),
                   "DEPARTING")
             .otherwise("ARRIVED"))
    return f.select(
        local(F.col("f.live.updated")).alias("update_timestamp"),
        F.col("f.airline.name").alias("airline_name"), F.col("f.airline.iata").alias("airline_iata"),
        F.col("f.flight.number").alias("flight_number"),
        F.col("f.departure.airport").alias("departuring_from"),
        F.col("f.departure.iata").alias("departuring_iata"),
        F.col("f.arrival.airport").alias("arriving_at"), F.col("f.arrival.iata").alias("arriving_iata"),
        F.col("f.arrival.gate").alias("arrival_gate"),
        local(F.col("f.arrival.estimated")).alias("arrival_time"),
        F.when(F.coalesce(delayed, F.lit(False)), "DELAYED").otherwise("ON TIME").alias("flight_status"),
        stage.alias("flight_stage"))


def duplicate_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims repeated within a day for the same facility, member and procedure."""
    p = payloads(spark, root, "claim_batches")
    claims = p.select(F.try_to_timestamp(F.col("v.claim_date"), F.lit("yyyy-MM-dd")).alias("claim_date"),
                      F.col("v.facility_id").alias("facility_id"),
                      F.explode("v.claims").alias("c"))
    agg = (claims.filter(F.col("claim_date").isNotNull())
           .groupBy(F.window("claim_date", "1 day").alias("w"), "claim_date", "facility_id",
                    F.col("c.member_id").alias("member_id"),
                    F.col("c.procedure_code").alias("procedure_code"))
           .agg(F.count(F.lit(1)).alias("duplicate_claims"))
           .filter(F.col("duplicate_claims") > 1))
    return agg.select(*window_bounds("w"), "claim_date", "facility_id", "member_id",
                      "procedure_code", "duplicate_claims")


CALL_XML_DDL = ("user_id string, start_time string, call_id string, call_time_seconds string, "
                f"{CORRUPT} string")


def parse_xml(xml, ddl: str):
    return F.from_xml(xml, ddl, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def xml_ok(parsed):
    """True for well-formed XML, whatever its root element, comments or prefixes."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Sales calls from XML call logs and website sessions in one engagement schema."""
    calls = payloads(spark, root, "call_logs").select(F.col("v.xml").alias("xml"))
    calls = calls.select("xml", parse_xml(F.col("xml"), CALL_XML_DDL).alias("x"))
    calls = calls.filter(xml_ok(F.col("x"))).select(
        nullif_empty("x.user_id").alias("user_id"),
        F.try_to_timestamp(nullif_empty("x.start_time"), F.lit(CLOCK)).alias("engagement_datetime"),
        F.lit("sales call").alias("engagement_type"),
        nullif_empty("x.call_id").alias("engagement_source_id"),
        F.expr("try_cast(x.call_time_seconds as int)").alias("engagement_seconds"))
    sessions = payloads(spark, root, "site_sessions").select(
        F.col("v.user_id").alias("user_id"),
        F.try_to_timestamp(F.col("v.event_timestamp"), F.lit(CLOCK)).alias("engagement_datetime"),
        F.lit("website").alias("engagement_type"),
        F.col("v.site_id").alias("engagement_source_id"),
        F.col("v.total_seconds_on_site").alias("engagement_seconds"))
    return calls.unionByName(sessions)


def customer_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    """Location pings and point-of-sale purchases in one touchpoint schema."""
    pings = payloads(spark, root, "geo_pings").select(
        F.col("v.advertising_id").alias("user_id"),
        iso_timestamp("v.timestamp").alias("engagement_datetime"),
        F.lit("geolocation").alias("engagement_type"),
        F.col("v.device_id").alias("engagement_source_id"),
        F.col("v.location_guid").alias("location_id"))
    sales = payloads(spark, root, "pos_sales").select(
        F.col("v.payer_id").alias("user_id"),
        iso_timestamp("v.created_at").alias("engagement_datetime"),
        F.lit("pos-terminal").alias("engagement_type"),
        F.col("v.terminal_id").alias("engagement_source_id"),
        F.col("v.terminal_location").alias("location_id"))
    return pings.unionByName(sales)


def ticker_summary(spark: SparkSession, root: str, product: str = "BTC-USD",
                   side: str = "buy") -> DataFrame:
    """Per 5-second window of one product's trades on one side: tick count, price range and
    mean, with the changes from the previous non-empty window."""
    t = payloads(spark, root, "ticker").select(
        F.col("v.product_id").alias("product_id"), F.col("v.side").alias("side"),
        iso_timestamp("v.time").alias("ts"),
        F.expr("try_cast(v.price as decimal(10,2))").alias("price"))
    t = t.filter((F.col("product_id") == product) & (F.col("side") == side)
                 & F.col("ts").isNotNull())
    agg = tumbling(t, "ts", "5 seconds", ["product_id", "side"],
                   [F.count(F.lit(1)).alias("volume"), F.min("price").alias("min_price"),
                    F.max("price").alias("max_price"),
                    F.avg(F.col("price").cast("double")).alias("avg_price")])
    agg = agg.withColumn("window_time", F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND"))
    measures = ["volume", "min_price", "max_price", "avg_price"]
    out = lag_columns(agg, ["product_id", "side"], [F.col("window_start")], measures, "prev_")
    for m in measures:
        out = out.withColumn(f"{m}_change", F.col(m) - F.col(f"prev_{m}"))
    return out.select("window_start", "window_end", "window_time", *measures,
                      *[f"prev_{m}" for m in measures], *[f"{m}_change" for m in measures])


DELIVERY_XML_DDL = (
    "_id bigint, _state string, _state_human_readable string, "
    "branch struct<_id: bigint, location: struct<latitude: double, longitude: double>>, "
    "customer struct<_id: bigint, location: struct<latitude: double, longitude: double>>, "
    "driver struct<_id: bigint, location: struct<latitude: double, longitude: double>>, "
    "timestamps struct<ordered_at: string, pending_at: string, vendor_accepted_at: string, "
    "driver_accepted_at: string, dispatched_at: string, completed_at: string, "
    "cancelled_at: string>, "
    "estimations struct<earliest_completed_at: string, latest_completed_at: string>, "
    f"notification string, {CORRUPT} string")


def delivery_progress(spark: SparkSession, root: str) -> DataFrame:
    """Percent of the way a driver has come from the branch to the customer."""
    p = payloads(spark, root, "delivery_updates").select(F.col("v.xml").alias("xml"))
    x = p.select("xml", parse_xml(F.col("xml"), DELIVERY_XML_DDL).alias("o"))
    x = x.filter(xml_ok(F.col("o")))
    o = F.col("o")
    dispatched = nullif_empty(o["timestamps"]["dispatched_at"])
    completed = nullif_empty(o["timestamps"]["completed_at"])
    cust = o["customer"]["location"]

    def dist(who):
        loc = o[who]["location"]
        return haversine_km(loc["latitude"], loc["longitude"], cust["latitude"], cust["longitude"])

    branch = (F.when(dispatched.isNull(), F.lit(1.0)).when(completed.isNotNull(), F.lit(1.0))
              .otherwise(dist("branch")))
    driver = (F.when(dispatched.isNull(), F.lit(1.0)).when(completed.isNotNull(), F.lit(0.0))
              .otherwise(dist("driver")))
    out = x.select(
        o["_id"].alias("order_id"), o["branch"]["_id"].alias("branch_id"),
        o["customer"]["_id"].alias("customer_id"),
        nullif_empty(o["_state_human_readable"]).alias("state_human_readable"),
        nullif_empty(o["notification"]).alias("notification"),
        F.try_to_timestamp(nullif_empty(o["estimations"]["earliest_completed_at"]), F.lit(CLOCK)).alias("earliest"),
        F.try_to_timestamp(nullif_empty(o["estimations"]["latest_completed_at"]), F.lit(CLOCK)).alias("latest"),
        branch.alias("branch_distance"), driver.alias("driver_distance"))
    pct = F.floor(F.try_divide(F.col("branch_distance") - F.col("driver_distance"),
                               F.col("branch_distance")) * 100)
    return out.withColumn("percent_complete",
                          F.when(F.col("branch_distance") == 0, F.lit(None)).otherwise(pct)
                          .cast("bigint"))


def pointer_samples(spark: SparkSession, root: str) -> DataFrame:
    p = payloads(spark, root, "pointer_bundles")
    s = p.select("msg_offset", F.col("v.session_id").alias("session_id"),
                 F.col("v.server_time_millis").alias("stm"),
                 F.posexplode("v.bundle.pointer_data").alias("pos", "d"))
    return s.select(
        "session_id", "msg_offset", "pos",
        F.timestamp_millis(F.expr("try_cast(left(stm, 13) as bigint)")).alias("server_time"),
        F.expr("try_cast(d.determined_at as bigint)").alias("determined_at"),
        F.col("d.pos.dx").alias("dx"), F.col("d.pos.dy").alias("dy"), F.col("d.size").alias("size"))


def pointer_velocity(spark: SparkSession, root: str) -> DataFrame:
    """One row per pointer sample with distance and time since the session's previous sample."""
    s = pointer_samples(spark, root)
    order = [F.col("server_time"), F.col("determined_at"), F.col("msg_offset"), F.col("pos")]
    s = lag_columns(s, ["session_id"], order, ["determined_at", "dx", "dy"], "prev_")
    return with_velocity(s)


def with_velocity(samples: DataFrame) -> DataFrame:
    """Time, distance and velocity between each sample and the one before it (its ``prev_`` columns)."""
    t = F.abs(F.col("determined_at") - F.col("prev_determined_at"))
    d = F.sqrt(F.pow(F.col("dx") - F.col("prev_dx"), 2) + F.pow(F.col("dy") - F.col("prev_dy"), 2))
    return samples.select(
        "session_id", "server_time", "determined_at", "dx", "dy", "size",
        t.alias("t_delta"), d.alias("d_delta"),
        F.when(t.isNull() | (t == 0), F.lit(0.0)).otherwise(d / t).alias("velocity"))


def pointer_velocity_stream(spark: SparkSession, root: str, workdir: str | None = None, slices: int = 2,
                            delay: str = "2 hours") -> DataFrame:
    """``pointer_velocity`` of a stream of samples that arrive out of order, up to ``delay`` late."""
    from tributary.streaming.keyed_state import previous_row_stream
    from tributary.streaming.replay import land_slice, landed_in_order, stream_of

    base = workdir or work_path(spark, "pointer_velocity_stream")
    source = pointer_samples(spark, root).where(F.col("server_time").isNotNull())

    def drain() -> None:
        samples = previous_row_stream(stream_of(spark, f"{base}/landing", source.schema), "session_id", "server_time",
                                      ["determined_at", "msg_offset", "pos"], delay)
        samples = samples.select("*", *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in ("determined_at", "dx", "dy")])
        (with_velocity(samples).writeStream.format("parquet").option("path", f"{base}/velocity")
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    for _ in landed_in_order(source, f"{base}/landing", "msg_offset", slices):
        drain()
    # a last row far ahead, which stays behind itself, releases all others
    end = spark.range(1).select(F.timestamp_seconds(F.lit(7_258_118_400)).alias("server_time"))
    land_slice(spark.createDataFrame([], source.schema).unionByName(end, allowMissingColumns=True), f"{base}/landing")
    drain()
    return spark.read.parquet(f"{base}/velocity")


def pointer_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per session and 10 seconds: sample count, velocity distribution, distance, duration."""
    v = pointer_velocity(spark, root).filter(F.col("server_time").isNotNull())
    agg = (v.groupBy(F.window("server_time", "10 seconds").alias("w"), "session_id")
           .agg(F.count(F.lit(1)).alias("record_count"),
                F.min("velocity").alias("velocity_p0"),
                F.percentile_approx("velocity", [0.25, 0.5, 0.75], 10000).alias("q"),
                F.max("velocity").alias("velocity_p100"),
                F.avg("velocity").alias("velocity_mean"),
                F.sum("d_delta").alias("total_distance"),
                F.sum("t_delta").alias("total_duration")))
    return agg.select(
        *window_bounds("w"), "session_id", "record_count", "velocity_p0",
        F.col("q")[0].alias("velocity_p25"), F.col("q")[1].alias("velocity_p50"),
        F.col("q")[2].alias("velocity_p75"), "velocity_p100", "velocity_mean",
        "total_distance", "total_duration",
        F.when(F.col("total_duration") == 0, F.lit(None))
        .otherwise(F.col("total_distance") / F.col("total_duration")).alias("total_velocity"))


VITAL_TYPES = ["diastolic", "systolic", "pulse", "irregular"]


def device_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Blood-pressure readings pivoted to one row per measurement with signal and battery
    statuses; a missing reading is -1."""
    p = payloads(spark, root, "device_readings")
    sig = F.col("v.signal_strength_percentage")
    bat = F.col("v.battery_percentage")
    r = p.select(
        F.col("v.patient_id").alias("patient_id"), F.col("v.device_id").alias("device_id"),
        F.col("v.measurement_type").alias("measurement_type"),
        iso_timestamp("v.measured_at").alias("measured_at"),
        F.when(sig < 90, "CHECK SIGNAL").otherwise("GOOD SIGNAL").alias("signal_status"),
        F.when(bat > 80, "BATTERY GOOD").when(bat > 50, "BATTERY OKAY").otherwise("BATTERY LOW")
        .alias("battery_status"),
        F.explode("v.values").alias("r"))
    keys = ["patient_id", "device_id", "measurement_type", "measured_at", "signal_status",
            "battery_status"]
    aggs = [F.coalesce(F.max(F.when(F.col("r.type") == t, F.col("r.value"))), F.lit(-1)).alias(t)
            for t in VITAL_TYPES]
    return r.groupBy(*keys).agg(*aggs).select(*keys[:4], *VITAL_TYPES, *keys[4:])


def shipment_legs(spark: SparkSession, root: str) -> DataFrame:
    """Minutes and kilometres between consecutive scans of each parcel."""
    p = payloads(spark, root, "parcel_tracking")
    e = p.select("msg_offset", F.col("v.tracking_number").alias("tracking_number"),
                 F.col("v.carrier_code").alias("carrier_code"),
                 F.posexplode("v.events").alias("pos", "e"))
    e = e.select("tracking_number", "carrier_code", "msg_offset", "pos",
                 iso_timestamp("e.occurred_at").alias("occurred_at"),
                 F.col("e.description").alias("description"),
                 F.col("e.latitude").alias("latitude"), F.col("e.longitude").alias("longitude"))
    order = [F.col("occurred_at"), F.col("msg_offset"), F.col("pos")]
    e = lag_columns(e, ["tracking_number"], order, ["occurred_at", "latitude", "longitude"], "prev_")
    return e.select(
        "tracking_number", "carrier_code", "occurred_at", "description", "latitude", "longitude",
        F.col("prev_occurred_at").alias("occurred_at_prev"),
        F.expr("timestampdiff(MINUTE, prev_occurred_at, occurred_at)").alias("elapsed_minutes"),
        haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
        .alias("distance_traveled"))


def match_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Goals, own goals, penalties, cards and substitutions per sliding five-minute window."""
    p = payloads(spark, root, "match_events")
    e = p.select(F.explode("v.events").alias("e")).select(
        iso_timestamp("e.updated_at").alias("ts"), F.col("e.type").alias("type"),
        F.col("e.detail").alias("detail")).filter(F.col("ts").isNotNull())
    d = F.col("detail")
    agg = (e.groupBy(F.window("ts", "5 minutes", "1 minute").alias("w"))
           .agg(F.count_if(d == "Normal Goal").alias("goals"),
                F.count_if(d == "Own Goal").alias("own_goals"),
                F.count_if(d == "Penalty").alias("penalties"),
                F.count_if(d.contains("Yellow")).alias("yellow_cards"),
                F.count_if(F.lower(d) == "red card").alias("red_cards"),
                F.count_if(F.lower(F.col("type")).startswith("subst")).alias("substitutions")))
    return agg.select(*window_bounds("w"), "goals", "own_goals", "penalties", "yellow_cards",
                      "red_cards", "substitutions")


DAMAGE_REASON = 2515


def inventory_adjustments(spark: SparkSession, root: str, reason_id: int = DAMAGE_REASON) -> DataFrame:
    """Line count and total quantity per five minutes for adjustments of one reason."""
    p = payloads(spark, root, "inventory_requests")
    a = (p.select(F.explode("v.inventory_requests").alias("r"))
         .select(F.col("r.adjustment").alias("a"))
         .filter(F.col("a.reason_id") == reason_id)
         .select(iso_timestamp("a.datetime").alias("ts"), F.col("a.reason_id").alias("reason_id"),
                 F.col("a.reason").alias("reason"), F.explode("a.line_items").alias("li"))
         .filter(F.col("ts").isNotNull()))
    agg = (a.groupBy(F.window("ts", "5 minutes").alias("w"), "reason_id", "reason")
           .agg(F.count(F.lit(1)).alias("num_items"),
                F.sum("li.quantity_adjusted").cast("bigint").alias("total_quantity")))
    return agg.select(*window_bounds("w"), "reason_id", "reason", "num_items", "total_quantity")


# DuckDB SQL that states the same results as the jobs above, kept as independent checks
# (files in plans/sql/, run over views named after the tables).
CLICKSTREAM_SUMMARY_SQL = sql_text("clickstream_summary")
CUSTOMER_TOUCHPOINTS_SQL = sql_text("customer_touchpoints")
DEVICE_VITALS_SQL = sql_text("device_vitals")
DUPLICATE_CLAIMS_SQL = sql_text("duplicate_claims")
FLIGHT_STATUS_SQL = sql_text("flight_status")
INVENTORY_ADJUSTMENTS_SQL = sql_text("inventory_adjustments")
MATCH_STATISTICS_SQL = sql_text("match_statistics")
PEAK_ENGAGEMENT_WINDOW_SQL = sql_text("peak_engagement_window")
POINTER_VELOCITY_SQL = sql_text("pointer_velocity")
SHIPMENT_LEGS_SQL = sql_text("shipment_legs")
TICKER_SUMMARY_SQL = sql_text("ticker_summary")
