"""Application messages written into the database log (logical decoding messages): audit
enrichment, the outbox pattern, and the upsert log of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.changelog import read_envelopes, row_image
from tributary.operators.sinks import upsert_log, write_partitioned
from tributary.plans.shop_tables import TOPIC_PREFIX, change_log, envelopes
from tributary.plans.sql import sql_text
from tributary.session import work_path
from tributary.sources import topic_messages
from tributary.sources.log import json_ok, parse_json, value_text

MESSAGE_TOPIC = "shop.message"
MESSAGE_DDL = ("payload struct<op: string, ts_ms: bigint, source: struct<txId: bigint, lsn: bigint>, "
               "message: struct<prefix: string, content: string>>")
AUDIT_DDL = "user string, client_ip string, use_case string"
OUTBOX_DDL = "id string, aggregate_type string, aggregate_id string, payload string"


def log_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parseable messages (``op = m``) with prefix, transaction id, lsn and decoded content text."""
    log = topic_messages(change_log(spark, root), MESSAGE_TOPIC)
    m = log.select("change_offset", "arrived_at",
                   parse_json(value_text("change_value"), MESSAGE_DDL).alias("m"))
    m = m.filter(json_ok(F.col("m")) & (F.col("m.payload.op") == "m"))
    p = F.col("m.payload")
    return m.select("change_offset", "arrived_at", p["op"].alias("op"),
                    p["ts_ms"].alias("ts_ms"), p["source"]["txId"].alias("tx_id"),
                    p["source"]["lsn"].alias("lsn"), p["message"]["prefix"].alias("prefix"),
                    F.unbase64(p["message"]["content"]).cast("string").alias("content"))


def logical_messages(spark: SparkSession, root: str, prefix: str = "audit") -> DataFrame:
    """Messages with the given prefix (exact match) and their decoded audit content."""
    m = log_messages(spark, root).filter(F.col("prefix") == prefix)
    c = F.from_json("content", AUDIT_DDL)
    return m.select("change_offset", "tx_id", "lsn", c["user"].alias("user"),
                    c["client_ip"].alias("client_ip"), c["use_case"].alias("use_case"),
                    F.timestamp_millis("ts_ms").alias("message_time"))


def outbox_router(spark: SparkSession, root: str, prefix: str = "outbox",
                  target: str | None = None) -> DataFrame:
    """Outbox messages routed to per-aggregate topics: topic from the aggregate type, key from
    the aggregate id, value the payload JSON and a message-id header. A redelivered message
    (same lsn) is routed once. Each topic is written to its own folder."""
    m = log_messages(spark, root).filter(F.col("prefix") == prefix)
    c = F.from_json("content", OUTBOX_DDL)
    out = (m.select(c["id"].alias("message_id"), c["aggregate_type"].alias("topic"),
                    c["aggregate_id"].alias("key"), c["payload"].alias("value"), "lsn")
           .dropDuplicates(["lsn", "message_id"]))
    write_partitioned(out.select("topic", "key", "value",
                                 F.array(F.struct(F.lit("message_id").alias("key"),
                                                  F.col("message_id").alias("value"))).alias("headers")),
                      target or work_path(spark, "outbox"), ["topic"], ["key"], fmt="json")
    return out.select("message_id", "topic", "key", "value", "lsn")


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Table changes enriched with their transaction's audit message (the audit message with a
    lower lsn in the same transaction); other messages pass through with null audit fields.

    Audit messages are few per transaction: they are reduced to one sorted array per
    transaction id and joined to the changes, and the latest one below each change's lsn is
    picked from that array, so no second shuffle of the changes is needed.
    """
    msgs = log_messages(spark, root)
    audits = (msgs.filter(F.col("prefix") == "audit")
              .select("tx_id", "lsn", F.from_json("content", AUDIT_DDL).alias("a"))
              .dropDuplicates(["tx_id", "lsn"])
              .groupBy("tx_id").agg(F.sort_array(F.collect_list(F.struct("lsn", "a"))).alias("audits")))
    log = change_log(spark, root).filter(F.col("topic").startswith(TOPIC_PREFIX))
    changes = read_envelopes(log, "id bigint").select(
        "change_offset", F.lit("change").alias("kind"), F.col("source.txId").alias("tx_id"),
        "op", F.col("source.table").alias("source_table"), F.col("source.lsn").alias("lsn"))
    enriched = changes.join(audits, "tx_id", "left")
    before = F.filter(F.coalesce("audits", F.array()), lambda x: x["lsn"] < F.col("lsn"))
    audit = F.try_element_at(before, F.lit(-1))["a"]
    changes_out = enriched.select(
        "change_offset", "kind", "tx_id", "op", "source_table",
        audit["user"].alias("audit_user"), audit["client_ip"].alias("audit_client_ip"),
        audit["use_case"].alias("audit_use_case"))
    others = msgs.filter(F.col("prefix") != "audit").select(
        "change_offset", F.lit("message").alias("kind"), "tx_id", "op",
        F.lit(None).cast("string").alias("source_table"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("audit_user", "audit_client_ip", "audit_use_case")])
    return changes_out.unionByName(others)


def upsert_topic(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The shipments change stream as an upsert log: a JSON key and value per change, a null
    value for a delete; records of one key are written in change order."""
    env = envelopes(spark, root, "shipments")
    out = (env.select(row_image()["shipment_id"].alias("shipment_id"),
                      F.to_json(F.struct(row_image()["shipment_id"].alias("shipment_id"))).alias("key"),
                      F.when(F.col("op") == "d", F.lit(None))
                      .otherwise(F.to_json("after", {"ignoreNullFields": "false"})).alias("value"),
                      F.col("source.lsn").alias("seq"))
           .dropDuplicates(["shipment_id", "seq"]))
    upsert_log(out, "shipment_id", "seq", target or work_path(spark, "upsert_shipments"))
    return out


# DuckDB SQL that states the same results as the jobs above, kept as independent checks
# (files in plans/sql/, run over views named after the tables).
AUDIT_TRAIL_SQL = sql_text("audit_trail")
LOGICAL_MESSAGES_SQL = sql_text("logical_messages")
OUTBOX_ROUTER_SQL = sql_text("outbox_router")
