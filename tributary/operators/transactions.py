"""Database transactions as units: markers and changes keyed by transaction id, completeness,
assembly into one record, and release in first-marker order.

A transaction is complete when its BEGIN and END markers were seen and, for every listed
table the END marker names, the number of distinct ordinals received equals the announced
count. Tables that are not listed are ignored, so a transaction touching them can complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.windows import global_row_number
from tributary.sources.log import json_ok, parse_json, value_text

MARKER_DDL = ("payload struct<status: string, id: string, event_count: bigint, "
              "data_collections: array<struct<data_collection: string, event_count: bigint>>, "
              "ts_ms: bigint>")
CHANGE_DDL = ("payload struct<source: struct<`table`: string, lsn: bigint>, "
              "transaction: struct<id: string, total_order: bigint, data_collection_order: bigint>>")


def markers(log: DataFrame, topic: str) -> DataFrame:
    """BEGIN/END markers: tx_id, status, event_count, data_collections, ts_ms, arrival."""
    m = log.filter(F.col("topic") == topic).select(
        "change_offset", "arrived_at", parse_json(value_text("change_value"), MARKER_DDL).alias("m"))
    m = m.filter(json_ok(F.col("m")) & F.col("m.payload.id").isNotNull())
    return m.select("change_offset", "arrived_at", F.col("m.payload.id").alias("tx_id"),
                    F.col("m.payload.status").alias("status"),
                    F.col("m.payload.event_count").alias("event_count"),
                    F.col("m.payload.data_collections").alias("data_collections"),
                    F.col("m.payload.ts_ms").alias("ts_ms"))


def tx_changes(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Changes of the listed tables (all tables, if none is listed) that carry a transaction id, with their raw value."""
    c = (log.filter(F.col("topic").isin(*topics)) if topics else log).select(
        "change_offset", "arrived_at", value_text("change_value").alias("raw"),
        parse_json(value_text("change_value"), CHANGE_DDL).alias("c"))
    c = c.filter(json_ok(F.col("c")) & F.col("c.payload.transaction.id").isNotNull())
    return c.select("change_offset", "arrived_at", "raw",
                    F.col("c.payload.transaction.id").alias("tx_id"),
                    F.col("c.payload.source.table").alias("table"),
                    F.col("c.payload.transaction.data_collection_order").alias("ordinal"))


def marker_summary(m: DataFrame) -> DataFrame:
    """Per transaction: which markers were seen, their times, END's table counts and the
    position (arrival, offset) of its earliest marker delivery."""
    is_begin = F.col("status") == "BEGIN"
    is_end = F.col("status") == "END"
    return m.groupBy("tx_id").agg(
        F.max(is_begin).alias("has_begin"), F.max(is_end).alias("has_end"),
        F.min(F.when(is_begin, F.col("ts_ms"))).alias("begin_ms"),
        F.min(F.when(is_end, F.col("ts_ms"))).alias("end_ms"),
        F.max(F.when(is_end, F.col("event_count"))).alias("event_count"),
        F.max_by(F.when(is_end, F.col("data_collections")),
                 F.when(is_end, F.col("change_offset"))).alias("data_collections"),
        F.min(F.struct("arrived_at", "change_offset")).alias("position"))


def distinct_changes(c: DataFrame) -> DataFrame:
    """One row per (transaction, table, ordinal): a repeated ordinal counts once and the first
    delivery (lowest offset) is kept."""
    return c.groupBy("tx_id", "table", "ordinal").agg(
        F.min_by(F.struct("change_offset", "raw"), F.col("change_offset")).alias("first"))


def _listed(tables: Sequence[str]) -> Column:
    """Whether ``table`` is listed; an empty list stands for all tables."""
    return F.col("table").isin(*tables) if tables else F.lit(True)


def completeness(summary: DataFrame, changes: DataFrame, tables: Sequence[str]) -> DataFrame:
    """``summary`` plus ``complete``, ``announced`` and ``received`` (listed-table changes)."""
    expected = (summary.select("tx_id", F.explode("data_collections").alias("dc"))
                .select("tx_id", F.col("dc.data_collection").alias("data_collection"),
                        F.substring_index(F.col("dc.data_collection"), ".", -1).alias("table"),
                        F.col("dc.event_count").alias("expected"))
                .filter(_listed(tables)))
    received = changes.groupBy("tx_id", "table").agg(F.count(F.lit(1)).alias("received"))
    per_table = expected.join(received, ["tx_id", "table"], "left").withColumn(
        "received", F.coalesce("received", F.lit(0)))
    per_tx = per_table.groupBy("tx_id").agg(
        F.count_if(F.col("received") != F.col("expected")).alias("short_tables"),
        F.sum("expected").alias("announced"), F.sum("received").alias("received"),
        F.sort_array(F.collect_list("table")).alias("tables"))
    out = summary.join(per_tx, "tx_id", "left")
    complete = (F.col("has_begin") & F.col("has_end")
                & (F.coalesce(F.col("short_tables"), F.lit(0)) == 0))
    return out.withColumn("complete", complete)


def assemble(summary: DataFrame, changes: DataFrame, tables: Sequence[str]) -> DataFrame:
    """One row per complete transaction with its distinct changes listed by table and ordinal."""
    state = completeness(summary, changes, tables).filter("complete")
    listed = changes.filter(_listed(tables))
    grouped = listed.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("change_count"),
        F.sort_array(F.collect_list(F.struct("table", "ordinal", F.col("first.change_offset")
                                             .alias("change_offset")))).alias("changes"))
    return state.join(grouped, "tx_id", "left").select(
        "tx_id", F.coalesce("change_count", F.lit(0)).alias("change_count"),
        F.coalesce("tables", F.array().cast("array<string>")).alias("tables"),
        F.transform(F.coalesce("changes", F.array()), lambda x: x["change_offset"])
        .alias("change_offsets"), "begin_ms", "end_ms")


def release_order(state: DataFrame) -> DataFrame:
    """Complete transactions released in order of position: a complete one is released when no
    incomplete transaction has an earlier position. Adds ``released`` and ``release_rank``."""
    blocker = state.filter(~F.col("complete")).agg(F.min("position").alias("p")).first()["p"]
    released = F.col("complete")
    if blocker is not None:
        released = released & (F.col("position") < F.struct(
            F.lit(blocker["arrived_at"]).alias("arrived_at"),
            F.lit(blocker["change_offset"]).alias("change_offset")))
    return state.withColumn("released", released)


def ranked_releases(state: DataFrame) -> DataFrame:
    rel = release_order(state).filter("released").select(
        "*", F.col("position.arrived_at").alias("_a"), F.col("position.change_offset").alias("_o"))
    return global_row_number(rel, ["_a", "_o"], "release_rank").drop("_a", "_o")
