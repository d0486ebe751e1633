"""Hourly click summaries as a stream that emits a window when it ends and again when late clicks change it.

Two queries run one after the other. The first tells for every click whether it is on time, late or too
late, against the greatest event time of all clicks before it, so the answer does not hang on how
the stream is cut into batches. The second keeps the totals of a window's sites and users with two
timers: at the window's end their rows are emitted, and once late clicks are no longer taken the state
goes. All users of a window have the same timers, so they share a few states instead of having one each.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary._udf import ship_by_value
from tributary.operators.windows import running_max_before

ship_by_value(__name__)

HOUR_MS = 3_600_000
#: states in which the sites and users of one window are kept
SHARES = 32
SUMMARY = ("start bigint, site_id string, user_id string, pages_visited bigint, total_seconds_on_site bigint, "
           "avg_percent_viewed double, late_pages bigint")
JUDGED = ("msg_offset bigint, event_time timestamp, site_id string, user_id string, seconds bigint, percent double, "
          "window_start timestamp, kind string, high timestamp, batch bigint")


def judge_clicks(folder: str, delay_seconds: int, late_seconds: int):
    """``foreachBatch`` body that appends every click to ``folder`` as ``on time``, ``late`` or ``dropped``.

    ``high`` is the greatest event time up to the end of the batch. A batch that is run again after a
    failure appends the same rows again; readers take each ``msg_offset`` once.
    """
    reached: dict[int, object] = {}

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id - 1 not in reached:  # after a restart the earlier batches tell
            known = spark.read.schema(JUDGED).parquet(folder).where(F.col("batch") < batch_id) if batch_id else None
            reached[batch_id - 1] = known.agg(F.max("high")).first()[0] if known is not None else None
        before = F.lit(reached[batch_id - 1]).cast("timestamp")
        rows = batch.withColumn("_order", F.struct("arrived_at", "msg_offset"))
        rows = running_max_before(rows, "_order", "event_time", "_before")
        watermark = F.greatest("_before", before) - F.make_interval(secs=F.lit(delay_seconds))
        start = F.date_trunc("hour", "event_time")
        end = start + F.expr("INTERVAL 1 HOUR")
        kind = (F.when(watermark.isNull() | (end > watermark), "on time")
                .when(watermark < end + F.make_interval(secs=F.lit(late_seconds)), "late").otherwise("dropped"))
        high = batch.agg(F.greatest(F.max("event_time"), before)).first()[0]
        rows.select("msg_offset", "event_time", "site_id", "user_id", "seconds", "percent", start.alias("window_start"),
                    kind.alias("kind"), F.lit(high).cast("timestamp").alias("high"), F.lit(batch_id).cast("bigint").alias("batch")
                    ).write.mode("append").parquet(folder)
        reached[batch_id] = high
    return run


def _added(totals: pd.DataFrame | None, rows: pd.DataFrame) -> pd.DataFrame:
    """Totals per site and user with the clicks in ``rows`` added."""
    new = pd.DataFrame({
        "site_id": rows["site_id"], "user_id": rows["user_id"], "pages": 1,
        "seconds": rows["seconds"].fillna(0).astype("int64"), "timed": rows["seconds"].notna().astype("int64"),
        "percents": rows["percent"].fillna(0.0).astype("float64"), "viewed": rows["percent"].notna().astype("int64"),
        "late": (rows["kind"] == "late").astype("int64"), "told": 0})
    both = new if totals is None else pd.concat([totals, new], ignore_index=True)
    return both.groupby(["site_id", "user_id"], dropna=False, sort=False, as_index=False).sum()


def _keep_windows(late_seconds: int):
    def update(key, batches, state: GroupState):
        start = key[0]
        if pd.isna(start):  # the row that ends a stream belongs to no window
            return
        end = int(start) + HOUR_MS
        forget = end + late_seconds * 1000
        totals = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
        for rows in batches:
            if len(rows):
                totals = _added(totals, rows)
        if totals is None:
            return
        now = state.getCurrentWatermarkMs()
        news = totals[totals["pages"] > totals["told"]]
        if now >= end and len(news):
            totals["told"] = totals["pages"]
            yield pd.DataFrame({"start": int(start), "site_id": news["site_id"], "user_id": news["user_id"],
                                "pages_visited": news["pages"],
                                "total_seconds_on_site": news["seconds"].astype("Int64").where(news["timed"] > 0),
                                "avg_percent_viewed": news["percents"] / news["viewed"].where(news["viewed"] > 0),
                                "late_pages": news["late"]})
        if now >= forget:
            if state.exists:
                state.remove()
        else:
            table = pa.Table.from_pandas(totals, preserve_index=False)
            held = pa.BufferOutputStream()
            with pa.ipc.new_stream(held, table.schema) as out:
                out.write_table(table)
            state.update((held.getvalue().to_pybytes(),))
            state.setTimeoutTimestamp(end if now < end else forget)
    return update


def summarize_judged(judged: DataFrame, delay_seconds: int, late_seconds: int) -> DataFrame:
    """The stream of summaries from a stream of judged clicks. The row of a window with the most pages is its latest."""
    taken = (judged.withWatermark("high", f"{delay_seconds} seconds").dropDuplicatesWithinWatermark(["msg_offset"])
             .where("kind <> 'dropped'"))
    keyed = taken.select(F.unix_millis("window_start").alias("start"), F.pmod(F.xxhash64("site_id", "user_id"), F.lit(SHARES)).alias("share"),
                         "site_id", "user_id", "seconds", "percent", "kind", "high")
    out = keyed.groupBy("start", "share").applyInPandasWithState(
        _keep_windows(late_seconds), SUMMARY, "totals binary", "append", GroupStateTimeout.EventTimeTimeout)
    start = F.timestamp_millis("start")
    return out.select(start.alias("window_start"), (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      *[c for c in out.columns if c != "start"])


def end_stream(spark: SparkSession, folder: str, late_seconds: int) -> None:
    """Tell the readers of ``folder`` that no click follows, so that every window still open is emitted."""
    last = spark.read.schema(JUDGED).parquet(folder).agg(F.max("high")).first()[0]
    row = spark.range(1).select(
        F.lit(-1).cast("long").alias("msg_offset"), F.lit("end").alias("kind"),
        (F.lit(last).cast("timestamp") + F.make_interval(secs=F.lit(late_seconds + 2 * HOUR_MS // 1000))).alias("high"))
    spark.createDataFrame([], JUDGED).unionByName(row, allowMissingColumns=True).write.mode("append").parquet(folder)


def latest_summaries(told: DataFrame) -> DataFrame:
    """The last row that was emitted for each window, site and user."""
    keys = ["window_start", "window_end", "site_id", "user_id"]
    rest = [c for c in told.columns if c not in keys]
    return told.groupBy(*keys).agg(F.max_by(F.struct(*rest), "pages_visited").alias("row")).select(*keys, "row.*")
