"""Late data in a stream, counted per message.

Spark's watermark advances once per micro-batch and late rows of windows that are still in
state are aggregated anyway, so its drop counter does not say which messages were late. Here
the watermark before each message is the largest event time of all earlier messages (in log
order) minus the allowed delay; the largest event time seen so far is carried from batch to
batch as state, and each batch appends its accepted and dropped counts per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.windows import running_max_before
from tributary.streaming.change_sets import append_batch, appended


COUNTS = "hour timestamp, accepted bigint, dropped bigint"


def late_counts_batch(base: str, order: str, ts: str, delay_seconds: int):
    """``foreachBatch`` body that appends the accepted and dropped messages of each hour to
    ``{base}/counts`` and the largest event time of the batch to ``{base}/high``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = appended(spark, f"{base}/high", "high timestamp", batch_id).agg(F.max("high")).first()[0]
        rows = running_max_before(batch.select(order, ts), order, ts, "_before")
        before = F.greatest("_before", F.lit(carried).cast("timestamp"))
        late = F.coalesce(F.col(ts) < before - F.expr(f"INTERVAL {delay_seconds} SECONDS"), F.lit(False))
        per_hour = (rows.filter(F.col(ts).isNotNull())
                    .groupBy(F.date_trunc("hour", ts).alias("hour"))
                    .agg(F.count_if(~late).alias("accepted"), F.count_if(late).alias("dropped")))
        append_batch(per_hour, f"{base}/counts", batch_id)
        append_batch(batch.agg(F.max(ts).alias("high")), f"{base}/high", batch_id)
    return run


def late_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and dropped messages per hour over all batches so far."""
    counts = appended(spark, f"{base}/counts", COUNTS).dropDuplicates(["hour", "_batch"])
    return counts.groupBy("hour").agg(F.sum("accepted").alias("accepted"), F.sum("dropped").alias("dropped"))
