"""Feeds of keyed changes kept in a folder from run to run.

A feed has one row per key and position with ``op`` (``upsert`` or ``delete``) and the ``document``,
null for deletes. Every run appends what the folder lacks and marks it with its number, so nothing
is rewritten and a run that was cut short is completed by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.changelog import latest_per_key


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish_changes(feed: DataFrame, path: str, key: str) -> None:
    """Append the rows of ``feed`` that ``path`` lacks, ordered by key and position.

    ``feed`` is the whole feed as the source shows it now. Where changes came late and altered what was
    published, the altered rows are published again, followed by the key's latest state if that
    would otherwise not be the last one published; a key that the feed no longer has is deleted.
    """
    spark = feed.sparkSession
    stored, run, new = _stored(spark, path), 0, feed
    if stored is not None:
        run = (stored.agg(F.max("run")).first()[0] or 0) + 1
        known = latest_per_key(stored, [key, "seq"], [F.col("run")]).select(
            key, "seq", F.struct("op", "document").alias("known"))
        new = feed.join(known, [key, "seq"], "left") \
            .where(~F.struct("op", "document").eqNullSafe(F.col("known"))).drop("known")
        state = F.struct("seq", "op", "document")
        last = feed.groupBy(key).agg(F.max_by(state, "seq").alias("last"))
        sent = stored.select(key, "run", "seq", "op", "document").unionByName(new.withColumn("run", F.lit(run)))
        sent = sent.groupBy(key).agg(F.max_by(state, F.struct("run", "seq")).alias("sent"))
        both = sent.join(last, key, "left")
        gone = both.where("last is null and sent.op = 'upsert'").select(
            key, "sent.seq", F.lit("delete").alias("op"), F.lit(None).cast(feed.schema["document"].dataType).alias("document"))
        stale = both.where("last is not null").where(
            ~F.struct("last.op", "last.document").eqNullSafe(F.struct("sent.op", "sent.document"))).select(key, "last.*")
        new = new.unionByName(gone).unionByName(stale)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    new.select(key, "seq", "op", "document", F.lit(run).alias("run")) \
        .repartitionByRange(parts, key, "seq").sortWithinPartitions(key, "seq").write.mode("append").parquet(path)


def read_published(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The feed as published, each key and position once as last sent."""
    return latest_per_key(spark.read.parquet(path), [key, "seq"], [F.col("run")]).drop("run")


def read_documents(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The live document of every key: what a consumer holds that has applied the whole feed."""
    latest = latest_per_key(spark.read.parquet(path), [key], [F.col("run"), F.col("seq")])
    return latest.where("op = 'upsert'").select(key, "document.*")
