"""Replay a bounded table as a file stream, in arrival order.

Backfills and tests feed a streaming job from a table instead of a broker. The rows are
written as ordered slices into a landing folder, each by as many tasks as its rows need. The job
drains one slice before the next one lands, so each slice is one micro-batch and the job is
stopped and resumed from its checkpoint in between.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_slice(df: DataFrame, landing: str) -> None:
    """Append one slice of rows to the landing folder (a later slice is a later arrival)."""
    df.write.mode("append").parquet(landing)


def land_new(df: DataFrame, landing: str, order: str) -> None:
    """Append the rows of a log that lie beyond what ``landing`` holds already."""
    try:
        last = df.sparkSession.read.schema(df.schema).parquet(landing).agg(F.max(order)).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    land_slice(df if last is None else df.where(F.col(order) > last), landing)


def landed_in_order(df: DataFrame, landing: str, order: str, slices: int = 4) -> Iterator[int]:
    """Land ``df`` as ``slices`` consecutive slices by ``order`` (equal-width ranges of a number
    or a timestamp). Yields after each one, for the caller to drain the stream. An empty table
    lands as one slice without rows."""
    pos = F.col(order)
    if dict(df.dtypes)[order].startswith("timestamp"):
        pos = F.unix_micros(pos)
    bounds = df.agg(F.min(pos).alias("lo"), F.max(pos).alias("hi")).first()
    if bounds["lo"] is None:
        land_slice(df, landing)
        yield 0
        return
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / slices if hi != lo else 1
    sliced = df.withColumn("_slice", F.least(F.floor((pos - F.lit(lo)) / F.lit(width)),
                                             F.lit(slices - 1)))
    for i in range(slices):
        land_slice(sliced.filter(F.col("_slice") == i).drop("_slice"), landing)
        yield i


def stream_of(spark, landing: str, schema) -> DataFrame:
    """The landing folder as a streaming DataFrame; a run takes all that has landed since the last."""
    return spark.readStream.schema(schema).parquet(landing)
