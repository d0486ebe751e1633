"""Keyed tables and logs that streams keep as change sets, one appended per micro-batch.

A batch writes the rows of the keys that it changed, deletes included, and its own number in
``_batch``; nothing is rewritten. A table's state is the latest change of every key. A batch that
runs again after a failure looks only at what earlier batches wrote, so it appends the same rows
once more, which changes no state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tributary.operators.changelog import latest_per_key

LATEST = (1 << 63) - 1


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def appended(spark: SparkSession, path: str, schema: StructType | str, before: int = LATEST) -> DataFrame:
    """Everything that batches numbered below ``before`` wrote; no rows if the folder does not exist yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = StructType([*schema.fields, *StructType.fromDDL("_batch bigint").fields])
    try:
        return spark.read.schema(full).parquet(path).where(F.col("_batch") < before)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def state(changes: DataFrame, keys: Sequence[str], seq: str = "last_seq") -> DataFrame:
    """The latest change of every key, deleted keys included: an older change that comes late cannot revive them."""
    return latest_per_key(changes, keys, [F.col(seq), F.col("_batch")])


def with_batch(changes: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
    """The change sets of earlier batches and the rows of this one."""
    return changes.unionByName(new.withColumn("_batch", F.lit(batch_id).cast("bigint")))


def live(table: DataFrame) -> DataFrame:
    return table.where(~F.col("_deleted")).drop("_deleted", "_batch")


def read_table(spark: SparkSession, path: str, keys: Sequence[str], seq: str = "last_seq") -> DataFrame:
    """Current rows of a table that ``keep_table`` keeps."""
    return live(state(spark.read.parquet(path), keys, seq))


def compact(spark: SparkSession, path: str, to: str, keys: Sequence[str], seq: str = "last_seq") -> None:
    """Write one change set with the latest change of every key to the new folder ``to``.

    Run it now and then on a stopped stream and let the stream go on with ``to``; reading then costs
    one row per key again.
    """
    state(spark.read.parquet(path), keys, seq).write.parquet(to)


def keep_table(stream: DataFrame, path: str, keys: Sequence[str], changes: Callable[[DataFrame, int], DataFrame],
               checkpoint: str, interval: str | None = None, seq: str = "last_seq", mode: str = "append") -> StreamingQuery:
    """Start merging a stream into the table at ``path`` every ``interval``, such as ``"60 seconds"``.

    ``changes(batch, batch_id)`` turns a micro-batch into rows with ``keys``, ``seq`` and the boolean
    ``_deleted``. Without an interval the query takes what is there and stops.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_per_key(changes(batch, batch_id), keys, [F.col(seq)]), path, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()
