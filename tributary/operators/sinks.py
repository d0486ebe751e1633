"""Writers: append-only JSON topics, upsert logs, partitioned folders and per-route outputs.

Offline, a topic is a folder of JSON-lines files; on a cluster the same frames go to the Kafka
writer (``key``/``value`` columns) unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NotAppendOnly(ValueError):
    """An append-only sink was given a changelog that updates or deletes rows."""


def append_json(df: DataFrame, path: str, op: str = "_op") -> str:
    """Append rows as JSON records (one ``value`` per row, nulls written out).

    A changelog (a frame with an ``op`` column) is accepted only if every row is an insert
    (``+I``); updates and deletes need an upsert sink instead.
    """
    if op in df.columns:
        if df.filter(F.col(op) != "+I").limit(1).count() > 0:
            raise NotAppendOnly("the input updates or deletes rows; use an upsert sink")
        df = df.drop(op)
    (df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
     .write.mode("append").text(path))
    return path


def upsert_log(df: DataFrame, key: str, seq: str, path: str,
               partitions: int | None = None) -> str:
    """Write an upsert log: all records of one key land in the same file, in ``seq`` order
    (hash-partitioned on the key, sorted within partitions), so a reader replaying a file sees
    each key's changes in change order."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, key).sortWithinPartitions(key, seq)
     .write.mode("append").parquet(path))
    return path


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], sort: Sequence[str] = (),
                      fmt: str = "parquet") -> str:
    """Write one folder per value of ``by``, rows sorted within each file by ``sort``.

    Tasks take ranges of ``by`` and ``sort`` together, so a large folder is written by several."""
    w = df.repartitionByRange(*by, *sort)
    if sort:
        w = w.sortWithinPartitions(*by, *sort)
    w.write.mode("append").partitionBy(*by).format(fmt).save(path)
    return path
