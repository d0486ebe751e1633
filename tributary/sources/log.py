"""Message-log helpers: one topic, key and value as text, JSON under a declared schema.

The log has Kafka's columns: an offset, a partition, the topic, binary key and value and the
append time. The raw table is named ``raw_messages`` with ``msg_*`` columns and the change log
``shop_changes`` with ``change_*`` columns; helpers take the column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt"


def topic_messages(log: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic. The equality filter is pushed down into the Parquet scan."""
    return log.filter(F.col("topic") == F.lit(topic))


def key_text(col: str = "msg_key") -> Column:
    return F.col(col).cast("string")


def value_text(col: str = "msg_value") -> Column:
    return F.col(col).cast("string")


def parse_json(text: Column, ddl: str) -> Column:
    """``from_json`` in permissive mode, with a ``_corrupt`` field set for text that is not a JSON
    object (truncated values, arrays, scalars). Use :func:`json_ok` to test it."""
    return F.from_json(text, f"{ddl}, {CORRUPT} string",
                       {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def json_ok(parsed: Column) -> Column:
    """True when the parsed value was a well-formed JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()
