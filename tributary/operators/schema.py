"""Schemas: the fields that JSON values of unknown shape hold, and conforming a query's columns to
a sink by position, refusing mismatches before any data flows."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary._udf import ship_by_value

ship_by_value(__name__)


class SchemaMismatch(ValueError):
    """The query's columns do not fit the sink's declared schema."""


def conform(df: DataFrame, target: StructType | str) -> DataFrame:
    """Map ``df``'s columns to ``target``'s by position and rename them; a different column
    count or a type that differs from the target's raises :class:`SchemaMismatch` (checked on
    the plan, so nothing runs)."""
    schema = target if isinstance(target, StructType) else StructType.fromDDL(target)
    src = df.schema.fields
    if len(src) != len(schema.fields):
        raise SchemaMismatch(f"{len(src)} columns for a sink with {len(schema.fields)}")
    for i, (s, t) in enumerate(zip(src, schema.fields)):
        if s.dataType != t.dataType:
            raise SchemaMismatch(f"column {i + 1} ({s.name}): {s.dataType.simpleString()} "
                                 f"where the sink has {t.name} {t.dataType.simpleString()}")
    return df.toDF(*[f.name for f in schema.fields])


TYPE_NAMES = {bool: "boolean", int: "integer", float: "number", str: "string", list: "array", dict: "object"}


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _fields(value: bytes | None) -> dict[str, set[str | None]]:
    """The paths of a JSON object with the types found there, None for null; empty if ``value`` is none."""
    try:
        # only the kind of a number matters, so long ones are never converted
        level = json.loads(value.decode(), parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant)
    except (AttributeError, ValueError, RecursionError):
        return {}
    found: dict[str, set[str | None]] = defaultdict(set)
    level = [(None, level)] if isinstance(level, dict) else []
    while level:
        below = []
        for path, container in level:
            if isinstance(container, dict):
                children = [(name if path is None else f"{path}.{name}", child) for name, child in container.items()]
            else:
                children = [(path + "[]", child) for child in container]
            for name, child in children:
                found[name].add(TYPE_NAMES.get(type(child)))
                if isinstance(child, (dict, list)):
                    below.append((name, child))
        level = below
    return found


def json_fields(messages: DataFrame, topic: str, value: str) -> DataFrame:
    """Fields, types and gaps of JSON objects of unknown shape: ``topic, path, types, messages, null_messages``.

    A path joins field names with dots; ``[]`` behind it stands for the elements of an array. ``messages``
    have the path at least once, ``null_messages`` have a null there. Values that are not JSON
    objects in UTF-8 are left out. Each task counts its own messages before anything is shuffled.
    """
    columns = ["topic", "path", "types", "messages", "null_messages"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list] = {}
            for name, body in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                for path, types in _fields(body).items():
                    entry = seen.setdefault((name, path), [set(), 0, 0])
                    entry[0] |= types - {None}
                    entry[1] += 1
                    entry[2] += None in types
            rows = [(*k, sorted(types), n, nulls) for k, (types, n, nulls) in seen.items()]
            kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for k in kinds], columns)

    parts = messages.select(F.col(topic).cast("string"), F.col(value).cast("binary")).mapInArrow(
        walk, "topic string, path string, types array<string>, messages bigint, null_messages bigint")
    return parts.groupBy("topic", "path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.sum("messages").alias("messages"), F.sum("null_messages").alias("null_messages"))
