"""Keyed state for streams: per-key previous-row logic that Spark's window functions cannot run
on a stream (``lag`` is rejected there).

State is kept per key by ``applyInPandasWithState`` in the configured state store (RocksDB in
``build_session``), checkpointed with the query, so a restart resumes with each key's last row.
Values travel as text inside the state and are cast back by Spark afterwards, which keeps
decimals and timestamps exact.
"""

from __future__ import annotations

import bisect
import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tributary._udf import ship_by_value

ship_by_value(__name__)


def _changes(values: Sequence[str]):
    def emit(key, batches, state):
        rows = pd.concat(list(batches), ignore_index=True).sort_values("_seq", kind="stable")
        last = state.get if state.exists else None
        out = []
        for r in rows.to_dict("records"):
            cur = [r[v] for v in values]
            if last is None:
                out.append([key[0], "+I", r["_seq"], *cur])
            else:
                out.append([key[0], "-U", r["_seq"], *last[1:]])
                out.append([key[0], "+U", r["_seq"], *cur])
            last = (r["_seq"], *cur)
        state.update(tuple(last))
        yield pd.DataFrame(out, columns=["_k", "_op", "_seq", *values])
    return emit


def to_change_stream(stream: DataFrame, key: str, seq: str, values: Sequence[str]) -> DataFrame:
    """A keyed append stream as a change stream: a key's first row is ``+I``; each later row
    retracts the previous values (``-U``) and inserts its own (``+U``), both with the later row's
    ``seq``. Rows of a key must arrive in ``seq`` order across micro-batches (true for one log
    partition); within a micro-batch they are sorted by ``seq``."""
    types = dict(stream.dtypes)
    text = stream.select(F.col(key).cast("string").alias("_k"), F.col(seq).cast("long").alias("_seq"),
                         *[F.col(v).cast("string").alias(v) for v in values])
    cols = ", ".join(f"`{v}` string" for v in values)
    out = text.groupBy("_k").applyInPandasWithState(
        _changes(list(values)), f"_k string, _op string, _seq long, {cols}",
        f"seq long, {cols}", "append", GroupStateTimeout.NoTimeout)
    return out.select(F.col("_k").cast(types[key]).alias(key),
                      *[F.col(v).cast(types[v]).alias(v) for v in values], "_op", "_seq")


def _in_order(key, batches, state):
    """Hold rows back until the watermark has passed them, then release them with the row before."""
    held, last = json.loads(state.get[0]) if state.exists else ([], None)
    for rows in batches:
        held += [[[int(x) for x in place], row] for place, row in zip(rows["_order"], rows["_row"])]
    held.sort(key=lambda row: row[0])
    now = state.getCurrentWatermarkMs() * 1000
    ready = bisect.bisect_right(held, now, key=lambda row: row[0][0])
    out = []
    for _, row in held[:ready]:
        out.append((row, last))
        last = row
    held = held[ready:]
    state.update((json.dumps((held, last)),))
    if held:
        state.setTimeoutTimestamp(max(held[0][0][0], now) // 1000 + 1)
    if out:
        yield pd.DataFrame(out, columns=["_row", "_prev"])


def previous_row_stream(stream: DataFrame, key: str, event_time: str, order: Sequence[str], delay: str) -> DataFrame:
    """Each row of a stream with ``prev``, the struct of the row before it under the same key.

    Rows may arrive in any order: they wait in the key's state until the watermark (``delay`` behind
    the greatest ``event_time``) has passed them and are released by ``event_time``, then the whole numbers
    in ``order``. Rows that arrive later than that, or without a time, are dropped. State holds a key's
    rows of the last ``delay`` and the one before them.
    """
    rows = F.struct(*stream.columns)
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    schema = stream.schema
    lowest = F.lit(-(1 << 63))  # nulls come first
    place = F.array(F.unix_micros(event_time), *[F.coalesce(F.col(c).cast("long"), lowest) for c in order])
    keyed = stream.where(F.col(event_time).isNotNull()).withWatermark(event_time, delay).select(
        F.col(key).alias("_key"), event_time, place.alias("_order"), F.to_json(rows, exact).alias("_row"))
    out = keyed.groupBy("_key").applyInPandasWithState(
        _in_order, "_row string, _prev string", "held string", "append", GroupStateTimeout.EventTimeTimeout)
    return out.select(F.from_json("_row", schema, exact).alias("r"), F.from_json("_prev", schema, exact).alias("prev")).select("r.*", "prev")
