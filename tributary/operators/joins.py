"""Joins against lookup tables and external services."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary._udf import ship_by_value

ship_by_value(__name__)

# Lookup tables up to this many rows are broadcast; larger ones fall back to a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned
    unmarked and Spark plans a shuffle (sort-merge) join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich_by_lookup(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str,
                     how: str = "left") -> DataFrame:
    """Left join to a lookup table on exact key equality; misses give null lookup columns."""
    right = bounded_broadcast(lookup)
    return df.join(right, df[left_on] == right[right_on], how).drop(right[right_on])


def service_enrich(df: DataFrame, key: str, fetch: Callable[[pd.Series], pd.DataFrame],
                   result_ddl: str) -> DataFrame:
    """Enrich rows through an external service, called once per distinct key.

    ``fetch`` receives a pandas Series of keys and returns a DataFrame with a ``key`` column and
    the ``result_ddl`` fields; keys it cannot resolve are left out (status other than 200) and
    come back as nulls. Distinct keys are computed by Spark (a partial aggregate), batched to
    the service with Arrow via ``mapInPandas``, and joined back, so each key is fetched once per
    run however often it occurs.
    """
    keys = df.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fetch(b["key"])

    fetched = keys.mapInPandas(call, f"key string, {result_ddl}")
    return df.join(fetched, df[key] == fetched["key"], "left").drop(fetched["key"])


class LookupFailed(RuntimeError):
    """A service could not answer for a key, and the job was told not to go on without it."""


def lookup_each(keys: DataFrame, key: str, ask: Callable[[str], tuple | None], fields: dict[str, str],
                on_error: str = "null") -> DataFrame:
    """Ask a service for every row of ``keys``, which holds each key once.

    ``ask`` gets a key and returns the values of ``fields`` (name to type), or None if the service does
    not know it; any exception is a failed lookup. Adds ``outcome`` (``found``, ``missing`` or ``failed``)
    and the fields, null unless found. ``on_error="fail"`` raises :class:`LookupFailed` at the first
    failure; ``"null"`` goes on. A null key is missing and is not asked for.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error is 'null' or 'fail', not {on_error!r}")

    def outcome(value: str | None) -> tuple:
        try:
            answer = None if value is None else ask(value)
        except Exception as error:
            if on_error == "fail":
                raise LookupFailed(f"lookup of {value!r} failed") from error
            return ("failed", *[None] * len(fields))
        return ("found", *answer) if answer is not None else ("missing", *[None] * len(fields))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            names = rows[key].astype(object).where(rows[key].notna(), None)
            answers = pd.DataFrame([outcome(n) for n in names], columns=["outcome", *fields], index=rows.index)
            yield pd.concat([rows, answers], axis=1)

    ddl = ", ".join([keys.schema.toDDL(), "outcome string", *[f"`{n}` {t}" for n, t in fields.items()]])
    return keys.mapInPandas(call, ddl)


def lookup_udf(mapping: dict, return_type: str = "string"):
    """A vectorized scalar function that looks keys up in a small fixed mapping (bounded by the
    caller; it is shipped to every task). Register it with ``spark.udf.register`` to call it
    from SQL."""
    table = dict(mapping)

    @F.pandas_udf(return_type)
    def lookup(keys: pd.Series) -> pd.Series:
        return keys.map(table)
    return lookup
