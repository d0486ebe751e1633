"""Change data: envelopes, changelogs with row kinds, materialization and differences.

Changelog convention: an ordinary DataFrame with the row's columns, ``_op`` (``+I``, ``-U``,
``+U``, ``-D``) and ``_seq`` (a total order within each key, taken from the log position). A
``-U`` sorts before its ``+U``. For every changelog ``c``:
``materialize(c) == latest non-delete row per key``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.sources.log import json_ok, parse_json, value_text

# Debezium-style source block of a relational connector.
SHOP_SOURCE_DDL = ("version string, connector string, name string, ts_ms bigint, snapshot string, "
                   "db string, `schema` string, `table` string, txId bigint, lsn bigint")
TX_DDL = "id string, total_order bigint, data_collection_order bigint"


def envelope_ddl(row_ddl: str, under_payload: bool = True,
                 source_ddl: str = SHOP_SOURCE_DDL) -> str:
    inner = (f"before struct<{row_ddl}>, after struct<{row_ddl}>, source struct<{source_ddl}>, "
             f"op string, ts_ms bigint, transaction struct<{TX_DDL}>")
    return f"`schema` struct<name: string>, payload struct<{inner}>" if under_payload else inner


def read_envelopes(changes: DataFrame, row_ddl: str, *, value_col: str = "change_value",
                   under_payload: bool = True, source_ddl: str = SHOP_SOURCE_DDL,
                   keep: Sequence[str] = ("change_offset", "change_partition", "topic", "arrived_at")
                   ) -> DataFrame:
    """Parse change envelopes (bare or under ``payload``) with the row type ``row_ddl``.

    Tombstones (null values) and values that are not well-formed JSON objects give no row.
    Output: the ``keep`` columns plus ``before``, ``after``, ``source``, ``op``, ``ts_ms`` and
    ``transaction``.
    """
    env = parse_json(value_text(value_col), envelope_ddl(row_ddl, under_payload, source_ddl))
    body = F.col("_env.payload") if under_payload else F.col("_env")
    return (changes
            .select(*keep, env.alias("_env"))
            .filter(json_ok(F.col("_env")))
            .select(*keep, *[body[f].alias(f) for f in
                             ("before", "after", "source", "op", "ts_ms", "transaction")]))


def row_image(before: str = "before", after: str = "after") -> Column:
    """The image that identifies a change's row: ``after``, or ``before`` for deletes."""
    return F.when(F.col("op") == "d", F.col(before)).otherwise(F.col(after))


def to_changelog(envelopes: DataFrame, seq: Column, key: str | None = None,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Envelopes to a changelog: ``r``/``c`` give ``+I`` from after, ``u`` gives ``-U`` from
    before and ``+U`` from after, ``d`` gives ``-D`` from before.

    Output columns: ``image`` (the row struct), ``_op``, ``_seq`` and the ``carry`` columns.
    A record delivered twice (same ``_seq``) yields its rows once; when ``key`` (a field of the
    image) is given it is part of the duplicate test.
    """
    kinds = (F.when(F.col("op").isin("r", "c"),
                    F.array(F.struct(F.lit("+I").alias("_op"), F.col("after").alias("image"))))
             .when(F.col("op") == "u",
                   F.array(F.struct(F.lit("-U").alias("_op"), F.col("before").alias("image")),
                           F.struct(F.lit("+U").alias("_op"), F.col("after").alias("image"))))
             .when(F.col("op") == "d",
                   F.array(F.struct(F.lit("-D").alias("_op"), F.col("before").alias("image")))))
    log = envelopes.select(*carry, seq.alias("_seq"), F.inline(kinds))
    dedupe = ["_seq", "_op"] + ([f"image.{key}"] if key else [])
    if key:
        log = log.withColumn("_key", F.col("image")[key])
        return log.dropDuplicates(["_key", "_seq", "_op"]).drop("_key")
    return log.dropDuplicates(dedupe)


def op_rank(op: Column) -> Column:
    """Within one ``_seq``, retractions sort before insertions."""
    return F.when(op.isin("-U", "-D"), F.lit(0)).otherwise(F.lit(1))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, as a partial (map-side) aggregate.

    ``max_by`` is combined before the shuffle, so a key that holds a third of all rows sends
    one row per input partition across the network, not all of its changes.
    """
    value_cols = [c for c in df.columns if c not in keys]
    agg = (df.groupBy(*keys)
           .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]),
                         F.struct(*order)).alias("_latest")))
    return agg.select(*keys, "_latest.*")


def materialize(changelog: DataFrame, keys: Sequence[str], seq: str = "_seq",
                op: str = "_op") -> DataFrame:
    """Current row per key from a changelog: the last change by (seq, retraction first) wins,
    and keys whose last change is ``-D`` or a dangling ``-U`` are absent."""
    latest = latest_per_key(changelog.withColumn("_rank", op_rank(F.col(op))), keys,
                            [F.col(seq), F.col("_rank")])
    return latest.filter(F.col(op).isin("+I", "+U")).drop("_rank")


def current_rows(envelopes: DataFrame, key: str, seq: Column | None = None) -> DataFrame:
    """Current table from envelopes directly: per key (from after, or before for deletes) the
    record with the highest log position; a delete removes the key.

    Returns ``key``, ``after`` (the live image), ``last_seq`` and the record's ``ts_ms`` and
    ``source``. Redeliveries share a position and are identical, so ties are harmless.
    """
    seq = F.col("source.lsn") if seq is None else seq
    latest = (envelopes
              .select(row_image()[key].alias(key), seq.alias("last_seq"), "op", "after",
                      "ts_ms", "source")
              .filter(F.col(key).isNotNull()))
    latest = latest_per_key(latest, [key], [F.col("last_seq")])
    return latest.filter(F.col("op") != "d")


def diff_keyed(old: DataFrame, new: DataFrame, keys: Sequence[str], seq: Column) -> DataFrame:
    """The changelog that turns ``old`` into ``new`` (same columns, unique ``keys``): ``-D``
    for rows that disappeared, ``+I`` for new rows, ``-U``/``+U`` pairs for changed rows;
    unchanged rows emit nothing. ``seq`` becomes the ``_seq`` of every emitted row."""
    values = [c for c in old.columns if c not in keys]
    o = old.select(*keys, F.struct(*values).alias("_old"))
    n = new.select(*keys, F.struct(*values).alias("_new"))
    j = o.join(n, list(keys), "full_outer")
    kinds = (F.when(F.col("_new").isNull(), F.array(F.struct(F.lit("-D").alias("_op"), F.col("_old").alias("_row"))))
             .when(F.col("_old").isNull(), F.array(F.struct(F.lit("+I").alias("_op"), F.col("_new").alias("_row"))))
             .when(~F.col("_old").eqNullSafe(F.col("_new")),
                   F.array(F.struct(F.lit("-U").alias("_op"), F.col("_old").alias("_row")),
                           F.struct(F.lit("+U").alias("_op"), F.col("_new").alias("_row"))))
             .otherwise(F.array().cast("array<struct<_op: string, _row: struct<%s>>>" % ", ".join(
                 f"`{f.name}`: {f.dataType.simpleString()}" for f in old.select(*values).schema.fields))))
    out = j.select(*keys, F.inline(kinds))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], "_op", seq.alias("_seq"))
