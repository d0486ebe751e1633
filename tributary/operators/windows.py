"""Event-time windows, previous-row lookups and running maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import work_path


def window_bounds(w: str = "w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def tumbling(df: DataFrame, ts: str, size: str, keys: Sequence[str],
             aggs: Sequence[Column]) -> DataFrame:
    """Fixed windows ``[start, start + size)`` per key with ``window_start``/``window_end``."""
    out = df.groupBy(F.window(ts, size).alias("w"), *keys).agg(*aggs)
    return out.select(*window_bounds("w"), *keys, *[c for c in out.columns if c not in ("w", *keys)])


def _sliced(df: DataFrame, slices: int | None, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` cut into ranges of ``order``, each row with the number of its slice in ``name``.

    The rows are written with their slice. Range borders come from a sample, so two reads of an
    unwritten partitioning can disagree about the slice of a row.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(n, *order).withColumn(name, F.spark_partition_id())
    path = work_path(spark, "slices")
    cut.write.parquet(path)
    return spark.read.schema(cut.schema).parquet(path)


def lag_columns(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                cols: Sequence[str], prefix: str = "prev_", slices: int | None = None) -> DataFrame:
    """Adds the previous row's ``cols`` within each key (null for a key's first row).

    ``order`` must be a total order within a key; add tie-breakers (offsets, array positions)
    so the result does not depend on how rows were read.

    A plain window would put every row of a key into one task, so a key holding a third of all
    rows would be sorted by a single task. Instead the rows are range-partitioned on
    ``(keys, order)`` into ``slices``, which splits a hot key over several slices; the previous
    row is looked up inside each (slice, key), and the first row of a key in a slice takes the
    last row of the preceding non-empty slice when that row has the same key. The table of last
    rows has one row per slice and is broadcast.
    """
    order = list(order)
    sliced = _sliced(df, slices, [*[F.col(k) for k in keys], *order], "_slice")
    w = Window.partitionBy("_slice", *keys).orderBy(*order)
    inner = sliced.select("*", F.lag(F.lit(True)).over(w).alias("_has_prev"),
                          *[F.lag(c).over(w).alias(prefix + c) for c in cols])
    ordering = F.struct(*[F.col(k) for k in keys], *order)
    lasts = (sliced.groupBy("_slice")
             .agg(F.max_by(F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                                    *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)]),
                           ordering).alias("_last")))
    # one row per non-empty slice, paired with the next non-empty slice
    lasts = lasts.withColumn("_next", F.lead("_slice").over(Window.orderBy("_slice")))
    b = F.broadcast(lasts.select(F.col("_next").alias("_b_slice"), "_last"))
    cond = F.col("_slice") == F.col("_b_slice")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_last._k{i}"))
    joined = inner.join(b, cond & F.col("_has_prev").isNull(), "left")
    from_boundary = F.col("_b_slice").isNotNull()
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(from_boundary, F.col(f"_last._c{i}")).otherwise(F.col(prefix + c)).alias(prefix + c)
          for i, c in enumerate(cols)])


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       chunks: int | None = None) -> DataFrame:
    """Adds ``out`` = the maximum of ``value`` over all rows with a smaller ``order``
    (null for the first row), without funnelling the whole table through one task.

    The table is range-partitioned on ``order`` into ``chunks`` slices. Each slice computes its
    own running maximum (a window per slice), the per-slice maxima (one row per slice) are
    turned into an exclusive prefix maximum, and that small table is broadcast back.
    ``order`` must be unique.
    """
    sliced = _sliced(df, chunks, [order], "_chunk")
    within = Window.partitionBy("_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sliced = sliced.withColumn("_local", F.max(value).over(within))
    per_chunk = sliced.groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select("_chunk", F.max("_cmax").over(before).alias("_prefix"))
    joined = sliced.join(F.broadcast(prefix), "_chunk", "left")
    return joined.withColumn(out, F.greatest("_local", "_prefix")).drop("_chunk", "_local", "_prefix")


def global_row_number(df: DataFrame, order: Sequence[str], out: str,
                      chunks: int | None = None) -> DataFrame:
    """A dense 1-based row number over the whole frame in ``order`` (which must be unique),
    computed without an unpartitioned window: rows are range-partitioned on ``order``, numbered
    within each slice, and offset by the row counts of the preceding slices (a table with one
    row per slice, broadcast back)."""
    sliced = _sliced(df, chunks, order, "_chunk")
    sliced = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_chunk").orderBy(*order)))
    counts = sliced.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = sliced.join(F.broadcast(offsets), "_chunk")
    return joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint")) \
        .drop("_chunk", "_local", "_off")


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out: str,
                 slices: int | None = None) -> DataFrame:
    """Adds ``out`` = the last non-null ``value`` of the key up to and including each row.

    Like ``lag_columns``, a key with many rows is split over several slices. What a slice knows
    last about its last key is carried to the slices behind it, in a table with one row per slice.
    """
    order = list(order)
    sliced = _sliced(df, slices, [*[F.col(k) for k in keys], *order], "_slice")
    here = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = sliced.withColumn("_known", F.last(value, ignorenulls=True).over(here))
    place = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *order)
    key = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    ends = inner.groupBy("_slice").agg(F.max_by(F.struct(key.alias("key"), F.col("_known").alias("known")), place).alias("_end"))
    carried = Window.partitionBy("_end.key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumn("_carried", F.last("_end.known", ignorenulls=True).over(carried)) \
        .withColumn("_next", F.lead("_slice").over(Window.orderBy("_slice")))
    before = F.broadcast(ends.select(F.col("_next").alias("_b_slice"), F.col("_end.key").alias("_b_key"), "_carried"))
    joined = inner.join(before, (F.col("_slice") == F.col("_b_slice")) & key.eqNullSafe(F.col("_b_key")), "left")
    return joined.select(*df.columns, F.coalesce("_known", "_carried").alias(out))


def as_of_join(left: DataFrame, right: DataFrame, key: str, seq: str, out: str) -> DataFrame:
    """Each row of ``left`` with the ``right`` row of its key that has the greatest smaller ``seq``,
    as a struct ``out`` (null if there is none).

    Both sides are laid on one line per key and the last right row is filled forward, so the work
    is linear even where one key holds a large part of both.
    """
    payload = F.struct(*left.columns)
    rows = left.select(F.col(key).alias("_key"), F.col(seq).alias("_at"), F.lit(0).alias("_side"), payload.alias("_left"),
                       F.lit(None).cast(right.select(F.struct(*right.columns).alias("r")).schema["r"].dataType).alias("_right"))
    known = right.select(F.col(key).alias("_key"), F.col(seq).alias("_at"), F.lit(1).alias("_side"),
                         F.lit(None).cast(rows.schema["_left"].dataType).alias("_left"), F.struct(*right.columns).alias("_right"))
    filled = fill_forward(rows.unionByName(known), ["_key"], [F.col("_at"), F.col("_side")], "_right", "_found")
    return filled.where("_side = 0").select("_left.*", F.col("_found").alias(out))
