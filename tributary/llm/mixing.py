"""Mix sources to target weights: capped water-filling, then seeded whole and part repetitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.storage import written

BUCKET_BITS = 12


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    All sizes together are shared out by weight. A source stops at ``max_epochs`` times its size;
    what it cannot take is shared again by weight among the rest, until none is above its limit.
    """
    limit, total, share = F.col("source_size") * F.lit(float(max_epochs)), None, 0.0
    while True:
        full = limit <= F.lit(share) * F.col("weight")
        got = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, limit)).alias("clamped"),
                          F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        total = got["total"] or 0
        if not got["free"]:
            break
        rest = (total - (got["clamped"] or 0.0)) / got["free"]
        if rest <= share:
            break
        share = rest
    return sources.withColumn("target", F.least(limit, F.lit(share) * F.col("weight")))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, max_epochs: float = 3.0,
                seed: int = 0, source: str = "source") -> DataFrame:
    """How often each document enters a mix in which sources have the weights asked for.

    ``weights`` has one row for each source: source, weight (over 0); null is a source like any
    other, and documents of sources without a weight are left out. ``size`` measures a document
    (null counts as 0). A source whose target is 2.4 times its size gives every document twice,
    and those lowest in a seeded order a third time, as far as the target reaches; one more document,
    the one whose size is nearest to what is missing, may fill the rest. Reruns agree. Equal rows share their place in that order.

    Returns ``doc`` (a struct of the document's own columns), size, source_size, target, repeats.
    A source without any size has target 0 and gives each document once.
    """
    text_hash = F.xxhash64(*[F.col(f"`{c}`") for c, t in docs.dtypes if not t.startswith("map")], F.lit(seed))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.shiftrightunsigned(text_hash, 1).alias("place"))
    bucket = F.shiftright("place", 63 - BUCKET_BITS)
    sizes = written(rows.select("source", "size", "place", bucket.alias("bucket")), "sizes")
    parts = written(sizes.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "size-buckets")
    sources = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.select(F.col("source").alias("of"), "weight"),
                           F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    sources = water_fill(written(sources, "sources"), max_epochs).withColumn("whole", whole).withColumn(
        "rest", F.when(F.col("source_size") > 0, F.col("target") - F.col("whole") * F.col("source_size"))
        .otherwise(0.0))

    # the bucket in which the running total of a source passes the rest of its target
    by_source = Window.partitionBy("source").orderBy("bucket")
    edge = parts.withColumn("ahead", F.sum("size").over(by_source) - F.col("size")).join(
        sources.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of"))) \
        .where((F.col("ahead") <= F.col("rest")) & (F.col("rest") < F.col("ahead") + F.col("size"))) \
        .select("of", F.col("bucket").alias("at"), "ahead", "rest")
    inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    reached = F.sum("size").over(Window.partitionBy("source").orderBy("place")) + F.col("ahead")
    below = F.col("reached") <= F.col("rest")
    start = F.shiftleft(F.first("at").cast("long"), 63 - BUCKET_BITS) - 1
    cuts = inside.withColumn("reached", reached).groupBy("source").agg(
        F.coalesce(F.max(F.when(below, F.col("place"))), start).alias("cut"),
        (F.first("rest") - F.coalesce(F.max(F.when(below, F.col("reached"))), F.first("ahead"))).alias("left"))
    cuts = written(cuts.withColumnRenamed("source", "of"), "cuts")
    # one more document, the one whose size is nearest to what is still missing
    miss = F.abs(F.col("size") - F.col("left"))
    last = sizes.join(cuts, F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("place") > F.col("cut")) & (miss < F.col("left"))).groupBy("of").agg(
        F.min_by("place", F.struct(miss, F.col("place"))).alias("last"))
    cuts = cuts.join(last.withColumnRenamed("of", "to"), F.col("of").eqNullSafe(F.col("to")), "left")
    chosen = sources.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"),
        F.coalesce("last", F.lit(-1)).alias("last"))
    repeats = F.col("whole") + ((F.col("place") <= F.col("cut")) | (F.col("place") == F.col("last"))).cast("long")
    return rows.join(written(chosen, "chosen"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "size", "source_size", "target", repeats.alias("repeats"))


def repeated(mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it was taken."""
    return mix.where("repeats > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "repeats"))).select("doc.*")
