"""How the filters of a cleaning chain overlap: what each removes in every order, and its fair share.

Every document is reduced to the set of filters that it fails. From the counts of these sets follows
what each coalition of filters removes, and from that every order of the chain: a step removes the
difference between two coalitions. A filter's Shapley value, its mean removal over all orders, is
the exact solution of a least-squares problem over all coalitions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shapley_weights(n: int) -> list[list[int]]:
    """For each of n filters, the weight of every coalition's removals in n! times its Shapley value.

    Sought are shares x that sum to what all filters remove and fit every other coalition S best:
    least squares of (removed by S) - (sum of x over S), weighted by
    (n - 1) / (C(n, |S|) |S| (n - |S|)). The normal equations, with one row and one unknown more for
    the fixed sum, are solved in fractions for all right-hand sides at once.
    """
    everyone = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + everyone + 1) for _ in range(n + 1)]
    for s in range(1, everyone):
        size = s.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if s >> i & 1]
        for i in inside:
            rows[i][n + 1 + s] += weight
            for j in inside:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and (times := rows[r][i]):
                rows[r] = [x - times * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def failures(docs: DataFrame, text: str, fails: list[Column], part: Column, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, part, digest, failed`` of each document, without its text.

    Bit i of ``failed`` stands for ``fails[i]``, conditions on the text alone that count as passed
    where they are null. ``digest`` is equal for equal texts; null is an empty text.
    """
    failed = sum((F.coalesce(c, F.lit(False)).cast("long") * (1 << i) for i, c in enumerate(fails)), F.lit(0).cast("long"))
    return docs.select(F.col(doc_id).alias("doc_id"), part.alias("part"),
                       F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"), failed.alias("failed"))


def failure_counts(rows: DataFrame, repeats: int, *counted: str) -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed, docs`` and the sums of ``counted``.

    ``rows`` come from ``failures``, with 0/1 columns ``counted``, null being 0. Bit ``repeats`` is
    set for texts that a document with a smaller id has, in any part. Of rows that share
    text and id one passes, and rows without an id come last.
    """
    rows = rows.select("digest", "part", "failed", F.struct(
        F.isnull("doc_id").alias("absent"), "doc_id", "part",
        *[F.coalesce(F.col(n).cast("long"), F.lit(0)).alias(n) for n in counted]).alias("doc"))
    # copies of a text meet as one row per part, however many there are
    texts = rows.groupBy("digest", "part", "failed").agg(
        F.min("doc").alias("doc"), F.count(F.lit(1)).alias("docs"), *[F.sum(f"doc.{n}").alias(n) for n in counted])
    texts = texts.withColumn("first", F.col("doc") == F.min("doc").over(Window.partitionBy("digest")))
    once = {"docs": F.lit(1), **{n: F.col(f"doc.{n}") for n in counted}}
    once = {n: F.when(F.col("first"), c).otherwise(0).cast("long") for n, c in once.items()}
    sides = F.array(
        F.struct("failed", *[c.alias(n) for n, c in once.items()]),
        F.struct((F.col("failed") + (1 << repeats)).alias("failed"), *[(F.col(n) - c).alias(n) for n, c in once.items()]))
    return texts.select("part", F.inline(sides)).groupBy("part", "failed").agg(*[F.sum(n).alias(n) for n in once])


def order_report(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``.

    Letter i of ``filters`` names bit i. Columns: ``part, filter_order, step``; documents ``kept``
    after the step and ``removed`` by it; ``redundant``, which its filter would have removed had
    none before; ``unique_fails``, which fail its filter only; ``<name>_lost`` for every further sum; and
    ``shapley``, the filter's removals summed over all orders.
    """
    n = len(filters)
    names = [c for c in counts.columns if c not in ("part", "failed")]
    sets = F.collect_list(F.struct("failed", *names))  # at most 2**n to a part

    def removed(coalition: Column, name: str) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda total, row: total + F.when(
            row.failed.bitwiseAND(coalition) != 0, row[name]).otherwise(0))

    coalitions = F.transform(F.sequence(F.lit(0), F.lit((1 << n) - 1)), lambda s: F.struct(
        *[removed(s, name).alias(name) for name in names]))
    shares = F.array(*[F.aggregate(F.zip_with("gone", F.lit(w), lambda c, x: c.docs * x), F.lit(0).cast("long"),
                                   lambda a, b: a + b) for w in shapley_weights(n)])
    total = F.aggregate("sets", F.lit(0).cast("long"), lambda t, row: t + row.docs)
    parts = counts.groupBy("part").agg(sets.alias("sets")).select("part", total.alias("total"), coalitions.alias("gone")) \
        .withColumn("shares", shares)

    orders = F.lit(["".join(p) for p in permutations(filters)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))

    def place(at: Column) -> Column:
        return F.position(F.substring("filter_order", at, F.lit(1)), F.lit(filters))

    bits = F.lit([1 << i for i in range(n)])
    before = F.aggregate(F.sequence(F.lit(0), F.col("step") - 1), F.lit(0), lambda s, k: s + F.when(
        k > 0, F.element_at(bits, place(k))).otherwise(0))
    steps = steps.withColumn("at", place(F.col("step"))).withColumn("before", before) \
        .withColumn("own", F.element_at(bits, F.col("at")))
    gone = F.col("gone")
    after, earlier = gone[F.col("before") + F.col("own")], gone[F.col("before")]
    lost = {name: after[name] - earlier[name] for name in names}
    everyone = (1 << n) - 1
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - after.docs).alias("kept"), lost.pop("docs").alias("removed"),
        (gone[F.col("own")].docs - after.docs + earlier.docs).alias("redundant"),
        (gone[everyone].docs - gone[everyone - F.col("own")].docs).alias("unique_fails"),
        *[c.alias(f"{name}_lost") for name, c in lost.items()], F.col("shares")[F.col("at") - 1].alias("shapley"))
