"""Rows with the span of the change log in which they were valid, and documents built from them.

A version of a row holds from its own change (``since``) up to the next change of its key
(``until``, ``FOREVER`` for the latest). Versions of parents and children that overlap give every
state that a document built from them ever had, and two states that meet give a change of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.changelog import row_image
from tributary.operators.windows import lag_columns

FOREVER = (1 << 63) - 1


def row_versions(envelopes: DataFrame, key: str, seq: str = "source.lsn") -> DataFrame:
    """``key, row, since, until, changed_at, ended_at`` for every change, deletes with a null ``row``.

    A redelivered position counts once. The times are those of the source in milliseconds.
    """
    changes = envelopes.select(
        row_image()[key].alias(key), F.when(F.col("op") != "d", F.col("after")).alias("row"),
        F.col(seq).alias("since"), F.col("source.ts_ms").alias("changed_at"))
    changes = changes.where(F.col(key).isNotNull() & F.col("since").isNotNull()).dropDuplicates(["since"])
    following = lag_columns(changes, [key], [-F.col("since")], ["since", "changed_at"], "next_")
    return following.select(key, "row", "since", F.coalesce("next_since", F.lit(FOREVER)).alias("until"),
                            "changed_at", F.col("next_changed_at").alias("ended_at"))


def child_lists(versions: DataFrame, parent: Column, item: Column, name: str) -> DataFrame:
    """``parent, name, since, until``: the sorted array of a parent's children in each span between changes.

    The spans of a parent leave no gap from position 0 on; without children the array is null. A
    document carries all children of its parent, so each span reads them all.
    """
    rows = versions.where("row is not null").select(parent.alias("parent"), item.alias("item"), "since", "until")
    rows = rows.where("parent is not null")
    edges = rows.select("parent", F.explode(F.array(F.lit(0).cast("long"), "since", "until")).alias("at")).distinct()
    spans = edges.select("parent", "at", F.lead("at").over(Window.partitionBy("parent").orderBy("at")).alias("end"))
    spans = spans.where(F.col("at") < FOREVER)
    spans = spans.withColumn("end", F.coalesce("end", F.lit(FOREVER)))
    s, r = spans.alias("s"), rows.alias("r")
    inside = (F.col("s.parent") == F.col("r.parent")) & (F.col("r.since") <= F.col("s.at")) & (F.col("s.at") < F.col("r.until"))
    lists = s.join(r, inside, "left").groupBy("s.parent", "s.at", "s.end").agg(F.sort_array(F.collect_list("r.item")).alias(name))
    return lists.select("parent", F.when(F.size(name) > 0, F.col(name)).alias(name), F.col("at").alias("since"), F.col("end").alias("until"))


def overlapping(left: DataFrame, right: DataFrame, on: tuple[str, str], how: str = "inner") -> DataFrame:
    """Pairs of rows with equal keys whose spans overlap, with the span that they share."""
    a, b = left.alias("a"), right.alias("b")
    meet = (F.col(f"a.{on[0]}") == F.col(f"b.{on[1]}")) & (F.col("a.since") < F.col("b.until")) & (F.col("b.since") < F.col("a.until"))
    rest = [F.col(f"a.{c}") for c in left.columns if c not in ("since", "until")]
    rest += [F.col(f"b.{c}") for c in right.columns if c not in ("since", "until", on[1])]
    return a.join(b, meet, how).select(*rest, F.greatest("a.since", "b.since").alias("since"), F.least("a.until", "b.until").alias("until"))


def document_changes(states: DataFrame, key: str) -> DataFrame:
    """The feed ``key, seq, op, document`` of the changes between ``states`` (``key, document, since, until``).

    A state that begins is an ``upsert`` unless the one before it was equal; a state that ends with
    nothing behind it is a ``delete`` with a null document. Neighbours are found by the position
    where they meet, so no key's history has to fit in one task.
    """
    new = states.select(key, F.col("since").alias("seq"), F.col("document").alias("new"))
    old = states.where(F.col("until") < FOREVER).select(key, F.col("until").alias("seq"), F.col("document").alias("old"))
    both = new.join(old, [key, "seq"], "full").where(~F.col("new").eqNullSafe(F.col("old")))
    return both.select(key, "seq", F.when(F.col("new").isNull(), "delete").otherwise("upsert").alias("op"), F.col("new").alias("document"))
