"""Exact Jaccard join of documents' word n-grams by partition and pigeonhole.

The n-grams of a document are dealt by hash into segments, whose number follows the band of the
set's size. Two sets that are similar enough differ in at most D n-grams, so of D + 1 segments one
is equal in both. Small sets use few segments and also index each segment with one n-gram left
out: then one of fewer, longer segments is equal but for one n-gram. Signatures stand in a fixed
order and only the first D + 1 and some spare ones are indexed; the spare ones let each document
leave out those that most documents share (the cost-based part), so passages that stand in many
documents bring few candidates. Every candidate pair is verified on the whole texts.

Equal sets count as one. A group of many near copies is first compared with one member in each
signature. Sets that then still share signatures with other components are paired by their rarest
n-grams, so a passage in many documents pairs only those that consist of little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm import words
from tributary.llm.components import components
from tributary.llm.storage import written

#: sizes at which bands begin; the first three index one-deletion neighbourhoods
BANDS = np.append(1, 3 * 2 ** np.arange(40, dtype=np.int64))
DELETION_BANDS = 3
#: n-grams are also counted in so many cells; counts that differ by more than D rule a pair out
CELLS = 256


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the text, 64-bit hash) of each distinct word n-gram, in order.

    Words stand between ASCII white space, with A-Z in lower case. A text of fewer than n words
    has its whole sequence as one n-gram; without words it has none.
    """
    split = words.split_ascii(pc.ascii_lower(texts))
    h = words.hashes(split.distinct)[split.codes]
    size = np.diff(split.starts)
    owner = split.owner()
    place = np.arange(len(h)) - split.starts[:-1][owner]
    start = np.flatnonzero((place + n <= size[owner]) | ((place == 0) & (size[owner] < n)))
    total = np.zeros(len(start), np.uint64)
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    for k in range(n):
        there = k < size[owner[start]]
        total = words.mixed(total + np.where(there, padded[start + k], np.uint64(n)) + np.uint64(k + 1))
    return distinct(owner[start], total)


def distinct(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[fresh], values[fresh]


def _runs(owner: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)


def signatures(owner: np.ndarray, found: np.ndarray, size: np.ndarray, band: np.ndarray, most: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets under the segments of a band each.

    ``most`` is the number D of n-grams in which a set can differ from one that it must meet.
    Returns (set, signature) in order, and for each set how many of its signatures it can spare.
    """
    sets = len(size)
    small = band < DELETION_BANDS
    segments = np.where(small, np.maximum(band, 1), BANDS[np.minimum(band, 40)])
    tag = words.mixed(band.astype(np.uint64) + np.uint64(77))
    # a hash of its own: equal remainders must not bring equal order
    segment = (words.mixed(found ^ words.MIX) % segments[owner].astype(np.uint64)).astype(np.int64)
    order = np.lexsort((segment, owner))
    of, segment, value = owner[order], segment[order], words.mixed(found[order] + tag[owner[order]])
    first = _runs(of * (1 << 40) + segment)
    total = np.add.reduceat(value, first) if len(first) else value
    count = np.diff(np.append(first, len(of)))
    name = words.mixed(segment[first].astype(np.uint64) + tag[of[first]])
    whole, holder = words.mixed(total + name), of[first]

    part = np.repeat(np.arange(len(first)), count)  # segments with one n-gram left out
    without = np.flatnonzero(small[of] & (count[part] > 1))
    less = words.mixed(total[part[without]] - value[without] + name[part[without]])
    reach = np.bincount(holder, np.where(small[holder] & (count > 1), 2, 1), sets).astype(np.int64)

    spare = np.where(small, 0, np.minimum(reach - most - 1, 8 + most // 4))
    owners, values = distinct(holder, whole)
    rank = np.arange(len(owners)) - np.searchsorted(owners, owners)
    keep = small[owners] | (rank < (most + 1 + np.maximum(spare, 0))[owners])
    # sets that fall into too few segments meet each other by single n-grams
    short = reach <= most
    alone = np.flatnonzero(short[owner])
    single = words.mixed(found[alone] + tag[owner[alone]] + np.uint64(1))
    return *distinct(np.concatenate([owners[keep], of[without], owner[alone]]),
                     np.concatenate([values[keep], less, single])), np.where(short, 0, np.maximum(spare, 0))


def index_sets(docs: DataFrame, percent: int, n: int) -> DataFrame:
    """Rows (doc_id, place, size, set, role, spare, signatures, cells); role 0 once for each document.

    ``set`` names the set of n-grams by 64 bits. A set also enters the band below its own (role 1)
    if sets of that band can be similar to it.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for at, texts in words.slices(batch["text"]):
                owner, found = shingles(texts, n)
                size = np.bincount(owner, minlength=len(texts))
                name = np.zeros(len(texts), np.uint64)
                first = _runs(owner)
                cells = np.bincount(owner * CELLS + (found & np.uint64(CELLS - 1)).astype(np.int64),
                                    minlength=CELLS * len(texts)).clip(max=255).astype(np.uint8)
                if len(first):
                    name[owner[first]] = words.mixed(np.add.reduceat(words.mixed(found), first))
                fresh = np.zeros(len(texts), bool)  # copies met before need no signatures again
                fresh[np.unique(name, return_index=True)[1]] = True
                # a set so small that one n-gram more is too many is similar only to its equals
                fresh &= (size > 0) & (100 * size >= percent * (size + 1))
                fresh &= np.fromiter((x not in met for x in name.tolist()), bool, len(name))
                if len(met) > 200_000:
                    met.clear()
                met.update(name[fresh].tolist())
                band = np.searchsorted(BANDS, size, side="right") - 1
                low = BANDS[np.maximum(band, 0)]
                for role in (0, 1):
                    if role:
                        use = fresh & (band > 0) & (size * percent <= (low - 1) * 100)
                        most = (100 - percent) * (size + low - 1) // (100 + percent)
                    else:
                        use, most = fresh, (100 - percent) * size // percent
                    rows = np.flatnonzero(use) if role else np.arange(len(texts))
                    place = np.cumsum(use) - 1
                    mine = use[owner]
                    of, values, spare = signatures(place[owner[mine]], found[mine], size[use], (band - role)[use], most[use])
                    counts = np.zeros(len(texts), np.int64)
                    counts[use] = np.bincount(of, minlength=int(use.sum()))
                    spares = np.zeros(len(texts), np.int64)
                    spares[use] = spare
                    ends = np.concatenate([[0], np.cumsum(counts[rows])]).astype(np.int32)
                    where = pa.array(rows + at)
                    yield pa.record_batch({
                        "doc_id": batch["doc_id"].take(where), "place": batch["place"].take(where),
                        "size": size[rows], "set": name[rows].view(np.int64),
                        "role": pa.array(np.full(len(rows), role, np.int32)), "spare": pa.array(spares[rows], pa.int32()),
                        "signatures": pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64))),
                        "cells": pa.array([None if role or not size[i] else cells[i * CELLS:(i + 1) * CELLS].tobytes()
                                           for i in rows], pa.binary())})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", F.xxhash64("text").alias("place")).mapInArrow(
        index, f"doc_id {kind}, place long, size long, set long, role int, spare int, signatures array<long>, "
               "cells binary")


def possible(pairs: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Drop pairs (a, b) whose counts in cells alone differ too much."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4_096):
                part = batch.slice(at, 4_096)
                a, b = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
                        for c in ("cells_a", "cells_b"))
                apart = np.abs(a - b).sum(axis=1, dtype=np.int64)
                keep = apart * (100 + percent) <= (100 - percent) * part["size"].to_numpy(zero_copy_only=False)
                yield pa.record_batch([part["a"], part["b"]], ["a", "b"]).filter(pa.array(keep))

    side = lambda x: cells.select(F.col("set").alias(x), F.col("size").alias(f"size_{x}"),
                                  F.col("cells").alias(f"cells_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", (F.col("size_a") + F.col("size_b")).alias("size"), "cells_a", "cells_b").mapInArrow(
        compare, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame, percent: int, n: int) -> DataFrame:
    """Those pairs (a, b) of sets whose n-grams have at least ``percent`` of their union in common."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, left in words.slices(batch["text_a"]):
                rows = batch.slice(at, len(left))
                for inner, right in words.slices(rows["text_b"]):
                    part = rows.slice(inner, len(right))
                    (of_a, a), (of_b, b) = shingles(part["text_a"], n), shingles(right, n)
                    both, _ = distinct(np.concatenate([of_a, of_b]), np.concatenate([a, b]))
                    union = np.bincount(both, minlength=len(right))
                    total = np.bincount(of_a, minlength=len(right)) + np.bincount(of_b, minlength=len(right))
                    yield pa.record_batch([part["a"], part["b"]], ["a", "b"]).filter(
                        pa.array(100 * (total - union) >= percent * union))

    side = lambda x: texts.select(F.col("set").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def early_ngrams(still: DataFrame, texts: DataFrame, percent: int, n: int) -> DataFrame:
    """(ngram, set, size, left): n-grams by which the sets ``still`` open meet similar ones.

    The n-grams of each set stand in one order: those of a single component first, then the rarest.
    All that two sets have in common stands at or after the first common n-gram, so similar sets
    have one with enough n-grams ``left`` from it on in both. One that many sets have stands so late
    that it counts only in sets that have little else.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in words.slices(batch["text"]):
                owner, found = shingles(part, n)
                of = pa.array(owner + at)
                yield pa.record_batch({"set": batch["set"].take(of), "component": batch["component"].take(of),
                                       "size": np.bincount(owner, minlength=len(part))[owner], "ngram": found.view(np.int64)})

    dealt = texts.join(still.select("set", "component").distinct(), "set").select("set", "component", "text").mapInArrow(
        deal, "set long, component long, size long, ngram long")
    by_ngram = Window.partitionBy("ngram")
    common = dealt.withColumns({
        "least": F.min("component").over(by_ngram), "greatest": F.max("component").over(by_ngram),
        "n": F.count(F.lit(1)).over(by_ngram)}).where("least <> greatest")
    left = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("n"), F.desc("ngram")))
    return common.withColumn("left", left).where(F.col("left") * 100 >= F.col("size") * percent).select(
        "ngram", "set", "size", "left")


def early_pairs(early: DataFrame, percent: int, few: int | None = None) -> DataFrame:
    """Pairs (a, b) of sets in different components that may be similar by an early n-gram.

    With ``few``, the sets of an n-gram are paired only with so many of them, others for each n-gram.
    """
    if few:
        place = F.row_number().over(Window.partitionBy("ngram").orderBy(F.xxhash64("set", "ngram")))
        one, order = early.withColumn("place", place).where(F.col("place") <= few), F.lit(True)
    else:  # the smaller set of two has nearly all of its n-grams in common
        one = early.where(F.col("left") * (100 + percent) >= F.col("size") * 2 * percent)
        order = F.struct("a.size", "a.set") < F.struct("b.size", "b.set")
    one, two = (x.select("ngram", F.struct("set", "component", "size", "left").alias(y)) for x, y in ((one, "a"), (early, "b")))
    return one.join(two, "ngram").where(
        (F.col("a.component") != F.col("b.component")) & order
        & (F.least("a.left", "b.left") * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent)
    ).select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")).distinct()


def similar_documents(docs: DataFrame, percent: int = 75, n: int = 5, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns doc_id, place (a hash of the text, which tells rows with one id apart), n_shingles,
    component_id, the smallest doc_id that links reach, and component, which names the component
    also where ids are null or repeated. Documents without words are linked with nothing and have
    no component. ``percent`` is 50 to 100.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be 50 to 100")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sets = written(index_sets(docs, percent, n), "sets")
    by_signature = Window.partitionBy("signature")
    # one dealing by signature serves the counts and the removal of repeated rows
    shared = written(sets.select("set", "role", "spare", F.explode("signatures").alias("signature")).withColumns({
        "least": F.min("set").over(by_signature), "greatest": F.max("set").over(by_signature),
        "n": F.count(F.lit(1)).over(by_signature)}).where("least <> greatest").drop("least", "greatest").distinct(),
        "shared")
    # a set has more signatures in common with a similar one than it can spare: it leaves out the
    # most frequent ones, and looks for partners only in the others
    rank = F.row_number().over(Window.partitionBy("set", "role").orderBy(F.desc("n"), "signature"))
    members = shared.repartition("set").withColumn("seeks", rank > F.col("spare")).groupBy("signature", "set").agg(
        F.max("seeks").alias("seeks"))
    members = written(members.withColumn("any", F.max("seeks").over(by_signature)).where("any").drop("any"), "members")

    cells = written(sets.where("cells is not null").groupBy("set").agg(
        F.first("size").alias("size"), F.first("cells").alias("cells"), F.min(F.struct("doc_id", "place")).alias("of"))
        .join(members.select("set").distinct(), "set", "left_semi").select("set", "size", "cells", "of.*"), "cells")
    chosen = cells.select("set", "doc_id", "place")
    texts = written(docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"])
                              & (F.xxhash64("text") == F.col("place"))).select("set", "text")
                    .dropDuplicates(["set"]), "texts")

    def with_component(rows: DataFrame) -> DataFrame:
        return rows.join(named, F.col("set") == F.col("node")).drop("node")

    def link(pairs: DataFrame) -> tuple[DataFrame, bool]:
        """Components after linking the similar ones of ``pairs``, and whether many were similar."""
        pairs = written(possible(pairs, cells, percent), "pairs")
        links = written(verified(pairs, texts, percent, n), "links")
        if links.isEmpty():
            return named, False
        name = lambda x: named.select(F.col("node").alias(x), F.col("component").alias(f"{x}_in"))
        joined = components(links.join(name("a"), "a").join(name("b"), "b").select(
            F.col("a_in").alias("a"), F.col("b_in").alias("b")))
        return written(named.join(joined.select(F.col("node").alias("component"), F.col("component").alias("to")),
                                  "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")), "components"), links.count() * 4 > pairs.count()

    named, many = cells.select(F.col("set").alias("node"), F.col("set").alias("component")), True
    while True:
        least, greatest = F.min("component").over(by_signature), F.max("component").over(by_signature)
        still = written(with_component(members).withColumns({"least": least, "greatest": greatest})
                        .where("least <> greatest").drop("greatest"), "open")
        if still.isEmpty():
            break
        if not many:  # comparisons with one member find few links: the rest is paired by rare n-grams
            early = written(early_ngrams(still, texts, percent, n), "early")
            for few in (16, None):  # members of large groups find each other without being paired with all
                named, _ = link(early_pairs(with_component(early), percent, few))
            break
        pivot = F.min(F.when(F.col("component") == F.col("least"), F.col("set"))).over(by_signature)
        named, many = link(still.withColumn("a", pivot).where("component <> least").select(
            "a", F.col("set").alias("b")).distinct())

    rows = sets.where("role = 0").join(named, F.col("set") == F.col("node"), "left").select(
        "doc_id", "place", F.col("size").alias("n_shingles"), F.coalesce("component", "set").alias("component"))
    rows = written(rows, "documents")
    least = written(rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "least")
    return rows.join(least, "component", "left").select(
        "doc_id", "place", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("component")).alias("component"))
