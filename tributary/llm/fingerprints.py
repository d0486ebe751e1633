"""Document fingerprints: invertible Bloom lookup sketches of paragraph digests.

A paragraph is a line; long lines are also cut behind words that a hash picks, so an edit changes
few paragraphs. Every distinct paragraph digest is added to three cells of the sketch (count, sum
of digests, sum of checks). Subtracting two versions leaves only the digests in which they differ,
and peeling cells that hold a single digest recovers them. Where that fails, both sketches are
made again, twice as large. All pairs of a batch are subtracted and peeled together.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import words

#: cells of a stored fingerprint; comparisons start with as many or more
CELLS = 24
HASHES = 3
#: a word ends a paragraph if this many bits of its hash are 0: every 8th on average
CUT_BITS = 3
MOST_WORDS = 24
_SALTS = (np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))[:, None]


def digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(position of the text, 64-bit digest) of every distinct paragraph, in order.

    An empty text has no paragraph.
    """
    split = words.from_lists(pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " "), keep_empty=True)
    if not len(split.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = words.mixed(words.hashes(split.distinct))
    ends = pc.equal(split.distinct, "\n").to_numpy(zero_copy_only=False)
    ends = (ends | (hashed & np.uint64((1 << CUT_BITS) - 1) == 0))[split.codes]
    ends[split.starts[1:] - 1] = True
    for _ in range(2):  # the second time with the ends of overlong paragraphs
        first = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
        place = np.arange(len(ends)) - np.repeat(first, np.diff(np.append(first, len(ends))))
        ends |= place % MOST_WORDS == MOST_WORDS - 1
    place %= MOST_WORDS
    found = np.add.reduceat(words.mixed(hashed[split.codes] + place.astype(np.uint64) * words.MIX), first)
    owner = split.owner()[first]
    some = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)[owner]
    return distinct_pairs(owner[some], found[some])


def distinct_pairs(owner: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    fresh = np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[:len(owner)]
    return owner[fresh], found[fresh]


def add(cells: np.ndarray, owner: np.ndarray, found: np.ndarray, sign: int = 1) -> None:
    """Add digests to (or take them from) the sketches ``cells``: (count, digests, checks) x text x cell."""
    third = cells.shape[2] // HASHES
    at = (words.mixed(found + _SALTS) % np.uint64(third)).astype(np.int64) + np.arange(HASHES)[:, None] * third
    at = (at + owner * cells.shape[2]).ravel()
    for row, values in zip(cells, (np.ones(len(found), np.uint64), found, words.mixed(found ^ words.MIX))):
        np.add.at(row.reshape(-1), at, np.tile(values if sign > 0 else np.uint64(0) - values, HASHES))


def peel(cells: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Recover the digests left in subtracted sketches.

    Returns (text, digest) pairs found only in the first and only in the second versions, and
    which texts could not be peeled to the end.
    """
    found = [[(np.zeros(0, np.int64), np.zeros(0, np.uint64))] for _ in range(2)]
    live = np.arange(cells.shape[1])
    while len(live):
        progress = np.zeros(cells.shape[1], bool)
        for side, sign in enumerate((1, -1)):
            count, total, check = cells[:, live] if sign > 0 else np.uint64(0) - cells[:, live]
            text, cell = np.nonzero((count == 1) & (words.mixed(total ^ words.MIX) == check))
            if len(text):
                pairs = distinct_pairs(live[text], total[text, cell])
                found[side].append(pairs)
                add(cells, *pairs, sign=-sign)
                progress[pairs[0]] = True
        live = live[progress[live]]
    return [tuple(map(np.concatenate, zip(*side))) for side in found], cells.any(axis=(0, 2))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """Share of paragraphs that two versions have in common, from what peeling recovers.

    ``a`` and ``b`` are digests of the same number of texts. Two empty texts are alike (1).
    """
    size_a, size_b = np.bincount(a[0], minlength=texts), np.bincount(b[0], minlength=texts)
    only_a, only_b = np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    steps = np.ceil(np.log2(np.maximum((size_a + size_b) / CELLS, 1))).astype(int)
    step = 0
    while (steps >= step).any():
        now = np.flatnonzero(steps == step)
        if len(now):
            place = np.full(texts, -1)
            place[now] = np.arange(len(now))
            cells = np.zeros((3, len(now), CELLS << step), np.uint64)
            for (owner, found), sign in ((a, 1), (b, -1)):
                mine = place[owner] >= 0
                add(cells, place[owner[mine]], found[mine], sign)
            (first, second), failed = peel(cells)
            only_a[now] = np.bincount(first[0], minlength=len(now))
            only_b[now] = np.bincount(second[0], minlength=len(now))
            steps[now] = np.where(failed, step + 1, -1)
        step += 1
    union = size_a + only_b
    return np.where(union > 0, (size_a - only_a) / np.maximum(union, 1), 1.0)


def as_text(found: tuple[np.ndarray, np.ndarray], texts: int) -> list[str]:
    """The stored fingerprint of each text: its cells in base 64 (counts 2, digests 8, checks 4 bytes)."""
    cells = np.zeros((3, texts, CELLS), np.uint64)
    add(cells, *found)
    parts = [row.astype(kind) for row, kind in zip(cells, ("<u2", "<u8", "<u4"))]
    return [base64.b64encode(b"".join(p[i].tobytes() for p in parts)).decode() for i in range(texts)]


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each whole text, a half-edited version of it, and compare it with two others.

    The edit takes its new half from the next document in descending order of the numeric
    ``doc_id`` (after the last: the first; null ids last; repeated ids in the order of a hash of
    their texts). Null texts are empty. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.

    Documents are dealt out by ranges of ids. A copy of each range's first document closes the
    range before it, so every task finds all neighbours in its own rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(sorted(set(rows.approxQuantile("doc_id", [i / (4 * tasks) for i in range(1, 4 * tasks)],
                                                     1 / (16 * tasks)) or [])))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        value = pc.fill_null(ids.cast(pa.float64()), -np.inf).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, value).astype(np.int32))

    rows = rows.withColumn("range", range_of("doc_id")).withColumn("place", F.xxhash64("text"))
    key = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "place")
    # one row for each range
    firsts = rows.groupBy("range").agg(F.max(key).alias("first")).orderBy(F.desc("range")).collect()
    closes = [(r["first"]["doc_id"], r["first"]["place"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)]
    kind = dict(rows.dtypes)["doc_id"]
    closes = spark.createDataFrame(closes, f"of {kind}, at long, closes int")
    heads = rows.join(F.broadcast(closes), F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at"))) \
        .select("doc_id", "text", F.col("closes").alias("range"), "place", F.lit(True).alias("closing")) \
        .dropDuplicates(["range"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            batch = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            for at, part in words.slices(batch["text"].slice(0, len(batch) - 1)):
                yield from _compared(batch.slice(at, len(part) + 1))
            held = batch.slice(len(batch) - 1)

    order = ["range", "closing", F.desc_nulls_last("doc_id"), F.desc("place")]
    return rows.withColumn("closing", F.lit(False)).unionByName(heads).repartition(tasks, "range") \
        .sortWithinPartitions(*order).select("doc_id", "text", "closing").mapInArrow(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def _compared(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Results for all rows but the last, each beside the row that follows it."""
    n, texts = len(batch) - 1, batch["text"].to_pylist()
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    found, other = digests(batch["text"]), digests(pa.array(changed, pa.string()))
    own = tuple(x[found[0] < n] for x in found)
    following = found[0][found[0] > 0] - 1, found[1][found[0] > 0]
    out = pa.record_batch({
        "doc_id": batch["doc_id"].slice(0, n), "n_chars": pa.array(list(map(len, texts[:n])), pa.int64()),
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
        "fingerprint": as_text(own, n), "edited_fingerprint": as_text(other, n),
        "near_edited": likeness(own, other, n), "near_next": likeness(own, following, n)})
    yield out.filter(pc.invert(batch["closing"].slice(0, n)))
