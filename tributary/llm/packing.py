"""Best-fit packing of documents into sequences of a fixed number of tokens.

Bulk-synchronous best-fit: documents and gaps are kept in order of length; in each round the
documents of one length, longest first, are matched with the next larger gaps, ties go by rank,
and the gaps shrink. Documents of one length are interchangeable, and there are no more lengths
than a sequence has tokens. So the rounds run on (length, count) pairs, whose number never grows
with the data, while Spark counts the documents, ranks them within their length and places each.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm import words
from tributary.llm.encoding import SLICE_BYTES, encoder
from tributary.llm.storage import written


def encoded_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int,
                   doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Token ids of whole texts plus ``end_id``, cut into pieces only where over ``capacity``.

    Columns: doc_id, piece, start, length, ids_crc32, then ``ids`` (little-endian unsigned 32-bit
    integers) if asked for, and ``task`` and ``nth``: the piece is the nth of its length there.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = pyspark.TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, texts in words.slices(batch["text"], SLICE_BYTES):
                ids, at = encoder(definition).encode(texts)
                owner, piece, data = [], [], []
                for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                    raw = ids[a:b].astype("<u4").tobytes() + end
                    for k in range(0, len(raw), 4 * capacity):
                        owner.append(first + i)
                        piece.append(k // (4 * capacity))
                        data.append(raw[k:k + 4 * capacity])
                length = np.fromiter(map(len, data), np.int64, len(data)) // 4
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(data), np.int64)
                nth[order] = seen[ranked] + np.arange(len(data)) - np.searchsorted(ranked, ranked)
                seen += np.bincount(length, minlength=capacity + 1)
                piece = np.array(piece, np.int64)
                out = {"doc_id": batch["doc_id"].take(pa.array(owner, pa.int64())),
                       "piece": pa.array(piece, pa.int32()), "start": piece * capacity, "length": length,
                       "ids_crc32": np.fromiter(map(zlib.crc32, data), np.int64, len(data))}
                if keep_ids:
                    out["ids"] = pa.array(data, pa.binary())
                yield pa.record_batch(out | {"task": pa.array([task] * len(data), pa.int32()), "nth": nth})

    return rows.mapInArrow(encode, f"doc_id {dict(rows.dtypes)['doc_id']}, piece int, start long, length long, "
                                   f"ids_crc32 long, {'ids binary, ' if keep_ids else ''}task int, nth long")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length into as few sequences as best-fit finds.

    Returns a row for each run of pieces: length, first rank, first sequence, pieces that it puts
    into each sequence, and their offset there. Rows are in order of length and rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs (sequence, count)
    order: list[int] = []
    runs, opened = [], 0

    def add(gap: int, run: tuple[int, int]) -> None:
        if gap and run[1]:
            if not gaps[gap]:
                insort(order, gap)
            gaps[gap].append(run)

    for length in sorted(counts, reverse=True):
        rank, left, shrunk = 0, counts[length], []
        while left:
            at = bisect_left(order, length)
            if at == len(order):  # nothing fits: open what the rest needs
                new = -(-left // (capacity // length))
                add(capacity, (opened, new))
                opened += new
                continue
            gap = order[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                order.pop(at)
            each = min(gap // length, left)
            used = min(count, left // each)
            runs.append((length, rank, first, each, capacity - gap))
            rank, left = rank + used * each, left - used * each
            shrunk.append((gap - each * length, (first, used)))
            add(gap, (first + used, count - used))
        for gap, run in shrunk:
            add(gap, run)
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece of ``encoded_pieces`` a sequence_id and its offset in that sequence.

    Offsets leave no gap. Pieces of one length are ranked by task, then by their place there, so
    no group of equal lengths ever meets in one task. An empty table gives an empty result.
    """
    pieces = written(pieces, "pieces")
    counts = pieces.groupBy("task", "length").agg((F.max("nth") + 1).alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = written(counts.withColumn("ahead", ahead), "lengths")
    plan = best_fit({r["length"]: r["n"] for r in counts.groupBy("length").agg(
        F.sum("n").alias("n")).collect()}, capacity)
    span = np.int64(1) << np.int64(44)  # ranks stay below this
    keys = plan[:, 0] * span + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        run = plan[np.searchsorted(keys, length * span + rank, side="right") - 1]
        nth = rank - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * length})

    placed = pieces.join(counts.drop("n"), ["task", "length"]).withColumn(
        "place", place("length", F.col("ahead") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "place.*")
