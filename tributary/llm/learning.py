"""Bounded, labelled training samples, and models small enough to send to every task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm import words

#: rows (text, term) -> what a trainer sees of a text: term ids and their counts
Terms = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds`` (null: 0)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_terms(docs: DataFrame, labels: DataFrame, terms: Terms, limit: int,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(label, ids, counts) of at most ``limit`` labelled documents, the same ones on each run.

    ``labels`` has (doc_id, label); rows with a null are ignored, and an id labelled both ways
    counts as the larger label. The sample is the first ``limit`` ids in the order of a hash.
    A document that stands in several rows gives one of its texts.
    """
    chosen = labels.select(F.col("doc_id").alias("of"), "label").dropna().groupBy("of").agg(
        F.max("label").alias("label")).orderBy(F.xxhash64("of"), "of").limit(limit)
    # at most `limit` pairs of numbers
    rows = docs.select(F.col(doc_id).alias("of"), F.col(text).alias("text")).join(F.broadcast(chosen), "of") \
        .groupBy("of", "label").agg(F.max("text").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.slices(batch["text"]):
                starts, ids, counts = terms(texts)
                spans = list(zip(starts[:-1], starts[1:]))
                yield pa.record_batch({
                    "place": batch["place"].slice(first, len(texts)),
                    "label": batch["label"].slice(first, len(texts)),
                    "ids": pa.array([ids[a:b].astype("<i4").tobytes() for a, b in spans], pa.binary()),
                    "counts": pa.array([counts[a:b].astype("<f4").tobytes() for a, b in spans], pa.binary())})

    return rows.select(F.xxhash64("of", F.lit(1)).alias("place"), F.col("label").cast("double"), "text") \
        .mapInArrow(extract, "place long, label double, ids binary, counts binary")


def train(sample: DataFrame, fit: Callable[[list], list[np.ndarray]]) -> list[np.ndarray]:
    """Run ``fit`` over the whole (bounded) sample in one task; its arrays come back as the model.

    ``fit`` gets a list of (label, ids, counts) in a fixed random order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["place"], r["ids"]))
        model = fit([(r["label"], np.frombuffer(r["ids"], "<i4"), np.frombuffer(r["counts"], "<f4"))
                     for r in rows])
        yield pa.record_batch({"nth": pa.array(range(len(model)), pa.int32()),
                               "shape": [list(a.shape) for a in model],
                               "part": pa.array([a.astype("<f4").tobytes() for a in model], pa.binary())})

    parts = sample.repartition(1).mapInArrow(run, "nth int, shape array<long>, part binary").collect()
    return [np.frombuffer(bytes(p["part"]), "<f4").reshape(p["shape"]) for p in sorted(parts)]


def counted(owner: np.ndarray, ids: np.ndarray, texts: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each text with their counts: starts (texts + 1), ids, counts."""
    keys, counts = np.unique((owner.astype(np.int64) << bits) | ids.astype(np.int64), return_counts=True)
    starts = np.searchsorted(keys, np.arange(texts + 1, dtype=np.int64) << bits)
    return starts, keys & ((1 << bits) - 1), counts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring starts, along the first axis."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
