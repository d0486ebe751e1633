"""Exact largest inner products by norm-bucketed retrieval.

Vectors are grouped by length into blocks. A query first meets the block of the longest vectors;
its k-th best product there is the score that others must reach. For each further block this gives
a cosine that a vector of that block needs. Above 1, no vector can reach it and the block is left
out; a high one prunes by the query's leading coordinate, a low one by length. What remains is
verified by full products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.storage import written

BLOCK_ROWS = 4_096
QUERY_ROWS = 512
#: from this needed cosine on, the leading coordinate prunes better than the length
COORDINATE_COSINE = 0.5
BLOCK = "block long, width int, longest double, ids binary, vectors binary"


def quantized(vectors: DataFrame, scale: float, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, width, norm, vector): each component x as floor(scale * x), in eight bytes.

    Rows without an id, without a vector or with a null or non-finite component are left out.
    """
    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kept, norms, data = batch["vec_id"], [], [], []
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch["vector"]), 0).to_numpy(zero_copy_only=False))
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            for i, (end, there) in enumerate(zip(ends, pc.and_(ids.is_valid(), batch["vector"].is_valid()).to_pylist())):
                x = flat[ends[i - 1] if i else 0:end]
                if there and np.isfinite(x).all():
                    x = np.floor(scale * x)
                    kept.append(i)
                    norms.append(float(np.sqrt(x @ x)))
                    data.append(x.tobytes())
            yield pa.record_batch({"vec_id": ids.take(pa.array(kept, pa.int64())).cast(pa.int64()),
                                   "width": pa.array([len(x) // 8 for x in data], pa.int32()),
                                   "norm": pa.array(norms, pa.float64()), "vector": pa.array(data, pa.binary())})

    return vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).mapInArrow(
        quantize, "vec_id long, width int, norm double, vector binary")


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors of one width and similar length, longest first, up to ``rows`` a block."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, held = pyspark.TaskContext.get().partitionId(), 0, []

        def full() -> pa.RecordBatch:
            nonlocal made, held
            made += 1
            width, longest = held[0][1], max(h[2] for h in held)
            out = pa.record_batch({
                "block": pa.array([(task << 32) + made], pa.int64()), "width": pa.array([width], pa.int32()),
                "longest": [longest], "ids": [np.array([h[0] for h in held], np.int64).tobytes()],
                "vectors": [b"".join(h[3] for h in held)]})
            held = []
            return out

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("vec_id", "width", "norm", "vector"))):
                if held and (len(held) == rows or held[0][1] != row[1]):
                    yield full()
                held.append(row)
        if held:
            yield full()

    order = ["width", F.desc("norm"), "vec_id"]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, BLOCK)


def best_of_block(q: np.ndarray, norm: float, own: int, needed: float, ids: np.ndarray, vectors: np.ndarray,
                  norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (ids, products) of one block for one query that reach ``needed``.

    ``norms`` are in descending order. The query itself (``own``) is no candidate.
    """
    rows = slice(0, len(ids))
    if np.isfinite(needed) and needed > 0:
        cosine = needed / max(norm * norms[0], 1e-300) - 1e-9
        if cosine > 1:
            return ids[:0], norms[:0]
        if cosine >= COORDINATE_COSINE:
            lead = np.argmax(np.abs(q))
            x = q[lead] / norm
            reach = np.sqrt((1 - cosine * cosine) * max(1 - x * x, 0)) + 1e-9
            at = vectors[:, lead]
            # the cone around the query bounds this coordinate on the side of the axis
            low = x * cosine - reach if x > 0 else -np.inf
            high = x * cosine + reach if x < 0 else np.inf
            rows = np.flatnonzero((at >= low * norms) & (at <= high * norms))
        else:
            rows = slice(0, int(np.searchsorted(-norms, -needed / norm * (1 - 1e-9), side="right")))
    ids, scores = ids[rows], vectors[rows] @ q
    keep = (scores >= needed) & (ids != own)
    ids, scores = ids[keep], scores[keep]
    if len(ids) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[scores >= edge], scores[scores >= edge]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def largest_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """For each row of ``quantized`` vectors for which the SQL condition ``is_query`` holds, the k
    other rows with the largest inner products: query_id, rank (from 1), vec_id, score.

    Ties go to the smaller vec_id. Only vectors of one width are compared. Products are exact while
    they stay below 2**53. An id that repeats is a candidate in each of its rows, and a query once.
    """
    vectors = written(vectors, "vectors")
    found = written(blocks(vectors, BLOCK_ROWS), "vector-blocks")
    queries = written(blocks(vectors.where(is_query).dropDuplicates(["vec_id"]), QUERY_ROWS), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                v = np.frombuffer(row["vectors"]).reshape(len(ids), width)
                q = np.frombuffer(row["queries"]).reshape(len(own), width)
                norms, lengths = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (v, q))
                needed = dict(zip(row["known"] or [], row["needed"] or []))
                out = [best_of_block(q[i], lengths[i], own[i], needed.get(int(own[i]), -np.inf), ids, v, norms, k)
                       for i in range(len(own))]
                yield pa.record_batch({
                    "query_block": np.full(sum(len(x) for x, _ in out), row["query_block"], np.int64),
                    "query_id": np.repeat(own, [len(x) for x, _ in out]),
                    "vec_id": np.concatenate([x for x, _ in out]),
                    "score": np.concatenate([s for _, s in out]).astype(np.int64)})

    result = "query_block long, query_id long, vec_id long, score long"
    asked = queries.select(F.col("block").alias("query_block"), "width", F.col("longest").alias("length"),
                           F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # one row for each pair of blocks, which is what an exact search may have to look at
    pairs = asked.select("query_block", "width", "length").join(found.select("block", "width", "longest"), "width")
    first = pairs.groupBy("query_block").agg(F.max_by("block", F.struct("longest", "block")).alias("block"))
    nothing = [F.lit(None).cast("array<long>").alias("known"), F.lit(None).cast("array<double>").alias("needed")]
    start = written(asked.join(first, "query_block").join(found.drop("width"), "block").select("*", *nothing)
                    .mapInArrow(search, result), "first-products")
    limits = start.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k).groupBy(
        "query_block").agg(F.sort_array(F.collect_list(F.struct("query_id", F.col("score").cast("double").alias("score")))).alias("x"),
                           F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
    sizes = queries.select(F.col("block").alias("query_block"), (F.octet_length("ids") / 8).alias("queries"))
    rest = pairs.join(first.withColumnRenamed("block", "done"), "query_block").where("block <> done").join(
        limits, "query_block", "left").join(sizes, "query_block").where(
        "n is null or n < queries or least <= 0 or length * longest * 1.000001 >= least").select(
        "query_block", "block", F.col("x.query_id").alias("known"), F.col("x.score").alias("needed"))
    more = asked.join(rest, "query_block").join(found.drop("width"), "block").mapInArrow(search, result)
    return start.union(more).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
