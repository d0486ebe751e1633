"""Nearest-vector search by cosine similarity: exact and approximate (quantized index).

Exact search compares every query with every candidate, which is inherent to exact k-nearest
neighbours. Unit vectors are packed into blocks, and the comparisons are laid out as a grid with
about one cell per task. A cell holds its queries and streams its corpus blocks past them, so
vectors are copied once per row or column of the grid, however many there are. Most pairs are
only looked at in single precision; those that may be among the best are scored in double
precision, and only the best ones of each query leave a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary._udf import ship_by_value
from tributary.session import work_path

ship_by_value(__name__)

FOUND_DDL = "query_id bigint, vec_id bigint, score double, likeness double"
BLOCK_ROWS = 1024
#: a column holds so many blocks at least: every cell takes a while to learn which products are high
COLUMN_BLOCKS = 16
#: bytes that the queries of one cell and their best candidates may take
CELL_BYTES = 1 << 28


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Vectors that can be compared: non-null, no null element and non-zero norm."""
    v = F.col(vec_col).cast("array<double>")
    ok = (v.isNotNull() & ~F.exists(v, lambda x: x.isNull())
          & (F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x) > 0))
    return df.select(F.col(id_col).alias("id"), v.alias("vec")).filter(ok)


def rank_top_k(cands: DataFrame, k: int) -> DataFrame:
    """Final top k per query from per-block candidates (at most k per block per query)."""
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (cands.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def exact_search(queries: DataFrame, corpus: DataFrame, k: int = 20,
                 block_rows: int = BLOCK_ROWS, same_table: bool = True) -> DataFrame:
    """Top ``k`` corpus vectors by cosine for every query (both frames: ``id``, ``vec``).
    Ties go to the smaller id. A query never matches its own id, unless ``same_table`` is false:
    then equal ids on both sides mean nothing."""
    return rank_top_k(_best_matches(queries, corpus, k, block_rows, same_table), k)


def approx_search(queries: DataFrame, corpus: DataFrame, k: int = 20, candidates: int = 100,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top ``k`` by cosine among ``candidates`` corpus vectors per query,
    chosen by a quantized index over the whole corpus.

    The index holds each unit vector as 8-bit codes. A query scans the codes with dot products,
    keeps the ``candidates`` best, and only those are ranked by their exact cosines. Candidate
    choice is approximate only through quantization, which keeps recall high even for vectors
    without cluster structure, where partition-based indexes degrade.
    """
    found = _best_matches(queries, corpus, candidates, block_rows, quantized=True)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("likeness"), "vec_id")
    chosen = found.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= candidates)
    return rank_top_k(chosen, k)


def _tasks(spark: SparkSession) -> int:
    """As many tasks as keep the cluster busy: their number follows the cores, not the vectors."""
    try:
        return 4 * spark.sparkContext.defaultParallelism
    except PySparkAttributeError:  # a remote session does not tell
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _codes(unit: np.ndarray) -> np.ndarray:
    """Unit vectors as whole numbers from -127 to 127, in the type that multiplies fastest."""
    return np.clip(np.rint(unit * 127.0), -127, 127).astype(np.float32)


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors scaled to length 1, up to ``rows`` in a block: (number, n, width, ids, vectors)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = pyspark.TaskContext.get().partitionId()
        for batch in batches:
            if not len(batch):
                continue
            widths = np.unique(batch["vec"].value_lengths().to_numpy())
            if len(widths) > 1:
                raise ValueError(f"vectors of different lengths: {widths.tolist()}")
            ids = batch["id"].to_numpy(zero_copy_only=False)
            x = batch["vec"].flatten().to_numpy().reshape(len(ids), -1)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            there = np.isfinite(x).all(axis=1)
            ids, x = ids[there], x[there]
            for at in range(0, len(ids), rows):
                part = ids[at:at + rows]
                yield pa.record_batch({
                    "number": pa.array([number], pa.int64()), "n": pa.array([len(part)], pa.int64()),
                    "width": pa.array([x.shape[1]], pa.int64()), "ids": pa.array([part.tobytes()], pa.binary()),
                    "vectors": pa.array([x[at:at + rows].tobytes()], pa.binary())})
                number += 1

    ddl = "number long, n long, width long, ids binary, vectors binary"
    path = work_path(vectors.sparkSession, "vectors", name)
    vectors.where("id is not null").select(F.col("id").cast("long"), "vec").mapInArrow(pack, ddl).write.parquet(path)
    return vectors.sparkSession.read.schema(ddl).parquet(path)


class _Best:
    """The ``keep`` best corpus vectors met so far for each query of a block."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray, keep: int, same_table: bool, quantized: bool):
        self.ids, self.unit, self.keep, self.same_table, self.quantized = ids, unit, keep, same_table, quantized
        self.scan = _codes(unit) if quantized else unit.astype(np.float32)
        # products of codes are whole numbers; others are off by rounding in single precision
        self.margin = 0.0 if quantized else (unit.shape[1] + 8) * 2.0 ** -24
        self.least = np.full(len(ids), -np.inf, np.float32)  # what a product must reach to be looked at
        self.held: list[tuple[np.ndarray, ...]] = []
        self.n_held = 0

    def meet(self, ids: np.ndarray, unit: np.ndarray, scan: np.ndarray) -> None:
        products = self.scan @ scan.T
        if len(ids) > self.keep and np.isneginf(self.least).any():
            if self.same_table:
                products[self.ids[:, None] == ids[None, :]] = -np.inf
            at = len(ids) - self.keep
            self.least = np.maximum(self.least, np.partition(products, at, axis=1)[:, at] - np.float32(2 * self.margin))
        row, col = np.divmod(np.flatnonzero(products >= self.least[:, None]), len(ids))
        if self.same_table:  # a vector is not its own neighbour
            other = self.ids[row] != ids[col]
            row, col = row[other], col[other]
        step = max(1, (1 << 20) // unit.shape[1])
        for at in range(0, len(row), step):
            q, c = row[at:at + step], col[at:at + step]
            score = np.einsum("ij,ij->i", self.unit[q], unit[c])
            self.held.append((q.astype(np.int32), ids[c], score, products[q, c].astype(np.float64) if self.quantized else score))
            self.n_held += len(q)
            if self.n_held > 3 * self.keep * len(self.ids):
                self.settle()

    def settle(self) -> None:
        """Drop what is no longer among the best."""
        if not self.held:
            return
        row, ids, score, likeness = (np.concatenate(x) for x in zip(*self.held))
        order = np.lexsort((ids, -likeness, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], np.arange(len(self.ids)))[row[order]]
        last = order[place == self.keep - 1]
        self.least[row[last]] = likeness[last] - self.margin
        order = order[place < self.keep]
        self.held, self.n_held = [(row[order], ids[order], score[order], likeness[order])], len(order)

    def found(self) -> pa.RecordBatch:
        self.settle()
        row, ids, score, likeness = self.held[0] if self.held else (np.zeros(0, np.int64), *[np.zeros(0)] * 3)
        return pa.record_batch({"query_id": self.ids[row], "vec_id": ids.astype(np.int64), "score": score, "likeness": likeness})


def _best_matches(queries: DataFrame, corpus: DataFrame, keep: int, block_rows: int, same_table: bool = True,
                  quantized: bool = False) -> DataFrame:
    """At least the ``keep`` best corpus vectors of every query, by cosine or by the product of codes."""
    # of equal vectors, only those with the smallest ids can be among the best
    copies = Window.partitionBy(F.xxhash64("vec"), "vec").orderBy("id")
    corpus = corpus.select("id", "vec", F.dense_rank().over(copies).alias("copy")).where(F.col("copy") <= keep + 1)
    asked, stored = _blocks(queries, block_rows, "queries"), _blocks(corpus, block_rows, "corpus")
    size = [F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.max("width"), F.lit(1))]
    (nq, query_blocks, width), (nc, corpus_blocks, _) = asked.agg(*size).first(), stored.agg(*size).first()

    # a query is copied once per column and brings results in each, a corpus vector once per row
    tasks = _tasks(queries.sparkSession)
    even = math.sqrt(tasks * nq * (8 * width + 100 * keep) / max(1, nc * 8 * width))
    rows = max(1, min(round(even), tasks, query_blocks), math.ceil(nq * (12 * width + 96 * keep) / CELL_BYTES))
    columns = max(1, min(tasks // rows, corpus_blocks // COLUMN_BLOCKS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, best = None, []
        for batch in batches:
            for i in range(len(batch)):
                here, stored_block, width = (batch[c][i].as_py() for c in ("cell", "stored", "width"))
                if here != cell:
                    yield from (b.found() for b in best)
                    cell, best = here, []
                ids = np.frombuffer(batch["ids"][i].as_buffer(), np.int64)
                unit = np.frombuffer(batch["vectors"][i].as_buffer()).reshape(len(ids), width)
                if not stored_block:
                    best.append(_Best(ids.copy(), unit.copy(), keep, same_table, quantized))
                elif best:
                    scan = _codes(unit) if quantized else unit.astype(np.float32)
                    for b in best:
                        b.meet(ids, unit, scan)
        yield from (b.found() for b in best)

    def laid(blocks: DataFrame, is_stored: bool) -> DataFrame:
        row, column = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) if copied else F.pmod("number", F.lit(n))
                       for n, copied in ((rows, is_stored), (columns, not is_stored)))
        return blocks.select("*", row.alias("row"), column.alias("column")).select(
            (F.col("row") * columns + F.col("column")).cast("int").alias("cell"), F.lit(is_stored).alias("stored"),
            "width", "ids", "vectors")

    cells = laid(asked, False).unionByName(laid(stored, True)).repartitionById(rows * columns, F.col("cell"))
    return cells.sortWithinPartitions("cell", "stored").mapInArrow(search, FOUND_DDL)


def ivf_search(queries: DataFrame, corpus: DataFrame, k: int = 20, candidates: int = 100,
               cluster_size: int = 50, seed: int = 7) -> DataFrame:
    """Top ``k`` by cosine among about ``candidates`` vectors per query, chosen by an inverted
    file: k-means (cosine) clusters of about ``cluster_size`` vectors; a query probes its own
    cluster and the clusters whose centroids are nearest to it, enough to cover about
    ``candidates`` vectors. Work per query is bounded by ``candidates``, so the search scales
    linearly with the number of queries. Queries meet clusters only through equi-joins on
    cluster ids; the cluster-neighbour table has ``clusters x probes`` rows. Scores are exact.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    def unit(col):
        n = F.sqrt(F.aggregate(col, F.lit(0.0), lambda a, x: a + x * x))
        return F.transform(col, lambda x: x / n)

    def cos(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    nc = corpus.count()
    n_clusters = max(1, min(nc, round(nc / cluster_size)))
    probes = max(1, min(n_clusters, math.ceil(candidates * n_clusters / max(nc, 1))))
    train = corpus.select("id", array_to_vector(unit(F.col("vec"))).alias("features"))
    model = KMeans(k=n_clusters, seed=seed, maxIter=10, initSteps=1,
                   distanceMeasure="cosine").fit(train)
    centers = np.array([np.asarray(c) for c in model.clusterCenters()], dtype=np.float64)
    centers = centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)
    sim = centers @ centers.T
    # the model's centroids are already on the driver; their neighbour lists are small
    neighbours = [(int(a), int(b)) for a in range(len(centers))
                  for b in np.lexsort((np.arange(len(centers)), -sim[a]))[:probes]]
    spark = corpus.sparkSession
    probe = spark.createDataFrame(neighbours, "cluster int, probe int")
    members = model.transform(train).select("id", F.col("prediction").alias("probe"))
    qtrain = queries.select(F.col("id").alias("query_id"),
                            array_to_vector(unit(F.col("vec"))).alias("features"),
                            unit(F.col("vec")).alias("qvec"))
    assigned = model.transform(qtrain).select("query_id", "qvec", F.col("prediction").alias("cluster"))
    cand = (assigned.join(probe, "cluster").join(members, "probe")
            .filter(F.col("id") != F.col("query_id"))
            .join(corpus.select("id", unit(F.col("vec")).alias("cvec")), "id"))
    cand = cand.select("query_id", F.col("id").alias("vec_id"),
                       cos(F.col("qvec"), F.col("cvec")).alias("score"))
    return rank_top_k(cand, k)


def estimated_recall(found: DataFrame, exact: DataFrame) -> float:
    """Share of the exact result pairs that ``found`` also returns."""
    total = exact.count()
    if total == 0:
        return 1.0
    hit = exact.join(found.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_semi").count()
    return hit / total
