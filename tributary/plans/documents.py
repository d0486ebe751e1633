"""Documents and vectors: text normalization, chunking, chunk embeddings, review search and
nearest-vector search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.text import chunk_documents, collapse_newlines, embed, hashed_embedding
from tributary.operators.vectors import approx_search, exact_search, usable_vectors
from tributary.plans.sql import sql_text
from tributary.sources import read_table

TOP_K = 20
CANDIDATES = 100


def document_text_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text with runs of newlines collapsed, and its new length."""
    d = read_table(spark, root, "documents").select("doc_id", collapse_newlines(F.col("text")).alias("text"))
    return d.withColumn("n_chars", F.char_length("text").cast("int"))


def document_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Documents split into chunks of at most 2,048 characters with up to 256 characters of
    overlap, breaking at paragraphs, then lines, then words. ``start``/``end`` locate each
    chunk in the normalized text."""
    return chunk_documents(document_text_normalize(spark, root), "doc_id", "text")


def book_embeddings(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """Each document loaded, chunked and embedded: one row per chunk with the SHA-256 of the
    document's link (``source/doc_id``), a chunk id hashed from link and position (stable across
    replays) and the vector. Without ``encoder`` the hashed word/pair embedding runs inside
    Spark; an encoder function (a model) runs per Arrow batch."""
    d = read_table(spark, root, "documents").select(
        "doc_id", F.concat_ws("/", F.col("source"), F.col("doc_id").cast("string")).alias("link"),
        collapse_newlines(F.col("text")).alias("text"))
    ch = chunk_documents(d, "doc_id", "text", keep=["link"])
    ch = ch.select(
        "doc_id", "chunk_index", F.sha2("link", 256).alias("link_hash"),
        F.sha2(F.concat_ws("#", "link", F.col("chunk_index").cast("string")), 256).alias("chunk_id"),
        "chunk")
    if encoder is None:
        return hashed_embedding(ch, "chunk", "embedding")
    return ch.withColumn("embedding", embed(F.col("chunk"), encoder))


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return usable_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")


def vector_search(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """For every stored vector, its ``k`` nearest other vectors by cosine, exact."""
    v = _embeddings(spark, root)
    return exact_search(v, v, k)


def vector_search_approx(spark: SparkSession, root: str, k: int = TOP_K,
                         candidates: int = CANDIDATES) -> DataFrame:
    """The same search answered from ``candidates`` candidates per query, which a quantized
    index chooses; their scores are exact."""
    v = _embeddings(spark, root)
    return approx_search(v, v, k, candidates)


INDEX_SCHEMA = ("id bigint, item_id string, review_text string, text_hash string, "
                "vec array<double>, last_seq bigint, _deleted boolean")


def _index_batch(target: str, encoder):
    """``foreachBatch`` body keeping the review index: the batch's latest change per review is
    compared with the indexed text by hash; only new or changed texts are embedded, unchanged
    ones keep their vector, deleted reviews become tombstones (and leave search)."""
    from tributary.operators.changelog import latest_per_key, read_envelopes, row_image
    from tributary.plans.shop_tables import ROW_DDL, TOPIC_PREFIX
    from tributary.sources import topic_messages
    from tributary.streaming.change_sets import append_batch, appended, state

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        env = read_envelopes(topic_messages(batch, TOPIC_PREFIX + "reviews"), ROW_DDL["reviews"])
        ch = env.select(row_image()["id"].alias("id"), F.col("after.item_id").alias("item_id"),
                        F.col("after.review_text").alias("review_text"),
                        F.col("source.lsn").alias("last_seq"), (F.col("op") == "d").alias("_deleted"))
        ch = latest_per_key(ch, ["id"], [F.col("last_seq")]).withColumn(
            "text_hash", F.sha2(F.coalesce("review_text", F.lit("")), 256))
        known = appended(spark, target, INDEX_SCHEMA, batch_id).join(ch.select("id"), "id", "left_semi")
        known = state(known, ["id"]).select("id", F.col("text_hash").alias("_h"), F.col("vec").alias("_v"))
        j = ch.join(known, "id", "left")
        reuse = j.filter(F.col("_deleted") | (F.col("text_hash") == F.col("_h"))).select(
            "id", "item_id", "review_text", "text_hash",
            F.when(~F.col("_deleted"), F.col("_v")).alias("vec"), "last_seq", "_deleted")
        fresh = j.filter(~F.col("_deleted") & ~F.coalesce(F.col("text_hash") == F.col("_h"), F.lit(False)))
        fresh = fresh.select("id", "item_id", "review_text", "text_hash", "last_seq", "_deleted")
        fresh = (hashed_embedding(fresh, "review_text", "vec") if encoder is None
                 else fresh.withColumn("vec", embed(F.col("review_text"), encoder)))
        fresh = fresh.select("id", "item_id", "review_text", "text_hash", "vec", "last_seq", "_deleted")
        append_batch(reuse.unionByName(fresh), target, batch_id)
    return run


def review_search(spark: SparkSession, root: str, queries: DataFrame | None = None,
                  k: int = TOP_K, encoder=None, workdir: str | None = None,
                  slices: int = 2) -> DataFrame:
    """Reviews kept searchable, then text queries answered by the nearest reviews.

    A stream over the review change topic keeps one embedding per live review in an index
    table (see :func:`_index_batch`): only new or changed texts are embedded, deleted reviews
    are removed. Queries (columns ``query_id``, ``text``; by default the table ``search_queries``)
    are embedded with the same encoder and searched exactly by cosine. Queries without any word
    have no answer.
    """
    from tributary.plans.shop_tables import TOPIC_PREFIX, change_log
    from tributary.session import work_path
    from tributary.streaming.change_sets import read_table as read_index
    from tributary.streaming.replay import landed_in_order, stream_of

    enc = encoder
    base = workdir or work_path(spark, "review_index")
    raw = change_log(spark, root).filter(F.col("topic") == TOPIC_PREFIX + "reviews")
    for _ in landed_in_order(raw, f"{base}/landing", "arrived_at", slices):
        q = (stream_of(spark, f"{base}/landing", raw.schema).writeStream
             .foreachBatch(_index_batch(f"{base}/index", enc))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
        q.awaitTermination()
    index = read_index(spark, f"{base}/index", ["id"])
    if queries is None:
        queries = read_table(spark, root, "search_queries").withColumnRenamed("query_text", "text")
    qs = queries.select(F.col("query_id").alias("id"), "text")
    qv = (hashed_embedding(qs, "text", "vec") if enc is None
          else qs.withColumn("vec", embed(F.col("text"), enc))).select("id", "vec")
    hits = exact_search(usable_vectors(qv, "id", "vec"), usable_vectors(index, "id", "vec"), k,
                        same_table=False)
    return hits.join(index.select(F.col("id").alias("vec_id"), "item_id", "review_text"), "vec_id") \
        .select("query_id", "rank", F.col("vec_id").alias("review_id"), "score", "item_id",
                "review_text")


# DuckDB SQL that states the same results as the jobs above, kept as independent checks
# (files in plans/sql/, run over views named after the tables).
DOCUMENT_TEXT_NORMALIZE_SQL = sql_text("document_text_normalize")
VECTOR_SEARCH_SQL = sql_text("vector_search")
