"""Jobs that apply each operator to a whole table: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm import (
    byte_pairs, filter_audit, fingerprints, inner_products, jaccard, learning, mixing, packing, periodic, quality,
    token_counts, token_files, toxicity, warc,
)
from tributary.llm.storage import new_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes a 4,096-token window."""
    docs = _table(spark, tables_dir, "documents")
    n = token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       n.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 4096)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a store of token ids, read it back and digest each document's ids."""
    store = new_folder(spark, "token-ids")
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    index = token_files.write_token_ids(_table(spark, tables_dir, "documents"), store, definition, end_id=2)
    return token_files.read_token_ids(index, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: runs of anything but ASCII white space
WORD = r"[^\x20\x09-\x0D]+"


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, a null source last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", (nth % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with sources at most three times over."""
    docs = _table(spark, tables_dir, "documents")
    mix = mixing.mix_sources(docs, cycling_weights(docs), F.regexp_count("text", F.lit(WORD)))
    return mix.select("doc.doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("repeats")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and digest the token ids of each piece."""
    pieces = packing.encoded_pieces(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(),
                                    end_id=0, capacity=2048, keep_ids=True)
    return packing.pack(pieces, 2048).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a half-edited version of it, and compare them."""
    return fingerprints.compare_with_next(_table(spark, tables_dir, "documents"))


def _labels(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return _table(spark, tables_dir, "labels").select("doc_id", F.col(column).alias("label"))


def quality_weights(spark: SparkSession, docs: DataFrame, tables_dir: str):
    """Quality weights learned from labelled documents outside fold 0 of 5."""
    labels = _labels(spark, tables_dir, "quality").where(learning.fold(F.col("doc_id"), 5) != 0)
    return quality.fit_quality(docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; fold 0 of 5 is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    score = quality.quality_score(F.col("text"), quality_weights(spark, docs, tables_dir))
    return docs.select("doc_id", (learning.fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str):
    """Toxicity model learned from labelled documents outside fold 1 of 3."""
    labels = _labels(spark, tables_dir, "toxic").where(learning.fold(F.col("doc_id"), 3) != 1)
    return toxicity.fit_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, docs, tables_dir))
    return docs.select("doc_id", (learning.fold(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list every record's payload."""
    index = warc.write_warc(_table(spark, tables_dir, "pages"), new_folder(spark, "warc"))
    return warc.read_warc(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word 5-grams are at least 75% the same."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents")).drop("place", "component")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest integer inner products of every 50th embedding with all others."""
    vectors = inner_products.quantized(_table(spark, tables_dir, "embeddings"), 256.0)
    return inner_products.largest_products(vectors, "vec_id % 50 = 0", 5)


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and digest both."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    encoded = _table(spark, tables_dir, "documents").select("doc_id", byte_pairs.encode(F.col("text"), definition).alias("ids"))
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), definition), 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, the one with most periods, and digests of all runs and the collapsed text."""
    def more(best, run):
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    found = docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    top = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "top.*", F.expr("1000 * top.length div top.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove per language in each of their 120 orders, labelled documents included.

    A: under 100 words. B: under 80% of the words are distinct. C: over 10% capital letters.
    D: any of ``#$%&*|``. E: the text of an earlier document.
    """
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    found = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    fails = [F.coalesce(F.size(found), F.lit(0)) < 100, 100 * F.size(F.array_distinct(found)) < 80 * F.size(found),
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    rows = filter_audit.failures(_table(spark, tables_dir, "documents"), "text", fails, F.coalesce("lang", F.lit("")))
    counts = filter_audit.failure_counts(rows.join(labels, "doc_id", "left"), len(fails), "good", "toxic")
    return filter_audit.order_report(counts, "ABCDE")
