"""From raw documents to packed training sequences, one written table after the other.

Each stage is a function of (spark, docs, tables folder). All but the last return the columns of
``docs``; the folder is read for labels only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import jaccard, jobs, mixing, packing, quality, toxicity
from tributary.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    weights = jobs.quality_weights(spark, docs, sf_dir)
    return docs.where(quality.quality_score(F.col("text"), weights) >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    model = jobs.toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Documents without words stay, and so do unlike documents that have no id or share one.
    """
    groups = jaccard.similar_documents(docs).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place"))
    kept = groups.groupBy("component").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("of"), F.col("first.place").alias("at"))
    text = F.coalesce(docs["text"], F.lit(""))
    same = docs["doc_id"].eqNullSafe(F.col("of")) & (F.xxhash64(text) == F.col("at"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]).union(
        docs.where(~text.rlike(jobs.WORD)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target shares of all words."""
    return mixing.repeated(mixing.mix_sources(docs, jobs.cycling_weights(docs),
                                              F.regexp_count("text", F.lit(jobs.WORD))))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens; ``ids`` holds the token ids of each piece."""
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    return packing.pack(packing.encoded_pieces(docs, definition, end_id=0, capacity=2048, keep_ids=True), 2048)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
