"""Token ids in binary shards: one small compressed frame for each document, found by an index.

All frames share one zstandard dictionary, trained on serialized id arrays, so that short
documents compress well although each can be read alone. A shard starts with ``MAGIC``, the bytes
of an id (2 or 4) and the SHA-256 of the dictionary; frames follow. The index (Parquet) has a row
for each document: shard file, offset, length, number of ids and the ids of all documents before.

Layout of a store: ``dictionary/`` (one row), ``shards/*.ids``, ``index/``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm import words
from tributary.llm.encoding import SLICE_BYTES, encoder
from tributary.llm.storage import file_system, read_ranges

MAGIC = b"TOKENIDS1"
SAMPLE_TEXTS = 1_000
SAMPLE_TEXT_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10


def train_dictionary(docs: DataFrame, text: str, definition: str, width: int) -> bytes:
    """A dictionary from about ``SAMPLE_TEXTS`` texts of at most ``SAMPLE_TEXT_CHARS`` characters.

    The sample only steers compression; every document is stored whole. Too few or too uniform
    texts give no dictionary: frames then stand alone, and the dictionary is empty.
    """
    usable = docs.where(F.char_length(text).between(1, SAMPLE_TEXT_CHARS)).select(text)
    share = max(1, docs.count() // SAMPLE_TEXTS)
    picked = usable.where(F.pmod(F.xxhash64(text), F.lit(share)) == 0).limit(2 * SAMPLE_TEXTS)
    texts = pa.array([r[0] for r in picked.collect()], pa.string())
    if not len(texts):
        return b""
    ids, at = encoder(definition).encode(texts)
    samples = [ids[a:b].astype(f"<u{width}").tobytes() for a, b in zip(at[:-1], at[1:])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(kind, dictionary: bytes):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else kind()


def write_token_ids(docs: DataFrame, store: str, definition: str, end_id: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and write the store in ascending order of ``doc_id``.

    ``definition`` is the text of a tokenizers JSON file; ``end_id`` closes each document. Null
    texts are empty documents. Null ids come first; rows that repeat an id are all written, in the
    order of a hash of their texts. Returns the index.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    width = 2 if max(encoder(definition).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(rows, "text", definition, width)
    digest = hashlib.sha256(dictionary).digest()
    spark.createDataFrame([(digest.hex(), bytearray(dictionary))], "sha256 string, content binary") \
        .coalesce(1).write.parquet(f"{store}/dictionary")
    folder, at = file_system(f"{store}/shards")
    folder.create_dir(at, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pyspark.TaskContext.get().partitionId()
        # a retried task writes a new file; the index names only files of tasks that ended well
        file = f"{store}/shards/{shard:06d}-{uuid.uuid4().hex}.ids"
        codec, end, out, offset, before = None, np.array([end_id], f"<u{width}"), None, 0, 0
        for batch in batches:
            for first, texts in words.slices(batch["text"], SLICE_BYTES):
                if out is None:
                    codec = _codec(zstandard.ZstdCompressor, dictionary)
                    fs, path = file_system(file)
                    out = fs.open_output_stream(path)
                    offset = out.write(MAGIC + bytes([width]) + digest)
                ids, starts = encoder(definition).encode(texts)
                ids = ids.astype(f"<u{width}")
                frames = [codec.compress(np.concatenate([ids[a:b], end]).tobytes())
                          for a, b in zip(starts[:-1], starts[1:])]
                out.write(b"".join(frames))
                length = np.fromiter(map(len, frames), np.int64, len(frames))
                size = np.diff(starts) + 1
                n = len(frames)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, n), "shard": pa.array([shard] * n, pa.int32()),
                    "file": pa.array([file] * n), "offset": offset + np.cumsum(length) - length,
                    "length": length, "n_tokens": size, "before": before + np.cumsum(size) - size})
                offset, before = offset + int(length.sum()), before + int(size.sum())
        if out is not None:
            out.close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    kind = dict(rows.dtypes)["doc_id"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, f"doc_id {kind}, shard int, file string, offset long, length long, n_tokens long, "
               "before long").write.parquet(f"{store}/index")
    return read_index(spark, store)


def read_index(spark: SparkSession, store: str) -> DataFrame:
    """One row per document: doc_id, file, offset, length, n_tokens and start, the ids before it."""
    index = spark.read.parquet(f"{store}/index")
    # one row per shard file
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    ahead = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", ahead.alias("ahead"))
    return index.join(F.broadcast(shards), "shard").select(
        "doc_id", "file", "offset", "length", "n_tokens", (F.col("ahead") + F.col("before")).alias("start"))


def read_token_ids(index: DataFrame, store: str) -> DataFrame:
    """Fetch the documents of (some rows of) the index.

    Adds ``ids``: the token ids as little-endian unsigned 32-bit integers. Only the frames asked
    for are read, near ones by one request.
    """
    saved = index.sparkSession.read.parquet(f"{store}/dictionary").first()
    dictionary, digest = bytes(saved["content"]), bytes.fromhex(saved["sha256"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, widths = _codec(zstandard.ZstdDecompressor, dictionary), {}
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                places = list(zip(*(part[c].to_pylist() for c in ("file", "offset", "length"))))
                found = []
                for (file, _, _), frame in zip(places, read_ranges(places)):
                    if file not in widths:
                        head = next(read_ranges([(file, 0, len(MAGIC) + 33)]))
                        if head[:len(MAGIC)] != MAGIC or head[-32:] != digest:
                            raise ValueError(f"{os.path.basename(file)} belongs to another dictionary")
                        widths[file] = head[len(MAGIC)]
                    ids = np.frombuffer(codec.decompress(frame), f"<u{widths[file]}")
                    found.append(ids.astype("<u4").tobytes())
                yield pa.record_batch([*part.columns, pa.array(found, pa.binary())],
                                      [*part.schema.names, "ids"])

    schema = ", ".join(f"`{c}` {t}" for c, t in index.dtypes) + ", ids binary"
    return index.mapInArrow(read, schema)
