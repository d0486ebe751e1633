"""Text preparation: newline normalization, chunking with overlap, and embeddings.

Chunking runs per Arrow batch in a pandas UDF; Spark partitions the documents, so a corpus of
any size is spread over the cluster. Offsets are computed in Python and the chunk text is cut
out by Spark, so every chunk can be traced back to its document position. The stand-in
embedding runs inside Spark (hashed words and word pairs); model encoders run per Arrow batch.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tributary._udf import ship_by_value

ship_by_value(__name__)

# Split at paragraph breaks first, then line breaks, then spaces, then anywhere.
SEPARATORS = ("\n\n", "\n", " ", "")
CHUNK_SIZE = 2048
CHUNK_OVERLAP = 256


def collapse_newlines(text: Column) -> Column:
    """Every run of two or more LF characters becomes one LF; CR is left alone."""
    return F.regexp_replace(text, "\n{2,}", "\n")


def split_spans(text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                separators: Sequence[str] = SEPARATORS) -> list[tuple[int, int]]:
    """Chunk boundaries ``[start, end)`` covering ``text``.

    The text is cut into pieces at the coarsest separator that makes each piece fit in
    ``size`` (a piece keeps its trailing separator). Consecutive pieces are merged into chunks
    of at most ``size`` characters; a new chunk starts with the previous chunk's trailing pieces
    that fit in ``overlap`` characters.
    """
    if not text:
        return []

    def pieces(s: int, e: int, level: int) -> list[tuple[int, int]]:
        if e - s <= size:
            return [(s, e)]
        sep = separators[level] if level < len(separators) else ""
        if not sep:
            return [(i, min(i + size, e)) for i in range(s, e, size)]
        out, pos = [], s
        while pos < e:
            j = text.find(sep, pos, e)
            if j < 0:
                out.extend(pieces(pos, e, level + 1))
                break
            out.extend(pieces(pos, j + len(sep), level + 1))
            pos = j + len(sep)
        return out

    chunks: list[tuple[int, int]] = []
    cur: list[tuple[int, int]] = []
    for p in pieces(0, len(text), 0):
        if cur and p[1] - cur[0][0] > size:
            chunks.append((cur[0][0], cur[-1][1]))
            keep: list[tuple[int, int]] = []
            for q in reversed(cur):
                if cur[-1][1] - q[0] <= overlap and p[1] - q[0] <= size:
                    keep.insert(0, q)
                else:
                    break
            cur = keep
        cur.append(p)
    if cur:
        chunks.append((cur[0][0], cur[-1][1]))
    return chunks


SPAN_TYPE = ArrayType(StructType([StructField("start", IntegerType()),
                                  StructField("end", IntegerType())]))


def chunk_spans(text: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """Array of ``struct<start, end>`` chunk boundaries (0-based, end exclusive)."""
    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": s, "end": e} for s, e in
                                    split_spans(t or "", size, overlap)])
    return spans(text)


def chunk_documents(df: DataFrame, id_col: str, text_col: str, size: int = CHUNK_SIZE,
                    overlap: int = CHUNK_OVERLAP, keep: Sequence[str] = ()) -> DataFrame:
    """One row per chunk: ``id_col``, the columns to ``keep``, ``chunk_index``, ``start``, ``end`` and
    ``chunk``. Null and empty texts have no chunks."""
    s = df.select(id_col, *keep, text_col, F.posexplode(chunk_spans(F.col(text_col), size, overlap))
                  .alias("chunk_index", "span"))
    return s.select(id_col, *keep, "chunk_index", F.col("span.start").alias("start"),
                    F.col("span.end").alias("end"),
                    F.substring(text_col, F.col("span.start") + 1,
                                F.col("span.end") - F.col("span.start")).alias("chunk"))


# -- Embeddings -------------------------------------------------------------------------------

_WORD = re.compile(r"\w+", re.UNICODE)


def hashing_encoder(dim: int = 384) -> Callable[[pd.Series], list[np.ndarray]]:
    """A deterministic stand-in sentence encoder: hashed word and word-pair counts, L2-normalized.

    It needs no model download and gives texts that share words similar vectors. Swap in a real
    model by passing any function with the same signature to :func:`embed`.
    """
    def bucket(token: str) -> tuple[int, float]:
        h = zlib.crc32(token.encode("utf-8"))  # stable across processes, unlike hash()
        return h % dim, (1.0 if (h >> 31) & 1 else -1.0)

    def encode(texts: pd.Series) -> list[np.ndarray]:
        out = []
        for t in texts:
            v = np.zeros(dim)
            words = _WORD.findall((t or "").lower())
            for tok in words + [a + " " + b for a, b in zip(words, words[1:])]:
                i, sgn = bucket(tok)
                v[i] += sgn
            n = np.linalg.norm(v)
            out.append(v / n if n > 0 else v)
        return out
    return encode


def make_encoder(mode: str = "local", client: Callable[[list[str]], list] | None = None,
                 dim: int = 384) -> Callable[[pd.Series], list[np.ndarray]]:
    """Pick the embedding backend by a setting: ``local`` computes vectors in the Python worker,
    ``remote`` sends each Arrow batch of texts to ``client`` (a model service) in one call.
    Any other mode is an error."""
    if mode == "local":
        return hashing_encoder(dim)
    if mode == "remote":
        if client is None:
            raise ValueError("remote embedding needs a client")

        def remote(texts: pd.Series) -> list[np.ndarray]:
            return [np.asarray(v, dtype=float) for v in client(texts.fillna("").tolist())]
        return remote
    raise ValueError(f"unknown embedding mode: {mode!r}")


def embed(text: Column, encoder: Callable[[pd.Series], list[np.ndarray]] | None = None) -> Column:
    """Vector column from a text column, computed per Arrow batch. The encoder is created on
    the driver and shipped with the UDF; a model-backed encoder should load lazily on first
    use so each Python worker loads it once."""
    enc = encoder or hashing_encoder()

    @F.pandas_udf(ArrayType(DoubleType()))
    def vectors(texts: pd.Series) -> pd.Series:
        return pd.Series([v.tolist() for v in enc(texts)])
    return vectors(text)


def hashed_embedding(df: DataFrame, text_col: str, out_col: str = "embedding",
                     dim: int = 384) -> DataFrame:
    """The JVM-side form of the stand-in encoder: lower-cased words and word pairs, hashed into
    ``dim`` buckets (``HashingTF``), L2-normalized, as ``array<double>``. It runs inside Spark's
    own operators with no Python worker, so it is the default for large corpora; a model-backed
    encoder goes through :func:`embed` instead."""
    from pyspark.ml.feature import HashingTF, NGram, Normalizer, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    tmp = "_words", "_pairs", "_terms", "_tf", "_unit"
    words = RegexTokenizer(inputCol=text_col, outputCol=tmp[0], pattern=r"(?U)\w+", gaps=False,
                           toLowercase=True).transform(df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))))
    pairs = NGram(n=2, inputCol=tmp[0], outputCol=tmp[1]).transform(words)
    terms = pairs.withColumn(tmp[2], F.concat(F.col(tmp[0]), F.col(tmp[1])))
    tf = HashingTF(numFeatures=dim, inputCol=tmp[2], outputCol=tmp[3]).transform(terms)
    unit = Normalizer(p=2.0, inputCol=tmp[3], outputCol=tmp[4]).transform(tf)
    return unit.withColumn(out_col, vector_to_array(F.col(tmp[4]))).drop(*tmp)
