"""Text quality: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

Terms of a text are its words (lower case, without marks at their ends), the form of each word
(its marks, and whether it is in capitals), and pairs of neighbouring words, where a word that
repeats the one before makes the same pair whatever the word is.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm import learning, words

BITS = 18
SAMPLE = 8_000
STEPS = 24_000
#: a term's value is its share of the terms of the text, times this
SCALE = np.float32(20)


def term_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(position of the text, hashed term) for every term of a batch."""
    split = words.split_ascii(texts)
    core = words.hashes(pc.utf8_lower(pc.utf8_trim(split.distinct, characters=string.punctuation)))[split.codes]
    form = pc.replace_substring_regex(split.distinct, r"\p{Lu}{2,}", "0")
    form = words.hashes(pc.replace_substring_regex(form, r"\p{L}+|[1-9]+", "a"))[split.codes]
    owner = split.owner()
    inside = owner[1:] == owner[:-1]
    pairs = np.where(core[1:] == core[:-1], words.MIX, words.mixed(core[1:]) + core[:-1])[inside]
    ids = np.concatenate([core, form + np.uint64(1), pairs]) * words.MIX >> np.uint64(64 - BITS)
    return np.concatenate([owner, owner, owner[1:][inside]]), ids.astype(np.int64)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ids, counts = learning.counted(*term_ids(texts), len(texts), BITS)
    share = counts * SCALE / np.repeat(np.maximum(learning.sums(counts, starts), 1), np.diff(starts))
    return starts, ids, share


def follow_the_leader(rows: list, steps: int = STEPS, alpha: float = 1.0, beta: float = 0.1,
                      l1: float = 0.02, l2: float = 0.001) -> list[np.ndarray]:
    """FTRL-proximal over (label, ids, values): per-coordinate rates, weights of weak terms stay 0.

    The last weight is the constant. Without rows, all weights are 0 and every score is 0.5.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(ids):
        zi = z[ids]
        return np.where(np.abs(zi) <= l1, 0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[ids])) / alpha + l2))

    for step in range(max(steps, len(rows)) if rows else 0):
        label, ids, x = rows[step % len(rows)]
        ids, x = np.append(ids, 1 << BITS), np.append(x, 1.0)
        w = weights(ids)
        gradient = (learning.sigmoid(w @ x) - label) * x
        grown = n[ids] + gradient * gradient
        z[ids] += gradient - (np.sqrt(grown) - np.sqrt(n[ids])) / alpha * w
        n[ids] = grown
    return [weights(np.arange(len(z)))]


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sparse dot product of each text's terms with the weights, as a probability."""
    out = np.empty(len(texts))
    for at, part in words.slices(texts):
        owner, ids = term_ids(part)
        total = np.bincount(owner, weights[ids], len(part))
        size = np.maximum(np.bincount(owner, minlength=len(part)), 1)
        out[at:at + len(part)] = learning.sigmoid(weights[-1] + SCALE * total / size)
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label 0 or 1) of at most ``sample`` documents."""
    return learning.train(learning.labelled_terms(docs, labels, terms, sample, doc_id, text), follow_the_leader)[0]


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for each whole text; null and empty texts get that of the constant."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts, weights))

    return score(text)
