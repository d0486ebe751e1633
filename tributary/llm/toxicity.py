"""Toxic texts: a factorization machine over hashed terms.

Besides a weight for each word, every word has a short vector; the product of two words' vectors
is the weight of their meeting in one text. So a mention of a group and an insult can weigh more
together than apart. Terms are the distinct words of a text, in lower case, without end marks, and
their first letters, which inflected and compounded forms of a word share.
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
FACTORS = 4
#: letters of the stems
STEMS = (4, 5)
SAMPLE = 12_000
STEPS = 36_000
#: terms take part whose documents differ from the rest in their labels, by a likelihood-ratio test
LEAST_RATIO = 12.0


def terms(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words and stems of each text; only those flagged in ``used``, if it is given."""
    split = words.split_ascii(texts)
    core = pc.utf8_lower(pc.utf8_trim(split.distinct, characters=string.punctuation))
    ids = []
    for n, form in [(0, core), *((n, pc.utf8_slice_codeunits(core, 0, n)) for n in STEMS)]:
        once = form.dictionary_encode()  # many words share a stem: each is hashed once
        hashed = words.hashes(once.dictionary)[once.indices.to_numpy()] + np.uint64(n)
        ids.append((hashed * words.MIX >> np.uint64(64 - BITS)).astype(np.int64))
    at = [slice(None) if used is None else np.flatnonzero(used[i][split.codes]) for i in ids]
    owner = split.owner()
    return learning.counted(np.concatenate([owner[a] for a in at]),
                            np.concatenate([i[split.codes[a]] for i, a in zip(ids, at)]), len(texts), BITS)


def telling_terms(rows: list) -> np.ndarray:
    """Which terms occur in documents labelled 1 clearly more or less often than chance has it."""
    size = 1 << BITS
    met = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(ids for label, ids, _ in rows if label == y)]),
                       minlength=size).astype(float) for y in (0, 1)]
    texts = [max(1, sum(label == y for label, _, _ in rows)) for y in (0, 1)]
    ratio, both = np.zeros(size), (met[0] + met[1]) / sum(texts)
    for n, k in zip(texts, met):
        for seen, expected in ((k, n * both), (n - k, n * (1 - both))):
            ratio += 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return ratio >= LEAST_RATIO


def fit_machine(rows: list, steps: int = STEPS, rate: float = 0.3, l2: float = 1e-4,
                l1: float = 2e-3) -> list[np.ndarray]:
    """Adaptive gradient steps on the log loss; returns weights (the constant last) and vectors.

    Without rows, all parameters are 0 and every score is 0.5.
    """
    size = 1 << BITS
    used = telling_terms(rows)
    rows = [(label, ids[used[ids]]) for label, ids, _ in rows]
    w, seen_w = np.zeros(size + 1), np.full(size + 1, 1e-2)
    v = np.random.default_rng(0).normal(0, 0.01, (size, FACTORS)) * used[:, None]
    seen_v = np.full((size, FACTORS), 1e-2)
    for step in range(max(steps, len(rows)) if rows else 0):
        label, ids = rows[step % len(rows)]
        vi = v[ids]
        total = vi.sum(0)
        error = learning.sigmoid(w[-1] + w[ids].sum() + (total @ total - (vi * vi).sum()) / 2) - label
        seen_w[ids] += error * error
        moved = w[ids] - rate * error / np.sqrt(seen_w[ids])
        w[ids] = np.sign(moved) * np.maximum(np.abs(moved) - rate * l1 / np.sqrt(seen_w[ids]), 0)
        seen_w[-1] += error * error
        w[-1] -= rate * error / np.sqrt(seen_w[-1])
        gradient = error * (total - vi) + l2 * vi
        seen_v[ids] += gradient * gradient
        v[ids] = vi - rate / 4 * gradient / np.sqrt(seen_v[ids])
    return [w, v]


def score_texts(texts: pa.Array, w: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The machine's value for each text, as a probability."""
    out, used = np.empty(len(texts)), v.any(axis=1) | (w[:-1] != 0)
    for at, part in words.slices(texts):
        starts, ids, _ = terms(part, used)
        vi = v[ids]
        total = learning.sums(vi, starts)
        pairs = ((total * total).sum(1) - learning.sums((vi * vi).sum(1), starts)) / 2
        out[at:at + len(part)] = learning.sigmoid(w[-1] + learning.sums(w[ids], starts) + pairs)
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 sample: int = SAMPLE) -> list[np.ndarray]:
    """The machine learned from ``labels`` (doc_id, label 0 or 1) of at most ``sample`` documents."""
    return learning.train(learning.labelled_terms(docs, labels, terms, sample, doc_id, text), fit_machine)


def toxicity_score(text: Column, model: list[np.ndarray]) -> Column:
    """Probability that each whole text is toxic; null and empty texts get that of the constant."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(score_texts(texts, *model))

    return score(text)
