"""Splitting and hashing of whole Arrow batches of texts, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20


@dataclass
class Words:
    """The words of n texts: ``distinct[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch into runs of about ``limit`` bytes (one text at least), nulls read as empty.

    Working memory then follows the run or the longest text, not the size of the batch.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def from_lists(parts: pa.Array, keep_empty: bool = False) -> Words:
    """Words from a list array, each distinct word once; empty ones are left out unless kept."""
    flat = parts.flatten().dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(
        zero_copy_only=False))]).astype(np.int64)
    codes, distinct = flat.indices.to_numpy(zero_copy_only=False), flat.dictionary
    if not keep_empty and len(distinct):
        full = pc.greater(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)
        if not full.all():
            keep = full[codes]
            starts = np.concatenate([[0], np.cumsum(keep)])[starts]
            codes = codes[keep]
    return Words(distinct, codes, starts)


def split_ascii(texts: pa.Array) -> Words:
    """Words between ASCII white space (space, tab to carriage return)."""
    return from_lists(pc.ascii_split_whitespace(texts))


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = words.cast(pa.binary()).to_numpy(zero_copy_only=False)  # bytes, without an Arrow scalar for each
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and remainders of them are evenly spread."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))
