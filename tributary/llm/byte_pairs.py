"""Byte-pair encoding by a walk over the trie of distinct words, and decoding.

The state of a trie node is the last token of the text that leads to it. Exactly one token that
ends there fits: the one that stays apart from the last token of the text before it. Dropping last
tokens one by one then gives all tokens of a word, and words that start alike share the states of
their common start. Words enter the trie in sorted order, which is its depth-first order, so only
the path to the current word is ever held.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.llm import words
from tributary.llm.encoding import Encoder, gathered, joined

NEVER = 1 << 62


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairTrie:
    """Tokens of words under a list of ranked merges.

    Refused are models where a merge uses a token that only a later merge makes, or where two
    merges make the same token; a word's start could then not be encoded on its own.
    """

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.rank: dict[tuple[int, int], int] = {}
        self.made = dict.fromkeys(vocab.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        if missing := [c for c in byte_characters() if c not in vocab or c + self.end not in vocab]:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        single = {vocab[c + end] for c in byte_characters() for end in ("", self.end)}
        for at, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, token = vocab[left], vocab[right], vocab[left + right]
            if token in self.halves or any(i not in single and i not in self.halves for i in (a, b)):
                raise ValueError("merges must each make a new token from tokens made before")
            self.rank[a, b], self.made[token], self.halves[token] = at, at, (a, b)
        # a token can only end a text if its own characters merge to it
        self.tokens = {text: i for text, i in vocab.items() if i in single or i in self.halves
                       and self.apart(*self.halves[i], self.made[i])}
        #: length of the longest token with the given last three characters; others have two at most
        self.reach: dict[str, int] = {}
        for text in self.tokens:
            suffix = self.end if self.end and text.endswith(self.end) else ""
            size = len(text) - len(suffix)
            key = text[max(0, size - 3):]
            self.reach[key] = max(size, self.reach.get(key, 0))
        self.stable: dict[tuple[int, int], bool] = {}

    def apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge before rank ``until`` joins characters of two neighbouring tokens.

        Going back in time, the younger of the two tokens at the border falls into its halves;
        a merge of the pair that stood there wins if it ranks before the merge that ended the
        pair, or equals it and lies further left.
        """
        left_end = right_end = until
        while True:
            merge = self.rank.get((left, right), NEVER)
            if merge < left_end and merge <= right_end and merge < until:
                return False
            if self.made[left] > self.made[right]:
                left_end, left = self.made[left], self.halves[left][1]
            elif self.made[right] >= 0:
                right_end, right = self.made[right], self.halves[right][0]
            else:
                return True

    def last_token(self, word: str, end: int, path: list[tuple[int, int] | None], suffix: str = "") -> tuple[int, int]:
        """The last token of ``word[:end]`` and where it starts.

        ``path`` holds the states of shorter starts of the word; those missing are added when asked for.
        """
        reach = self.reach.get(word[max(0, end - 3):end] + suffix, 2)
        for start in range(max(0, end - reach), end):
            token = self.tokens.get(word[start:end] + suffix)
            if token is None:
                continue
            if not start:
                return token, 0
            if (state := path[start]) is None:
                state = path[start] = self.last_token(word, start, path)
            pair = state[0], token
            if (fits := self.stable.get(pair)) is None:
                if len(self.stable) >= 1 << 18:
                    self.stable.clear()
                fits = self.stable[pair] = self.apart(*pair)
            if fits:
                return token, start
        raise ValueError(f"no token ends at {end} of {word[:99]!r}")

    def encode(self, distinct: set[str]) -> dict[str, bytes]:
        """Serialized token ids of each word, given in the vocabulary's own characters."""
        out, before = {}, ""
        path: list[tuple[int, int] | None] = [None]
        for word in sorted(distinct):
            if (whole := self.tokens.get(word + self.end)) is not None:
                out[word] = whole.to_bytes(4, "little")
                continue
            shared, most = 0, min(len(path) - 1, len(word) - 1)
            while shared < most and word[shared] == before[shared]:
                shared += 1
            path[shared + 1:] = [None] * (len(word) - 1 - shared)
            if len(word) > 200:  # too many states to ask for one through another
                for end in range(1, len(word)):
                    path[end] = path[end] or self.last_token(word, end, path)
            token, at = self.last_token(word, len(word), path, self.end)
            ids = [token]
            while at:
                token, at = path[at]
                ids.append(token)
            ids.reverse()
            out[word], before = array("I", ids).tobytes(), word
        return out


class TrieEncoder(Encoder):
    """Encodes and decodes batches of texts; the library only normalizes texts and cuts them to words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        self.trie = PairTrie(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        #: a space, which no word holds, sets their names apart from words
        self.marked = {" " + name: i.to_bytes(4, "little") for name, i in self.special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        kind = (spec.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"decoder {kind} is not known")
        names = {**spec["model"]["vocab"], **self.special}
        known = byte_characters()
        pieces = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            pieces[i] = bytes(known[c] for c in name) if kind else name.encode() + b" "
        self.spaced = not kind
        self.pool = np.frombuffer(b"".join(pieces), np.uint8)
        self.at = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)

    def _new_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return joined(self._library(new))

    def _library(self, texts: list[str]) -> list[bytes]:
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        parts: list[list[str]] = []
        for text in texts:
            if self.cuts == "drop" and text.isascii() and text.isalpha() and text.islower():
                parts.append([text])  # cut and normalized as it is
                continue
            row: list[str] = []
            for piece in self.marks.split(text) if self.marks else [text]:
                if piece in self.special:
                    row.append(" " + piece)
                elif piece:
                    piece = normal.normalize_str(piece) if normal else piece
                    row += [word for word, _ in cut.pre_tokenize_str(piece)]
            parts.append(row)
        ids = self.trie.encode({word for row in parts for word in row} - self.marked.keys()) | self.marked
        return [ids[row[0]] if len(row) == 1 else b"".join([ids[word] for word in row]) for row in parts]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of serialized id arrays; tokens of models without a decoder are set apart by spaces."""
        flat, starts = joined([b or b"" for b in ids.to_pylist()])
        chars, at = gathered(self.pool, self.at, flat)
        ends = at[starts]
        if self.spaced:
            cut = [chars[a:max(a, b - 1)].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        else:
            cut = [chars[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return pa.array([c.decode("utf-8", "replace") for c in cut], pa.string())


@lru_cache(maxsize=2)
def trie_encoder(definition: str) -> TrieEncoder:
    """One encoder for each definition and Python worker, kept between tasks."""
    return TrieEncoder(definition)


def encode(text: Column, definition: str) -> Column:
    """Ids of each whole text as little-endian 32-bit integers, without begin or end tokens.

    ``definition`` is the text of a tokenizer's JSON file. Null and empty texts have no ids; names
    of special tokens inside a text become those tokens.
    """
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in words.slices(texts):
            flat, at = trie_encoder(definition).encode(part)
            out += [flat[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])]
        return pa.array(out, pa.binary())

    return ids(text)


def decode(ids: Column, definition: str) -> Column:
    """Text of each array of ids that ``encode`` wrote, special tokens included; null gives an empty text."""
    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        ids = pc.fill_null(ids, b"")
        step = 256  # texts are several times as long as their ids
        return pa.concat_arrays([pa.array([], pa.string())] + [
            trie_encoder(definition).decode(ids.slice(i, step)) for i in range(0, len(ids), step)])

    return texts(ids)
