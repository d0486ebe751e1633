"""Token ids of whole texts from the tokenizers library, each distinct word encoded once.

Where a tokenizer's own rules always cut before a space, the ids of a text are those of its words
in a row. A worker then asks the library only for words that it has not met lately. Texts that
break the condition, and all texts of other kinds of tokenizers, are encoded whole.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tributary.llm import words

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

from tokenizers import Tokenizer

#: how many words a worker remembers, and how many bytes such a word has at most
KNOWN_WORDS, KNOWN_BYTES = 500_000, 64
#: so many words go to the library as one text
JOINED_WORDS = 100
#: texts encoded at once: the more, the fewer words have to be looked up again
SLICE_BYTES = 4 << 20
#: two neighbouring white-space characters, which byte-level rules can join to one token
SPACE_RUN = r"[\t-\r \x{85}\p{Z}]{2}|^[\t-\r \x{85}\p{Z}]|[\t-\r \x{85}\p{Z}]$|\x00"


def _cuts_at_spaces(spec: dict) -> str:
    """``before`` if a space starts the next token, ``drop`` if white space vanishes, else empty."""
    added = spec.get("added_tokens") or []
    if spec["model"]["type"] != "BPE" or spec["model"].get("dropout") or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added):
        return ""
    pre, norm = spec["pre_tokenizer"] or {}, spec["normalizer"]
    if pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"] and not norm:
        return "before"
    steps = pre.get("pretokenizers") or [{}]
    split = steps[0]
    kinds = {n["type"] for n in (norm or {}).get("normalizers", [])}
    if (split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
            and split["pattern"].get("Regex", "").endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
            and kinds <= {"NFC", "Replace", "Lowercase"}):
        return "drop"
    return ""


class Encoder:
    """Encodes batches of texts under a tokenizer definition (the text of its JSON file)."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        self.cuts = _cuts_at_spaces(spec)
        self.lower = "Lowercase" in str(spec["normalizer"])
        #: between words, this text is always the token ``mark_id``, and no other text gives that token
        self.mark = {"before": "\n", "drop": " 0 "}.get(self.cuts, "")
        alone = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        self.mark_id = alone[0] if len(alone) == 1 else None
        # remembered words, their ids, where each word's ids start, and whether it was met again;
        # the first word is the empty one
        self.known, self.met = pa.array([""]), np.ones(1, bool)
        self.known_ids, self.known_at = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without the mark in a row and the start of each; many words are encoded as one text."""
        if self.mark_id is not None:
            ids = np.frombuffer(b"".join(self._library([
                self.mark.join([*new[i:i + JOINED_WORDS], ""]) for i in range(0, len(new), JOINED_WORDS)])), np.uint32)
            marks = ids == self.mark_id
            ends = np.flatnonzero(marks)
            if len(ends) == len(new):
                return ids[~marks], np.append(0, ends - np.arange(len(ends)))
        return joined(self._library(new))

    def _encode_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the start of each.

        A closing point or comma behind a letter is a token of its own, so such words are looked
        up without it.
        """
        core = pc.ascii_rtrim(distinct, ".,")
        cut = (pc.binary_length(distinct).to_numpy(zero_copy_only=False)
               - pc.binary_length(core).to_numpy(zero_copy_only=False) == 1) & _ends_in_letter(core)
        comma = pc.ends_with(distinct, ",").to_numpy(zero_copy_only=False)
        core = pc.if_else(pa.array(cut), core, distinct)
        if self.lower:
            plain = pc.and_(pc.string_is_ascii(core), pc.invert(pc.match_substring(core, "<")))
            core = pc.if_else(plain, pc.ascii_lower(core), core)
        units = pa.concat_arrays([core, pa.array([".", ",", ""])]).dictionary_encode()
        codes = units.indices.to_numpy()
        place = self._places(units.dictionary)[codes]
        both = np.stack([place[:-3], np.where(cut, np.where(comma, place[-2], place[-3]), place[-1])], axis=1)
        ids, starts = gathered(self.known_ids, self.known_at, both.ravel())
        self._forget()
        return ids, starts[::2]

    def _places(self, distinct: pa.Array) -> np.ndarray:
        """Where each word stands among the remembered ones; new ones are encoded and added."""
        found = pc.index_in(distinct, value_set=self.known)
        new = found.is_null().to_numpy(zero_copy_only=False)
        place = found.fill_null(0).to_numpy().astype(np.int64)
        self.met[place[~new]] = True
        marked = pc.match_substring(distinct, self.mark.strip(" ")).to_numpy(zero_copy_only=False)
        for some, encode in ((new & ~marked, self._new_words), (new & marked, lambda x: joined(self._library(x)))):
            if some.any():
                added = distinct.filter(pa.array(some))
                ids, at = encode(added.to_pylist())
                place[some] = len(self.known) + np.arange(len(added))
                self.known = pa.concat_arrays([self.known, added])
                self.met = np.append(self.met, np.zeros(len(added), bool))
                self.known_at = np.append(self.known_at, self.known_at[-1] + at[1:])
                self.known_ids = np.append(self.known_ids, ids)
        return place

    def _forget(self) -> None:
        """Once many words are remembered, keep short ones that were met in several slices."""
        if len(self.known) <= KNOWN_WORDS and self.known.nbytes <= KNOWN_WORDS * KNOWN_BYTES:
            return
        short = pc.binary_length(self.known).to_numpy(zero_copy_only=False) <= KNOWN_BYTES
        keep = np.append(0, 1 + np.flatnonzero((self.met & short)[1:])[-KNOWN_WORDS // 2:])
        self.known_ids, self.known_at = gathered(self.known_ids, self.known_at, keep)
        self.known, self.met = self.known.take(pa.array(keep)), np.zeros(len(keep), bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more entry than texts)."""
        if not self.cuts:
            return joined(self._library(texts.to_pylist()))
        whole = np.zeros(len(texts), bool)
        if self.cuts == "before":
            whole = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
            marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
            parts = pc.split_pattern(marked, "\0")
        else:
            parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        if whole.any():
            parts = pc.if_else(pa.array(whole), pa.scalar([], parts.type), parts)
        split = words.from_lists(parts)
        pool, at = self._encode_words(split.distinct)
        ids, starts = gathered(pool, at, split.codes)
        starts = starts[split.starts]
        if whole.any():
            rows = np.flatnonzero(whole)
            alone = self._library([texts[int(i)].as_py() for i in rows])
            pieces = [ids[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
            for i, x in zip(rows, alone):
                pieces[i] = x
            return joined(pieces)
        return ids, starts


def _ends_in_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text ends in a letter from A to z or À to į."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.append(np.frombuffer(data or b"", np.uint8), np.zeros(2, np.uint8))
    last, before = raw[ends[1:] - 1], raw[ends[1:] - 2]
    latin = ((before == 0xC3) & (last != 0x97) & (last != 0xB7)) | ((before == 0xC4) & (last < 0xB0))
    small = last | 0x20
    return (ends[1:] > ends[:-1]) & (((small >= 97) & (small <= 122)) | ((last >= 0x80) & latin))


def joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Serialized id arrays as one array and the start of each."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    return np.frombuffer(b"".join(pieces), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def gathered(pool: np.ndarray, at: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``pool[at[c]:at[c + 1]]`` of all codes c in a row, and the start of each."""
    sizes = (at[1:] - at[:-1])[codes]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return pool[np.repeat(at[codes] - starts[:-1], sizes) + np.arange(starts[-1])], starts


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each definition and Python worker, kept between tasks."""
    return Encoder(definition)
