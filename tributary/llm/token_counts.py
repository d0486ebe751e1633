"""Token counts by heap-and-linked-list byte-pair merging; no token ids are made.

A word starts as its characters. The adjacent pair whose joined text ranks lowest in the
vocabulary is merged again and again; the count is the number of characters less the number of
merges, where a character unknown to the vocabulary counts one token for each of its bytes.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.llm import words

SPACE = "▁"
CACHED_WORDS = 600_000


class MergeCounter:
    """Counts the tokens of words under a byte-pair sentencepiece model, remembering words.

    Only the model's vocabulary is read from the library. Models whose normalizer rewrites
    characters are refused, as words could then not be counted on their own.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "ﬁ①  Ａ é"
        if sp.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("only models that keep characters and spaces as they are can be counted")
        pieces = [(sp.get_score(i), sp.id_to_piece(i)) for i in range(sp.get_piece_size())
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        self.rank = {piece: -score for score, piece in pieces}
        #: neighbours that stand inside some piece; between any others no merge can reach across
        self.joined = {piece[i:i + 2] for _, piece in pieces for i in range(len(piece) - 1)}
        if any(pair[1] == SPACE != pair[0] for pair in self.joined):
            raise ValueError("a piece spans the start of a word; words cannot be counted alone")
        self.counts: dict[str, int] = {}

    def merge(self, part: str) -> int:
        """Tokens of ``part``: initial symbols less merges."""
        rank, n = self.rank, len(part)
        symbols, following, before = list(part), list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[pair], i, pair) for i in range(n - 1) if (pair := part[i:i + 2]) in rank]
        heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heappop(heap)
            j = following[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = pair, ""
            merges += 1
            following[i] = k = following[j]
            if k < n:
                before[k] = i
                if (longer := pair + symbols[k]) in rank:
                    heappush(heap, (rank[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := symbols[h] + pair) in rank:
                heappush(heap, (rank[longer], h, longer))
        unknown = sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s not in rank)
        return n - merges + unknown

    def count(self, word: str) -> int:
        """Tokens of a word that starts with its space marks."""
        if (known := self.counts.get(word)) is not None:
            return known
        total, start = 0, 0
        for end in range(1, len(word) + 1):
            if end == len(word) or word[end - 1:end + 1] not in self.joined:
                part, start = word[start:end], end
                if (n := self.counts.get(part)) is None:
                    n = self.counts[part] = self.merge(part)
                total += n
        if len(self.counts) >= CACHED_WORDS:
            self.counts.clear()
        self.counts[word] = total
        return total

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of a batch; null and empty texts have none."""
        out = np.zeros(len(texts), np.int64)
        for at, part in words.slices(texts):
            part = pc.replace_substring(part, SPACE, " ")
            split = words.from_lists(pc.split_pattern(part, " "), keep_empty=True)
            known = np.array([self.count(SPACE + w) for w in split.distinct.to_pylist()], np.int64)
            ends = np.concatenate([[0], np.cumsum(known[split.codes])])
            out[at:at + len(part)] = ends[split.starts[1:]] - ends[split.starts[:-1]]
            # runs of spaces can merge, so words behind them keep the whole run
            runs = pc.match_substring_regex(part, "^ |  ").to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(runs):
                out[at + i] = sum(map(self.count, _with_runs(part[int(i)].as_py())))
            out[at:at + len(part)][pc.equal(pc.binary_length(part), 0).to_numpy(
                zero_copy_only=False)] = 0
        return out


def _with_runs(text: str) -> list[str]:
    """Cut a text before each run of spaces, the leading space mark included."""
    parts, run = [], 1
    for word in text.split(" "):
        if word:
            parts.append(SPACE * run + word)
            run = 1
        else:
            run += 1
    return parts + [SPACE * (run - 1)] * (run > 1)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> MergeCounter:
    return MergeCounter(model)


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of each whole text under the sentencepiece ``model`` (its file's bytes).

    No begin, end or other special tokens are added, and their strings inside a text are plain
    text. Null and empty texts have 0 tokens.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(model).count_texts(texts))

    return count(text)
