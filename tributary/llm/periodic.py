"""Periodic runs of words inside texts, such as a line that a page or a model repeats over and over.

A run of period p is a stretch whose words equal those p places on. Its first word and the word p
places later start a maximal pair: two equal stretches that neither the words before nor those
behind them continue. So the runs are the maximal pairs whose distance is small against their
length. They are found bottom-up on the tree of intervals that suffixes with a common prefix form:
where two intervals meet, places of one are paired with their neighbours in the other whose left
word differs. Nothing is extended word by word.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.llm import words

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and how many symbols each shares with the next.

    Several sequences in a row are sorted apart when each has its own symbols and its own end.
    """
    size, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    levels = [rank]  # equal entries of level k: the same 2**k symbols follow
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:] + 1
        pair = rank * (size + 1) + following
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty(size, np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == size - 1 or step >= size:
            break
        levels.append(rank.astype(np.int32))
    left, right = order[:-1], order[1:]
    common = np.zeros(size - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) + common < size)
        a, b = left[inside] + common[inside], right[inside] + common[inside]
        common[inside[levels[k][a] == levels[k][b]]] += 1 << k
    return order, common


def shortest_pair(exponent: int, least: int) -> int:
    """Fewest symbols that the two stretches of a run's pair share: all but its first period."""
    return min(max(p * exponent, least) - p for p in range(1, least + 1))


def maximal_pairs(symbols: np.ndarray, exponent: int, least: int) -> dict[tuple[int, int], int]:
    """Runs as {(start, end): period}: at least ``exponent`` periods and ``least`` symbols long.

    Equal stretches of n symbols that start at most n / (exponent - 1) apart overlap; all their
    places within that distance lie one period apart, so a place needs its neighbours only.
    """
    found: dict[tuple[int, int], int] = {}
    order, common = sorted_suffixes(symbols)
    place = order.tolist()
    links = np.flatnonzero(common >= shortest_pair(exponent, least))
    links = links[np.argsort(-common[links], kind="stable")]
    left = np.concatenate([[-1], symbols[:-1]]).tolist()
    interval: dict[int, list[int]] = {}  # by first and last suffix: places in text order
    ends: dict[int, int] = {}
    for at, n in zip(links.tolist(), common[links].tolist()):
        first = ends.pop(at, at)
        upper = interval.pop(first, None) or [place[at]]
        last = at + 1
        lower = interval.pop(last, None) or [place[last]]
        last = last + len(lower) - 1
        if len(upper) < len(lower):
            upper, lower = lower, upper
        reach = n // (exponent - 1)
        near = []
        for i in lower:
            k = bisect(upper, i)
            if k and i - upper[k - 1] <= reach:
                near.append((upper[k - 1], i))
            if k < len(upper) and upper[k] - i <= reach:
                near.append((i, upper[k]))
        for i, j in near:
            period = j - i
            if left[i] != left[j] and n + period >= least:
                key = i, j + n
                found[key] = min(period, found.get(key, period))
        for i in lower:
            insort(upper, i)
        interval[first] = upper
        ends[last] = first
    return found


def runs_of(split: words.Words, exponent: int, least: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, by start, then period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in split.starts[1:]]
    owner = split.owner()
    symbols = owner * (len(split.distinct) + 1) + split.codes  # texts share no symbol
    # only texts where as many words as a pair needs occur twice have to be sorted
    window = np.zeros(len(symbols), np.uint64)
    for k in range(shortest_pair(exponent, least)):
        window = words.mixed(window + np.append(symbols[k:], np.full(min(k, len(symbols)), -1)).astype(np.uint64))
    order = np.argsort(window, kind="stable")
    texts = np.unique(owner[order[1:][window[order[1:]] == window[order[:-1]]]])
    if not len(texts):
        return out
    parts = [np.append(symbols[split.starts[i]:split.starts[i + 1]], -1 - i) for i in texts]
    begin = np.cumsum([0] + [len(part) for part in parts])
    for (start, end), period in maximal_pairs(np.concatenate(parts), exponent, least).items():
        n = int(np.searchsorted(begin, start, side="right")) - 1
        out[texts[n]].append((start - int(begin[n]), end - start, period))
    for runs in out:
        runs.sort(key=lambda run: (run[0], run[2]))
    return out


def periodic_runs(text: Column, exponent: int = 4, least: int = 6) -> Column:
    """Runs of each whole text, and the text with every run cut to its first period.

    A run has at least ``exponent`` periods and ``least`` words, a smallest period, and no
    neighbouring word that continues it. Words stand between ASCII white space; ``start`` counts
    them from 0. ``collapsed`` joins the words that stay by single spaces. Null and empty texts have
    no runs and an empty ``collapsed``.
    """
    @F.arrow_udf(RUNS)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in words.slices(texts):
            split = words.split_ascii(part)
            for i, runs in enumerate(runs_of(split, exponent, least)):
                kept = split.codes[split.starts[i]:split.starts[i + 1]]
                if runs:
                    change = np.zeros(len(kept) + 1, np.int64)
                    for start, length, period in runs:
                        change[start + period] += 1
                        change[start + length] -= 1
                    kept = kept[np.cumsum(change[:-1]) == 0]
                names = ("start", "length", "period")
                out.append({"runs": [dict(zip(names, run)) for run in runs],
                            "collapsed": " ".join(split.distinct.take(pa.array(kept)).to_pylist())})
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.array(out, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    return find(text)
