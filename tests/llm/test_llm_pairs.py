"""Similarity join, vector search and fingerprints against brute force on small invented texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tributary.llm import fingerprints, inner_products, jaccard


def grams(text, n=5):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(rows, percent=75):
    sets, name = [grams(t) for _, t in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        both, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
        if union and 100 * both >= percent * union and name[i] != name[j]:
            old, new = name[j], name[i]
            name = [new if x == old else x for x in name]
    least = {}
    for (doc, _), c in zip(rows, name):
        least[c] = min(least.get(c, doc), doc)
    return sorted((doc, len(s), least[c] if s else doc) for (doc, _), s, c in zip(rows, sets, name))


def families(seed):
    """Made-up texts: chains of edits around the threshold, shared passages, short and empty ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", "  \n", "One", "one", "a b c d", "A B\tc d", "a b c d e f g", "a b c d e f g h", "x " * 300]
    for size in (7, 9, 14, 30, 60, 150):
        text = rng.choices(vocabulary, k=size)
        for _ in range(14):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, size // rng.choice((25, 40, 60)))):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
        texts += [" ".join(rng.choices(vocabulary, k=size) + passage) for _ in range(6)]
    texts += rng.choices(texts, k=10)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rows = families(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = jaccard.similar_documents(docs)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == brute_components(rows)


@pytest.mark.parametrize("percent", [50, 66])
def test_very_short_texts_are_linked(spark, percent):
    """Made-up texts of one to five n-grams, each pair with words of its own."""
    lengths = [(a, b) for a in range(5, 10) for b in range(a + 1, 10)]
    texts = [" ".join(f"p{i}w{k}" for k in range(n)) for i, pair in enumerate(lengths) for n in pair]
    rows = list(enumerate(texts))
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == brute_components(rows, percent)


def test_a_shared_passage_does_not_pair_all_its_documents(spark, monkeypatch):
    """Made-up texts that have 60 percent of their words in common and are not similar."""
    passage = " ".join(f"p{i}" for i in range(90))
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(60)) + " " + passage) for i in range(80)]
    rows += [(80, rows[3][1] + " end"), (81, rows[7][1] + " end")]
    compared, possible = [], jaccard.possible
    monkeypatch.setattr(jaccard, "possible", lambda pairs, *a: compared.append(pairs.count()) or possible(pairs, *a))
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == brute_components(rows)
    assert max(compared) <= 5 * len(rows)  # all pairs would be 3,321


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.similar_documents(docs).collect() == []


def test_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(sigma=0.7, size=(400, 1))
    vectors[10:20] = vectors[10]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None] * 4), (1100, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = inner_products.largest_products(inner_products.quantized(table, 256.0), "vec_id % 10 = 0", 5)
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for i in range(0, 400, 10):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:5]
        want += [(i, n + 1, int(j), int(scores[j])) for n, j in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want


def test_pruning_keeps_all_that_reach_the_needed_product():
    rng = np.random.default_rng(5)
    v = np.floor(100 * rng.normal(size=(500, 6)))
    norms = np.sqrt((v * v).sum(1))
    v, norms = v[np.argsort(-norms)], np.sort(norms)[::-1]
    for q in np.floor(100 * rng.normal(size=(40, 6))):
        scores = v @ q
        for needed in np.quantile(scores, [0.6, 0.9, 0.99, 1]):
            ids, _ = inner_products.best_of_block(q, np.sqrt(q @ q), -1, needed, np.arange(500), v, norms, 500)
            assert sorted(ids) == np.flatnonzero(scores >= needed).tolist()


def test_likeness_is_that_of_the_digests():
    rng = random.Random(4)
    a = ["", "one line", "\n\n"] + [" ".join(rng.choices("abcdefgh\n", k=n)) for n in range(5, 900, 40)]
    b = [fingerprints.edited(x, y) for x, y in zip(a, a[1:] + a[:1])]
    one, two = fingerprints.digests(pa.array(a)), fingerprints.digests(pa.array(b))
    got = fingerprints.likeness(one, two, len(a))
    for i, x in enumerate(got):
        s, t = (set(found[owner == i].tolist()) for owner, found in (one, two))
        assert x == pytest.approx(len(s & t) / len(s | t) if s | t else 1.0)


def test_next_document_goes_round(spark):
    rows = [(3, "three words here"), (None, "no id"), (7, None), (5, "ünïcode text"), (5, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_chars): r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(got) == 5 and got[7, 0].near_edited == 1.0
    import hashlib
    # the null id comes last, and the largest id follows it
    assert got[None, 5].edited_sha256 == hashlib.sha256(b"no ").hexdigest()
    assert fingerprints.compare_with_next(docs.limit(0)).collect() == []
