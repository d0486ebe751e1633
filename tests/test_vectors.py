"""Vector search against NumPy brute force."""

import numpy as np

from tributary.operators.vectors import approx_search, exact_search, usable_vectors


def brute(ids, X, k):
    Xn = X / np.linalg.norm(X, axis=1, keepdims=True)
    S = Xn @ Xn.T
    out = {}
    for i, q in enumerate(ids):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-S[i, j], ids[j]))[:k]
        out[q] = [ids[j] for j in order]
    return out


def frame(spark, rng, n, dim):
    X = rng.normal(size=(n, dim))
    rows = [(int(i), [float(x) for x in X[i]]) for i in range(n)]
    rows += [(n, [0.0] * dim), (n + 1, None), (n + 2, [1.0] + [None] * (dim - 1))]
    df = spark.createDataFrame(rows, "id long, vec array<double>")
    return usable_vectors(df, "id", "vec"), list(range(n)), X


def test_exact_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    df, ids, X = frame(spark, rng, 150, 8)
    got = exact_search(df, df, k=5, block_rows=40).collect()
    assert {r["query_id"] for r in got} == set(ids)
    by_q = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_q.setdefault(r["query_id"], []).append(r["vec_id"])
    assert by_q == brute(ids, X, 5)


def test_approx_search_recall(spark):
    rng = np.random.default_rng(2)
    df, ids, X = frame(spark, rng, 400, 16)
    got = approx_search(df, df, k=10, candidates=60, block_rows=150).collect()
    truth = brute(ids, X, 10)
    hits = sum(1 for r in got if r["vec_id"] in truth[r["query_id"]])
    assert hits / (10 * len(ids)) >= 0.9


def test_ivf_on_clustered_vectors_keeps_recall(spark):
    from tributary.operators.vectors import estimated_recall, ivf_search
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(8, 16)) * 5
    X = np.vstack([c + rng.normal(size=(60, 16)) * 0.3 for c in centers])
    df = spark.createDataFrame([(int(i), [float(x) for x in X[i]]) for i in range(len(X))],
                               "id long, vec array<double>")
    exact = exact_search(df, df, k=10)
    assert estimated_recall(ivf_search(df, df, k=10, candidates=80), exact) >= 0.9


def test_approx_search_takes_its_candidates_from_the_whole_corpus(spark):
    df, ids, _ = frame(spark, np.random.default_rng(5), 200, 8)
    got = approx_search(df, df, k=50, candidates=20, block_rows=30).groupBy("query_id").count().collect()
    assert {r["query_id"] for r in got} == set(ids) and {r["count"] for r in got} <= {19, 20}


def test_vectors_are_copied_once_per_row_or_column_of_a_fixed_grid(spark, monkeypatch):
    """Four times the vectors in four times the blocks do not raise the number of copies of each."""
    cells = []
    dealt = type(spark.range(1)).repartitionById
    monkeypatch.setattr(type(spark.range(1)), "repartitionById",
                        lambda df, n, by: cells.append(df.count()) or dealt(df, n, by))
    for n in (1000, 4000):
        df, _, _ = frame(spark, np.random.default_rng(6), n, 4)
        exact_search(df, df, k=2, block_rows=10)
    assert cells[1] <= 5 * cells[0]


def test_large_groups_of_equal_vectors_give_the_smallest_ids(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(300)] + [(300, [3.0, 2.0, 1.0])]
    df = usable_vectors(spark.createDataFrame(rows, "id long, vec array<double>"), "id", "vec")
    for search in (exact_search, approx_search):
        found = {}
        for r in search(df, df, k=3, block_rows=50).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert found == {i: [x for x in range(4) if x != i][:3] for i in range(301)}
