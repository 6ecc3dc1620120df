"""The search by inner product against comparing everything, on made-up vectors."""

import numpy as np
import pytest

from hoopframe.llm import nearest


def brute_force(vectors, queries, k):
    out = set()
    for q, a in queries:
        scores = []
        for v, b in vectors:
            if v != q:
                n = min(len(a), len(b))
                scores.append((-float(np.dot(a[:n], b[:n])), v))
        out |= {(q, rank + 1, v, -s) for rank, (s, v) in enumerate(sorted(scores)[:k])}
    return out


def made_up_vectors():
    """Clusters, one vector that is very frequent, ties, and unequal lengths."""
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 60, (12, 8))
    points = [np.floor(centres[k % 12] + rng.normal(0, 4, 8)) for k in range(2500)]
    points += [np.floor(centres[0])] * 900 + [np.floor(rng.normal(0, 2, 8)) for _ in range(300)] + [np.zeros(8), np.ones(3), np.ones(11)]
    return [(int(k) - 50, p.tolist()) for k, p in zip(rng.permutation(len(points)), points)]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TREE_ROWS", 1000)
    vectors = made_up_vectors()
    odd = [(7, None), (None, [1.0] * 8), (9001, []), (9002, [1.0, None]), (9003, [float("nan")]), (9004, [float("inf")] * 8)]
    schema = "id bigint, vector array<double>, rank string"
    table = spark.createDataFrame([(*r, "x") for r in vectors + odd + vectors[:40]], schema).repartition(4)
    queries = [r for r in vectors if r[0] % 20 == 0]
    asked = spark.createDataFrame([(*r, "x") for r in queries + odd[1:] + queries[:3]], schema)
    got = nearest.greatest_products(table, asked).collect()
    assert sorted(tuple(r) for r in got) == sorted(brute_force(vectors, queries, 5))


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 0.0])], "id bigint, vector array<double>")
    assert [tuple(r) for r in nearest.greatest_products(table, table.filter("id = 1")).collect()] == [(1, 1, 2, 3.0)]
    none = table.filter("id > 5")
    assert nearest.greatest_products(none, none).count() == 0
    assert nearest.greatest_products(none, table).count() == 0


@pytest.mark.parametrize("spread", [1.0, 200.0])
def test_bounds_save_comparisons_in_clusters(spread, monkeypatch):
    """Counts the pages that are compared: in tight clusters, few of them."""
    rng = np.random.default_rng(3)
    points = np.floor(rng.normal(0, 300, (60, 16))[rng.integers(0, 60, 30_000)] + rng.normal(0, spread, (30_000, 16)))
    tree = nearest.MetricTree(np.arange(30_000), points, 6)
    compared = 0

    class Counted(np.ndarray):
        def __getitem__(self, key):
            nonlocal compared
            compared += len(key) if isinstance(key, np.ndarray) else 0
            return np.asarray(self)[key]

    tree.vectors = tree.vectors.view(Counted)
    who, ids, scores = tree.search(np.arange(1), points[:1], 5)
    want = np.lexsort((np.arange(1, 30_000), -(points[1:] @ points[0])))[:5] + 1
    assert ids.tolist() == want.tolist()
    assert compared < (6_000 if spread == 1.0 else 31_000)
