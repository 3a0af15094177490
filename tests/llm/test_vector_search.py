"""Vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from seismic_spark.llm.vector_search import nearest


def test_exact_search_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 5)).round(2)
    vectors[300:340] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 5), (2003, [1.0, None, 1.0, 1.0, 1.0]), (2004, [float("nan")] * 5), (None, [9.0] * 5), (2005, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "id bigint, vector array<double>")
    found = nearest(table, table.filter("id % 20 = 0"), k=10, shard_rows=300).collect()
    got: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.id)
        assert r.score == np.sum(vectors[r.query_id] * vectors[r.id])
    assert sorted(got) == list(range(0, 900, 20))
    for q, ids in got.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        assert ids == np.lexsort((np.arange(900), -scores))[:10].tolist()


def test_relaxed_search_keeps_its_recall_and_few_rows_are_all_found(spark):
    rng = np.random.default_rng(4)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 8)))], "id bigint, vector array<double>")
    queries = table.filter("id % 100 = 0")
    pairs = [{(r.query_id, r.id) for r in nearest(table, queries, k=10, relax=x).collect()} for x in (1.0, 1.3)]
    assert len(pairs[0] & pairs[1]) >= 0.9 * len(pairs[0])
    few = table.filter("id < 4")
    assert nearest(few, few, k=10).count() == 12
    assert nearest(few.limit(0), few, k=10).count() == 0


@pytest.mark.parametrize("length", [1.0, 1e8, 1e-5])
def test_many_equal_vectors_of_one_length(spark, length):
    rng = np.random.default_rng(5)
    kinds = rng.normal(size=(20, 16))
    kinds *= length / np.linalg.norm(kinds, axis=1, keepdims=True)
    vectors = kinds[rng.integers(0, 20, 4000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<double>")
    found = {(r.query_id, r["rank"]): r.id for r in nearest(table, table.filter("id % 20 = 0"), k=20, shard_rows=1500).collect()}
    assert len(found) == 200 * 20
    for q in range(0, 4000, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        assert [found[q, k] for k in range(1, 21)] == np.lexsort((np.arange(4000), -scores))[:20].tolist()
