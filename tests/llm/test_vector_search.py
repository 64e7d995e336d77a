"""Vector searches against brute force, with rows that take no part."""

from __future__ import annotations

import numpy as np
import pytest

from gridlake.llm import exact_topk, graph_search


@pytest.fixture(scope="module")
def table(spark):
    vectors = np.random.default_rng(5).normal(size=(600, 16)) * np.linspace(0.5, 3, 600)[:, None]
    vectors[100:160] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (601, [float("nan")] * 16), (602, []), (None, [1.0] * 16), (603, [None] * 16)]
    return vectors, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def best(vectors: np.ndarray, query: int, k: int) -> list[int]:
    scores = vectors @ vectors[query]
    return [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]


def test_exact_search_equals_brute_force(table):
    vectors, rows = table
    whole = exact_topk.whole_vectors(rows, 64)
    found: dict[int, list] = {}
    for r in exact_topk.top_products(whole.where("vec_id % 50 = 0"), whole, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: best(np.floor(64 * vectors), q, 20) for q in range(0, 600, 50)}


def test_graph_search_recalls_nine_tenths(table):
    vectors, rows = table
    clean = graph_search.vectors_of(rows)
    found: dict[int, set] = {}
    for r in graph_search.nearest(clean.where("vec_id % 50 = 0"), clean, 20).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    recall = [len(found[q] & set(best(vectors, q, 20))) / 20 for q in found]
    assert np.mean(recall) >= 0.9


def test_graph_search_finds_copies_by_smallest_id(spark):
    vectors = np.random.default_rng(6).normal(size=(900, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[200:700] = vectors[200]
    clean = graph_search.vectors_of(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    found = graph_search.nearest(clean.where("vec_id in (205, 600)"), clean, 20).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found] == [i for i in range(200, 221) if i != 205] + list(range(200, 220))


def test_graph_search_tasks_hold_one_block_of_queries(table, monkeypatch):
    vectors, rows = table
    clean = graph_search.vectors_of(rows)
    whole = graph_search.nearest(clean, clean, 5).count()
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 200)
    monkeypatch.setattr(graph_search, "QUERY_BLOCK", 50)
    cells = []
    monkeypatch.setattr(graph_search, "_cells", lambda *a, f=graph_search._cells: cells.append(f(*a)) or cells[0])
    assert graph_search.nearest(clean, clean, 5).count() == whole == 3000
    asked = [r["count"] for r in cells[0].where("place is null").groupBy("shard", "block").count().collect()]
    assert len(asked) == 36 and max(asked) < 100


def test_few_candidates_all_return(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    whole, clean = exact_topk.whole_vectors(few, 64), graph_search.vectors_of(few)
    assert exact_topk.top_products(whole, whole, 20).count() == 6
    assert graph_search.nearest(clean, clean, 20).count() == 6
    assert exact_topk.top_products(whole.where("vec_id < 0"), whole, 20).count() == 0


@pytest.mark.parametrize("search", ["exact", "graph"])
def test_repeated_ids_count_once(spark, search):
    rows = [(i % 12, [float(i % 12 + 1), float(i // 12 + 1)]) for i in range(36)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    if search == "exact":
        vectors = exact_topk.whole_vectors(table, 64)
        found = exact_topk.top_products(vectors.where("vec_id = 0"), vectors, 5)
    else:
        vectors = graph_search.vectors_of(table)
        found = graph_search.nearest(vectors.where("vec_id = 0"), vectors, 5)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [11, 10, 9, 8, 7]
