"""Vector search against comparing every pair. Vectors are random."""

import numpy as np
import pytest

from civicframe.llm.nearest import build_graph, nearest, search_graph, starting_points


def brute_force(vectors, queries, k):
    """Every pair, with products summed as the operator does."""
    out = []
    for q in queries:
        scores = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("count", "k"), [(2, 20), (18, 20), (60, 20), (190, 300)])
def test_small_tables_are_searched_whole(spark, count, k):
    source = np.random.default_rng(count)
    # Few distinct components, so that many scores are equal.
    vectors = {i: source.integers(1, 4, 6).astype(float) for i in range(count)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = nearest(table, table, k).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(tuple(r) for r in found) == brute_force(vectors, vectors, k)


def test_more_neighbours_than_the_usual_search_width(spark):
    source = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(source.normal(size=(1000, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id < 5"), 300).groupBy("query_id").count().collect()
    assert {r["count"] for r in found} == {300}


def test_every_node_can_be_reached():
    source = np.random.default_rng(2)
    # Tight clusters leave nodes without links to them.
    vectors = (source.normal(size=(40, 8)).repeat(50, axis=0) + source.normal(size=(2000, 8)) / 1000).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    layers = build_graph(vectors)
    starts = starting_points(layers[0])
    found = search_graph(vectors, layers, starts, vectors)
    assert (found[:, :5] == np.arange(2000)[:, None]).any(axis=1).mean() > 0.99
