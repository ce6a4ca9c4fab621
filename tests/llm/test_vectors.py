"""Vector search and near-duplicate vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trawler.llm.near_vectors import link_near_vectors
from trawler.llm.top_matches import top_matches


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(3)
    rows = random.standard_normal((1500, 32))
    rows[100:300] = rows[7] + 0.1 * random.standard_normal((200, 32))
    rows[300:350] = rows[8]
    return (rows / 8).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(5000, None), (5001, []), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [0.0] * 32), (5005, [1.0, 2.0])]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")


def test_top_matches_equal_brute_force(vectors, table):
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    scores = whole @ whole.T
    found = {}
    for r in top_matches(table.filter("vec_id != 5004"), F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for query in range(0, 1500, 50):
        others = np.delete(np.arange(1500), query)
        best = others[np.lexsort((others, -scores[query, others]))][:5]
        assert sorted(found[query]) == [(k + 1, v, scores[query, v]) for k, v in enumerate(best)]
    assert set(found) == set(range(0, 1500, 50))


def test_near_vectors_equal_brute_force(spark, vectors, table):
    units = vectors.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    found = {r.vec_id: r for r in link_near_vectors(table).collect()}
    assert len(found) == 1506
    links = np.array([found[i].n_links for i in range(1500)])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.99 * (near.sum() - 1500)
    assert {found[i].component_id for i in range(300, 350)} == {8} and found[7].kept and not found[320].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in range(5000, 5006))
    assert link_near_vectors(table.limit(0)).count() == 0
