"""Approximate nearest neighbours against all cosines, on made-up vectors."""

from math import inf, nan

import numpy as np
from pyspark.sql import functions as F

from trawler.llm.multi_index import MultiIndex, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, rank int"


def search(spark, rows, **options):
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 50 == 0, **options).collect()
    answers = {}
    for row in sorted(found):
        answers.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(answers[row.query_id])
    return answers


def test_recall_and_exact_scores(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((30, 12))
    vectors = centres[random.integers(0, 30, 6000)] + 0.4 * random.standard_normal((6000, 12))
    answers = search(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 6000, 50):
        cosine = units @ units[query]
        cosine[query] = -inf
        ids, scores = zip(*answers[query], strict=True)
        assert np.allclose(scores, cosine[list(ids)], atol=1e-12) and list(scores) == sorted(scores, reverse=True)
        hits += len({*ids} & {*np.argsort(-cosine)[:5].tolist()})
    assert hits / (5 * len(answers)) >= 0.9 and len(answers) == 120


def test_copies_odd_rows_and_other_lengths(spark):
    rows = [(i, [1.0, 2.0, 3.0], 0) for i in range(40, 5040)] + [(50, [1.0, 2.0, 3.0], 0)]
    rows += [(1, None, 0), (2, [], 0), (3, [0.0, 0.0, 0.0], 0), (4, [nan, 1.0, 1.0], 0), (5, [inf, 1.0, 1.0], 0),
             (None, [1.0, 2.0, 3.0], 0), (6000, [1.0, 1.0], 0), (6001, [1e-200, 0.0], 0), (6050, [5.0], 0)]
    answers = search(spark, rows)
    assert [vec_id for vec_id, _ in answers[50]] == [40, 41, 42, 43, 44]  # ties go to the smaller id
    assert [vec_id for vec_id, _ in answers[5000]] == [40, 41, 42, 43, 44]
    assert answers[6000] == [(6001, answers[6000][0][1])] and abs(answers[6000][0][1] - 0.5 ** 0.5) < 1e-15
    assert 6050 not in answers


def test_no_vectors(spark):
    assert search(spark, []) == {}


def test_walk_takes_the_nearest_cells():
    random = np.random.default_rng(1)
    index = MultiIndex(np.zeros((9, 1)), np.zeros((7, 1)))
    index.first[1:] = np.cumsum(random.integers(0, 4, 63))
    for rows in (1, 10, 60, 1000):
        left, right = random.random(9), random.random(7)
        order = np.argsort((left[:, None] + right).ravel())
        seen = np.cumsum(np.diff(index.first)[order])
        upto = min(np.searchsorted(seen, rows) + 1, 63)
        assert set(np.flatnonzero(index.walk(left, right, rows))) == set(order[:upto])
