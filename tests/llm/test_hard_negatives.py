"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from idcensus.llm import hard_negatives
from idcensus.llm.hard_negatives import CoverTree, mine

ROWS = "vec_id bigint, embedding array<float>, label int"


def by_all_pairs(rows, positives=5, negatives=3):
    """The same result from every score of every pair."""
    usable = {}
    for vec_id, vec, label in rows:
        if None not in (vec_id, vec, label) and all(x is not None and np.isfinite(x) for x in vec):
            whole = [int(np.floor(float(np.float32(x)) * 256)) for x in vec]
            usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    found = []
    for anchor in (i for i in usable if i % 5 == 0):
        label, vec = usable[anchor]
        score = {i: sum(a * b for a, b in zip(vec, other)) for i, (_, other) in usable.items()}
        ranked = sorted(usable, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if usable[i][0] == label and i != anchor][:positives]:
            fits = [i for i in ranked if usable[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            found += [(anchor, positive, place, i, score[positive], score[i]) for place, i in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.fixture
def vectors():
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + random.normal(size=6) * 0.7).tolist(), int(random.integers(3))) for i in range(400)]
    # A vector that many rows share, under two labels.
    return rows + [(i, [0.5, 0.25, 1.0, 0.0, -0.5, 0.5], i % 2) for i in range(400, 560)]


def test_equals_all_pairs_in_many_blocks(spark, vectors, monkeypatch):
    for name, size in {"BLOCK_ROWS": 150, "CHUNK_ROWS": 20, "LEAF_ROWS": 8, "FAN_OUT": 4}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    found = mine(spark.createDataFrame(vectors, ROWS), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == by_all_pairs(vectors)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.6, 0.1], 2), (3, [0.6], 2),
            (4, None, 2), (5, [float("nan"), 0.0], 1), (6, [float("inf"), 0.0], 1), (7, [None, 1.0], 2),
            (None, [0.7, 0.0], 2), (8, [0.7, 0.0], None), (10, [], 1), (15, [-1.0, 0.0], 2)]
    df = spark.createDataFrame(rows, ROWS).withColumns({"query": F.lit(1), "block": F.lit(2), "place": F.lit("x")})
    assert sorted(map(tuple, mine(df, F.col("vec_id") % 5 == 0).collect())) == by_all_pairs(rows)


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], ROWS), F.col("vec_id") % 5 == 0).collect() == []


def test_tree_skips_nodes_outside_the_window(monkeypatch):
    random = np.random.default_rng(5)
    centres = np.eye(8, dtype=np.int64) * 1000
    vectors = centres[np.arange(4000) % 8] + random.integers(-20, 20, (4000, 8))
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 100)
    tree = CoverTree(np.arange(4000), np.arange(4000) % 2, vectors)
    seen = []
    points = tree.points

    class Counted:
        def __getitem__(self, rows):
            seen.append(rows.stop - rows.start)
            return points[rows]

    tree.points = Counted()
    query = centres[0].astype(float)
    _, scores, ids = tree.search(query[None], np.array([0]), False, np.array([0]), np.array([500_000]), 3)
    score = vectors @ centres[0]
    fits = [i for i in range(4000) if i % 2 == 1 and 0 <= score[i] <= 500_000]
    assert list(zip(scores.tolist(), ids.tolist())) == sorted((-int(score[i]), i) for i in fits)[:3]
    assert 0 < sum(seen) < 4000
