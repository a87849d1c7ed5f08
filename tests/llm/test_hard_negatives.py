"""Hard negatives against a comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foodlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int"


def _plain(rows, k=5):
    found = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(vector, v)), i, other)
                        for i, v, other in rows if len(v) == len(vector) and i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            inside = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:k]
            found += [(anchor, positive, r, i, -p, -n) for r, (n, i) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_against_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(12, 8))
    vectors = np.round(base[draw.integers(0, 12, 300)] + 0.2 * draw.normal(size=(300, 8)), 1) * scale  # with ties
    rows = [(i, v.tolist(), int(draw.integers(0, 3))) for i, v in enumerate(vectors)] + [(400, [1.0, 2.0], 0), (401, [1.0, 2.0], 0), (402, [1.0, 2.0], 1), (410, [0.0] * 8, 2)]
    odd = [(500, None, 1), (510, [], 1), (520, [None] * 8, 1), (530, [math.nan] * 8, 1), (540, [math.inf] * 8, 1), (550, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:20]], SCHEMA)
    got = hard_negatives.hard_negatives(df, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _plain(rows)


def test_lists_are_left_once_nothing_better_can_come():
    vectors = np.zeros((1000, 2))
    vectors[:5] = [[100, 0], [90, 5], [80, 0], [0, 70], [1, 1]]
    block = hard_negatives.SortedBlock(np.arange(1000), vectors)
    block.order = np.where(np.arange(1000)[:, None] < 500, -10 ** 9, block.order)  # reading that far would fail
    found = block.best(np.array([2.0, 1.0]), np.ones(1000, bool), [(-10 ** 6, 10 ** 6)], 3)
    assert found == [[(200, 0), (185, 1), (160, 2)]]


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0
