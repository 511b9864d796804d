"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining


def brute_force(rows, every):
    whole = {}
    for i, x, label in rows:
        if None not in (i, x, label) and all(v is not None and math.isfinite(v) for v in x):
            row = (label, [math.floor(256 * v) for v in x])
            whole[i] = min(whole.get(i, row), row)
    out = []
    for a, (own, x) in whole.items():
        if a % every == 0:
            scored = sorted((-sum(p * q for p, q in zip(x, y)), i, label) for i, (label, y) in whole.items())
            for p, i, _ in [s for s in scored if s[2] == own and s[1] != a][:5]:
                window = [(s, j) for s, j, label in scored if label != own and 80 * -p <= 100 * -s <= 100 * -p]
                out += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(window[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [1, 5])
def test_equal_to_scoring_every_pair(spark, monkeypatch, blocks):
    """Coarse values give many ties; some rows are unusable, shorter or repeated."""
    monkeypatch.setattr(mining, "ROWS_PER_BLOCK", -(-900 // blocks))
    monkeypatch.setattr(mining, "ANCHORS_PER_GROUP", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(900):
        label = int(min(rng.integers(0, 9), 5))
        x = np.round(centres[label] * 0.5 + rng.normal(size=8), 1) * (i % 50 != 10)
        rows.append((i, x.tolist(), label))
    rows += [rows[3], rows[20], (30, [9.0] * 8, 0), (None, [1.0] * 8, 1), (1000, None, 1), (1010, [1.0] * 8, None),
             (1020, [1.0] * 7 + [None], 1), (1030, [math.nan] * 8, 1), (1040, [math.inf] * 8, 1), (1050, [2.0] * 5, 1), (1060, [], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    got = mining.hard_negatives(table, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_search_stops_early():
    """A few vectors stand out, so most of the block is never scored."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-5, 6, size=(5000, 4))
    vectors[:20] *= 100
    block, scored = mining.SortedLists(np.arange(5000), vectors), []
    block.vectors = type("Counting", (), {"__getitem__": lambda _, rows: scored.append(len(rows)) or vectors[rows]})()
    anchor = vectors[0]
    (rows, scores), = block.search(anchor, np.ones(5000, bool), np.array([-10 ** 9]), np.array([10 ** 9]), 5)
    assert sorted((vectors @ anchor).tolist())[-5:] == sorted(scores.tolist())
    assert sum(scored) < 1000


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(none, F.col("id") % 100 == 0).collect() == []
