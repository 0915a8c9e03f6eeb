"""Hard negatives against a version that scores all pairs, and the curve's order."""

import math

import numpy as np
import pytest

from caudal.llm import hard_negatives
from caudal.llm.hard_negatives import hilbert_keys, mine_hard_negatives


def mined_from_all_pairs(rows):
    sound = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor in sorted({i for i, *_ in sound if i % 50 == 0}):
        _, label, vector = min(r for r in sound if r[0] == anchor)
        ranked = sorted((-score(vector, v), i, l) for i, l, v in sound if i != anchor)
        for best, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -best <= 100 * -r[0] <= 95 * -best][:3]
            out += [(anchor, positive, k + 1, i, -best, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


def odd_rows():
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 9)) * 0.4
    rows = [(i, int(l), (centers[l] + rng.normal(size=9) * 0.3).astype(np.float32).tolist()) for i, l in enumerate(rng.integers(0, 6, 900))]
    rows += [(i, 1, rows[0][2]) for i in range(1000, 1400)] + [(i, 2, rows[0][2]) for i in range(1400, 1460)]
    rows += [(2000, None, rows[1][2]), (2050, 1, None), (2100, 1, [float("nan")] * 9), (2150, 1, [None] * 9), (2200, 2, [float("inf")] * 9), (2250, 3, [0.5, 0.2]), (2300, 77, rows[3][2]), (2350, 3, [])]
    return rows + [rows[50], (100, 0, rows[7][2])]


@pytest.mark.parametrize("size", [2048, 40])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ZONE_ROWS", size // 5)
    rows = odd_rows()
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, block string").repartition(4)
    found = mine_hard_negatives(frame, rows=size)
    assert sorted(map(tuple, found.collect())) == mined_from_all_pairs(rows)


def test_no_vectors(spark):
    frame = spark.createDataFrame([(50, None, [1.0])], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(frame).count() == 0


def test_curve_visits_neighbours():
    for width, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.array(np.meshgrid(*[np.arange(1 << bits)] * width)).reshape(width, -1).T
        keys = [k.tobytes() for k in hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
