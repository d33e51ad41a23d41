"""Packed products and hard negatives against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import hard_negatives
from postpulse.llm.hard_negatives import mine_hard_negatives, packed_products


@pytest.mark.parametrize("size, dims, largest", [(7, 64, 150), (10, 3, 2), (5, 8, 10 ** 6), (9, 16, 10 ** 8), (1, 1, 0)])
def test_packed_products_are_exact(size, dims, largest):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-largest, largest + 1, (n, dims)) for n in (4, size))
    assert (packed_products(a.astype(float), b.astype(float)) == a @ b.T).all()


def test_negatives_lie_in_the_positives_window(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 6)
    monkeypatch.setattr(hard_negatives, "SLICE", 4)
    rng = random.Random(8)
    rows = [(k, [rng.choice([0.1, 0.4, -0.2, 0.25]) for _ in range(4)], rng.randrange(3)) for k in range(150)]  # many ties
    odd = [(200, None, 1), (210, [0.5, None, 0.1, 0.1], 1), (220, [float("nan")] * 4, 1), (230, [float("inf")] * 4, 1),
           (240, [0.4] * 4, None), (None, [0.4] * 4, 1), (0, [9.0] * 4, 2), (250, [0.4, 0.4], 1), (260, [], 0)]
    rows[0] = (0, [0.4] * 4, 1)
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:30]],
                                  "vec_id bigint, embedding array<float>, label int, rank string")
    got = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=2, negatives=3).collect()]
    known = {k: (np.floor(256 * np.pad(np.float32(v).astype(float), (0, 4 - len(v)))), label)
             for k, v, label in rows + odd[-2:]}
    wanted = []
    for anchor in (k for k in known if k % 10 == 0):
        vector, own = known[anchor]
        ranked = sorted((-int(v @ vector), k, label) for k, (v, label) in known.items() if k != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:2]:
            hard = [r for r in ranked if r[2] != own and -30 * score <= -100 * r[0] <= -90 * score][:3]
            wanted += [(anchor, positive, n, k, -score, -s) for n, (s, k, _) in enumerate(hard, 1)]
    assert sorted(got) == sorted(wanted) and wanted
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
