"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tabwright.llm import hard_negatives as module
from tabwright.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, score int"


def every_negative(rows, anchors):
    """The same result by plain comparison of all rows."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = set()
    for anchor, label, vector in rows:
        if not anchors(anchor):
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor]
        scores.sort()
        for positive, mate, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            out |= {(anchor, mate, rank + 1, i, -positive, -score) for rank, (score, i, _) in enumerate(near[:3])}
    return out


def made_up_vectors(count, labels, spread, seed):
    """Vectors around one direction per label, with copies, zeros and every tenth label changed."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(labels, 12))
    rows = []
    for i in range(count):
        label = int(draw.integers(labels))
        vector = (centres[label] + spread * draw.normal(size=12)).tolist() if i % 9 else [0.0] * 12
        if i % 13 == 5:
            vector = rows[i - 3][2]
        rows.append((i, label if i % 10 else (label + 1) % labels, vector))
    return rows


def found(spark, rows, every):
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    return [tuple(r) for r in hard_negatives(table, F.col("vec_id") % every == 0).collect()]


def test_result_equals_a_comparison_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "ROW_COMPONENTS", 12 * 50)
    monkeypatch.setattr(module, "ANCHOR_COMPONENTS", 12 * 7)
    for labels, spread in ((4, 0.2), (3, 2.0)):
        rows = made_up_vectors(500, labels, spread, labels)
        result = found(spark, rows, 20)
        assert len(result) > 50 and len(set(result)) == len(result)
        assert set(result) == every_negative(rows, lambda i: i % 20 == 0)


def test_rows_that_cannot_reach_the_range_are_not_scored(spark):
    draw = np.random.default_rng(5)
    centre = np.eye(12)[0]

    def block(angles):
        values = np.array([np.cos(t) * centre + np.sin(t) * np.eye(12)[1] for t in sorted(angles)]) * 1000
        norms = np.linalg.norm(values, axis=1)
        return module.Block(np.arange(len(norms)), np.zeros(len(norms)), values, norms, np.arccos(np.clip(values @ centre / norms, -1, 1))[:, None])

    anchors, rows = block(draw.uniform(0, 3, 40)), block(draw.uniform(0, 3, 300))
    low, high = np.full(40, 400_000), np.full(40, 900_000)
    first, last = module.reachable(anchors, rows, low, high)
    scores = anchors.values @ rows.values.T
    inside = (np.arange(300) >= first[:, None]) & (np.arange(300) < last[:, None])
    assert not ((scores >= 400_000) & (scores <= 900_000) & ~inside).any()
    assert inside.mean() < 0.7


def test_odd_rows(spark):
    rows = made_up_vectors(120, 2, 0.3, 8)
    odd = [(200, None, rows[1][2]), (None, 1, rows[1][2]), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [math.nan]), (204, 0, [math.inf]), (205, 0, [1e30]), rows[3], rows[3]]
    short = [(206, 1, rows[1][2][:7]), (207, 0, [])]
    padded = [(i, label, v + [0.0] * (12 - len(v))) for i, label, v in short]
    draw = random.Random(1)
    mixed = [*rows, *odd, *short]
    draw.shuffle(mixed)
    assert set(found(spark, mixed, 10)) == every_negative([*rows, *padded], lambda i: i % 10 == 0)
    assert found(spark, [], 10) == [] and found(spark, rows[:1], 1) == [] and found(spark, odd[:1], 10) == []
