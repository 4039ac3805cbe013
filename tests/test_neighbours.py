"""Judging by distance to the nearest profiles of the past."""

import math
from collections import Counter

import numpy as np
import pytest

from batchwatch.jobs import experiments
from batchwatch.operators import neighbours


def test_mean_distance_equals_plain_loops(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    draw = np.random.default_rng(5)
    history, points = draw.random((30, 4)), draw.random((7, 4))
    history[3] = history[4]  # a copy is a neighbour like any other
    nearest = lambda p, rows: np.mean(sorted(math.dist(p, h) for h in rows)[:5])
    assert neighbours.mean_distance(points, history, 5) == pytest.approx([nearest(p, history) for p in points])
    others = [nearest(h, np.delete(history, i, axis=0)) for i, h in enumerate(history)]
    assert neighbours.mean_distance(history, history, 5, own=True) == pytest.approx(others)
    assert neighbours.mean_distance(points[:1], history[:2], 5) == pytest.approx([nearest(points[0], history[:2])])
    assert np.isnan(neighbours.mean_distance(history[:1], history[:1], 5, own=True)).all()


def test_both_detectors_judge_the_same_days(spark, tiny_dir, workdir):
    found = experiments.compare_detectors(spark, tiny_dir, out_dir=f"{workdir}/a", datasets=["onlineretail"]).orderBy("day").collect()
    other = experiments.compare_detectors(spark, tiny_dir, seed=2, out_dir=f"{workdir}/b", datasets=["onlineretail"]).orderBy("day").collect()
    # Other errors leave the cut-offs as they are, and days without any keep their scores.
    assert [(r["day"], r["neighbour_threshold"]) for r in found] == [(r["day"], r["neighbour_threshold"]) for r in other]
    assert any(r["ground_truth"] for r in found) and [r["ground_truth"] for r in found] != [r["ground_truth"] for r in other]
    assert all(a["neighbour_score"] == b["neighbour_score"] for a, b in zip(found, other, strict=True) if a["ground_truth"] == b["ground_truth"] == 0)
    for s in spark.read.parquet(f"{workdir}/a/summary").collect():
        cells = Counter((r["ground_truth"], r[f"{s['detector']}_prediction"]) for r in found)
        assert (s["tn"], s["fp"], s["fn"], s["tp"]) == (cells[0, 0], cells[0, 1], cells[1, 0], cells[1, 1])
