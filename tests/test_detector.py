import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchwatch.operators import forest as fo
from batchwatch.operators import scaling
from batchwatch.plans.walk_forward import Detector, judge


def test_average_path():
    assert list(fo.average_path([0, 1, 2])) == [0.0, 0.0, 1.0]
    m = 256
    assert fo.average_path([m])[0] == pytest.approx(2 * (math.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m)


def test_planted_outlier_ranks_first():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(150, 20))
    X[17] += 6.0
    _, scores, probe, cut, _, _ = fo.fit_and_score(X, X[17:18], fo.ForestParams(), ["m"])
    assert int(np.argmax(scores)) == 17 and probe[0] == pytest.approx(scores[17])
    assert 0 < scores.min() and scores.max() <= 1


def test_two_point_forests_accept_everything():
    X = np.array([[0.0, 1.0], [1.0, 0.0]] + [[0.5, 0.5]] * 9)
    _, scores, probe, cut, _, _ = fo.fit_and_score(X, np.array([[9.0, 9.0]]), fo.ForestParams(), [1])
    assert set(np.round(scores, 9)) == {0.5} and round(probe[0], 9) == 0.5 and cut == 0.5


def test_identical_vectors_share_scores():
    X = np.vstack([np.arange(5.0)] * 4 + [np.arange(5.0) + 1] * 4)
    _, scores, _, _, _, _ = fo.fit_and_score(X, np.zeros((0, 5)), fo.ForestParams(), [2])
    assert len(set(np.round(scores[:4], 12))) == 1 and len(set(np.round(scores[4:], 12))) == 1


def test_hand_built_tree_path_lengths():
    feature = np.full((1, 8), -1)
    split = np.zeros((1, 8))
    size = np.zeros((1, 8), dtype=int)
    feature[0, 1], split[0, 1] = 0, 0.5  # root: x0 < 0.5 goes left
    feature[0, 3], split[0, 3] = 1, 0.5  # right child splits on x1
    size[0, [1, 2, 3, 6, 7]] = [5, 2, 3, 1, 2]
    forest = fo.Forest(feature, split, size, depth_limit=2, psi=5)
    X = np.array([[0.2, 0.0], [0.8, 0.1], [0.8, 0.9]])
    assert list(fo.path_lengths(forest, X)) == [1 + 1.0, 2 + 0.0, 2 + 1.0]


def test_path_lengths_equal_a_walk_down_each_tree():
    rng = np.random.default_rng(5)
    X = np.round(rng.normal(size=(1500, 7)), 1)
    forest = fo.grow_forest(X, 300, 40, rng)

    def walk(tree: int, x: np.ndarray) -> float:
        node, depth = 1, 0
        while forest.feature[tree, node] >= 0:
            node = 2 * node + int(x[forest.feature[tree, node]] >= forest.split[tree, node])
            depth += 1
        return depth + float(fo.average_path(forest.size[tree, node]))

    some = [0, 700, 1023, 1024, 1499]
    assert list(fo.path_lengths(forest, X)[some]) == pytest.approx([np.mean([walk(t, X[i]) for t in range(40)]) for i in some], abs=1e-12)


def test_forests_grown_together_equal_forests_grown_alone():
    data = np.round(np.random.default_rng(6).normal(size=(90, 6)), 1)
    data[:, 2] = 1.0
    models = [(data[:n], data[n : n + 2], ["unit", n]) for n in (1, 2, 11, 12, 40, 85)]
    together = fo.fit_and_score_all(models, fo.ForestParams())
    for model, (forest, past, tested, cut, _, _) in zip(models, together, strict=True):
        alone = fo.fit_and_score(model[0], model[1], fo.ForestParams(), model[2])
        assert (forest.feature == alone[0].feature).all() and (forest.split == alone[0].split).all()
        assert (list(past), list(tested), cut) == (list(alone[1]), list(alone[2]), alone[3])


def test_threshold_is_existing_value():
    s = np.arange(1, 101) / 100.0
    assert fo.threshold(s, 0.01) == 0.99
    assert fo.threshold(np.array([0.3] * 7), 0.01) == 0.3
    assert fo.threshold(np.arange(1, 12) / 10, 0.01) == 1.1


def test_scaling_golden(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 10.0]), (2, [0.2, 30.0]), (3, [1.0, -5.0])], "batch_id long, features array<double>")
    bounds = scaling.bounds_arrays(scaling.history_bounds(vectors, (), warmup=2, max_history=2))
    joined = vectors.join(bounds, vectors.batch_id == bounds.model_id)
    out = {r["batch_id"]: r["s"] for r in joined.select("batch_id", scaling.scale_array(F.col("features"), F.col("lo"), F.col("hi")).alias("s")).collect()}
    assert out[2] == [0.5, 3.0]
    assert out[3] == [pytest.approx(1.0), pytest.approx(-0.75)]  # window of 2: history (1, 10), (0.2, 30)
    row = spark.createDataFrame([(1.0, -5.0)], "a double, b double").select(
        scaling.scaled_value(F.col("a"), F.lit(1.0), F.lit(1.0)).alias("a"),
        scaling.scaled_value(F.col("b"), F.lit(0.0), F.lit(10.0)).alias("b"),
    ).first()
    assert (row["a"], row["b"]) == (0.5, -0.5)


def test_bounds_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BLOCK", 4)
    rng = np.random.default_rng(5)
    data = rng.normal(size=(23, 3))
    data[5, 1] = np.nan
    rows = [(i, [None if np.isnan(v) else float(v) for v in data[i]]) for i in range(23)]
    vectors = spark.createDataFrame(rows, "batch_id long, features array<double>")
    for window in (None, 3, 6):
        got = {(r["model_id"], r["feature_idx"]): (r["lo"], r["hi"]) for r in scaling.history_bounds(vectors, (), 2, window).collect()}
        for t in range(2, 23):
            start = 0 if window is None else max(0, t - window)
            for f in range(3):
                h = data[start:t, f]
                h = h[~np.isnan(h)]
                assert got[(t, f)] == (pytest.approx(h.min()), pytest.approx(h.max()))


@pytest.mark.parametrize("window", [None, 3])
def test_bounds_get_as_many_tasks_as_vectors(spark, window):
    vectors = spark.range(0, 900, 1, 9).select(F.col("id").alias("batch_id"), F.array(*[F.col("id") * i % 11.0 for i in range(20)]).alias("features"))
    bounds = scaling.history_bounds(vectors, (), 2, window)
    assert bounds.rdd.getNumPartitions() == 9
    assert bounds.count() == 898 * 20


def test_spark_scores_equal_local_forest(spark):
    rng = np.random.default_rng(11)
    data = rng.uniform(size=(30, 4))
    vectors = spark.createDataFrame([(i, [float(v) for v in data[i]]) for i in range(30)], "batch_id long, features array<double>")
    det = Detector(warmup=11)
    names = [f"f{i}" for i in range(4)]
    out = {r["batch_id"]: r for r in judge(vectors, vectors.where("batch_id >= 11"), names, det).collect()}
    for t in (11, 20, 29):
        h = data[:t]
        lo, hi = h.min(0), h.max(0)
        _, _, probe, cut, _, _ = fo.fit_and_score((h - lo) / (hi - lo), ((data[t] - lo) / (hi - lo))[None, :], det.forest, [0, t])
        assert out[t]["score"] == pytest.approx(probe[0], abs=1e-12)
        assert out[t]["threshold"] == pytest.approx(cut, abs=1e-12)
        assert out[t]["history_size"] == t


def test_spread_forest_ranks_planted_outlier_first(spark):
    rng = np.random.default_rng(7)
    data = rng.uniform(size=(120, 6))
    data[42] = 5.0
    rows = spark.createDataFrame([(i, [float(v) for v in data[i]]) for i in range(120)], "batch_id long, x array<double>")
    a = {r["batch_id"]: r["score"] for r in fo.forest_scores(rows, fo.ForestParams()).collect()}
    b = {r["batch_id"]: r["score"] for r in fo.forest_scores(rows.repartition(5), fo.ForestParams()).collect()}
    assert set(a) == set(range(120)) and a == pytest.approx(b, abs=1e-12)
    assert max(a, key=a.get) == 42 and all(0 < v <= 1 for v in a.values())


def test_scoring_memory_does_not_grow_with_trees_times_points():
    import tracemalloc

    X = np.random.default_rng(5).normal(size=(60_000, 4))
    forest = fo.grow_forest(X, 64, 100, fo.model_rng(1, ["memory"]))
    tracemalloc.start()
    found = fo.scores(forest, X)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6  # 100 trees times 60,000 positions of 8 bytes alone take 48 MB
    assert found[:50] == pytest.approx(fo.scores(forest, X[:50]), abs=1e-12)
