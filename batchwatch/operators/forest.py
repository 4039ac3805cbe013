"""Isolation forests for batch profiles (Liu, Ting and Zhou, ICDM 2008).

Each tree is grown on ``psi`` profiles drawn without replacement.  A node
splits on a feature drawn uniformly among the features that vary inside it,
at a point drawn uniformly between their minimum and maximum; ``x < split``
goes left.  Growth stops at one point, at identical points or at depth
``ceil(log2 psi)``.  A point's path length is its depth plus ``c(size)`` of
the leaf it reaches, and its score is ``2 ** (-mean path / c(psi))``.

Trees live in heap order (root 1, children ``2i`` and ``2i + 1``) in dense
arrays, and all trees of a forest grow level by level in one pass of
vectorised NumPy.  Spark runs one forest per model (a test batch) inside a
grouped ``applyInPandas``; the random stream of a model is seeded from the
model's key, so scores do not depend on partitioning or retries.
"""

from __future__ import annotations

import hashlib
import math
import time
from dataclasses import dataclass
from fractions import Fraction
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649
_CLIP = 1e12


@dataclass(frozen=True)
class ForestParams:
    """Detector settings: tree count, sample size, seed and contamination."""

    n_trees: int = 100
    sample_fraction: float = 0.2
    sample_size: int | None = None
    min_samples: int = 2
    seed: int = 1
    contamination: float = 0.01

    def psi(self, n: int) -> int:
        """Samples per tree for ``n`` training points."""
        if self.sample_size is not None:
            want = self.sample_size
        else:
            want = max(self.min_samples, int(self.sample_fraction * n))
        return max(1, min(want, n))


def average_path(m) -> np.ndarray:
    """``c(m)``: mean path length of an unsuccessful search among ``m`` points."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


@dataclass
class Forest:
    feature: np.ndarray  # (trees, heap) split feature, -1 at a leaf
    split: np.ndarray  # (trees, heap) split value
    size: np.ndarray  # (trees, heap) training points reaching the node
    depth_limit: int
    psi: int


_REDRAWS = 8


def _drawn(draw, rngs, owner) -> np.ndarray:
    """``draw(rng, size)`` from the random stream of each node's model; ``owner`` is in order."""
    sizes = np.bincount(owner, minlength=len(rngs)).tolist()
    return np.concatenate([draw(rng, size) for rng, size in zip(rngs, sizes, strict=True) if size])


def _pick_features(X, rows, starts, counts, rngs, owner):
    """For each node of two or more rows, a feature drawn uniformly among those that vary in it.

    A feature is drawn uniformly and redrawn while it is constant in the node
    (rejection sampling, so the choice is uniform over varying features);
    nodes still unresolved after a few draws get an exhaustive check.
    ``rows`` are places of rows in the flattened ``X``; ``owner`` is each node's
    model, whose random stream is in ``rngs``.  Returns the feature
    (-1 when nothing varies), its min and max, and each row's value of it.
    """
    n_features, flat = X.shape[1], X.ravel()
    chosen = np.full(counts.size, -1, dtype=np.int64)
    lo = np.zeros(counts.size)
    hi = np.zeros(counts.size)
    found = np.zeros(rows.size)
    pending, sizes, left, where = np.arange(counts.size), counts, rows, None
    for _ in range(_REDRAWS):
        if pending.size == 0:
            return chosen, lo, hi, found
        feature = _drawn(lambda rng, size: rng.integers(n_features, size=size), rngs, owner[pending])
        values = flat.take(np.repeat(feature, sizes) + left)
        first = np.cumsum(sizes) - sizes
        mn, mx = np.minimum.reduceat(values, first), np.maximum.reduceat(values, first)
        ok = mx > mn
        done = pending[ok]
        chosen[done], lo[done], hi[done] = feature[ok], mn[ok], mx[ok]
        again = np.flatnonzero(np.repeat(~ok, sizes))
        if where is None:
            found, where = values, again
        else:
            found[where] = values
            where = where[again]
        left, pending, sizes = left[again], pending[~ok], sizes[~ok]
    for g in pending:
        own = slice(starts[g], starts[g] + counts[g])
        block = X[rows[own] // n_features]
        bmin, bmax = block.min(axis=0), block.max(axis=0)
        varying = np.flatnonzero(bmax > bmin)
        if varying.size:
            f = varying[rngs[owner[g]].integers(varying.size)]
            chosen[g], lo[g], hi[g] = f, bmin[f], bmax[f]
            found[own] = block[:, f]
    return chosen, lo, hi, found


def grow_forest(
    X: np.ndarray, psi: int, n_trees: int, rng: np.random.Generator, sample: np.ndarray | None = None
) -> Forest:
    """Grow ``n_trees`` isolation trees on rows of ``X``, ``psi`` rows each.

    ``sample`` optionally gives each tree's rows (trees x psi indices into
    ``X``); by default they are drawn without replacement from ``rng``.
    """
    if sample is None:
        sample = _draw_samples(X.shape[0], psi, n_trees, rng)
    return grow_forests([X], [sample], [rng])[0]


def grow_forests(histories: Sequence[np.ndarray], samples: Sequence[np.ndarray], rngs: Sequence[np.random.Generator]) -> list[Forest]:
    """Grow one forest per history, all in one pass, each as if it were grown alone.

    ``samples`` gives each forest's rows (trees x psi), as many trees for all.
    """
    X = histories[0] if len(histories) == 1 else np.vstack(histories)
    n_features, n_trees = X.shape[1], samples[0].shape[0]
    psis = np.array([sample.shape[1] for sample in samples])
    limits = np.array([math.ceil(math.log2(psi)) for psi in psis.tolist()])
    deepest = int(limits.max())
    heap = 2 ** (deepest + 1)
    feature = np.full((len(samples) * n_trees, heap), -1, dtype=np.int32)
    split = np.zeros(feature.shape, dtype=np.float64)
    size = np.zeros(feature.shape, dtype=np.int32)
    before = np.cumsum([0, *(history.shape[0] for history in histories[:-1])])
    # Rows stay gathered by node, nodes in heap order; a node is its place in the flattened forest.
    # A node of one row is a leaf, and its row is left out.
    row = np.concatenate([(sample.ravel() + n) * n_features for sample, n in zip(samples, before, strict=True) if sample.shape[1] > 1] or [before[:0]])
    nodes = np.arange(feature.shape[0]) * heap + 1
    counts = np.repeat(psis, n_trees)
    for depth in range(deepest + 1):
        size.ravel()[nodes] = counts
        if depth == deepest or nodes.size == 0:
            break
        many, owner = counts > 1, nodes // (n_trees * heap)
        if depth in limits:
            # Shallower forests are complete.
            growing = limits[owner] > depth
            row = row[np.repeat(growing[many], counts[many])]
            nodes, counts, many, owner = nodes[growing], counts[growing], many[growing], owner[growing]
            if nodes.size == 0:
                break
        nodes, counts = nodes[many], counts[many]
        chosen, lo, hi, x = _pick_features(X, row, np.cumsum(counts) - counts, counts, rngs, owner[many])
        at = lo + _drawn(lambda rng, size: rng.random(size), rngs, owner)[many] * (hi - lo)
        inner = chosen >= 0
        if not inner.all():
            kept = np.repeat(inner, counts)
            row, x = row[kept], x[kept]
            nodes, counts, chosen, at = nodes[inner], counts[inner], chosen[inner], at[inner]
        if nodes.size == 0:
            break
        feature.ravel()[nodes] = chosen
        split.ravel()[nodes] = at
        right = x >= np.repeat(at, counts)
        n_right = np.add.reduceat(right, np.cumsum(counts) - counts, dtype=np.int64)
        sides = np.stack([counts - n_right, n_right], axis=1)
        # Each node's rows are dealt to its two children, the left one first.
        room = np.where(sides > 1, sides, 0)
        starts = (np.cumsum(room) - room.ravel()).reshape(room.shape)
        dealt = np.empty(room.sum(), dtype=row.dtype)
        for side, own in enumerate((np.flatnonzero(~right), np.flatnonzero(right))):
            own = own[np.repeat(sides[:, side] > 1, sides[:, side])]
            held = room[:, side]
            dealt[np.arange(own.size) + np.repeat(starts[:, side] - (np.cumsum(held) - held), held)] = row[own]
        row = dealt
        children = nodes + nodes % heap
        nodes, counts = np.stack([children, children + 1], axis=1).ravel(), sides.ravel()
        nodes, counts = nodes[counts > 0], counts[counts > 0]
    forests = []
    for i, (limit, psi) in enumerate(zip(limits.tolist(), psis.tolist(), strict=True)):
        own = (slice(i * n_trees, (i + 1) * n_trees), slice(2 ** (limit + 1)))
        forests.append(Forest(feature[own], split[own], size[own], limit, psi))
    return forests


_BLOCK = 1 << 18
"""Draws held at a time, so that memory does not grow with trees times profiles."""


def _draw_samples(n: int, psi: int, n_trees: int, rng: np.random.Generator) -> np.ndarray:
    """For each tree, ``psi`` of ``n`` rows drawn without replacement, in no order."""
    sample = np.empty((n_trees, psi), dtype=np.int64)
    step = max(1, _BLOCK // n)
    for at in range(0, n_trees, step):
        draws = rng.random((min(step, n_trees - at), n))
        sample[at : at + step] = np.argpartition(draws, psi - 1, axis=1)[:, :psi]
    return sample


_ROWS, _PLACES = 1 << 10, 1 << 15
"""Profiles, and their places in trees, that are followed at a time, so that both stay in a core's cache."""


def path_lengths(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Mean path length of each row of ``X`` over the forest's trees."""
    n_trees, heap = forest.feature.shape
    inner = forest.feature >= 0
    # Nothing reaches a leaf's split, so each row goes on to the left until the
    # deepest level, where the leaf's path length waits for it.
    feature, split = np.where(inner, forest.feature, 0).astype(np.intp).ravel(), np.where(inner, forest.split, np.inf).ravel()
    tree, leaf = np.nonzero((forest.size > 0) & ~inner)
    depth = np.frexp(leaf)[1] - 1
    # What is left to go at each leaf depends on its size alone.
    rest = average_path(np.arange(forest.size.max() + 1))
    lengths = np.zeros((n_trees, heap))
    lengths[tree, leaf << (forest.depth_limit - depth)] = depth + rest[forest.size[tree, leaf]]
    lengths = lengths.ravel()
    out = np.empty(X.shape[0])
    for at in range(0, X.shape[0], _ROWS):
        block = X[at : at + _ROWS]
        flat, starts = block.ravel(), np.arange(block.shape[0]) * X.shape[1]
        found = np.empty((n_trees, block.shape[0]))
        step = max(1, _PLACES // block.shape[0])
        for first in range(0, n_trees, step):
            before = (np.arange(first, min(first + step, n_trees)) * heap)[:, None]
            place = np.repeat(before + 1, block.shape[0], axis=1)
            for _ in range(forest.depth_limit):
                right = flat.take(feature.take(place) + starts) >= split.take(place)
                place += place - before
                place += right
            found[first : first + step] = lengths.take(place)
        out[at : at + _ROWS] = found.mean(axis=0)
    return out


def scores(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Anomaly scores in (0, 1]; higher is more unusual."""
    norm = float(average_path(forest.psi))
    if norm <= 0:
        return np.ones(X.shape[0])
    return np.power(2.0, -path_lengths(forest, X) / norm)


def threshold(training_scores: np.ndarray, contamination: float) -> float:
    """Smallest training score with at least ``1 - contamination`` of scores at or below it."""
    s = np.sort(np.asarray(training_scores, dtype=np.float64))
    n = s.size
    if n == 0:
        return float("nan")
    keep = 1 - Fraction(repr(contamination))
    k = math.ceil(keep * n)
    return float(s[max(k, 1) - 1])


def model_rng(seed: int, key: Sequence) -> np.random.Generator:
    """Random stream of one model, fixed by the seed and the model's key."""
    digest = hashlib.blake2b("|".join(map(str, (seed, *key))).encode(), digest_size=16).digest()
    return np.random.default_rng(np.random.SeedSequence([int.from_bytes(digest, "little")]))


def prepare(X) -> np.ndarray:
    """Stack feature arrays into a float matrix; NaN reads as 0.5, infinities are clipped."""
    M = np.vstack([np.asarray(v, dtype=np.float64) for v in X]) if len(X) else np.zeros((0, 0))
    return np.clip(np.nan_to_num(M, nan=0.5, posinf=_CLIP, neginf=-_CLIP), -_CLIP, _CLIP)


def fit_and_score(history: np.ndarray, probes: np.ndarray, params: ForestParams, key: Sequence):
    """Fit a forest on ``history``; score history and probes; time both parts."""
    return fit_and_score_all([(history, probes, key)], params)[0]


def fit_and_score_all(models: Sequence[tuple[np.ndarray, np.ndarray, Sequence]], params: ForestParams) -> list[tuple]:
    """:func:`fit_and_score` of several (history, probes, key), whose forests grow in one pass and share its time."""
    start = time.perf_counter()
    rngs = [model_rng(params.seed, key) for _, _, key in models]
    sizes = [history.shape[0] for history, _, _ in models]
    samples = [_draw_samples(n, params.psi(n), params.n_trees, rng) for n, rng in zip(sizes, rngs, strict=True)]
    forests = grow_forests([history for history, _, _ in models], samples, rngs)
    grown = (time.perf_counter() - start) / len(models)
    out = []
    for forest, (history, probes, _) in zip(forests, models, strict=True):
        start = time.perf_counter()
        train_scores = scores(forest, history)
        cut = threshold(train_scores, params.contamination)
        fitted = time.perf_counter()
        probe_scores = scores(forest, probes) if probes.shape[0] else np.zeros(0)
        done = time.perf_counter()
        out.append((forest, train_scores, probe_scores, cut, grown + fitted - start, done - fitted))
    return out


def spread_models(inputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by model into a fixed number of partitions.

    Forest inputs are small per byte but costly per model, so adaptive
    execution would otherwise coalesce them into a few tasks.  A fixed count
    keeps every task slot busy; the grouped function reuses this partitioning.
    """
    spark = inputs.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return inputs.repartition(parts, *keys)


def flag(score_col: str = "score", threshold_col: str = "threshold"):
    """1 when the score, rounded to 9 decimals, is above the rounded threshold."""
    return F.when(F.round(F.col(score_col), 9) > F.round(F.col(threshold_col), 9), 1).otherwise(0)


def scale_matrix(X: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Min-max scale rows of ``X``; 0.5 where the value or bounds are unknown or constant."""
    with np.errstate(invalid="ignore", divide="ignore"):
        out = (X - lo) / (hi - lo)
    unknown = np.isnan(X) | np.isnan(lo) | np.isnan(hi) | (hi == lo)
    return np.clip(np.where(unknown, 0.5, out), -_CLIP, _CLIP)


TREES_PER_GROUP = 10


def forest_scores(rows: DataFrame, params: ForestParams, key: Sequence = (0,), features_col: str = "x") -> DataFrame:
    """Fit one forest on all ``rows`` and score every row, spread over tasks.

    For a forest whose training set is a whole table: each tree's sample is
    the ``psi`` rows with the smallest keyed draws for that tree (chosen in
    Spark), trees grow in groups of ``TREES_PER_GROUP`` that receive only
    their own samples, and each group scores every row with its trees; path
    lengths are summed per row across groups.  Returns batch_id and score.
    """
    from batchwatch.functions.keyed_random import keyed_uniform
    from batchwatch.operators.corrupt import flag_smallest

    spark = rows.sparkSession
    n = rows.count()
    psi = params.psi(n)
    groups = -(-params.n_trees // TREES_PER_GROUP)
    cand = rows.select(
        "batch_id", F.explode(F.sequence(F.lit(0), F.lit(params.n_trees - 1))).alias("tree_id")
    ).select(
        "batch_id", "tree_id", F.lit(psi).alias("_k"), F.lit(n).alias("_n"),
        keyed_uniform(params.seed, "tree-sample", *[F.lit(k) for k in key], F.col("tree_id"), F.col("batch_id")).alias("_u"),
    )
    picked = flag_smallest(cand, ["tree_id"], "_u", ["batch_id"], "_k", "_n", "_take").where("_take")
    sample = picked.select("tree_id", "batch_id").join(rows.select("batch_id", features_col), "batch_id").select(
        (F.col("tree_id") / F.lit(TREES_PER_GROUP)).cast("int").alias("_grp"), "tree_id", "batch_id", features_col
    )
    targets = rows.select("batch_id", features_col, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_grp"))
    schema = T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("path_sum", T.DoubleType()),
        T.StructField("n_trees", T.IntegerType()),
    ])

    def run(train: pd.DataFrame, score: pd.DataFrame) -> pd.DataFrame:
        if train.empty or score.empty:
            return pd.DataFrame(columns=schema.fieldNames())
        train = train.sort_values(["tree_id", "batch_id"], kind="stable")
        X = prepare(train[features_col].tolist())
        tree_ids = train["tree_id"].to_numpy()
        trees = np.unique(tree_ids)
        idx = np.arange(len(train))
        sample = np.vstack([idx[tree_ids == t] for t in trees])
        rng = model_rng(params.seed, [*key, "trees", int(train["_grp"].iloc[0])])
        forest = grow_forest(X, sample.shape[1], len(trees), rng, sample)
        forest = Forest(forest.feature, forest.split, forest.size, forest.depth_limit, psi)
        S = prepare(score[features_col].tolist())
        paths = path_lengths(forest, S) * len(trees)
        return pd.DataFrame({"batch_id": score["batch_id"].to_numpy(), "path_sum": paths, "n_trees": len(trees)})

    sample = sample.select(*[F.col(c).alias(c) for c in sample.columns])
    targets = targets.select(*[F.col(c).alias(c) for c in targets.columns])
    left = spread_models(sample, ["_grp"]).groupBy("_grp")
    right = spread_models(targets, ["_grp"]).groupBy("_grp")
    paths = left.cogroup(right).applyInPandas(run, schema)
    norm = float(average_path(psi)) if psi > 1 else 0.0
    mean_path = F.sum("path_sum") / F.sum("n_trees")
    score = F.pow(F.lit(2.0), -mean_path / F.lit(norm)) if norm > 0 else F.lit(1.0)
    return paths.groupBy("batch_id").agg(score.alias("score"))
