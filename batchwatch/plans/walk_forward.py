"""Walk-forward validation: judge each batch against the batches before it.

Batch ``t`` (from the warm-up on) is judged by a model fitted on the clean
profiles of batches ``t-W .. t-1`` (all earlier ones by default): features
are min-max scaled with that history's bounds, an isolation forest is grown
on the scaled history, and the batch is flagged when its score is above the
cut-off of the top ``contamination`` share of training scores.

Instead of a loop over steps, every model of every series is judged in one
job: each profile is sent to the chunks of consecutive models whose history
holds it, and each chunk's group takes every model's history slice, bounds,
scaling and forest in turn.  The job count does not grow with the number of
batches.  Profiles are computed once and checkpointed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from typing import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwatch.operators import corrupt, scaling
from batchwatch.operators.batching import gather_batches, span_aggregates, span_columns
from batchwatch.operators.corrupt import Corruption
from batchwatch.operators.forest import ForestParams, fit_and_score, fit_and_score_all, flag, grow_forest, model_rng, scale_matrix, spread_models, threshold
from batchwatch.operators.neighbours import measure
from batchwatch.operators.profile import ProfileSpec, feature_vector, profile_wide
from batchwatch.session import materialize


@dataclass(frozen=True)
class Detector:
    """How each batch is judged: warm-up, history window and forest settings.

    ``levels`` are further contaminations whose cut-offs are read off the same
    training scores.  With ``neighbours``, batches are judged by their distance
    to that many nearest profiles of the past instead of by a forest.
    """

    warmup: int = 11
    max_history: int | None = None
    forest: ForestParams = field(default_factory=ForestParams)
    levels: tuple[float, ...] = ()
    neighbours: int | None = None


@dataclass(frozen=True)
class Experiment:
    """A backtest: detector plus error injection into tested batches."""

    detector: Detector = field(default_factory=Detector)
    corruption: Corruption = field(default_factory=lambda: Corruption(error_types=(0, 1, 2, 3)))
    inject: bool = True
    exact_distinct: bool = False


def _no_models() -> Column:
    return F.array().cast(T.ArrayType(T.LongType()))


def history_pairs(
    vectors: DataFrame,
    series_cols: Sequence[str] = (),
    warmup: int = 11,
    max_history: int | None = None,
) -> DataFrame:
    """Each history batch paired with every model it trains, as ``model_id``.

    ``vectors`` has series columns and ``batch_id``; models run up to the
    series' last batch.
    """
    series = list(series_cols)
    if series:
        last = vectors.groupBy(*series).agg(F.max("batch_id").alias("_last"))
        keyed = vectors.join(last, series)
    else:
        # One series: its last batch is a single number.
        last_batch = vectors.agg(F.max("batch_id")).first()[0]
        keyed = vectors.withColumn("_last", F.lit(-1 if last_batch is None else last_batch).cast("long"))
    start = F.greatest(F.col("batch_id") + 1, F.lit(warmup))
    end = F.col("_last") if max_history is None else F.least(F.col("batch_id") + max_history, F.col("_last"))
    models = F.when(start <= end, F.sequence(start, end)).otherwise(_no_models())
    return keyed.withColumn("model_id", F.explode(models)).drop("_last")


MODELS_PER_GROUP = 16


def _history_chunks(batch_id: Column, first_chunk: Column, last_chunk: Column, max_history: int | None) -> Column:
    """Chunks of models (``model_id div MODELS_PER_GROUP``) whose history holds ``batch_id``."""
    first = F.greatest(((batch_id + 1) / F.lit(MODELS_PER_GROUP)).cast("long"), first_chunk)
    last = last_chunk if max_history is None else F.least(
        ((batch_id + max_history) / F.lit(MODELS_PER_GROUP)).cast("long"), last_chunk
    )
    return F.when(first <= last, F.sequence(first, last)).otherwise(_no_models())


def judge(
    clean_vectors: DataFrame,
    test_vectors: DataFrame,
    feature_names: Sequence[str],
    detector: Detector,
    series_cols: Sequence[str] = (),
    probe_cols: Sequence[str] = (),
    emit_history: bool = False,
) -> DataFrame:
    """Score and flag test vectors against the clean history of their series.

    ``clean_vectors``: series columns, ``batch_id``, ``features``.
    ``test_vectors``: series and probe columns, ``batch_id`` (the model) and
    ``features``; several probes may share one model, history and forest.
    Returns one row per test vector with score, threshold, prediction,
    history size, constant-feature violations, missing features, the
    cut-offs of the detector's further levels and the forest's fit and scoring
    seconds.  With ``emit_history`` the history
    batches of every model are returned too, scored by that model's forest
    (``is_test`` false).

    Models are grouped in chunks of consecutive batches of one series; each
    chunk receives, once, the history its latest model needs, so history
    rows are copied per chunk rather than per model.  Inside the group every
    model takes its own history slice, bounds and scaling.
    """
    history, tests, series = chunk_inputs(clean_vectors, test_vectors, detector, series_cols, probe_cols)
    scored = judge_chunks(
        history, tests, [*series, "_chunk"], series, list(probe_cols), feature_names, detector, emit_history
    )
    if not emit_history:
        scored = scored.where(F.col("is_test"))
    extra = ["model_id", "is_test"] if emit_history else []
    return scored.select(
        *series_cols, *probe_cols, *extra, "batch_id", "score", "threshold", flag().alias("prediction"), "level_thresholds",
        "history_size", "n_constant_violations", "violated_features", "n_missing_features", "missing_features",
        F.col("train_seconds").alias("train_time"), F.col("test_seconds").alias("test_time"),
        (F.col("train_seconds") + F.col("test_seconds")).alias("total_time"),
    )


def chunk_inputs(
    clean_vectors: DataFrame,
    test_vectors: DataFrame,
    detector: Detector,
    series_cols: Sequence[str] = (),
    probe_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """History and test rows keyed by chunk of models, and the series columns used.

    A single run gets a constant series column so every model key has the
    same shape.
    """
    series = list(series_cols)
    single = not series
    if single:
        series = ["_series"]
        clean_vectors = clean_vectors.withColumn("_series", F.lit(0))
        test_vectors = test_vectors.withColumn("_series", F.lit(0))
    tests = test_vectors.where(F.col("batch_id") >= detector.warmup).select(
        *series, *probe_cols, "batch_id", "features",
        (F.col("batch_id") / F.lit(MODELS_PER_GROUP)).cast("long").alias("_chunk"),
    )
    if single:
        # One series: its range of judged chunks is two numbers, so no join is needed.
        first_chunk, last_chunk = tests.agg(F.min("_chunk"), F.max("_chunk")).first()
        keyed = clean_vectors.withColumn("_first", F.lit(first_chunk or 0).cast("long"))
        keyed = keyed.withColumn("_last", F.lit(-1 if last_chunk is None else last_chunk).cast("long"))
    else:
        judged = tests.groupBy(*series).agg(F.min("_chunk").alias("_first"), F.max("_chunk").alias("_last"))
        keyed = clean_vectors.join(judged, series)
    history = keyed.select(
        *series, "batch_id", "features",
        F.explode(_history_chunks(F.col("batch_id"), F.col("_first"), F.col("_last"), detector.max_history)).alias("_chunk"),
    )
    return history, tests, series


NODE_FIELDS = [
    T.StructField("model_id", T.LongType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature_idx", T.IntegerType()),
    T.StructField("split", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("psi", T.IntegerType()),
]


def fit_nodes(
    clean_vectors: DataFrame,
    models: DataFrame,
    detector: Detector,
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """The fitted forest of every model as a node table.

    The forests are exactly those :func:`judge` scores: same history slice,
    scaling and random stream.  One row per reached node: tree, heap node id,
    depth, split feature and value (NULL at a leaf) and training points.
    """
    history, tests, series = chunk_inputs(clean_vectors, models, detector, series_cols)
    keys = [*series, "_chunk"]
    key_fields = [f for f in tests.schema.fields if f.name in set(series_cols)]
    schema = T.StructType(key_fields + NODE_FIELDS)
    params, window = detector.forest, detector.max_history

    def run(hist: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
        if test.empty:
            return pd.DataFrame(columns=schema.fieldNames())
        hist = hist.sort_values("batch_id", kind="stable")
        ids = hist["batch_id"].to_numpy()
        H = _matrix(hist["features"].tolist())
        parts = []
        for t in sorted(set(int(b) for b in test["batch_id"])):
            keep = (ids < t) if window is None else ((ids < t) & (ids >= t - window))
            Ht = H[keep]
            with np.errstate(all="ignore"):
                lo, hi = np.nanmin(Ht, axis=0), np.nanmax(Ht, axis=0)
            key = [test[k].iloc[0] for k in series] + [t]
            forest = grow_forest(
                scale_matrix(Ht, lo, hi), params.psi(Ht.shape[0]), params.n_trees, model_rng(params.seed, key)
            )
            tree_idx, node_idx = np.nonzero(forest.size > 0)
            feat = forest.feature[tree_idx, node_idx]
            leaf = feat < 0
            part = pd.DataFrame({k: test[k].iloc[0] for k in series_cols}, index=range(tree_idx.size))
            part["model_id"] = t
            part["tree_id"] = tree_idx.astype(np.int32)
            part["node_id"] = node_idx.astype(np.int64)
            part["depth"] = np.floor(np.log2(node_idx)).astype(np.int32)
            part["feature_idx"] = pd.array(np.where(leaf, 0, feat), dtype="Int32")
            part.loc[leaf, "feature_idx"] = pd.NA
            part["split"] = np.where(leaf, np.nan, forest.split[tree_idx, node_idx])
            part["size"] = forest.size[tree_idx, node_idx]
            part["psi"] = np.int32(forest.psi)
            parts.append(part)
        return pd.concat(parts, ignore_index=True)[schema.fieldNames()]

    history = history.select(*[F.col(f"`{c}`").alias(c) for c in history.columns])
    tests = tests.select(*[F.col(f"`{c}`").alias(c) for c in tests.columns])
    left = spread_models(history, keys).groupBy(*keys)
    right = spread_models(tests, keys).groupBy(*keys)
    return left.cogroup(right).applyInPandas(run, schema)


DECIMALS = 9
"""Features enter models rounded, so that no split hangs on the order in which rows were summed."""


def _matrix(values) -> np.ndarray:
    rows = [np.asarray(row, dtype=np.float64) for row in values]  # None reads as NaN
    return np.round(np.vstack(rows), DECIMALS) if rows else np.zeros((0, 0))


ROWS_TOGETHER = 4096
"""Profiles in histories from which forests start to grow; short histories are grown together, as calls cost them more than rows."""


def _measured(models: Iterable[tuple], detector: Detector) -> Iterator[tuple]:
    """Each model's description with its training and probe scores, cut-off and seconds.

    ``models`` are pairs of a description and the model's (history, probes, key).
    """
    if detector.neighbours is not None:
        for about, (past, tested, _) in models:
            yield about, measure(past, tested, detector.neighbours, detector.forest.contamination)
        return
    waiting: list[tuple] = []

    def fitted() -> Iterator[tuple]:
        found = fit_and_score_all([model for _, model in waiting], detector.forest) if waiting else []
        return zip([about for about, _ in waiting], [result[1:] for result in found], strict=True)

    for model in models:
        waiting.append(model)
        if sum(past.shape[0] for _, (past, _, _) in waiting) >= ROWS_TOGETHER:
            yield from fitted()
            waiting = []
    yield from fitted()


def judge_chunks(
    history: DataFrame,
    tests: DataFrame,
    group_cols: Sequence[str],
    series_cols: Sequence[str],
    probe_cols: Sequence[str],
    feature_names: Sequence[str],
    detector: Detector,
    emit_history: bool = False,
) -> DataFrame:
    """Cogroup history and test rows by chunk and judge every model of the chunk."""
    keys = list(group_cols)
    key_fields = [f for f in tests.schema.fields if f.name in set(series_cols)]
    probe_fields = [tests.schema[c] for c in probe_cols]
    schema = T.StructType(
        key_fields + probe_fields + [
            T.StructField("model_id", T.LongType()),
            T.StructField("is_test", T.BooleanType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("level_thresholds", T.ArrayType(T.DoubleType())),
            T.StructField("history_size", T.IntegerType()),
            T.StructField("n_constant_violations", T.IntegerType()),
            T.StructField("violated_features", T.ArrayType(T.StringType())),
            T.StructField("n_missing_features", T.IntegerType()),
            T.StructField("missing_features", T.ArrayType(T.StringType())),
            T.StructField("train_seconds", T.DoubleType()),
            T.StructField("test_seconds", T.DoubleType()),
        ]
    )
    names = np.array(list(feature_names), dtype=object)
    window, levels = detector.max_history, detector.levels
    series = list(series_cols)

    def run(hist: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
        if test.empty:
            return pd.DataFrame(columns=schema.fieldNames())
        hist = hist.sort_values("batch_id", kind="stable")
        ids = hist["batch_id"].to_numpy()
        H = _matrix(hist["features"].tolist())
        out = []

        def prepared(t: int, probes: pd.DataFrame) -> tuple:
            keep = (ids < t) if window is None else ((ids < t) & (ids >= t - window))
            Ht = H[keep]
            P = _matrix(probes["features"].tolist())
            with np.errstate(all="ignore"):
                lo = np.nanmin(Ht, axis=0) if Ht.size else np.full(P.shape[1], np.nan)
                hi = np.nanmax(Ht, axis=0) if Ht.size else np.full(P.shape[1], np.nan)
            key = [probes[k].iloc[0] for k in series] + [t]
            return (t, probes, keep, P, lo, hi), (scale_matrix(Ht, lo, hi), scale_matrix(P, lo, hi), key)

        models = (prepared(int(t), probes) for t, probes in test.groupby("batch_id", sort=True))
        for (t, probes, keep, P, lo, hi), (train_scores, probe_scores, cut, fit_s, test_s) in _measured(models, detector):
            cuts = [threshold(train_scores, level) for level in levels]
            constant = ~np.isnan(lo) & (lo == hi)
            n_hist = int(keep.sum())
            first = probes.iloc[0]
            if emit_history:
                for b, sc in zip(ids[keep], train_scores):
                    out.append(
                        [*(first[k] for k in series), *(None for _ in probe_cols), t, False, int(b), float(sc),
                         cut, cuts, n_hist, None, None, None, None, fit_s, test_s]
                    )
            for i, (_, row) in enumerate(probes.iterrows()):
                x = P[i]
                violated = constant & (np.isnan(x) | (x != lo))
                missing = np.isnan(x)
                out.append(
                    [*(row[k] for k in series), *(row[c] for c in probe_cols), t, True, t, float(probe_scores[i]), cut, cuts,
                     n_hist, int(violated.sum()), list(names[violated]), int(missing.sum()),
                     list(names[missing]), fit_s, test_s]
                )
        return pd.DataFrame(out, columns=schema.fieldNames())

    # Fresh column identities: both sides may come from the same profiles.
    history = history.select(*[F.col(f"`{c}`").alias(c) for c in history.columns])
    tests = tests.select(*[F.col(f"`{c}`").alias(c) for c in tests.columns])
    left = spread_models(history, keys).groupBy(*keys)
    right = spread_models(tests, keys).groupBy(*keys)
    return left.cogroup(right).applyInPandas(run, schema)


def timed_copy(profiles: DataFrame) -> DataFrame:
    """Compute ``profiles`` once and share the seconds it took out by rows, as ``profile_seconds``."""
    start = time.perf_counter()
    profiles = materialize(profiles)
    took = time.perf_counter() - start
    n_rows = profiles.agg(F.sum("n_rows")).first()[0] or 1
    return profiles.withColumn("profile_seconds", F.col("n_rows") * F.lit(took / n_rows))


def profile_batches(
    batched: DataFrame,
    spec: ProfileSpec,
    series_cols: Sequence[str] = (),
    exact_distinct: bool = False,
    time_col: str | None = None,
    position: Column | None = None,
    fixed_size: bool = False,
) -> DataFrame:
    """Clean profile of every batch (checkpointed): ids, n_rows, span, features, profile_seconds.

    With ``fixed_size``, each numbered batch is short and is gathered whole in one task.
    """
    if fixed_size:
        batched = gather_batches(batched)
    extra = []
    if time_col is not None:
        pos = position if position is not None else F.col("row_idx")
        first, last = span_aggregates(time_col, pos)
        extra = [("first_ts", first), ("last_ts", last)]
    wide = profile_wide(batched, spec, [*series_cols, "batch_id"], exact_distinct, extra, gathered=fixed_size)
    cols = [*series_cols, "batch_id", "n_rows"]
    if time_col is not None:
        cols += ["first_ts", "last_ts", *span_columns(F.col("first_ts"), F.col("last_ts"))]
    return timed_copy(wide.select(*cols, feature_vector(spec).alias("features")))


def corrupted_vectors(
    batched: DataFrame,
    plan: DataFrame,
    spec: ProfileSpec,
    cfg: Corruption,
    series_cols: Sequence[str] = (),
    run_cols: Sequence[str] = (),
    row_keys: Sequence[str] = ("row_idx",),
    max_group_rows: int | None = None,
    exact_distinct: bool = False,
) -> DataFrame:
    """Profiles of the planned corrupted batches after injection (checkpointed)."""
    keys = [*series_cols, "batch_id"]
    bad = plan.where(F.col("ground_truth") == 1).select(*keys, *run_cols, "error_type", "n_corrupt", "n_rows")
    rows = batched.join(bad, keys)
    # Injection reads the flagged rows three times (chosen rows, the rest and
    # batch statistics) and the profile reads its input twice: keep both.
    chosen = corrupt.choose_rows(rows, cfg, [*series_cols, *run_cols], row_keys, max_group_rows).persist()
    injected = corrupt.inject(chosen, spec.numeric, spec.text, cfg, [*series_cols, *run_cols], row_keys).persist()
    wide = profile_wide(injected, spec, [*series_cols, *run_cols, "batch_id"], exact_distinct)
    out = timed_copy(wide.select(*series_cols, *run_cols, "batch_id", "n_rows", feature_vector(spec).alias("features"))).drop("n_rows")
    injected.unpersist()
    chosen.unpersist()
    return out


@dataclass
class BacktestInputs:
    """Clean profiles, the corruption plan and the vectors to judge."""

    clean: DataFrame
    plan: DataFrame
    tests: DataFrame
    run_cols: list[str]


def backtest_inputs(
    batched: DataFrame,
    spec: ProfileSpec,
    exp: Experiment,
    series_cols: Sequence[str] = (),
    time_col: str | None = None,
    position: Column | None = None,
    row_keys: Sequence[str] = ("row_idx",),
    max_group_rows: int | None = None,
    runs: Sequence[tuple[dict, Corruption]] | None = None,
) -> BacktestInputs:
    """Profile every batch once, plan the errors and profile the corrupted batches."""
    series = list(series_cols)
    det = exp.detector
    clean = profile_batches(batched, spec, series, exp.exact_distinct, time_col, position)
    counts = clean.select(*series, "batch_id", "n_rows")
    run_cols: list[str] = []
    if runs:
        run_cols = list(runs[0][0])
        plans = []
        for values, cfg in runs:
            keyed = counts.select("*", *[F.lit(v).alias(k) for k, v in values.items()])
            plans.append(corrupt.corruption_plan(keyed, cfg, [*series, *run_cols]))
        plan = plans[0]
        for p in plans[1:]:
            plan = plan.unionByName(p)
        cfg_all = Corruption(
            error_types=tuple(sorted({t for _, c in runs for t in c.error_types})), seed=runs[0][1].seed
        )
    elif exp.inject:
        plan = corrupt.corruption_plan(counts, exp.corruption, series)
        cfg_all = exp.corruption
    else:
        plan = counts.where(F.col("batch_id") >= det.warmup).select(
            *series, "batch_id", "n_rows", F.lit(0).alias("ground_truth"),
            F.lit(None).cast("int").alias("error_type"), F.lit(0).alias("n_corrupt"),
        )
        cfg_all = exp.corruption
    plan = materialize(plan)
    clean_vectors = clean.select(*series, "batch_id", "features", "profile_seconds")
    tests = plan.join(clean_vectors, [*series, "batch_id"])
    if exp.inject or runs:
        bad = corrupted_vectors(
            batched, plan, spec, cfg_all, series, run_cols, row_keys, max_group_rows, exp.exact_distinct
        ).withColumnsRenamed({"features": "_bad", "profile_seconds": "_bad_seconds"})
        tests = (
            tests.join(bad, [*series, *run_cols, "batch_id"], "left")
            .withColumn("features", F.coalesce("_bad", "features"))
            .withColumn("profile_seconds", F.coalesce("_bad_seconds", "profile_seconds"))
            .drop("_bad", "_bad_seconds")
        )
    return BacktestInputs(clean, plan, tests, run_cols)


def backtest(
    batched: DataFrame,
    spec: ProfileSpec,
    exp: Experiment,
    series_cols: Sequence[str] = (),
    time_col: str | None = None,
    position: Column | None = None,
    row_keys: Sequence[str] = ("row_idx",),
    max_group_rows: int | None = None,
    runs: Sequence[tuple[dict, Corruption]] | None = None,
) -> DataFrame:
    """Walk-forward backtest with injected errors; one row per tested batch.

    ``features`` is the batch's profile before injection.  Times are measured
    seconds: ``train_time`` to profile the newest history batch and fit the
    forest, ``test_time`` to profile, scale and score the tested one.

    ``batched`` has series columns, ``batch_id`` (dense from 0 per series)
    and the profiled columns.  ``runs`` optionally lists extra runs sharing
    the clean history, each a (run key values, corruption settings) pair;
    their key columns are added to the output.  History always holds the
    clean profiles, whatever was injected into a tested batch.
    """
    series = list(series_cols)
    inputs = backtest_inputs(batched, spec, exp, series, time_col, position, row_keys, max_group_rows, runs)
    run_cols = inputs.run_cols
    verdicts = judge(
        inputs.clean.select(*series, "batch_id", "features"),
        inputs.tests.select(*series, *run_cols, "batch_id", "features"),
        spec.feature_names(), exp.detector, series, run_cols,
    )
    info = inputs.tests.select(*series, *run_cols, "batch_id", "ground_truth", "error_type", "n_rows", "profile_seconds")
    out = verdicts.join(info, [*series, *run_cols, "batch_id"])
    # Judging a batch takes its own profile; training on it begins with that of the newest history batch.
    newest = inputs.clean.select(*series, (F.col("batch_id") + 1).alias("batch_id"), F.col("profile_seconds").alias("_history_seconds"))
    out = out.join(newest, [*series, "batch_id"]).withColumns({
        "train_time": F.col("train_time") + F.col("_history_seconds"), "test_time": F.col("test_time") + F.col("profile_seconds"),
    })
    out = out.withColumn("total_time", F.col("train_time") + F.col("test_time")).drop("_history_seconds", "profile_seconds")
    described = ["features"] if time_col is None else ["features", "first_ts", "last_ts", "span_seconds", "batch_time"]
    out = out.join(inputs.clean.select(*series, "batch_id", *described), [*series, "batch_id"])
    return out.withColumn("step", (F.col("batch_id") - exp.detector.warmup).cast("int"))


ACCEPTED_FIELDS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("history_size", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
]


def backtest_accepted(
    clean: DataFrame,
    tests: DataFrame,
    detector: Detector,
    series_cols: Sequence[str] = (),
) -> DataFrame:
    """Walk forward where history admits only batches the detector accepted.

    Each verdict depends on the previous ones, so the steps of one series run
    in order inside one group; the group holds one profile vector per batch
    of that series.  Warm-up batches enter history clean; a tested batch
    joins history, as tested, only when it was not flagged.
    """
    history = clean.where(F.col("batch_id") < detector.warmup)
    return judge_in_order(history, tests.where(F.col("batch_id") >= detector.warmup), detector, series_cols)


def judge_in_order(history: DataFrame, tests: DataFrame, detector: Detector, series_cols: Sequence[str] = ()) -> DataFrame:
    """Judge ``tests`` one after the other, each joining ``history`` unless it is flagged.

    Both have series columns, ``batch_id`` and ``features``.
    """
    series = list(series_cols)
    columns = [*series, "batch_id", "features"]
    rows = history.select(*columns, F.lit(False).alias("is_test")).unionByName(tests.select(*columns, F.lit(True).alias("is_test")))
    key_fields = [f for f in rows.schema.fields if f.name in set(series)]
    schema = T.StructType(key_fields + ACCEPTED_FIELDS)
    params = detector.forest

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("batch_id", kind="stable")
        key = [pdf[k].iloc[0] for k in series]

        history = list(_matrix(pdf.loc[~pdf["is_test"].astype(bool), "features"]))
        out = []
        for batch_id, v in zip(pdf.loc[pdf["is_test"].astype(bool), "batch_id"], pdf.loc[pdf["is_test"].astype(bool), "features"]):
            x = _matrix([v])[0]
            H = np.vstack(history)
            with np.errstate(all="ignore"):
                lo, hi = np.nanmin(H, axis=0), np.nanmax(H, axis=0)
            Hs = scale_matrix(H, lo, hi)
            xs = scale_matrix(x[None, :], lo, hi)
            _, _, probe, cut, _, _ = fit_and_score(Hs, xs, params, [*key, int(batch_id)])
            score = float(probe[0])
            pred = int(round(score, 9) > round(cut, 9))
            out.append((*key, int(batch_id), len(history), score, cut, pred))
            if pred == 0:
                history.append(x)
        return pd.DataFrame(out, columns=schema.fieldNames())

    if series:
        return spread_models(rows, series).groupBy(*series).applyInPandas(walk, schema)
    return rows.withColumn("_run", F.lit(0)).groupBy("_run").applyInPandas(walk, schema)
