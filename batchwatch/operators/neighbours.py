"""Distance to the nearest profiles of the past, as another way to judge a batch.

A profile's score is its mean Euclidean distance to its nearest profiles in the
history; a history profile is compared with the others.  Nothing is drawn at
random, and a high score always means that no similar batch has been seen.
"""

from __future__ import annotations

import time

import numpy as np

from batchwatch.operators.forest import threshold

BLOCK = 1 << 22
"""Differences held at a time."""


def mean_distance(points: np.ndarray, history: np.ndarray, neighbours: int, own: bool = False) -> np.ndarray:
    """Mean distance of each point to its nearest rows of ``history``, all rows if there are fewer.

    With ``own`` the points are the history itself, and no row is its own neighbour.
    """
    found = np.full(len(points), np.nan)
    k = min(neighbours, len(history) - own)
    step = max(1, BLOCK // max(1, history.size))
    for at in range(0, len(points) if k > 0 else 0, step):
        apart = np.sqrt(np.square(points[at : at + step, None] - history[None]).sum(axis=2))
        if own:
            rows = np.arange(len(apart))
            apart[rows, at + rows] = np.inf
        found[at : at + step] = np.sort(np.partition(apart, k - 1, axis=1)[:, :k], axis=1).mean(axis=1)
    return found


def measure(history: np.ndarray, probes: np.ndarray, neighbours: int, contamination: float):
    """Scores of history and probes, the history's cut-off, and the seconds that each part took."""
    start = time.perf_counter()
    train_scores = mean_distance(history, history, neighbours, own=True)
    cut = threshold(train_scores, contamination)
    fitted = time.perf_counter()
    probe_scores = mean_distance(probes, history, neighbours)
    return train_scores, probe_scores, cut, fitted - start, time.perf_counter() - fitted
