"""Trigram peculiarity of a text value.

The score measures how unusual a string's character trigrams are given its
own bigrams.  All counts are local to the one string; there is no case
folding, trimming or padding, and characters are Unicode code points.

* ``n(xyz)`` counts the overlapping trigrams of the string.
* Each trigram occurrence adds 1 to the count ``b`` of its leading pair and
  1 to the count of its trailing pair.
* For each distinct trigram ``I = (ln b(xy) + ln b(yz)) / 2 - ln n(xyz)``.
* With ``D`` distinct trigrams the score is ``sqrt(sum(I^2) / (D + 1e-6))``.
* Strings shorter than three characters score 0.0.

Counting needs a hash table per string, which Spark's array functions only
offer with quadratic cost, so the score runs as a vectorised pandas UDF: the
trigrams of all distinct values of an Arrow batch are numbered and counted
together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHARACTERS = 1 << 20
"""Characters counted at a time; a single longer text is counted alone."""


def peculiarity(text: str) -> float:
    """Peculiarity score of one string (see module docstring)."""
    return float(peculiarities([text])[0])


def peculiarities(texts: Sequence[str]) -> np.ndarray:
    """Peculiarity scores of many strings."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    parts = np.cumsum(sizes) // CHARACTERS
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(texts)]
    return np.concatenate([np.zeros(0), *(_scores(texts[a:b], sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))])


def _scores(texts: Sequence[str], sizes: np.ndarray) -> np.ndarray:
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    if len(letters) < 3:
        return np.zeros(len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Code points have 21 bits, and a part holds at most 2^21 strings that are not empty.
    _, pair = np.unique((np.cumsum(np.diff(owner, prepend=0) != 0)[:-1] << 42) | (letters[:-1] << 21) | letters[1:], return_inverse=True)
    at = np.flatnonzero(owner[2:] == owner[:-2])
    uses = np.bincount(pair[at], minlength=len(letters)) + np.bincount(pair[at + 1], minlength=len(letters))
    _, first, n = np.unique((pair[at] << 21) | letters[at + 2], return_index=True, return_counts=True)
    at = at[first]
    info = (np.log(uses[pair[at]]) + np.log(uses[pair[at + 1]])) / 2 - np.log(n)
    total = np.bincount(owner[at], weights=info * info, minlength=len(texts))
    return np.sqrt(total / (np.bincount(owner[at], minlength=len(texts)) + 1e-6))


@F.pandas_udf(T.DoubleType())
def peculiarity_score(values: pd.Series) -> pd.Series:
    """Column form of :func:`peculiarity`; NULL stays NULL."""
    codes, distinct = pd.factorize(values)
    scores = np.append(peculiarities(list(distinct)), np.nan)
    return pd.Series(scores[codes]).where(codes >= 0, None).astype("float64")
