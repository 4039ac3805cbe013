"""Uniform draws fixed by their keys.

``rand(seed)`` depends on how rows are split into partitions, so a retried or
re-planned task could draw differently.  Here a draw is a hash of its keys:
the first 13 hex digits of ``md5(seed|purpose|key1|key2...)`` give 52 random
bits, mapped to the open interval (0, 1).  The same keys always give the same
value, on any partitioning, in any engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def _as_text(key) -> Column:
    if isinstance(key, Column):
        return F.coalesce(key.cast("string"), F.lit(""))
    return F.lit(str(key))


def keyed_uniform(seed, purpose: str, *keys) -> Column:
    """Uniform value in (0, 1) determined by ``seed``, ``purpose`` and ``keys``.

    Give every kind of draw its own ``purpose`` so draws stay independent.
    Keys may be columns or Python values; NULL keys hash as empty text.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), *[_as_text(k) for k in keys])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_TWO_52)


def keyed_uniform_sql(seed, purpose: str, *key_sql: str) -> str:
    """The same draw as DuckDB SQL text, for oracle queries in tests."""
    parts = ", ".join([f"'{seed}'", f"'{purpose}'"] + [f"coalesce(CAST({k} AS VARCHAR), '')" for k in key_sql])
    return (
        f"((('0x' || substr(md5(concat_ws('|', {parts})), 1, 13))::BIGINT)::DOUBLE + 0.5)"
        f" / {_TWO_52!r}"
    )
