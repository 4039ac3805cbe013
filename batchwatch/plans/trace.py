"""Trace an unusual delivery to the values that no earlier delivery held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwatch.functions.peculiarity import peculiarity_score
from batchwatch.plans.daily import number_days
from batchwatch.session import materialize


def values_outside_history(
    rows: DataFrame, day_col: str, id_cols: Sequence[str], numeric: Sequence[str], text: Sequence[str], warmup: int = 11, slack: float = 1e-9
) -> DataFrame:
    """Values beyond all that earlier days held, one row per id and column.

    A number is listed below the column's lowest or above its highest earlier
    value, a text when its peculiarity exceeds the highest by more than
    ``slack``.  ``value`` is the number or peculiarity, ``lo`` and ``hi`` are
    the earlier extremes (``lo`` NULL for text).  NULL and NaN are never listed
    and never count.  The first ``warmup`` days only serve as history.
    """
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    each = [F.struct(F.lit(c).alias("column"), number(c).alias("value"), F.lit(False).alias("is_text")) for c in numeric]
    scored = rows.select(day_col, *id_cols, *numeric, *[peculiarity_score(F.col(c)).alias(c) for c in text])
    each += [F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.lit(True).alias("is_text")) for c in text]
    values = materialize(scored.select(day_col, *id_cols, F.inline(F.array(*each))))

    # One row per day and column: the windows hold a calendar, not the data.
    days = values.groupBy(day_col, "column").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    earlier = Window.partitionBy("column").orderBy(day_col).rowsBetween(Window.unboundedPreceding, -1)
    bounds = days.select(day_col, "column", F.min("least").over(earlier).alias("lo"), F.max("most").over(earlier).alias("hi"))
    judged = number_days(days.select(day_col).distinct(), day_col).where(F.col("day_index") >= warmup).select(day_col)
    found = values.join(bounds.join(judged, day_col), [day_col, "column"])
    beyond = F.when(F.col("is_text"), F.col("value") > F.col("hi") + slack).otherwise((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
    return found.where(beyond).select(*id_cols, "column", day_col, "value", F.when(~F.col("is_text"), F.col("lo")).alias("lo"), "hi")
