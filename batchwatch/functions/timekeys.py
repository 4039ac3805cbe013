"""Calendar keys of UTC instants that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_US)))


def floor_seconds(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down, signed."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
