"""Column functions: keyed randomness, text peculiarity, time keys."""

from batchwatch.functions.keyed_random import keyed_uniform
from batchwatch.functions.peculiarity import peculiarity, peculiarity_score
from batchwatch.functions.timekeys import floor_seconds, utc_day, utc_hour

__all__ = [
    "keyed_uniform",
    "peculiarity",
    "peculiarity_score",
    "utc_day",
    "utc_hour",
    "floor_seconds",
]
