"""Sources and sinks: typed feed loaders, CSV scans, result and summary stores."""

from batchwatch.sources.feeds import (
    FEEDS,
    FeedSpec,
    feed_spec,
    load_feed,
    load_meter,
    load_retail,
    load_sensor,
    read_table,
)

__all__ = [
    "FEEDS",
    "FeedSpec",
    "feed_spec",
    "load_feed",
    "load_meter",
    "load_retail",
    "load_sensor",
    "read_table",
]
