"""batchwatch: catch bad batches of a table or stream as they are ingested.

Each batch is reduced to a statistical profile (completeness, distinctness,
numeric summaries, text peculiarity).  Earlier profiles train an isolation
forest that judges the next batch.  Errors of six kinds can be injected
reproducibly to backtest the detector, and the verdicts are summarised into
accuracy and latency reports.  Everything runs as Spark DataFrame and
Structured Streaming jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's Python functions (pandas UDFs, forest code) inside the
# tasks themselves, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
