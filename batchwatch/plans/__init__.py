"""Composed jobs: walk-forward backtests and validation of new batches."""
