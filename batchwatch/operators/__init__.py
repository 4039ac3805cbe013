"""DataFrame operators: batching, profiling, corruption, scaling, forest, evaluation."""
