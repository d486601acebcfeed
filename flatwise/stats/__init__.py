"""Statistics computed as DataFrames for data profiling, charts and hypothesis tests."""
