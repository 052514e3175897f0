"""Readers and writers: log files, the Parquet store, saved models, exports and databases."""
