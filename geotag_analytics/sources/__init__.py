"""Readers and writers: input tables, raw CSV, Parquet sink and the keyed cache."""
