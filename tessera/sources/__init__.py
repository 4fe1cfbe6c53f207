"""Inputs and outputs: declared schemas, Parquet and original-format readers, snapshot publishing
and write-once stage tables."""
