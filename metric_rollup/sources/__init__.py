"""Readers with declared schemas and the partitioned Parquet stores with keyed upserts."""
