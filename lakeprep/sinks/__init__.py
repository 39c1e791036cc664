"""Sinks: raw-zone JSON, partitioned Parquet, catalog registration and compaction."""
