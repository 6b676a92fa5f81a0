"""Time-partitioned Parquet tables, committed through one manifest file per store."""
