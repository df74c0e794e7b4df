"""I/O for snapshot files, partitioned Parquet tables and the underlying storage."""
