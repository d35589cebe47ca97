"""Data I/O: table schemas, CSV files, shared storage and batch-partitioned tables."""
