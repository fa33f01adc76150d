"""Data I/O: table schemas, CSV files, append-only tables, snapshots and scratch storage."""
