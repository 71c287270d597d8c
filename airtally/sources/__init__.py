"""Storage I/O for export files, Parquet tables and the warehouse."""
