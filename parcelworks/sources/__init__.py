"""I/O for Parquet tables, CSV files, named tables and the shared working directory."""
