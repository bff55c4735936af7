"""I/O for Parquet tables, text input files, CSV output and the shared scratch folder."""
