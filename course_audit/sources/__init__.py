"""Data sources for the LMS tables: a Parquet snapshot or the live database."""
