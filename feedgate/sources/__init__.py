"""Data sources: Parquet tables, CSV folders, databases and raw lines from the landing area."""
