"""Monitor data quality and volume trends across days and batches."""
