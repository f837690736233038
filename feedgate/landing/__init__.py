"""Bulk validation and inspection of landed CSV files, driven by a table of rules."""
