"""Validate a table or CSV input against a suite of checks."""
