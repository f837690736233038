"""Validation rules, checks and suites, defined as plain objects that can be built without a Spark session."""
