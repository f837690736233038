"""Data profiling for choosing and tuning validation rules."""
