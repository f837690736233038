"""Reusable DataFrame transformations: suite evaluation, and skew-tolerant joins and ordering."""
