"""Lightweight models trained on past deliveries to replace fixed thresholds and heuristics."""
