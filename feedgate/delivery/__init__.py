"""Data delivery to downstream consumers: feeds, database exports, archives and current-record tables."""
