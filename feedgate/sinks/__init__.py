"""Output sinks: feed folders, single named files, failure samples and tables persisted between runs."""
