"""Audits of delivered and archived files, based on the object store's event log."""
