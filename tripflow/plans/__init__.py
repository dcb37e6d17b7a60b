"""Batch jobs that publish tables: loads, the incremental summary, upserts and table maintenance."""
