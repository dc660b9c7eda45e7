"""Batch jobs. Each job reads from and writes to a warehouse, is audited, and is safe to rerun."""
