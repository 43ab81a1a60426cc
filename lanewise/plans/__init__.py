"""Batch jobs that write their results. Each can be rerun after an interruption without data loss or duplicates."""
