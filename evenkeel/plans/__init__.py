"""Batch jobs that read and modify stored tables. Each can be rerun after a failure."""
