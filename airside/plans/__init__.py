"""Batch jobs that read and write lake tables. All are safe to rerun."""
