"""Batch jobs that read from and write to paths. Each returns its result as a DataFrame."""
