"""Batch jobs that read from storage, apply operators and write the results."""
