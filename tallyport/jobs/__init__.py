"""Idempotent batch jobs that read data, apply operators and write the results."""
