"""Idempotent writers for JSON reports and Parquet tables."""
