"""Readers for Parquet tables, single CSV files, upload folders and saved reports."""
