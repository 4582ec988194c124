"""Data quality metrics, implemented as DataFrame transformations."""
