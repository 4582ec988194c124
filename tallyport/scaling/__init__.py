"""Joins, window calculations and graph algorithms that stay parallel under severe key skew."""
