"""Operators that turn a raw text corpus into training data for language models.

All operators follow two conventions. Those that add result columns preserve every input column, appending an
underscore to any input name that collides with a result. Those that filter or rewrite documents return exactly
the input columns.
"""
