"""Predefined queries over a warehouse directory, each a function of ``(spark, warehouse)``.

They apply the operators and jobs to the tables described in the README. Jobs write to a new directory under
``spark.checkpoint.dir`` unless ``output`` is specified.

Queries that can be expressed in SQL have an equivalent ``*_SQL`` constant in DuckDB's dialect. The library
never runs this SQL; the tests use it as a reference implementation.
"""
