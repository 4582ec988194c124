"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so they cannot collide with the added ``extra_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_row(df: DataFrame, *results: Column | str) -> DataFrame:
    """Select the columns nested by ``pack_row``, then ``results``. Colliding input names get an underscore suffix."""
    unpacked = df.select("row.*", *results)
    input_names = df.schema["row"].dataType.names
    result_names = unpacked.columns[len(input_names) :]
    reserved_names = {name.lower() for name in result_names}
    used_names = {name.lower() for name in unpacked.columns}

    def make_unique(name: str) -> str:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        return name

    return unpacked.toDF(
        *(
            make_unique(name) if name.lower() in reserved_names else name
            for name in input_names
        ),
        *result_names,
    )


def utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))
