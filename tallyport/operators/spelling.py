"""Profile spelling variants and value formats in text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyport.functions.text import normal_form, value_format
from tallyport.operators.frequencies import (
    TOP_VALUES,
    count_values,
    most_frequent,
    top_values,
)
from tallyport.operators.table import Table


def spelling_variants(rows: DataFrame) -> DataFrame:
    """Group values that differ only in case or whitespace, and report each group's most frequent spelling."""
    table = Table(rows)
    counts = count_values(table.texts("text").filter("value is not null"), ["ordinal"])
    variants = counts.groupBy(
        "ordinal", normal_form(col("value")).alias("normal_form")
    ).agg(
        count("*").alias("spellings"),
        F.sum("value_count").alias("row_count"),
        most_frequent().alias("usual_spelling"),
    )
    return table.named(variants.filter("spellings > 1")).select(
        "column_name", "normal_form", "spellings", "row_count", "usual_spelling"
    )


def value_formats(rows: DataFrame, limit: int = TOP_VALUES) -> DataFrame:
    """Return the most common formats of each text column. Useful when the top values are uninformative."""
    table = Table(rows)
    formats = (
        table.texts("text")
        .filter("value is not null")
        .withColumn("value", value_format(col("value")))
    )
    top_formats = top_values(count_values(formats, ["ordinal"]), ["ordinal"], limit)
    return table.named(top_formats).selectExpr(
        "column_name", "rank as format_rank", "value as value_format", "value_count"
    )
