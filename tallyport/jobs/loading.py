"""Load a CSV upload into a typed table using a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from tallyport.functions.csv_text import is_blank_line, lenient_fields
from tallyport.functions.inference import SPARK_TYPES, matches_type_pattern
from tallyport.session import cached
from tallyport.sinks.tables import replace_table


def load_typed(
    lines_df: DataFrame, schema: Mapping[str, str], output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split one file's records into ``<output_dir>/loaded`` and ``<output_dir>/quarantine`` and return both tables.

    ``lines_df`` has ``line_no`` and ``line_text``. ``schema`` maps column names, in field order, to keys of
    ``SPARK_TYPES``; the header is skipped without validation. A record with the wrong field count, or with a
    value that is invalid for its type, is quarantined with its raw text and the first ``reason`` found.
    """
    non_blank_df = lines_df.filter(~is_blank_line(col("line_text")))
    header_line_no = non_blank_df.agg(F.min("line_no")).first()[0]
    records_df = non_blank_df.filter(col("line_no") > lit(header_line_no)).select(
        "line_no", "line_text", lenient_fields(col("line_text")).alias("fields")
    )

    casts, errors = [], []
    for position, (name, type_name) in enumerate(schema.items()):
        field = get("fields", position)
        casts.append(_try_cast_field(field, type_name).alias(name))
        errors.append(
            when(
                field.isNotNull() & col("row")[name].isNull(),
                f"{name} is not a valid {type_name}",
            )
        )
    n_fields = size("fields")
    count_error = when(
        n_fields != len(schema),
        concat(lit(f"expected {len(schema)} fields, found "), n_fields),
    )

    parsed_df = records_df.withColumn("row", struct(*casts)).withColumn(
        "reason", coalesce(count_error, *errors)
    )
    rejected_text = when(isnotnull("reason"), col("line_text")).alias("line_text")
    with cached(
        parsed_df.select("line_no", rejected_text, "reason", "row")
    ) as validated_df:
        return (
            replace_table(
                validated_df.filter("reason is null").select("row.*"),
                output_dir,
                "loaded",
            ),
            replace_table(
                validated_df.filter("reason is not null").drop("row"),
                output_dir,
                "quarantine",
            ),
        )


def _try_cast_field(field: Column, type_name: str) -> Column:
    if type_name == "string":
        return field
    return when(
        matches_type_pattern(field, type_name), field.try_cast(SPARK_TYPES[type_name])
    )
