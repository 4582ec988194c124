"""Detect each file's header and column types from a DataFrame of lines, without sorting or shuffling the lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyport.functions.csv_text import is_blank_line, lenient_split, lenient_value
from tallyport.functions.inference import (
    compatible_type_mask,
    includes_type,
    narrowest_type,
)
from tallyport.functions.text import lower_case
from tallyport.session import checkpoint_with_metrics

# Header candidates are filtered by line number modulo this value, which bounds the size of the IN list.
_MAX_HEADER_POSITIONS = 4096

LEADING_RECORDS = 10
# Lines are bucketed by line number modulo this prime. The first line of each bucket provides enough early
# line numbers to put an upper bound on a file's leading records.
_LEADING_RECORD_BUCKETS = 23


def has_content(lines: DataFrame) -> Column:
    """Return whether a line is non-blank. Here and below, ``lines`` has ``line_text`` or comes from ``split_lines``."""
    return (
        isnotnull("fields")
        if "fields" in lines.columns
        else ~is_blank_line(col("line_text"))
    )


def raw_fields(lines: DataFrame) -> Column:
    """Return a line's fields exactly as they appear in the file."""
    return (
        col("fields") if "fields" in lines.columns else lenient_split(col("line_text"))
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Return each line's ``file_id``, ``line_no`` and raw ``fields`` (null for blank lines)."""
    return lines.select(
        "file_id",
        "line_no",
        when(has_content(lines), raw_fields(lines)).alias("fields"),
    )


def count_records(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_no`` and ``record_count``."""
    return lines.groupBy("file_id").agg(
        F.min(when(has_content(lines), col("line_no"))).alias("header_no"),
        greatest(count_if(has_content(lines)) - 1, lit(0)).alias("record_count"),
    )


def find_headers(lines: DataFrame) -> DataFrame:
    """Return the output of ``count_records`` plus each header's ``width`` and ``column_names``."""
    return _with_headers(count_records(lines), lines)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return the output of ``find_headers`` plus three arrays with one element per column.

    The arrays are ``data_types`` (inferred types), ``value_counts`` (non-empty fields) and ``number_counts``
    (fields formatted as numbers). When ``opening_end`` is not null, the first ``LEADING_RECORDS`` records are
    at or before that line number.
    """
    n = col("n")
    aggregates = {
        "data_types": narrowest_type(bit_and(when(n > 0, col("types")))),
        "value_counts": F.sum(n),
        "number_counts": F.sum(
            when(includes_type(col("types"), "double"), n).otherwise(0)
        ),
    }
    leading_end = get(sort_array(collect_list("first_line_no")), LEADING_RECORDS).alias(
        "opening_end"
    )
    file_stats = (
        _count_values_by_type(lines)
        .groupBy("file_id", "header_no", "ordinal")
        .agg(
            F.sum("lines").alias("lines"),
            leading_end,
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .groupBy("file_id", "header_no")
        .agg(
            greatest(F.max("lines") - 1, lit(0)).alias("record_count"),
            F.min("opening_end").alias("opening_end"),
            sort_array(
                collect_list(when(isnotnull("ordinal"), struct("ordinal", *aggregates)))
            ).alias("found"),
        )
    )
    truncated_arrays = {
        name: F.expr(f"slice(found.{name}, 1, width)") for name in aggregates
    }
    return _with_headers(file_stats, lines).withColumns(truncated_arrays).drop("found")


def _count_values_by_type(lines: DataFrame) -> DataFrame:
    """Count the values in each file's records as ``n``, by field position and compatible ``types`` mask.

    All lines are aggregated first and the header's contribution is subtracted afterwards, which avoids joining
    every line to its header. The result has only a few rows per field position, regardless of file size.
    """
    bucket = F.expr(
        f"if(ordinal = 0, pmod(line_no, {_LEADING_RECORD_BUCKETS}), 0) as lane"
    )
    type_counts = (
        split_lines(lines)
        .select(
            "file_id", "line_no", posexplode_outer("fields").alias("ordinal", "field")
        )
        .withColumn("value", lenient_value(col("field")))
        .groupBy(
            "file_id",
            "ordinal",
            bucket,
            compatible_type_mask(col("value")).alias("types"),
        )
        .agg(
            count("value").alias("n"),
            count("ordinal").alias("lines"),
            F.min("line_no").alias("first_line_no"),
        )
    )
    header_no = F.min(F.expr("if(lines > 0, first_line_no, null)")).over(
        Window.partitionBy("file_id")
    )
    count_without_header = F.expr("greatest(n - int(first_line_no = header_no), 0)")
    return type_counts.withColumn("header_no", header_no).withColumn(
        "n", count_without_header
    )


def _with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``width`` and ``column_names``, parsed from line ``header_no`` of each file.

    There are few distinct header line numbers, so nearly all lines are filtered out before the join.
    """
    modulus = lit(_MAX_HEADER_POSITIONS)
    files, (max_header_no, positions) = checkpoint_with_metrics(
        files, F.max("header_no"), collect_set(pmod("header_no", modulus))
    )
    candidates = lines.filter(
        (col("line_no") <= lit(max_header_no))
        & pmod("line_no", modulus).isin(positions)
    )
    headers = files.join(
        candidates.withColumnRenamed("line_no", "header_no"),
        ["file_id", "header_no"],
        "left",
    )
    parsed_headers = with_column_names(
        headers, coalesce(transform(raw_fields(lines), lenient_value), array())
    )
    return parsed_headers.select(
        *files.columns, size("column_names").alias("width"), "column_names"
    )


def with_column_names(files: DataFrame, header_fields: Column) -> DataFrame:
    """Add ``column_names`` using Spark's conventions: ``_c3`` for an empty name, ``id0`` and ``ID4`` for duplicates."""
    duplicate_names = F.filter(
        "_sorted", lambda name, index: name == get("_sorted", index + 1)
    )

    def resolve_name(name: Column, ordinal: Column) -> Column:
        return (
            when(name.isNull(), concat(lit("_c"), ordinal))
            .when(
                array_contains("_repeated", get("_folded", ordinal)),
                concat(name, ordinal),
            )
            .otherwise(name)
        )

    return (
        files.withColumn("_given", header_fields)
        .withColumn("_folded", transform("_given", lower_case))
        .withColumn("_sorted", sort_array("_folded"))
        # Exploding a single-element array stops the optimizer from inlining the filter into the transform below.
        .withColumn("_repeated", explode(array(duplicate_names)))
        .withColumn("column_names", transform("_given", resolve_name))
    )
