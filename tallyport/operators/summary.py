"""Table-level summary statistics: shape, duplicate rows and missing cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallyport.functions.fingerprints import FINGERPRINT
from tallyport.functions.numbers import percentage
from tallyport.operators.table import GroupedTable, Table, for_each_table
from tallyport.scaling.joins import merge_by_key

SUMMARY_STATS = (
    "row_count",
    "column_count",
    "total_duplicates",
    "duplicate_percentage",
    "total_missing_cells",
    "missing_percentage",
)
SUMMARY_SCHEMA = ", ".join(
    f"{name} {'double' if name.endswith('percentage') else 'bigint'}"
    for name in SUMMARY_STATS
)


def table_summary(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``SUMMARY_STATS`` for a table, or for each group, in a single scan.

    Three identical rows count as two duplicates; null equals null and NaN equals NaN. Only nulls count as missing.
    Fingerprints are shuffled instead of full rows, so wide rows do not increase the shuffle cost.
    """
    table = GroupedTable(rows, by)
    return table.with_group_names(summarise(table))


def summarise(table: Table) -> DataFrame:
    """Like ``table_summary``, but group by ``table.by`` and keep those column names."""
    totals = _aggregate_summary_counts(
        _fingerprint_with_null_counts(table), table.by
    ).withColumn("column_count", lit(len(table.columns)).cast("long"))
    return with_percentages(totals).select(*table.by, *SUMMARY_STATS)


def catalog_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary per table. Fingerprints have a common schema, so all tables share one shuffle."""
    totals = _aggregate_summary_counts(
        for_each_table(tables, lambda rows: _fingerprint_with_null_counts(Table(rows))),
        ["table_name"],
    )
    column_counts = {
        "table_name": list(tables),
        "column_count": [len(rows.columns) for rows in tables.values()],
    }
    merged_df = merge_by_key(
        ["table_name"],
        totals,
        totals.sparkSession.createDataFrame(pa.table(column_counts)),
    )
    return with_percentages(merged_df.fillna(0)).select("table_name", *SUMMARY_STATS)


def table_shape(rows: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``column_count`` without reading any column data."""
    return rows.agg(
        count("*").alias("row_count"),
        lit(len(rows.columns)).cast("long").alias("column_count"),
    )


def missing_summary(rows: DataFrame) -> DataFrame:
    """Compute ``total_missing_cells`` and ``missing_percentage`` without shuffling the input rows."""
    table = Table(rows)
    null_count = _sum_or_zero(table.null_total())
    return table.rows.withColumns(table.null_masks).agg(
        null_count.alias("total_missing_cells"),
        percentage(null_count, count("*") * len(table.columns)).alias(
            "missing_percentage"
        ),
    )


def with_percentages(totals: DataFrame, cell_count: Column | None = None) -> DataFrame:
    """Add ``duplicate_percentage`` and ``missing_percentage``, derived from the summary counts."""
    if cell_count is None:
        cell_count = expr("row_count * column_count")
    return totals.withColumns(
        {
            "duplicate_percentage": percentage(
                col("total_duplicates"), col("row_count")
            ),
            "missing_percentage": percentage(col("total_missing_cells"), cell_count),
        }
    )


def _fingerprint_with_null_counts(table: Table) -> DataFrame:
    return table.fingerprints().select(
        *table.by, FINGERPRINT, table.null_total().alias("_missing")
    )


def _aggregate_summary_counts(fingerprints: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        fingerprints.groupBy(*by, FINGERPRINT)
        .agg(count("*").alias("_copies"), F.sum("_missing").alias("_missing"))
        .groupBy(*by)
        .agg(
            _sum_or_zero(col("_copies")).alias("row_count"),
            _sum_or_zero(col("_copies") - 1).alias("total_duplicates"),
            _sum_or_zero(col("_missing")).alias("total_missing_cells"),
        )
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
