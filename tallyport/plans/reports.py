"""Full profile reports on the warehouse's typed tables, written as JSON and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, inline, lit, substring_index

from tallyport.jobs.reports import (
    profile_table,
    write_load_reports,
    write_upload_reports,
)
from tallyport.operators.files import file_schemas
from tallyport.operators.report import flatten_reports
from tallyport.operators.table import Table
from tallyport.operators.whole_numbers import extract_integer_stats
from tallyport.plans import sql
from tallyport.plans.warehouse import read_lines
from tallyport.session import new_work_folder
from tallyport.sources.reports import read_reports
from tallyport.sources.tables import read_parquet, table_path
from tallyport.sources.uploads import parsed_uploads


def profile_report(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write a profile report for the accounts table and return it flattened to one row per column."""
    source = table_path(warehouse, "account_export")
    path = profile_table(
        read_parquet(spark, source),
        source,
        "accounts",
        output or new_work_folder(spark, "report"),
    )
    return flatten_reports(read_reports(spark, path))


def report_json_sink(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write a report for each daily load of readings and read the numeric statistics back as a DataFrame."""
    source = table_path(warehouse, "meter_export")
    output_dir = output or new_work_folder(spark, "load-reports")
    reports_df = read_reports(
        spark,
        write_load_reports(
            read_parquet(spark, source), "load_date", source, output_dir
        ),
    )
    return reports_df.select(
        "job_info.run_id",
        substring_index("_metadata.file_path", "/", -2).alias("report_key"),
        col("summary.rows").alias("row_count"),
        inline("numeric_stats"),
    ).selectExpr(
        "run_id",
        "column as column_name",
        "report_key",
        "row_count",
        "null_count",
        "stddev",
        "min",
        "max",
    )


_LOAD_NUMBERS_SQL = f"""(
    SELECT run_id, column_name, TRY_CAST(value AS DOUBLE) AS value,
           count(*) OVER (PARTITION BY run_id, column_name) AS row_count
    FROM (FROM (SELECT 'load-' || load_date AS run_id, COLUMNS(*)::VARCHAR FROM meter_export)
          UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE run_id))))
    JOIN {sql.select_column_metadata("meter_export")} USING (column_name) WHERE column_class = 'numeric')"""

REPORT_JSON_SINK_SQL = f"""
SELECT run_id, column_name, 'metrics/' || run_id || '.json' AS report_key, row_count, null_count, stddev, min, max
FROM {sql.moments(_LOAD_NUMBERS_SQL, "run_id, column_name, row_count")}"""


def report_whole_numbers(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write reports for the readings and each upload, and read back their integer statistics at full precision."""
    output_dir = output or new_work_folder(spark, "whole-numbers")
    source = table_path(warehouse, "meter_export")
    readings_df = read_parquet(spark, source)
    profile_table(readings_df, source, "meter_export", output_dir)
    with parsed_uploads(read_lines(spark, warehouse)) as uploads:
        reports_dir = write_upload_reports(
            uploads, table_path(warehouse, "file_lines"), output_dir
        )
        schemas_df = (
            file_schemas(uploads)
            .withColumn("run_id", concat(lit("file-"), "file_id"))
            .drop("file_id")
        )
    columns_df = schemas_df.unionByName(
        Table(readings_df).catalog().withColumn("run_id", lit("meter_export"))
    )
    return extract_integer_stats(
        read_reports(spark, reports_dir, value_type="string"), columns_df
    )


# This query uses exact quartiles. The sketches are only exact up to about 10,000 values per column.
REPORT_WHOLE_NUMBERS_SQL = f"""
WITH {sql.UPLOADS_CTE},
wholes AS (
    SELECT 'meter_export' AS run_id, ordinal, column_name, TRY_CAST(value AS DECIMAL(38, 0)) AS whole
    FROM {sql.select_columns_with_cells("meter_export")} WHERE column_class = 'numeric' AND column_type != 'DOUBLE'
    UNION ALL
    SELECT 'file-' || file_id, ordinal, column_name, TRY_CAST(TRY_CAST(value AS HUGEINT) AS DECIMAL(38, 0))
    FROM file_columns LEFT JOIN cells USING (file_id, ordinal, column_name)
    WHERE data_type IN ('int', 'bigint', 'decimal')),
points AS (SELECT *, whole::VARCHAR::DOUBLE AS value FROM wholes)
FROM (SELECT run_id, ordinal, column_name, min(whole) AS min, max(whole) AS max,
             (list(whole ORDER BY whole))[(count(whole) + 1) // 2] AS median
      FROM points GROUP BY run_id, ordinal, column_name)
LEFT JOIN (SELECT run_id, ordinal, count(*) AS num_outliers, min(whole) AS min_outlier, max(whole) AS max_outlier
           FROM {sql.select_outliers("points", "run_id, ordinal")} GROUP BY ALL) USING (run_id, ordinal)"""
