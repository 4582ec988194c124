"""Streaming monitors that process all data currently available in their source tables.

When rerun with the same ``output``, each monitor resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyport.plans import sql
from tallyport.plans.warehouse import MEASURES
from tallyport.session import new_work_folder
from tallyport.sources.tables import read_table, stream_parquet, table_path
from tallyport.streaming.alerts import OutlierAlerts
from tallyport.streaming.duplicates import DuplicateSummary
from tallyport.streaming.listing import ArrivalCounts, CurrentProfiles
from tallyport.streaming.readings import DailyProfile, TopValues


def _stream_readings(spark: SparkSession, warehouse: str) -> DataFrame:
    return stream_parquet(spark, table_path(warehouse, "meter_export"))


def _stream_listing(spark: SparkSession, warehouse: str) -> DataFrame:
    return stream_parquet(spark, table_path(warehouse, "landed_files"))


def stream_arrival_counts(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Count accepted and rejected uploads per bucket and day."""
    job = ArrivalCounts(spark, output or new_work_folder(spark, "arrival-counts"))
    return job.drain(_stream_listing(spark, warehouse))


STREAM_ARRIVAL_COUNTS_SQL = f"""
WITH {sql.LISTING_CTE}
SELECT bucket_name, modified_at::DATE AS arrival_date, count(*) FILTER (WHERE rejection = 'not_csv') AS not_csv,
       count(*) FILTER (WHERE rejection = 'empty') AS empty_files, count(*) - count(rejection) AS admitted,
       sum(if(rejection IS NULL, content_length, 0))::BIGINT AS admitted_bytes
FROM listing GROUP BY ALL"""


def current_profiles(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Maintain a quality summary of each path's latest version as files are added and overwritten."""
    output = output or new_work_folder(spark, "current-profiles")
    return CurrentProfiles(spark, output, table_path(warehouse, "file_lines")).drain(
        _stream_listing(spark, warehouse)
    )


CURRENT_PROFILES_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE}
SELECT s3_path, file_id, modified_at, count(*) OVER (PARTITION BY s3_path) AS versions, {sql.SUMMARY_COLUMNS}
FROM feed_files JOIN file_summaries USING (file_id)
QUALIFY row_number() OVER (PARTITION BY s3_path ORDER BY modified_at DESC, file_id DESC) = 1"""


def stream_daily_profile(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Profile each measure per day by event time (``read_at``), including late-arriving readings."""
    job = DailyProfile(
        spark, output or new_work_folder(spark, "daily-profile"), "read_at", MEASURES
    )
    return job.drain(_stream_readings(spark, warehouse))


STREAM_DAILY_PROFILE_SQL = f"""
SELECT read_at::DATE AS read_date, column_name, {sql.FINITE_AGGREGATES}
FROM {sql.unpivot_measures("read_at")} GROUP BY ALL"""


def stream_duplicate_summary(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Count the duplicates in each load, including rows already seen in an earlier load."""
    job = DuplicateSummary(spark, output or new_work_folder(spark, "duplicate-summary"))
    return job.drain(_stream_readings(spark, warehouse))


STREAM_DUPLICATE_SUMMARY_SQL = """
SELECT load_date, count(*) AS row_count, count(*) FILTER (WHERE place > 1) AS total_duplicates,
       count(*) FILTER (WHERE load_date > first_date) AS resent_count
FROM (SELECT load_date, row_number() OVER copies AS place, first_value(load_date) OVER copies AS first_date
      FROM (SELECT load_date, row(*COLUMNS(* EXCLUDE load_date)) AS content FROM meter_export)
      WINDOW copies AS (PARTITION BY content ORDER BY load_date))
GROUP BY load_date"""


def stream_value_counts(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Return the five most frequent values in each of the ``site``, ``alarm`` and ``estimated`` columns."""
    job = TopValues(
        spark,
        output or new_work_folder(spark, "top-values"),
        ["site", "alarm", "estimated"],
    )
    return job.drain(_stream_readings(spark, warehouse))


STREAM_VALUE_COUNTS_SQL = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY {sql.FREQUENCY_ORDER}))::INT AS value_rank,
       value AS value_text, value_count
FROM {sql.select_value_counts("(SELECT site, alarm, estimated FROM meter_export)")} QUALIFY value_rank <= 5"""


def stream_outlier_alerts(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each reading whose energy is outside its site's IQR fences from the previous week."""
    history_df = read_table(spark, warehouse, "meter_export").select(
        "reading_id", "load_date", "site", "energy_kwh"
    )
    job = OutlierAlerts(
        spark,
        output or new_work_folder(spark, "alerts"),
        history_df.schema,
        ["site"],
        "energy_kwh",
    )
    job.prepare_fences(history_df)
    return job.drain(_stream_readings(spark, warehouse).select(history_df.columns))


STREAM_OUTLIER_ALERTS_SQL = f"""
WITH readings AS (SELECT *, energy_kwh AS value, {sql.week_start("load_date")} AS week FROM meter_export),
fences AS (
    SELECT site, week + 7 AS week, {sql.quantile(0.25)} AS q1, {sql.quantile(0.75)} AS q3, {sql.FENCES}
    FROM readings WHERE isfinite(value) GROUP BY site, readings.week)
SELECT reading_id, load_date, site, energy_kwh, lower_fence, upper_fence
FROM readings JOIN fences USING (site, week) WHERE {sql.IS_OUTLIER}"""
