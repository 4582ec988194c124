"""Queries that turn object store listings and arrival notifications into profiling runs and saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyport.jobs import runs
from tallyport.operators import arrivals
from tallyport.plans import sql
from tallyport.plans.warehouse import read_lines
from tallyport.session import new_work_folder
from tallyport.sources.tables import read_table, read_tables, stream_parquet, table_path
from tallyport.streaming.notifications import ArrivalDispatcher, ArrivalProfiler

_ANNOUNCEMENTS_SQL = """
announcements AS (
    SELECT event_id, sent_at, (record_no - 1)::INT AS record_no,
           's3://' || records[record_no].s3.bucket.name || '/' || records[record_no].s3.object.key AS s3_path
    FROM (SELECT *, unnest(generate_series(1, greatest(len(records), 1))) AS record_no
          FROM (SELECT DISTINCT * FROM arrival_events))),
outcomes AS (
    SELECT event_id, record_no, a.s3_path, file_id,
           CASE WHEN a.s3_path IS NULL THEN 'malformed' WHEN NOT ends_with(a.s3_path, '.csv') THEN 'not_csv'
                WHEN file_id IS NULL THEN 'not_found' ELSE coalesce(rejection, 'started') END AS outcome
    FROM announcements a ASOF LEFT JOIN versions v ON a.s3_path = v.s3_path AND sent_at >= modified_at)"""

_REQUESTS_SQL = """
requests AS (
    SELECT r.*, file_id, bucket_name
    FROM run_requests r ASOF LEFT JOIN versions v ON r.s3_path = v.s3_path AND requested_at >= modified_at)"""


def file_admission(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check whether each listed object is eligible for profiling, based on its file extension and size."""
    return arrivals.file_admission(read_table(spark, warehouse, "landed_files"))


FILE_ADMISSION_SQL = f"""
WITH {sql.LISTING_CTE}
SELECT file_id, s3_path, if(rejection IS NULL, 200, 400) AS status_code, rejection AS reason FROM listing"""


def run_metadata(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the file name, bucket, report key and processing time of each requested run."""
    return arrivals.run_metadata(read_table(spark, warehouse, "run_requests"))


def arrival_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile valid uploads with notifications and runs to show missing events, duplicate runs and wait times."""
    tables = read_tables(
        spark, warehouse, "landed_files", "arrival_events", "run_requests"
    )
    return arrivals.reconcile_arrivals(*tables.values())


ARRIVAL_RECONCILIATION_SQL = f"""
WITH {sql.LISTING_CTE}, {_ANNOUNCEMENTS_SQL}, {_REQUESTS_SQL}
SELECT file_id, (SELECT count(DISTINCT event_id) FROM outcomes o WHERE o.file_id = l.file_id) AS notifications,
       count(run_id) AS runs, (epoch_us(min(requested_at)) - epoch_us(modified_at)) // 1000000 AS wait_seconds
FROM listing l LEFT JOIN requests USING (file_id) WHERE rejection IS NULL GROUP BY file_id, modified_at"""


def dispatch_arrivals(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Stream arrival notifications, validate the referenced files and request a run for each valid file."""
    output = output or new_work_folder(spark, "dispatch")
    dispatcher = ArrivalDispatcher(spark, output, table_path(warehouse, "landed_files"))
    return dispatcher.drain(
        stream_parquet(spark, table_path(warehouse, "arrival_events"))
    )


# All columns of dispatch_arrivals except the run ID.
ARRIVAL_OUTCOMES_SQL = f"""
WITH {sql.LISTING_CTE}, {_ANNOUNCEMENTS_SQL}
SELECT event_id, record_no, s3_path, outcome,
       CASE WHEN outcome = 'started' THEN 200 WHEN outcome IN ('not_csv', 'empty') THEN 400 END AS status_code,
       CASE WHEN outcome IN ('started', 'empty') THEN file_id END AS file_id
FROM outcomes"""


def profile_on_arrival(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Stream arrival notifications, profile each valid upload using its own schema and save the report."""
    profiler = ArrivalProfiler(
        spark,
        output or new_work_folder(spark, "arrival-reports"),
        table_path(warehouse, "landed_files"),
        table_path(warehouse, "file_lines"),
    )
    return profiler.drain(
        stream_parquet(spark, table_path(warehouse, "arrival_events"))
    ).drop("run_id")


PROFILE_ON_ARRIVAL_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE}, {_ANNOUNCEMENTS_SQL}
SELECT DISTINCT file_id, s3_path, if(row_count IS NULL, 'failed', 'profiled') AS status, {sql.SUMMARY_COLUMNS}
FROM outcomes LEFT JOIN file_summaries USING (file_id) WHERE outcome = 'started'"""


def profile_requested_runs(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Process run requests and save one report for each run whose input file exists."""
    requests, listing = read_tables(
        spark, warehouse, "run_requests", "landed_files"
    ).values()
    output = output or new_work_folder(spark, "requested-reports")
    return runs.profile_requested_runs(
        requests, listing, read_lines(spark, warehouse), output
    )


PROFILE_REQUESTED_RUNS_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE}, {_REQUESTS_SQL}
SELECT run_id,
       CASE WHEN file_id IS NULL THEN 'not_found' WHEN row_count IS NULL THEN 'failed' ELSE 'profiled' END
           AS status,
       file_id, if(row_count IS NULL, NULL, 's3://' || bucket_name || '/metrics/' || run_id || '.json')
           AS report_path,
       {sql.SUMMARY_COLUMNS}
FROM requests LEFT JOIN file_summaries USING (file_id)"""


def profile_catch_up(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Backfill reports for uploads in the object store that no run has covered."""
    requests, listing = read_tables(
        spark, warehouse, "run_requests", "landed_files"
    ).values()
    output = output or new_work_folder(spark, "swept-reports")
    return runs.backfill_reports(
        listing, requests, read_lines(spark, warehouse), output
    )


PROFILE_CATCH_UP_SQL = f"""
WITH {sql.LISTING_CTE}, {sql.UPLOADS_CTE}
SELECT file_id, s3_path,
       if(s3_path IN (SELECT s3_path FROM run_requests), 'overwritten', 'never_run') AS reason,
       if(row_count IS NULL, 'failed', 'profiled') AS status, {sql.SUMMARY_COLUMNS}
FROM (FROM versions QUALIFY modified_at = max(modified_at) OVER (PARTITION BY s3_path)) latest
LEFT JOIN file_summaries USING (file_id)
WHERE rejection IS NULL
  AND NOT EXISTS (FROM run_requests r WHERE r.s3_path = latest.s3_path AND requested_at >= modified_at)"""
