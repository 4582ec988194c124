"""Profiling runs for notified or requested uploads, and backfills for missed uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    regexp_extract,
    when,
)

from tallyport.functions.objects import (
    bucket_name,
    derive_run_id,
    file_name,
    is_csv,
    rejection_reason,
    report_location,
)
from tallyport.jobs.reports import profile_stored_files
from tallyport.operators.arrivals import (
    find_pending_uploads,
    with_path,
    with_version_as_of,
)
from tallyport.operators.files import file_reports
from tallyport.operators.report import flatten_summary_stats
from tallyport.operators.summary import SUMMARY_STATS, SUMMARY_SCHEMA
from tallyport.scaling.joins import Lookup
from tallyport.session import checkpoint
from tallyport.sinks.reports import save_reports, serialise_reports
from tallyport.sinks.tables import BatchLog, KeyedTable
from tallyport.sources.landing import get_file_metadata
from tallyport.sources.store import Store
from tallyport.sources.uploads import parse_selected_uploads

RUNS_FOLDER = "_runs"
OBJECT_SCHEMA = f"s3_path string, outcome string, size_bytes bigint, report_path string, file_name string, {SUMMARY_SCHEMA}"

_REQUEST_SCHEMA = f"run_id string, status string, file_id bigint, report_path string, {SUMMARY_SCHEMA}"
_SWEEP_SCHEMA = (
    "run_id string, requested_at timestamp_ntz, file_id bigint, s3_path string, reason string, status string, "
    + SUMMARY_SCHEMA
)


def execute_runs(runs: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Save each run's report as ``<root>/<bucket_name>/metrics/<run_id>.json``.

    ``runs`` must have ``run_id``, ``s3_path``, ``bucket_name`` and ``file_id`` columns. Files are profiled in one
    batch, once each even if several runs reference them. Returns the runs with their six summary statistics,
    ``report_path`` and ``status``: ``not_found`` if the file is missing, ``failed`` if it has no lines or the run
    id or bucket is invalid in a report path, otherwise ``profiled``.
    """
    output = Store.writable(runs.sparkSession, root)
    runs_with_location = checkpoint(
        runs.withColumn("location", report_location(col("run_id"), col("bucket_name")))
    )
    with parse_selected_uploads(lines, runs_with_location) as uploads:
        reports = Lookup(serialise_reports(file_reports(uploads)), ["file_id"])
    save_reports(
        reports.attach(runs_with_location.filter("location is not null")), output
    )

    results = reports.attach(runs_with_location, ["summary"], "left").withColumn(
        "summary", expr("nvl2(location, summary, null)")
    )
    status = (
        when(isnull("file_id"), "not_found")
        .when(isnull("summary"), "failed")
        .otherwise("profiled")
    )
    return results.select(
        *runs.columns, status.alias("status"), *_saved_report_columns()
    )


def profile_objects(objects: DataFrame, source: Store, output: Store) -> DataFrame:
    """Look up, validate and profile the file stored at ``<bucket>/<key>`` for each distinct ``s3_path``.

    Returns the columns of ``OBJECT_SCHEMA``. The ``outcome`` is, in order of precedence, ``not_csv``,
    ``not_found``, ``empty``, ``failed`` or ``profiled``. Run ids are derived from the file's path, timestamp and
    size, so an unchanged file keeps its report and an overwritten file gets a new one.
    """
    has_csv_extension = is_csv(col("s3_path"))
    files = _with_stored_file(
        objects.select("s3_path").dropna().distinct(), source, has_csv_extension
    )
    files = files.withColumn(
        "run_id", when(col("content_length") > 0, derive_run_id("s3_path", "file"))
    )
    outcome = coalesce(
        rejection_reason(col("s3_path"), col("content_length")), _stored_file_status()
    )
    return profile_stored_files(_with_location(files), source, output).select(
        "s3_path",
        outcome.alias("outcome"),
        col("content_length").alias("size_bytes"),
        when(isnotnull("summary"), file_name(col("s3_path"))).alias("file_name"),
        *_saved_report_columns(),
    )


def profile_requested_objects(
    requests: DataFrame, store_root: str, root: str
) -> DataFrame:
    """Profile the file under ``store_root`` for each request, given as an ``s3_path`` and a ``run_id``.

    Each report overwrites ``<root>/<bucket_name>/metrics/<run_id>.json``. File extension and size are not validated.
    Returns every request with its ``status``, ``report_path`` and six summary statistics, as in ``execute_runs``.
    """
    spark = requests.sparkSession
    source = Store(spark, store_root)
    output = Store.writable(spark, root)
    files = _with_stored_file(requests.select("run_id", "s3_path"), source, lit(True))
    results = profile_stored_files(_with_location(files), source, output, replace=True)
    return results.select(
        "run_id",
        "s3_path",
        _stored_file_status().alias("status"),
        *_saved_report_columns(),
    )


def profile_requested_runs(
    requests: DataFrame, listing: DataFrame, lines: DataFrame, root: str
) -> DataFrame:
    """Profile each requested path using its file version as of the request time.

    Every outcome, including failures, is returned and recorded by run id under ``<root>/_runs``.
    """
    runs = with_version_as_of(
        requests, "requested_at", with_path(listing), ["s3_path"]
    ).select("run_id", "s3_path", "version.bucket_name", "version.file_id")
    outcomes = execute_runs(runs, lines, root)
    run_log = KeyedTable(
        requests.sparkSession,
        f"{root}/{RUNS_FOLDER}/requested",
        _REQUEST_SCHEMA,
        ["run_id"],
    )
    run_log.append(outcomes)
    return outcomes.select("run_id", "status", "file_id", "report_path", *SUMMARY_STATS)


def backfill_reports(
    listing: DataFrame, requests: DataFrame, lines: DataFrame, root: str
) -> DataFrame:
    """Profile and return the uploads not covered by a requested run or an earlier backfill.

    An interrupted backfill is safe to rerun: it is logged only after its reports are saved, and run ids are
    derived from the files. A completed backfill leaves no uploads pending, so failures are not retried.
    """
    backfill_log = BatchLog(
        listing.sparkSession, f"{root}/{RUNS_FOLDER}/swept", _SWEEP_SCHEMA
    )
    pending = find_pending_uploads(listing, requests, backfill_log.read())
    runs = pending.withColumns(
        {
            "run_id": derive_run_id("s3_path", "file_id"),
            "requested_at": localtimestamp(),
        }
    )
    backfill_log.append(execute_runs(runs, lines, root))
    return backfill_log.read_last().drop("run_id", "requested_at")


def _with_stored_file(
    runs: DataFrame, source: Store, lookup_condition: Column
) -> DataFrame:
    relative_path = regexp_extract("s3_path", r"(?s)\As3://(.*)", 1)
    files = runs.withColumn("relative_path", relative_path).withColumn(
        "file", get_file_metadata(when(lookup_condition, relative_path), source)
    )
    return files.withColumn("content_length", col("file.content_length"))


def _with_location(files: DataFrame) -> DataFrame:
    location = report_location(col("run_id"), bucket_name(col("s3_path")))
    return files.withColumn("location", when(isnotnull("content_length"), location))


def _stored_file_status() -> Column:
    return (
        when(isnull("file"), "not_found")
        .when(isnull("summary"), "failed")
        .otherwise("profiled")
    )


def _saved_report_columns() -> list[Column]:
    report_path = when(isnotnull("summary"), concat(lit("s3://"), "location"))
    return [report_path.alias("report_path"), *flatten_summary_stats()]
