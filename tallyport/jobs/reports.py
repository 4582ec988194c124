"""Generate profile reports for a CSV file, a batch of files, a table, or each load of a table."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from tallyport.functions.names import quoted_col
from tallyport.functions.objects import REPORT_FOLDER, report_location
from tallyport.operators.files import file_reports
from tallyport.operators.report import table_report
from tallyport.scaling.joins import Lookup
from tallyport.session import cached, checkpoint_with_metrics
from tallyport.sinks.reports import save_reports, read_saved_summary, serialise_reports
from tallyport.sources.csv_file import read_csv_as_strings, with_inferred_types
from tallyport.sources.landing import UNREADABLE, read_lines
from tallyport.sources.reports import SUMMARY_TYPE
from tallyport.sources.store import Store
from tallyport.sources.uploads import Uploads, parsed_uploads

_BUCKET = re.compile(r"(?:s3[an]?|gs|abfss?|wasbs?)://[^/]+")


def profile_csv_file(
    spark: SparkSession,
    path: str,
    run_id: str,
    root: str | None = None,
    **options: str | bool,
) -> str:
    """Profile one CSV file, save its report as ``<root>/metrics/<run_id>.json`` and return that path.

    ``root`` defaults to the file's bucket, or to its folder outside an object store. ``options`` are passed to
    ``read_csv``. The file is parsed once. Rerunning with the same id overwrites the report.
    """
    destination = _ReportDestination(spark, run_id, root or get_storage_root(path))
    with cached(read_csv_as_strings(spark, path, **options)) as raw_df:
        return destination.save(with_inferred_types(raw_df), path)


def profile_table(df: DataFrame, source_path: str, run_id: str, root: str) -> str:
    """Profile a table, save its report as ``<root>/metrics/<run_id>.json`` and return that path."""
    return _ReportDestination(df.sparkSession, run_id, root).save(df, source_path)


def get_storage_root(path: str) -> str:
    bucket_match = _BUCKET.match(path)
    return bucket_match.group() if bucket_match else posixpath.dirname(path) or "."


def write_load_reports(
    df: DataFrame, date_column: str, source_path: str, root: str
) -> str:
    """Save one report per load date under the run id ``load-<yyyy-MM-dd>`` and return the report folder.

    All loads are profiled together in a few scans, regardless of the number of loads.
    """
    output_store = Store.writable(df.sparkSession, root)
    run_id = concat(
        lit("load-"), coalesce(quoted_col(date_column).cast("string"), lit("undated"))
    )
    save_reports(
        _as_runs(table_report(df, [date_column]), run_id, lit(source_path)),
        output_store,
    )
    return posixpath.join(root, REPORT_FOLDER)


def write_upload_reports(uploads: Uploads, source_path: str, root: str) -> str:
    """Save one report per upload under the run id ``file-<file_id>`` and return the report folder."""
    output_store = Store.writable(uploads.lines.sparkSession, root)
    save_reports(
        _as_runs(
            file_reports(uploads), concat(lit("file-"), "file_id"), lit(source_path)
        ),
        output_store,
    )
    return posixpath.join(root, REPORT_FOLDER)


def profile_stored_files(
    runs_df: DataFrame, source_store: Store, output_store: Store, replace: bool = False
) -> DataFrame:
    """Save a report for each run on a stored file, reading each file once with its own schema.

    Each run has a ``run_id``, an ``s3_path``, a report ``location``, and its file's ``relative_path`` and
    ``content_length``. Returns the runs with the ``summary`` of their saved report, which is null if the run has
    no location or its file could not be fully read. Unless ``replace`` is set, runs that already have a report
    are skipped, so replays are detected without tracking run history.
    """
    summary = (
        lit(None).cast(SUMMARY_TYPE)
        if replace
        else read_saved_summary(col("location"), output_store)
    )
    is_pending = expr("location is not null and summary is null")
    file_key = ["relative_path", "content_length"]
    runs_df, (pending_count,) = checkpoint_with_metrics(
        runs_df.withColumn("summary", summary), count_if(is_pending)
    )
    if not pending_count:
        return runs_df

    pending_df = runs_df.filter(is_pending).drop("summary")
    files = Lookup(
        pending_df.select(*file_key)
        .distinct()
        .withColumn("file_id", monotonically_increasing_id()),
        file_key,
    )
    with parsed_uploads(read_lines(files.facts, source_store)) as uploads:
        unreadable_df = uploads.lines.filter(col("line_no") == UNREADABLE)
        reports = Lookup(
            serialise_reports(file_reports(uploads)).join(
                unreadable_df, "file_id", "left_anti"
            ),
            ["file_id"],
        )
    pending_df = files.attach(pending_df)
    save_reports(reports.attach(pending_df), output_store)
    return runs_df.filter(~is_pending).unionByName(
        reports.attach(pending_df, ["summary"], "left").drop("file_id")
    )


class _ReportDestination:
    """The output location of a run's report. Validates the run id and root before profiling starts."""

    def __init__(self, spark: SparkSession, run_id: str, root: str) -> None:
        location = spark.range(1).select(report_location(lit(run_id))).first()[0]
        if location is None:
            raise ValueError(
                f"The run id {run_id!r} cannot be the name of one visible file."
            )
        self._run_id = run_id
        self._path = posixpath.join(root, location)
        self._output = Store.writable(spark, root)

    def save(self, df: DataFrame, source_path: str) -> str:
        save_reports(
            _as_runs(table_report(df), lit(self._run_id), lit(source_path)),
            self._output,
        )
        return self._path


def _as_runs(reports_df: DataFrame, run_id: Column, source_path: Column) -> DataFrame:
    runs_df = serialise_reports(reports_df).select(
        "sections", run_id.alias("run_id"), source_path.alias("s3_path")
    )
    return runs_df.withColumn("location", report_location(col("run_id")))
