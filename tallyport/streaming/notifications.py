"""Streaming jobs driven by the object store's "object created" notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tallyport.functions.objects import derive_run_id, report_location
from tallyport.jobs.runs import (
    OBJECT_SCHEMA,
    RUNS_FOLDER,
    execute_runs,
    profile_objects,
)
from tallyport.operators.arrivals import parse_notifications, validate_arrivals
from tallyport.operators.report import flatten_summary_stats
from tallyport.operators.summary import SUMMARY_SCHEMA
from tallyport.scaling.joins import Lookup
from tallyport.session import checkpoint, checkpoint_with_metrics
from tallyport.sinks.reports import read_saved_summary
from tallyport.sinks.tables import BatchLog, KeyedTable
from tallyport.sources.store import Store
from tallyport.sources.tables import read_parquet
from tallyport.sources.uploads import read_line_table
from tallyport.streaming.job import StreamJob

_OUTCOME_SCHEMA = "event_id bigint, record_no int, s3_path string, outcome string"
_ARRIVAL_SCHEMA = f"{_OUTCOME_SCHEMA}, status_code int, file_id bigint, run_id string"
_REQUEST_SCHEMA = "run_id string, s3_path string, requested_at timestamp_ntz"
_RUN_SCHEMA = (
    f"run_id string, file_id bigint, s3_path string, status string, {SUMMARY_SCHEMA}"
)


class ArrivalDispatcher(StreamJob):
    """Validate the objects in each notification and request a profiling run for the valid ones.

    ``log`` holds every event record with its outcome or rejection reason. ``requests`` holds the runs to
    launch, as input for ``profile_requested_runs``. Redelivered events are deduplicated using Spark's state
    store. The listing keeps growing, so each batch reloads it and looks up the batch's object keys.
    """

    def __init__(self, spark: SparkSession, output: str, listing_path: str) -> None:
        super().__init__(spark, output)
        self.listing_path = listing_path
        self.log = BatchLog(spark, f"{output}/arrivals", _ARRIVAL_SCHEMA)
        self.requests = BatchLog(spark, f"{output}/requests", _REQUEST_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["event_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        event_records = checkpoint(parse_notifications(batch))
        validated = validate_arrivals(
            event_records, read_parquet(batch.sparkSession, self.listing_path)
        )
        run_id = when(
            col("outcome") == "started",
            derive_run_id("s3_path", "event_id", "record_no"),
        )
        arrivals = checkpoint(
            validated.withColumns({"run_id": run_id, "requested_at": col("sent_at")})
        )
        self.requests.write(arrivals.filter("outcome = 'started'"), batch_id)
        self.log.write(arrivals, batch_id)

    def result(self) -> DataFrame:
        return self.log.read()


class ArrivalProfiler(StreamJob):
    """Profile each upload in the notification stream once and save its report under ``<output>/<bucket>/metrics``.

    The run id is deterministic per file, so a repeated notification finds and reuses the existing report.
    """

    def __init__(
        self, spark: SparkSession, output: str, listing_path: str, lines_path: str
    ) -> None:
        super().__init__(spark, output)
        self.listing_path = listing_path
        self.lines_path = lines_path
        self.runs = KeyedTable(
            spark, f"{output}/{RUNS_FOLDER}/announced", _RUN_SCHEMA, ["file_id"]
        )
        self._reports = Store.writable(spark, output)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        validated = validate_arrivals(
            parse_notifications(batch), read_parquet(spark, self.listing_path)
        )
        valid_files = (
            validated.filter("outcome = 'started'")
            .select("file_id", "bucket_name", "s3_path")
            .distinct()
        )
        runs = valid_files.withColumn("run_id", derive_run_id("s3_path", "file_id"))
        summary = read_saved_summary(
            report_location(col("run_id"), col("bucket_name")), self._reports
        )
        runs, (pending_count,) = checkpoint_with_metrics(
            runs.withColumn("summary", summary), count_if(isnull("summary"))
        )

        results = runs.filter("summary is not null").select(
            "*", lit("profiled").alias("status"), *flatten_summary_stats()
        )
        if pending_count:
            lines = read_line_table(spark, self.lines_path)
            new_results = execute_runs(
                runs.filter("summary is null").drop("summary"), lines, self.output
            )
            results = results.unionByName(new_results, allowMissingColumns=True)
        self.runs.write(results, batch_id)

    def result(self) -> DataFrame:
        return self.runs.read()


class ObjectProfiler(StreamJob):
    """Profile each object in the notification stream by reading it directly from the store at ``store_root``.

    Objects are read from ``<store_root>/<bucket>/<key>`` and reports are written to ``<output>/<bucket>/metrics``.
    The job fails fast if the output is not writable. ``log`` holds every event record with its outcome, which gives
    the reason if no report was produced. The result holds the latest outcome for each path.
    """

    def __init__(self, spark: SparkSession, store_root: str, output: str) -> None:
        super().__init__(spark, f"{output}/{RUNS_FOLDER}/objects")
        self._source = Store(spark, store_root)
        self._reports = Store.writable(spark, output)
        self.log = BatchLog(spark, f"{self.output}/log", _OUTCOME_SCHEMA)
        self.objects = KeyedTable(
            spark, f"{self.output}/latest", OBJECT_SCHEMA, ["s3_path"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        event_records = checkpoint(parse_notifications(batch))
        outcomes = Lookup(
            profile_objects(event_records, self._source, self._reports), ["s3_path"]
        )
        self.objects.write(outcomes.facts, batch_id)
        self.log.write(
            outcomes.attach(event_records, ["outcome"], "left").fillna(
                "malformed", ["outcome"]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.objects.read()


def profile_announced_objects(
    notifications: DataFrame, store_root: str, output: str
) -> DataFrame:
    """Run an ``ObjectProfiler`` over all available notifications in the stream and return its result."""
    return ObjectProfiler(notifications.sparkSession, store_root, output).drain(
        notifications
    )
