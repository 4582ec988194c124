"""Watch a landing folder for new files, for stores that do not send notifications."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from tallyport.functions.objects import REPORT_FOLDER, derive_run_id, report_key
from tallyport.jobs.reports import profile_stored_files
from tallyport.jobs.runs import RUNS_FOLDER
from tallyport.session import staged
from tallyport.sinks.tables import BatchLog
from tallyport.sources.landing import stream_csv_files
from tallyport.sources.reports import read_reports
from tallyport.sources.store import Store
from tallyport.streaming.job import StreamJob


class FolderWatcher(StreamJob):
    """Write ``<root>/metrics/<run_id>.json`` for each file that ``stream_csv_files`` finds under ``landing``.

    The run id is derived from a file's path, modification time and size, so files that already have a report
    are skipped even if the checkpoint is lost. ``runs`` logs each file as ``profiled``, or as ``failed`` if it
    could not be read in full. If the folder mirrors an object store, pass that store's ``path_prefix``
    to replace the landing folder in the reported paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        root: str,
        path_prefix: str | None = None,
        name: str = "landed",
    ) -> None:
        super().__init__(spark, f"{root}/{RUNS_FOLDER}/{name}")
        self.root, self.path_prefix = root, path_prefix
        self._landing = Store(spark, landing)
        self._reports = Store.writable(spark, root)
        self.runs = BatchLog(
            spark, self.output, "run_id string, s3_path string, status string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        display_path = (
            col("path")
            if self.path_prefix is None
            else concat(lit(self.path_prefix), "relative_path")
        )
        run_id = derive_run_id("relative_path", "modified_at", "content_length")
        return stream.withColumns(
            {"s3_path": display_path, "run_id": run_id, "location": report_key(run_id)}
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session, so profile in the job's session.
        with staged(batch, self.spark) as files:
            if files.isEmpty():
                return
            results = profile_stored_files(files, self._landing, self._reports)
        self.runs.write(
            results.withColumn("status", expr("nvl2(summary, 'profiled', 'failed')")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return read_reports(self.spark, f"{self.root}/{REPORT_FOLDER}")


def watch_folder(
    spark: SparkSession, landing: str, output: str, path_prefix: str | None = None
) -> DataFrame:
    """Profile every new CSV file under ``landing`` and return all saved reports."""
    return FolderWatcher(spark, landing, output, path_prefix).drain(
        stream_csv_files(spark, landing)
    )


def sweep_folder(
    spark: SparkSession, landing: str, output: str, path_prefix: str | None = None
) -> DataFrame:
    """Like ``watch_folder``, but rescan every file to pick up overwrites and retry failures.

    A file stream never reprocesses a path it has already seen, so each sweep uses a new checkpoint.
    """
    watcher = FolderWatcher(
        spark, landing, output, path_prefix, name=f"sweep-{uuid.uuid4().hex}"
    )
    return watcher.drain(stream_csv_files(spark, landing))
