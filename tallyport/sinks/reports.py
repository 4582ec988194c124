"""Write each report to a separate JSON file.

Spark's writers generate their own file names, but a report must be stored at ``metrics/<run_id>.json``.
The JSON is therefore built in the JVM and written to a ``Store`` by the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    from_json,
    lit,
    overlay,
    struct,
    to_json,
)

from tallyport.operators.report import SECTIONS, job_info
from tallyport.sources.reports import SUMMARY_TYPE
from tallyport.sources.store import Store

_KEEP_NULLS = {"ignoreNullFields": "false"}


def serialise_reports(reports: DataFrame) -> DataFrame:
    """Serialise the section columns into a ``sections`` JSON object, then drop all of them except ``summary``."""
    sections_json = to_json(struct(*SECTIONS), _KEEP_NULLS)
    return reports.withColumn("sections", sections_json).drop(
        *(name for name in SECTIONS if name != "summary")
    )


def save_reports(reports: DataFrame, store: Store) -> None:
    """Write each report from ``serialise_reports``, with its ``run_id`` and ``s3_path``, to its ``location``.

    Writes to ``store`` are atomic, and a retry overwrites the existing report.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location, body in zip(batch["location"].to_pylist(), batch["body"]):
                store.write(location, body.as_buffer())
            yield batch.select(["location"])

    # Runs of the same file share the sections JSON. Each appends its own job_info field to that object.
    job_info_json = to_json(
        struct(job_info(col("run_id"), col("s3_path")).alias("job_info")), _KEEP_NULLS
    )
    body = concat(
        expr("left(sections, length(sections) - 1)"),
        overlay(job_info_json, lit(","), 1),
    )
    files = reports.select("location", body.alias("body"))
    # The runs may fit in one partition, but writing a file per run is slow, so repartition to parallelise it.
    files.repartition("location").mapInArrow(
        write_batches, "location string"
    ).write.format("noop").mode("append").save()


def read_saved_summary(location: Column, store: Store) -> Column:
    """Return the ``summary`` of the report at ``location``, or null if there is none. Avoids directory listings."""

    def fetch_summaries(locations: pa.Array) -> pa.Array:
        keys = locations.drop_null().unique().to_pylist()
        existing_keys = (
            key for key, info in zip(keys, store.describe(keys)) if info.is_file
        )
        summaries = {
            key: json.dumps(json.loads(store.read(key))["summary"])
            for key in existing_keys
        }
        return pa.array(map(summaries.get, locations.to_pylist()), pa.string())

    return from_json(
        arrow_udf(fetch_summaries, "string").asNondeterministic()(location),
        SUMMARY_TYPE,
    )
