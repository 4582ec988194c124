"""Track uploaded objects from arrival to profiling run.

There are three input tables. The *listing* has one row per object version (``file_id``,
``bucket_name``, ``object_key``, ``content_length``, ``modified_at``), the *events* are object store
notifications (``event_id``, ``sent_at``, ``records``), and the *requests* are launched runs (``run_id``,
``s3_path``, ``requested_at``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    localtimestamp,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from tallyport.functions import objects
from tallyport.scaling.joins import filter_by_keys
from tallyport.scaling.ordered import with_previous

_OBJECT_KEY_COLUMNS = ("bucket_name", "object_key")


def with_path(listing: DataFrame) -> DataFrame:
    return listing.withColumn(
        "s3_path", objects.object_path(col("bucket_name"), col("object_key"))
    )


def listing_rejection_reason() -> Column:
    """Return the reason a listing row is ineligible for profiling, or null if it is eligible."""
    return objects.rejection_reason(col("object_key"), col("content_length"))


def filter_admitted(listing: DataFrame) -> DataFrame:
    """Filter the listing to rows eligible for profiling, using a predicate that is pushed down to the scan."""
    return listing.filter(
        objects.is_csv(col("object_key")) & (col("content_length") != 0)
    )


def file_admission(listing: DataFrame) -> DataFrame:
    """Return status 200, or 400 with a ``reason``, for each listed object. File contents are not inspected."""
    status = when(listing_rejection_reason().isNull(), 200).otherwise(400)
    return with_path(listing).select(
        "file_id",
        "s3_path",
        status.alias("status_code"),
        listing_rejection_reason().alias("reason"),
    )


def run_metadata(requests: DataFrame) -> DataFrame:
    """Return the file name, bucket, report key and processing time for each run request."""
    path = col("s3_path")
    return requests.select(
        "run_id",
        path,
        objects.file_name(path).alias("file_name"),
        objects.bucket_name(path).alias("bucket_name"),
        objects.report_key(col("run_id")).alias("report_key"),
        localtimestamp().alias("processed_at"),
    )


def get_latest_versions(listing: DataFrame) -> DataFrame:
    """Return the latest version of each ``s3_path``, breaking ties by the highest ``file_id``."""
    version = struct("modified_at", "file_id", *_OBJECT_KEY_COLUMNS, "content_length")
    return (
        with_path(listing)
        .groupBy("s3_path")
        .agg(F.max(version).alias("last"))
        .select("s3_path", "last.*")
    )


def with_version_as_of(
    df: DataFrame, timestamp_col: str, listing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``version``: the object version that was current for each row's join key at ``timestamp_col``, or null.

    This is an as-of join. Rows and versions are unioned into one history per key, so a path with
    a million writes and a million reads produces two million rows rather than their cross product.
    """
    version = struct("file_id", "bucket_name", "content_length", "modified_at")
    writes = listing.select(
        *on,
        col("modified_at").alias("_at"),
        col("file_id").alias("_tie"),
        version.alias("_version"),
    )
    reads = df.select(
        *on,
        col(timestamp_col).alias("_at"),
        xxhash64(*df.columns).alias("_tie"),
        struct("*").alias("_row"),
    )
    history = writes.unionByName(reads, allowMissingColumns=True).withColumn(
        "_is_read", isnull("_version")
    )
    resolved = with_previous(history, on, ["_at", "_is_read", "_tie"], "_version")
    return resolved.filter("_is_read").select(
        "_row.*", col("previous").alias("version")
    )


def parse_notifications(events: DataFrame) -> DataFrame:
    """Explode notifications into one row per record and deduplicate. A notification with no records keeps one row."""
    records = events.select(
        "event_id", "sent_at", posexplode_outer("records").alias("position", "record")
    )
    flattened = records.selectExpr(
        "event_id",
        "coalesce(position, 0) as record_no",
        "sent_at",
        "record.s3.bucket.name as bucket_name",
        "record.s3.object.key as object_key",
    )
    return with_path(flattened.distinct())


def validate_arrivals(notifications: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the ``outcome``, ``status_code`` and ``file_id`` (if found) for each row from ``parse_notifications``.

    The outcome is the first match among ``malformed``, ``not_csv``, ``not_found``, ``empty`` and ``started``.
    The listing is prefiltered to the notifications' keys, since it is much larger than a single batch.
    """
    is_csv = objects.is_csv(col("object_key"))
    filtered_listing = filter_by_keys(
        listing.filter(is_csv), notifications.filter(is_csv), ["object_key"]
    )
    resolved = with_version_as_of(
        notifications, "sent_at", filtered_listing, _OBJECT_KEY_COLUMNS
    )

    outcome = coalesce(
        when(isnull("s3_path"), "malformed"),
        objects.rejection_reason(col("object_key"), col("version.content_length")),
        when(isnull("version"), "not_found").otherwise("started"),
    )
    status = when(outcome == "started", 200).when(outcome.isin("not_csv", "empty"), 400)
    return resolved.select(
        "event_id",
        "record_no",
        "sent_at",
        "bucket_name",
        "s3_path",
        outcome.alias("outcome"),
        status.alias("status_code"),
        "version.file_id",
    )


def reconcile_arrivals(
    listing: DataFrame, events: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the ``notifications`` and ``runs`` counts for each admitted upload, and the delay until its first run."""
    notifications = parse_notifications(events).select(
        "s3_path", col("sent_at").alias("moment"), "event_id"
    )
    runs = requests.select("s3_path", col("requested_at").alias("moment"), "run_id")
    is_csv = objects.is_csv(col("s3_path"))
    activity = notifications.unionByName(runs, allowMissingColumns=True).filter(is_csv)
    activity_by_file = (
        with_version_as_of(
            activity, "moment", with_path(listing).filter(is_csv), ["s3_path"]
        )
        .groupBy("version.file_id")
        .agg(
            count_distinct("event_id").alias("notifications"),
            count("run_id").alias("runs"),
            F.min(when(isnotnull("run_id"), col("moment"))).alias("first_run_at"),
        )
    )
    return (
        filter_admitted(listing)
        .join(activity_by_file, "file_id", "left")
        .fillna(0, ["notifications", "runs"])
        .selectExpr(
            "file_id",
            "notifications",
            "runs",
            "bigint(first_run_at - modified_at) as wait_seconds",
        )
    )


def find_pending_uploads(
    listing: DataFrame, requests: DataFrame, sweeps: DataFrame
) -> DataFrame:
    """Return admitted latest versions not covered by any run, with ``reason`` ``never_run`` or ``overwritten``.

    A request covers the version of its path as of the request time. Each run in ``sweeps`` covers its ``file_id``.
    """
    runs = requests.select("s3_path", "requested_at").unionByName(
        sweeps.select("s3_path"), allowMissingColumns=True
    )
    last_runs = runs.groupBy("s3_path").agg(
        F.max("requested_at").alias("last_run_at"), count("*").alias("runs")
    )
    latest_versions = filter_admitted(
        get_latest_versions(listing.filter(objects.is_csv(col("object_key"))))
    )
    return (
        latest_versions.join(last_runs, "s3_path", "left")
        .filter("last_run_at is null or last_run_at < modified_at")
        .join(sweeps.select("file_id"), "file_id", "left_anti")
        .withColumn(
            "reason", when(isnull("runs"), "never_run").otherwise("overwritten")
        )
        .drop("last_run_at", "runs")
    )
