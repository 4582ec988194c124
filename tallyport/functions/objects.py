"""Object store path helpers and eligibility checks for profiling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

REPORT_FOLDER = "metrics"

# The longest file name that common file systems allow.
_MAX_NAME_BYTES = 255


def object_path(bucket: Column, key: Column) -> Column:
    """Return ``s3://<bucket>/<key>``, or null if either part is null."""
    return concat(lit("s3://"), bucket, lit("/"), key)


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def bucket_name(path: Column) -> Column:
    """Return the bucket (the third slash-separated segment), or null if the path has fewer segments."""
    return get(split(path, "/", 4), 2)


def feed_name(bucket: Column, key: Column) -> Column:
    """Return the object's parent prefix, including the bucket and a trailing slash."""
    path = concat(bucket, lit("/"), key)
    return left(path, length(path) - length(file_name(path)))


def is_csv(key: Column) -> Column:
    return key.endswith(".csv")


def rejection_reason(key: Column, content_length: Column) -> Column:
    """Return ``not_csv`` or ``empty``, checked in that order, or null if the object is eligible for profiling."""
    return when(~is_csv(key), "not_csv").when(content_length == 0, "empty")


def report_key(run_id: Column) -> Column:
    return concat(lit(f"{REPORT_FOLDER}/"), run_id, lit(".json"))


def derive_run_id(*key_columns: Column | str) -> Column:
    """Derive a deterministic UUID-formatted id from ``key_columns``, so a replayed run overwrites its own report."""
    digest = sha2(to_json(struct(*key_columns), {"timeZone": "UTC"}), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def is_plain_path(path: Column) -> Column:
    """Check that a relative path is safe from traversal: valid UTF-8, no NUL, and no empty, ``.`` or ``..`` segment."""
    return is_valid_utf8(path) & ~path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00")


def report_location(run_id: Column, bucket: Column | None = None) -> Column:
    """Return a run's report path, ``metrics/<run_id>.json``, under the ``bucket`` folder if one is named.

    Neither value is escaped. Both come from input data, so the result is null if either is not a valid file name,
    or if the id starts with a dot or underscore, which would hide the report from Spark's readers.
    """

    def is_valid_name(name: Column) -> Column:
        return (
            is_plain_path(name)
            & ~name.contains("/")
            & (octet_length(name) <= _MAX_NAME_BYTES)
        )

    key = when(
        run_id.rlike(r"\A[^._]") & is_valid_name(concat(run_id, lit(".json"))),
        report_key(run_id),
    )
    if bucket is None:
        return key
    return when(is_valid_name(bucket) | (bucket == ""), concat(bucket, lit("/"), key))
