"""Data quality metrics across the files of a feed: a folder that receives a series of similar uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    bit_and,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    isnull,
    posexplode,
    struct,
    transform,
    when,
)

from tallyport.functions.dates import week_start
from tallyport.functions.fingerprints import FINGERPRINT, fingerprint
from tallyport.functions.inference import compatible_type_mask, narrowest_type
from tallyport.functions.objects import feed_name
from tallyport.operators.arrivals import filter_admitted
from tallyport.operators.files import file_summaries
from tallyport.operators.summary import with_percentages
from tallyport.scaling.joins import Lookup, filter_by_keys
from tallyport.scaling.ordered import with_previous
from tallyport.session import checkpoint
from tallyport.sources.layouts import count_records
from tallyport.sources.uploads import Uploads

UPLOAD_ORDER = ("modified_at", "file_id")


def get_feed_deliveries(listing: DataFrame) -> DataFrame:
    """Return the ``file_id``, ``feed`` and ``modified_at`` of each admitted upload."""
    feed = feed_name(col("bucket_name"), col("object_key"))
    return filter_admitted(listing).select("file_id", feed.alias("feed"), "modified_at")


def with_feed_metadata(listing: DataFrame, df: DataFrame) -> DataFrame:
    """Join ``feed`` and ``modified_at`` onto ``df`` by ``file_id``, keeping only admitted uploads."""
    return get_feed_deliveries(listing).join(df, "file_id")


def weekly_feed_quality(listing: DataFrame, uploads: Uploads) -> DataFrame:
    """Aggregate file summaries by feed and week. Duplicates are only detected within each file."""
    totals = (
        with_feed_metadata(listing, file_summaries(uploads))
        .groupBy("feed", week_start(col("modified_at")).alias("week_start"))
        .agg(
            count("*").alias("files"),
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "total_duplicates", "total_missing_cells")
            ),
            F.sum(expr("row_count * column_count")).alias("cell_count"),
        )
    )
    return with_percentages(totals, col("cell_count")).drop("cell_count")


def schema_drift(listing: DataFrame, uploads: Uploads) -> DataFrame:
    """Find columns that were ``added``, ``dropped`` or ``retyped`` between consecutive uploads of a feed."""
    files = with_feed_metadata(listing, uploads.schemas.facts).select(
        "feed",
        *UPLOAD_ORDER,
        struct("file_id", "column_names", "data_types").alias("current"),
    )
    changed_files = with_previous(files, ["feed"], UPLOAD_ORDER, "current").filter(
        "previous.column_names != current.column_names or previous.data_types != current.data_types"
    )

    def get_column_type(upload: str, name: Column) -> Column:
        return get(
            f"{upload}.data_types",
            array_position(f"{upload}.column_names", name).cast("int") - 1,
        )

    def build_type_pair(name: Column) -> Column:
        old_type = get_column_type("previous", name)
        new_type = get_column_type("current", name)
        return struct(
            name.alias("column_name"),
            old_type.alias("old_type"),
            new_type.alias("new_type"),
        )

    columns = inline(
        transform(
            array_union("current.column_names", "previous.column_names"),
            build_type_pair,
        )
    )
    change_kind = (
        when(isnull("old_type"), "added")
        .when(isnull("new_type"), "dropped")
        .otherwise("retyped")
    )
    return (
        changed_files.select(
            "file_id",
            "feed",
            col("previous.file_id").alias("previous_file_id"),
            columns,
        )
        .filter("old_type is distinct from new_type")
        .withColumn("change_kind", change_kind)
        .select(
            "file_id",
            "column_name",
            "feed",
            "previous_file_id",
            "change_kind",
            "old_type",
            "new_type",
        )
    )


def feed_column_profile(listing: DataFrame, uploads: Uploads) -> DataFrame:
    """Profile each feed's columns by name across its files, and infer the narrowest type that fits all values."""
    files = uploads.headers.with_facts(
        with_feed_metadata(listing, uploads.headers.facts)
    )
    group_keys = ["feed", "column_name"]
    value = col("value")
    counts = (
        uploads.cells("feed", "column_names", of=files)
        .groupBy("feed", get("column_names", "ordinal").alias("column_name"), value)
        .agg(count("*").alias("n"))
    )
    column_stats = counts.groupBy(*group_keys).agg(
        F.sum(when(value.isNotNull(), col("n"))).alias("value_count"),
        F.sum(when(value.isNull(), col("n"))).alias("null_count"),
        count(value).alias("distinct_count"),
        bit_and(compatible_type_mask(value)).alias("types"),
    )
    file_columns = files.facts.select(
        "feed", explode(array_distinct("column_names")).alias("column_name")
    )
    return (
        file_columns.groupBy(*group_keys)
        .agg(count("*").alias("files"))
        .join(column_stats, group_keys, "left")
        .fillna(0, ["value_count", "null_count", "distinct_count"])
        .withColumn("data_type", narrowest_type(col("types")))
        .drop("types")
    )


def count_resent_records(listing: DataFrame, uploads: Uploads) -> DataFrame:
    """Count the records in each upload that already appeared in an earlier file of the same feed.

    Each distinct record is attributed to the first file that contains it; occurrences in later files count as
    resent. This is a plain aggregation, so a record present in every file does not cause task skew.
    """
    files = uploads.headers.with_facts(
        with_feed_metadata(listing, uploads.headers.facts.drop("column_names"))
    )
    counts = _count_copies(
        uploads.record_lines("feed", "modified_at", of=files), ["feed", *UPLOAD_ORDER]
    )
    first_seen = counts.groupBy("feed", FINGERPRINT).agg(
        F.min(struct(*UPLOAD_ORDER, "copies")).alias("first")
    )
    new_record_counts = first_seen.groupBy("first.file_id").agg(
        F.sum("first.copies").alias("fresh_count")
    )
    return files.facts.join(new_record_counts, "file_id", "left").selectExpr(
        "file_id",
        "feed",
        "record_count",
        "record_count - coalesce(fresh_count, 0) as resent_count",
    )


def overwrite_diff(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the records kept, added and removed by each overwrite of a path. Duplicates count; order is ignored."""
    path_keys = ["bucket_name", "object_key"]
    all_versions = filter_admitted(listing).select(*path_keys, *UPLOAD_ORDER)
    overwritten_paths = Lookup(
        all_versions.groupBy(*path_keys).count().filter("count > 1"), path_keys
    )
    versions = checkpoint(overwritten_paths.matching(all_versions))
    version_lines = filter_by_keys(lines, versions, ["file_id"])
    headers = checkpoint(count_records(version_lines))

    with_counts = versions.join(headers, "file_id").withColumn(
        "current", struct("file_id", "record_count")
    )
    pairs = checkpoint(
        with_previous(with_counts, path_keys, UPLOAD_ORDER, "current").filter(
            "previous is not null"
        )
    )
    successors = pairs.selectExpr("previous.file_id", "file_id as successor")
    files = Lookup(headers.join(successors, "file_id", "left"), ["file_id"])

    # Emit each record for its own version's diff, and again as the baseline for the next version's diff.
    comparison_ids = posexplode(array("file_id", "successor")).alias(
        "is_old", "file_id"
    )
    records = (
        Uploads(lines)
        .record_lines("successor", of=files)
        .select("line_text", comparison_ids)
        .dropna()
    )
    unchanged_counts = (
        _count_copies(records, ["file_id"], F.sum("is_old").alias("old_copies"))
        .groupBy("file_id")
        .agg(F.sum(expr("least(old_copies, copies - old_copies)")).alias("kept_count"))
    )
    return (
        pairs.join(unchanged_counts, "file_id", "left")
        .fillna(0, ["kept_count"])
        .selectExpr(
            "file_id",
            "previous.file_id as previous_file_id",
            "kept_count",
            "current.record_count - kept_count as added_count",
            "previous.record_count - kept_count as removed_count",
        )
    )


def _count_copies(
    lines: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return lines.groupBy(*group_keys, fingerprint("line_text")).agg(
        count("*").alias("copies"), *extra_aggs
    )
