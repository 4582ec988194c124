"""Column rename detection based on value similarity, to preserve field lineage across renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    posexplode,
    regexp_replace,
    row_number,
    signum,
    size,
    struct,
    to_json,
    when,
)

from tallyport.functions.fingerprints import comparison_key
from tallyport.functions.inference import matches_type_pattern
from tallyport.functions.text import value_format
from tallyport.operators.feeds import UPLOAD_ORDER, with_feed_metadata
from tallyport.scaling.components import connected_components
from tallyport.scaling.joins import Lookup
from tallyport.scaling.ordered import with_previous
from tallyport.session import checkpoint
from tallyport.sources.uploads import COLUMN_KEY, Uploads


def detect_renamed_columns(
    listing_df: DataFrame, uploads: Uploads, min_similarity: float = 0.5
) -> DataFrame:
    """Return one row per column rename between consecutive non-empty uploads of a feed.

    A dropped column and an added column are treated as the same field if they are mutual best matches
    and their ``similarity`` (0 to 1) is at least ``min_similarity``. Column names do not affect the score.
    ``field_name`` is the field's original name in its feed, regardless of later renames.
    """
    files_df = with_feed_metadata(
        listing_df, uploads.headers.facts.filter("record_count > 0")
    ).select("feed", *UPLOAD_ORDER, struct("file_id", "column_names").alias("current"))
    changes_df = checkpoint(
        with_previous(files_df, ["feed"], UPLOAD_ORDER, "current").filter(
            (size(_columns_only_in("current", "previous")) > 0)
            & (size(_columns_only_in("previous", "current")) > 0)
        )
    )
    pairs_df = _compute_similarities(
        _build_feature_histograms(_find_unmatched_columns(changes_df), uploads)
    )
    matches_df = _filter_mutual_best_matches(
        pairs_df.filter(col("similarity") >= min_similarity)
    )
    renames_df = checkpoint(
        changes_df.join(matches_df, col("file_id") == col("change_id")).selectExpr(
            "feed",
            *UPLOAD_ORDER,
            "previous.file_id as previous_file_id",
            "old_name",
            "new_name",
            "similarity",
        )
    )
    return _with_field_name(renames_df).select(
        "feed",
        "field_name",
        "previous_file_id",
        "file_id",
        "old_name",
        "new_name",
        "similarity",
    )


def _columns_only_in(upload_col: str, other_col: str) -> Column:
    return array_except(f"{upload_col}.column_names", f"{other_col}.column_names")


def _extract_value_features(value: Column) -> list[Column]:
    """Return features from least to most specific: coarse format, exact format, size bucket and raw value."""
    number = when(matches_type_pattern(value, "double"), value.try_cast("double"))
    magnitude = concat_ws(" ", signum(number), floor(log2(F.abs(number))))
    size_bucket = when(number.isNotNull(), magnitude).otherwise(
        floor(2 * log2(length(value))).cast("string")
    )
    exact_format = value_format(value)
    coarse_format = regexp_replace(
        regexp_replace(exact_format, "9++", "9"), "a(?: a)++", "a a"
    )
    return [coarse_format, exact_format, size_bucket, value]


def _find_unmatched_columns(changes_df: DataFrame) -> Lookup:
    """Build a lookup of the columns added or dropped in each schema change.

    A column added in one change and dropped in the next upload has two entries in ``roles``.
    """

    def select_unmatched(upload_col: str, other_col: str) -> DataFrame:
        columns_df = changes_df.select(
            col("file_id").alias("change_id"),
            lit(upload_col == "current").alias("is_new"),
            col(f"{upload_col}.file_id").alias("file_id"),
            _columns_only_in(upload_col, other_col).alias("unmatched"),
            posexplode(f"{upload_col}.column_names").alias("ordinal", "column_name"),
        )
        return columns_df.filter("array_contains(unmatched, column_name)")

    roles = collect_list(struct("change_id", "is_new", "ordinal", "column_name")).alias(
        "roles"
    )
    unmatched_df = select_unmatched("current", "previous").union(
        select_unmatched("previous", "current")
    )
    return Lookup(unmatched_df.groupBy(*COLUMN_KEY).agg(roles), COLUMN_KEY)


def _build_feature_histograms(column_lookup: Lookup, uploads: Uploads) -> DataFrame:
    """Build a feature histogram per column and schema change, with ``share`` summing to 1 across all kinds."""
    file_lookup = uploads.headers.with_facts(
        uploads.headers.facts.join(column_lookup.facts, "file_id", "left_semi")
    )
    histograms_df = checkpoint(
        column_lookup.matching(
            uploads.cells(of=file_lookup).filter("value is not null")
        )
        .select(
            *COLUMN_KEY,
            posexplode(array(*_extract_value_features(col("value")))).alias(
                "kind", "trait"
            ),
        )
        .groupBy(*COLUMN_KEY, "kind", expr(comparison_key("trait")).alias("trait"))
        .agg(count("*").alias("n"))
    )
    totals_df = (
        histograms_df.groupBy(*COLUMN_KEY)
        .agg(F.sum("n").alias("total"))
        .join(column_lookup.facts, list(COLUMN_KEY))
    )
    with_totals_df = Lookup(totals_df, COLUMN_KEY).attach(histograms_df)
    return with_totals_df.select(
        inline("roles"), "kind", "trait", expr("n / total as share")
    )


def _compute_similarities(histograms_df: DataFrame) -> DataFrame:
    """Score pairs of dropped and added columns by histogram intersection.

    Columns are joined only on shared features within the same schema change, so the join's fan-out
    is bounded by the number of header columns rather than the data volume.
    """

    def select_join_side(prefix: str) -> DataFrame:
        return histograms_df.filter(col("is_new") == (prefix == "new")).selectExpr(
            "change_id",
            "kind",
            "trait",
            f"ordinal as {prefix}_ordinal",
            f"column_name as {prefix}_name",
            f"share as {prefix}_share",
        )

    return (
        select_join_side("old")
        .join(select_join_side("new"), ["change_id", "kind", "trait"])
        .groupBy("change_id", "old_ordinal", "old_name", "new_ordinal", "new_name")
        .agg(F.round(F.sum(least("old_share", "new_share")), 6).alias("similarity"))
    )


def _filter_mutual_best_matches(pairs_df: DataFrame) -> DataFrame:
    sort_order = [
        desc("similarity"),
        expr("abs(old_ordinal - new_ordinal)"),
        "old_ordinal",
        "new_ordinal",
    ]
    rank_cols = {
        f"{side}_choice": row_number().over(
            Window.partitionBy("change_id", f"{side}_ordinal").orderBy(*sort_order)
        )
        for side in ("old", "new")
    }
    return pairs_df.withColumns(rank_cols).filter("old_choice = 1 and new_choice = 1")


def _with_field_name(renames_df: DataFrame) -> DataFrame:
    def build_node_id(name_col: str) -> Column:
        return to_json(array("feed", name_col))

    edges_df = renames_df.withColumns(
        {"source": build_node_id("old_name"), "target": build_node_id("new_name")}
    )
    components_df = connected_components(
        edges_df.select("source", "target")
    ).withColumnRenamed("node", "source")
    labelled_df = Lookup(components_df, ["source"]).attach(edges_df)
    original_name = F.min(struct(*UPLOAD_ORDER, "old_name"))["old_name"]
    return Lookup(
        labelled_df.groupBy("component").agg(original_name.alias("field_name")),
        ["component"],
    ).attach(labelled_df)
