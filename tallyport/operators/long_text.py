"""Exact statistics for document-length strings, without shuffling the full text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from tallyport.functions.fingerprints import comparison_key
from tallyport.operators.frequencies import TEXT_STAT_NAMES
from tallyport.operators.table import Table, for_each_table
from tallyport.scaling.joins import Lookup, merge_by_key
from tallyport.session import checkpoint

_TABLE_COLUMN_KEY = ("table_name", "ordinal")


def long_text_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``text_stats`` statistics for every text column across multiple tables.

    Only digests and lengths are shuffled and counted. A second scan finds each column's mode map-side by
    taking the smallest value whose digest has the highest count. That scan hashes only values whose byte
    length falls within the range of the mode candidates.
    """
    cells_df = for_each_table(tables, lambda df: Table(df).texts("text"))
    digest = expr(comparison_key("value"))
    size = coalesce(octet_length("value"), lit(0))
    by_digest = cells_df.groupBy(
        *_TABLE_COLUMN_KEY, digest.alias("digest"), size.alias("size")
    )
    counts_df = checkpoint(
        by_digest.agg(count("*").alias("n"), F.max(length("value")).alias("length"))
    )
    stats_df = counts_df.groupBy(*_TABLE_COLUMN_KEY).agg(
        F.sum(expr("if(digest is null, n, 0)")).alias("null_count"),
        count("digest").alias("distinct_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.max("n").alias("most_occurred_count"),
        max_by("size", expr(f"n * {2**31}BD - size")).alias("smallest_leader"),
        max_by("size", expr(f"n * {2**31}BD + size")).alias("largest_leader"),
    )
    stats_lookup = Lookup(stats_df, _TABLE_COLUMN_KEY)

    # Leave all-unique columns out of the digest lookup, since every value ties for the mode.
    top_df = stats_lookup.attach(counts_df, ["most_occurred_count"]).filter(
        "n = most_occurred_count and n > 1"
    )
    digest_lookup = Lookup(
        top_df.selectExpr(*_TABLE_COLUMN_KEY, "digest", "true as leads"),
        [*_TABLE_COLUMN_KEY, "digest"],
    )
    candidates_df = stats_lookup.attach(cells_df).filter(
        size.between(col("smallest_leader"), col("largest_leader"))
    )
    modes_df = (
        digest_lookup.attach(
            candidates_df.withColumn(
                "digest", when(col("most_occurred_count") > 1, digest)
            ),
            how="left",
        )
        .filter("leads or most_occurred_count = 1")
        .groupBy(*_TABLE_COLUMN_KEY)
        .agg(F.min(struct("value"))["value"].alias("most_occurred"))
    )

    catalog_df = for_each_table(tables, lambda df: Table(df).catalog()).filter(
        "column_class = 'text'"
    )
    return (
        merge_by_key(_TABLE_COLUMN_KEY, catalog_df, stats_lookup.facts, modes_df)
        .fillna(0, ["null_count", "distinct_count", "most_occurred_count"])
        .select(
            "table_name",
            "column_name",
            "null_count",
            *TEXT_STAT_NAMES,
            "most_occurred_count",
        )
    )
