"""Row-level duplicate analysis: exact duplicates, key conflicts and record linkage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    when,
)

from tallyport.functions.fingerprints import FINGERPRINT, comparison_key
from tallyport.functions.names import quoted_col, require_no_name_collisions
from tallyport.operators.table import Table, TableColumn
from tallyport.scaling.components import connected_components
from tallyport.scaling.joins import Lookup, merge_by_key
from tallyport.session import checkpoint


def count_copies(rows: DataFrame, count_name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count, preserving the original values."""
    require_no_name_collisions([count_name], rows.columns)
    table = Table(rows)
    # Grouping normalises some values, such as -0.0, so keep the originals of those columns with first().
    group_keys, original_values = [], []
    for column in table.columns:
        if column.as_comparable() == column.sql:
            group_keys.append(column.sql)
        else:
            group_keys.append(expr(f"{column.as_comparable()} as key{column.sql}"))
            original_values.append(expr(f"first({column.sql}) as {column.sql}"))
    counts = table.rows.groupBy(*group_keys).agg(
        count("*").alias("copies"), *original_values
    )
    return counts.select(*(column.sql for column in table.columns), "copies").toDF(
        *rows.columns, count_name
    )


def duplicate_rows(rows: DataFrame, count_name: str = "copies") -> DataFrame:
    """Return each duplicated row with its occurrence count. ``count_name`` must not match an existing column."""
    return count_copies(rows, count_name).filter(quoted_col(count_name) > 1)


def find_key_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Find ``key`` values with multiple distinct rows, and list the columns that differ.

    Versions are counted by fingerprint. Only keys with multiple versions are then compared column by column.
    """
    table = Table(rows.filter(quoted_col(key).isNotNull()))
    key_column = table.column(key)
    version_counts = (
        Table(table.rows, by=[key_column.sql])
        .fingerprints()
        .groupBy(key_column.sql)
        .agg(
            count("*").alias("row_count"), count_distinct(FINGERPRINT).alias("versions")
        )
    )

    def name_if_differing(column: TableColumn) -> Column:
        value = column.sql
        differs = f"min({value}) != max({value}) or count({value}) not in (0, count(*))"
        return when(expr(differs), column.name)

    value_columns = [column for column in table.columns if column != key_column]
    comparable = table.rows.selectExpr(
        key_column.sql, *(f"{col.as_key()} as {col.sql}" for col in value_columns)
    )
    differing_columns = array(*map(name_if_differing, value_columns)).cast(
        "array<string>"
    )
    return (
        Lookup(version_counts.filter("versions > 1"), [key_column.sql])
        .attach(comparable)
        .groupBy(F.col(key_column.sql).alias(key), "row_count", "versions")
        .agg(array_compact(differing_columns).alias("differing_columns"))
    )


def key_candidates(rows: DataFrame) -> DataFrame:
    """Check whether each column is a candidate key once exact duplicates are removed.

    Deduplication does not change a column's distinct values, so those are counted directly on the input.
    Only fingerprints and null masks are shuffled to count the distinct rows and their nulls.
    """
    table = Table(rows)
    row_stats = (
        table.fingerprints()
        .distinct()
        .withColumn("ordinal", expr(f"explode(sequence(0, {len(table.columns) - 1}))"))
        .groupBy("ordinal")
        .agg(
            count("*").alias("distinct_rows"),
            F.sum(table.null_flag("ordinal")).alias("null_count"),
        )
    )
    cells = table.cells(table.columns, TableColumn.as_text, "string").filter(
        "value is not null"
    )
    value_stats = cells.groupBy("ordinal").agg(
        expr(f"count(distinct {comparison_key('value')}) as distinct_count")
    )

    count_names = ("distinct_rows", "null_count", "distinct_count")
    return table.per_column(
        table.columns, merge_by_key(["ordinal"], row_stats, value_stats), *count_names
    ).selectExpr(
        "column_name",
        *count_names,
        "distinct_rows > 0 and distinct_rows = distinct_count as is_key",
    )


def find_linked_groups(
    rows: DataFrame, key: str, identifiers: Sequence[Column]
) -> DataFrame:
    """Group ``key`` values that share an identifier, directly or transitively.

    ``identifiers`` are string expressions, such as a normalised email address; nulls never match.
    Returns each key with its ``group_id`` (the minimum key in the group) and ``group_size``. Keys that
    share an identifier are linked to the minimum such key rather than pairwise, so a phone number
    shared by n accounts produces only n edges.
    """
    keyed_rows = rows.filter(quoted_col(key).isNotNull())
    node = quoted_col(key).alias("node")
    node_identifiers = keyed_rows.select(
        node, posexplode(array(*identifiers)).alias("kind", "identifier")
    ).dropna()
    shared_identifiers = (
        node_identifiers.groupBy("kind", "identifier")
        .agg(F.min("node").alias("target"), F.max("node").alias("last_holder"))
        .filter("target != last_holder")
    )
    edges = Lookup(shared_identifiers, ["kind", "identifier"]).attach(
        node_identifiers, ["target"]
    )
    labels = checkpoint(
        connected_components(edges.selectExpr("node as source", "target"))
    )

    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = Lookup(groups, ["component"]).attach(labels)
    return (
        keyed_rows.select(node)
        .distinct()
        .join(members, "node", "left")
        .select(
            F.col("node").alias(key),
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
