"""Build the nested data quality report from a profile, and flatten saved reports."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    date_format,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    try_element_at,
    xxhash64,
)

from tallyport.functions.objects import file_name
from tallyport.operators.frequencies import TEXT_STAT_NAMES
from tallyport.operators.numeric import NUMERIC_STAT_NAMES, OUTLIER_RANGE
from tallyport.operators.profile import (
    PROFILE_COLUMNS,
    finalize_profile,
    compute_numeric_stats,
    profile_columns,
    compute_text_stats,
)
from tallyport.operators.quartiles import DEFAULT_ACCURACY
from tallyport.operators.summary import summarise
from tallyport.operators.table import GroupedTable, Table
from tallyport.operators.whole_numbers import (
    LARGE_INTEGER_TYPE_PATTERN,
    VALUE_STATS,
    INTEGER_DECIMAL_TYPE,
    INTEGER_TYPE_PATTERN,
    with_exact_integer_stats,
)
from tallyport.scaling.joins import Lookup, merge_by_key
from tallyport.scaling.ordered import top_n_per_group
from tallyport.session import checkpoint, run_concurrently

SAMPLE_SIZE = 10
SECTIONS = (
    "numeric_stats",
    "text_stats",
    "summary",
    "sample",
    "outliers",
    "value_counts",
)

# Nested field path of each summary statistic in a report.
_SUMMARY_FIELDS = {
    "row_count": "summary.rows",
    "column_count": "summary.columns",
    "total_duplicates": "summary.duplicates.total_duplicates",
    "duplicate_percentage": "summary.duplicates.duplicate_percentage",
    "total_missing_cells": "summary.missing.total_missing_cells",
    "missing_percentage": "summary.missing.missing_percentage",
}

_SAMPLE_ARROW_TYPE = pa.list_(pa.list_(pa.string()))

# JSON object keys must be unique, so keep only the first entry for each column name.
_DEDUPLICATE_ENTRIES_SQL = """if(
    size(array_distinct(entries.column_name)) = size(entries),
    entries,
    filter(entries, (e, index) -> array_position(entries.column_name, e.column_name) = index + 1))"""


def sample_rows(
    df: DataFrame, by: Sequence[str] = (), size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return up to ``size`` arbitrary rows from the table, or from each group, as a preview."""
    if not by:
        return df.limit(size)
    table = GroupedTable(df, by)
    return _sample_groups(table, _count_group_rows(table), size).toDF(*df.columns)


def table_report(
    df: DataFrame, by: Sequence[str] = (), accuracy: int | None = DEFAULT_ACCURACY
) -> DataFrame:
    """Return one row of report ``SECTIONS`` for the table, or one row per group."""
    table = GroupedTable(df, by)
    profile_fn = _profile_groups if by else _profile_table
    return table.with_group_names(
        assemble_reports(*profile_fn(table, accuracy), table.by)
    )


def assemble_reports(
    profile: DataFrame, summary: DataFrame, sample: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Nest a column profile, a summary and a ``sample`` (rows as string arrays) into ``SECTIONS``.

    ``VALUE_STATS`` are cast to variants that hold integers for integer columns and doubles otherwise.
    """
    exact_stats = (
        col("digits")
        if "digits" in profile.columns
        else lit(None).cast(f"map<string, {INTEGER_DECIMAL_TYPE}>")
    )
    entry = struct(
        "ordinal", "data_type", *PROFILE_COLUMNS, exact_stats.alias("digits")
    )
    sorted_entries = array_sort(
        collect_list(entry), lambda left, right: left["ordinal"] - right["ordinal"]
    )
    entries_df = profile.groupBy(*by).agg(sorted_entries.alias("entries"))
    merged_df = (
        merge_by_key(by, summary, entries_df, sample)
        .withColumns({name: coalesce(name, array()) for name in ("entries", "sample")})
        .withColumn("keyed", expr(_DEDUPLICATE_ENTRIES_SQL))
    )
    value_key = _value_key("e.column_name")
    value_count_sql = (
        f"map({value_key}, {_json_value('text')}, 'count', cast(n as variant))"
    )
    sections = {
        "numeric_stats": _stats_list_sql(
            "e.column_class = 'numeric'", "null_count", *NUMERIC_STAT_NAMES
        ),
        "text_stats": _stats_list_sql(
            "e.column_class = 'text'", "null_count", *TEXT_STAT_NAMES
        ),
        "summary": """struct(
            row_count as rows, column_count as columns,
            struct(total_duplicates, duplicate_percentage) as duplicates,
            struct(total_missing_cells, missing_percentage) as missing)""",
        "sample": f"transform(sample, fields -> {_by_name('keyed', _json_value('fields[e.ordinal]'))})",
        "outliers": _stats_list_sql(
            "e.num_outliers > 0", "num_outliers", *OUTLIER_RANGE
        ),
        "value_counts": _by_name(
            "filter(keyed, e -> e.column_class != 'numeric')",
            f"zip_with(e.top_values, e.top_counts, (text, n) -> {value_count_sql})",
        ),
    }
    return merged_df.selectExpr(
        *by, *(f"{sections[name]} as {name}" for name in SECTIONS)
    )


def job_info(run_id: Column, path: Column) -> Column:
    """Build the report's last section: the run ID, source file and processing timestamp."""
    return struct(
        run_id.alias("run_id"),
        file_name(path).alias("file_name"),
        path.alias("s3_path"),
        date_format(current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(
            "processed_at"
        ),
    )


def flatten_summary_stats() -> list[Column]:
    """Return a report's six summary statistics as top-level columns."""
    return [col(field).alias(name) for name, field in _SUMMARY_FIELDS.items()]


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten saved reports into one row per column, with run metadata and summary statistics."""
    section_entries = {
        section: expr(f"get(filter({section}, e -> e.column = member), 0)")
        for section in ("numeric_stats", "text_stats", "outliers")
    }
    column_names = expr("numeric_stats.column || map_keys(value_counts)")
    entries_df = reports.withColumn("member", explode(column_names)).withColumns(
        {**section_entries, "value_counts": try_element_at("value_counts", "member")}
    )
    select_exprs = [
        "member as column_name",
        "nvl2(numeric_stats, 'numeric', nvl2(text_stats, 'text', 'other')) as column_class",
        "coalesce(numeric_stats.null_count, text_stats.null_count) as null_count",
        *(f"numeric_stats.{stat}" for stat in NUMERIC_STAT_NAMES),
        *(f"text_stats.{stat}" for stat in TEXT_STAT_NAMES),
        *(f"outliers.{stat}" for stat in ("num_outliers", *OUTLIER_RANGE)),
        f"transform(value_counts, pair -> pair[{_value_key('member')}]) as top_values",
        "transform(value_counts, pair -> bigint(pair['count'])) as top_counts",
        "job_info.run_id",
        "job_info.file_name",
    ]
    return entries_df.select(*map(expr, select_exprs), *flatten_summary_stats())


def _profile_table(
    table: Table, accuracy: int | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the profile, summary and sample of an ungrouped table."""
    # take() reads only the first split, whereas a limit inside a larger plan would open every split.
    head = [
        row[0] for row in table.rows.select(_to_string_array(table)).take(SAMPLE_SIZE)
    ]
    sample = table.rows.sparkSession.createDataFrame(
        pa.table({"sample": pa.array([head], _SAMPLE_ARROW_TYPE)})
    )
    return (
        _with_exact_large_integers(table, profile_columns(table, accuracy)),
        summarise(table),
        sample,
    )


def _profile_groups(
    table: Table, accuracy: int | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the profile, summary and sample of each group."""
    keys = [*table.by, "ordinal"]
    group_counts = _count_group_rows(table)
    sample_agg = collect_list(_to_string_array(table)).alias("sample")

    def profile_numeric_columns() -> DataFrame:
        stats = compute_numeric_stats(table.numbers(), keys, accuracy, group_counts)
        return _with_exact_large_integers(table, table.named(stats))

    numeric_stats, non_numeric_stats, summary, sample = run_concurrently(
        table.rows.sparkSession,
        profile_numeric_columns,
        lambda: checkpoint(
            table.named(compute_text_stats(table.texts("text", "other"), keys))
        ),
        lambda: checkpoint(summarise(table)),
        lambda: checkpoint(
            _sample_groups(table, group_counts, SAMPLE_SIZE)
            .groupBy(*table.by)
            .agg(sample_agg)
        ),
    )
    return (
        finalize_profile(
            numeric_stats.unionByName(non_numeric_stats, allowMissingColumns=True),
            table.by,
        ),
        summary,
        sample,
    )


def _with_exact_large_integers(table: Table, profile: DataFrame) -> DataFrame:
    large_integer_columns = [
        column
        for column in table.columns
        if re.match(LARGE_INTEGER_TYPE_PATTERN, column.data_type.simpleString())
    ]
    if not large_integer_columns:
        return profile
    cells = table.cells(
        large_integer_columns,
        lambda column: f"cast({column.sql} as {INTEGER_DECIMAL_TYPE})",
        INTEGER_DECIMAL_TYPE,
    )
    return with_exact_integer_stats(profile, cells, [*table.by, "ordinal"])


def _to_string_array(table: Table) -> Column:
    return expr(
        f"array({', '.join(column.as_text() for column in table.columns)})"
    ).cast("array<string>")


def _count_group_rows(table: Table) -> Lookup:
    return Lookup(
        table.rows.groupBy(*table.by).agg(count("*").alias("row_count")),
        table.by,
        weight="row_count",
    )


def _sample_groups(table: Table, group_counts: Lookup, size: int) -> DataFrame:
    """Sample ``size`` rows per group, ranking only a hash-based presample of about ten times that many."""
    hashed_df = table.rows.withColumn("lot", xxhash64(monotonically_increasing_id()))
    candidates = group_counts.attach(hashed_df, ["row_count"]).filter(
        f"pmod(lot, row_count) < {10 * max(size, SAMPLE_SIZE)}"
    )
    return top_n_per_group(candidates, table.by, ["lot"], size).select(
        table.rows.columns
    )


def _stats_list_sql(condition: str, *stat_names: str) -> str:
    """Build SQL for an array of the given statistics for each profile entry ``e`` matching ``condition``."""

    def to_variant_sql(name: str) -> str:
        integer_sql = f"coalesce(e.digits['{name}'], try_cast(e.{name} as bigint))"
        return f"if(e.data_type rlike r'{INTEGER_TYPE_PATTERN}', {integer_sql}::variant, e.{name}::variant)"

    fields_sql = ", ".join(
        f"{to_variant_sql(name) if name in VALUE_STATS else f'e.{name}'} as {name}"
        for name in stat_names
    )
    return f"transform(filter(entries, e -> {condition}), e -> struct(e.column_name as column, {fields_sql}))"


def _by_name(entries_sql: str, value_sql: str) -> str:
    """Build SQL for a map from column name to ``value_sql``, evaluated for each profile entry ``e``."""
    return f"map_from_entries(transform({entries_sql}, e -> struct(e.column_name, {value_sql})))"


def _value_key(name_sql: str) -> str:
    """Build SQL for a value-count key: the column name, or ``value`` if it would collide with ``count``."""
    return f"if({name_sql} = 'count', 'value', {name_sql})"


def _json_value(value_sql: str) -> str:
    """Build SQL to cast a value of entry ``e`` to a JSON number or boolean if lossless, otherwise a string."""
    return f"""case
        when e.data_type in ('tinyint', 'smallint', 'int', 'bigint') then try_cast({value_sql} as bigint)::variant
        when e.data_type in ('float', 'double') then try_cast({value_sql} as double)::variant
        when e.data_type = 'boolean' then try_cast({value_sql} as boolean)::variant
        else {value_sql}::variant end"""
