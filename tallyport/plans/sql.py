"""DuckDB SQL fragments shared by the ``*_SQL`` statements, written for readability over performance."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tallyport.plans.warehouse import MEASURES

SUMMARY_COLUMNS = "row_count, column_count, total_duplicates, duplicate_percentage, total_missing_cells, missing_percentage"
FENCES = "q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence"
IS_OUTLIER = "if(q1 = q3, value != q1, value NOT BETWEEN lower_fence AND upper_fence)"
FREQUENCY_ORDER = "value_count DESC, value NULLS FIRST"


def round_one_decimal(expr: str) -> str:
    rounded = f"round(({expr})::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE"
    return f"(CASE WHEN abs({expr}) < 1e17 THEN {rounded} ELSE {expr} END + 0.0)"


def percentage(numerator: str, denominator: str) -> str:
    return f"printf('%.1f', coalesce(({numerator})::DOUBLE / nullif({denominator}, 0) * 100, 0))::DOUBLE"


def quantile(probability: float) -> str:
    nan_filter = "FILTER (WHERE NOT isnan(value))"
    return f"(list(value ORDER BY value) {nan_filter})[ceil({probability} * count(*) {nan_filter})::BIGINT]"


def select_outliers(relation: str, group_keys: str) -> str:
    """Select rows whose ``value`` is an outlier within their group, with the group's quartiles and IQR fences."""
    return f"""(
        FROM {relation}
        JOIN (SELECT {group_keys}, {quantile(0.25)} AS q1, {quantile(0.5)} AS median, {quantile(0.75)} AS q3, {FENCES}
              FROM {relation} GROUP BY {group_keys}) USING ({group_keys})
        WHERE {IS_OUTLIER})"""


def week_start(timestamp: str) -> str:
    return f"date_trunc('week', {timestamp})::DATE"


def for_each_table(tables: Iterable[str], build_query: Callable[[str], str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table)})"
        for table in tables
    )


def select_column_metadata(table: str) -> str:
    """Select the ``ordinal``, ``column_name``, ``column_type`` and ``column_class`` of each column in a table."""
    return f"""(
        SELECT (row_number() OVER () - 1)::INT AS ordinal, column_name, column_type,
               CASE WHEN regexp_matches(column_type, '^(INTEGER|BIGINT|DOUBLE|DECIMAL.*)$') THEN 'numeric'
                    WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'other' END AS column_class
        FROM (DESCRIBE {table}))"""


def select_cells(table: str) -> str:
    """Unpivot a table to one (``column_name``, ``value``) row per cell, casting values to strings."""
    return f"""(
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))"""


def select_value_counts(table: str) -> str:
    return f"(SELECT column_name, value, count(*) AS value_count FROM {select_cells(table)} GROUP BY ALL)"


def select_columns_with_cells(table: str) -> str:
    """Left join column metadata to cells. An empty table yields one row per column, with a null ``is_cell``."""
    return f"""(
        FROM {select_column_metadata(table)}
        LEFT JOIN (SELECT *, true AS is_cell FROM {select_cells(table)}) USING (column_name))"""


def select_numeric_cells(table: str) -> str:
    return f"""(
        SELECT column_name, TRY_CAST(value AS DOUBLE) AS value
        FROM {select_columns_with_cells(table)} WHERE column_class = 'numeric')"""


def unpivot_measures(*id_columns: str) -> str:
    """Unpivot each meter reading's measures to (``column_name``, ``value``) rows, retaining ``id_columns``."""
    select_list = ", ".join((*id_columns, *MEASURES))
    return f"""(
        FROM (SELECT {select_list} FROM meter_export)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(MEASURES)})))"""


def moments(relation: str, group_keys: str) -> str:
    """Select rounded numeric statistics for each group in ``relation``, using the standard two-pass algorithm."""
    stat_exprs = {
        "mean": "round(avg(value), 10)",
        "stddev": "round(sqrt(sum(gap ** 2) / nullif(count(value) - 1, 0)), 10)",
        "min": "min(value)",
        "max": "max(value)",
        "median": quantile(0.5),
        "skew": "round(avg(gap ** 3) / nullif(avg(gap ** 2), 0) ** 1.5, 10)",
        "kurtosis": "round(avg(gap ** 4) / nullif(avg(gap ** 2), 0) ** 2 - 3, 10)",
    }
    return f"""(
        SELECT {group_keys}, count(*) - count(value) AS null_count,
               {", ".join(f"{round_one_decimal(expr)} AS {name}" for name, expr in stat_exprs.items())}
        FROM (SELECT *, shifted - avg(shifted) OVER (PARTITION BY {group_keys}) AS gap
              FROM (SELECT *, value - min(value) OVER (PARTITION BY {group_keys}) AS shifted FROM {relation}))
        GROUP BY {group_keys})"""


def matches_type(value: str, type_name: str) -> str:
    """Build a predicate that checks whether a CSV value is null or a valid literal of the given type."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    pattern, sql_type = {
        "int": (r"[+-]?\d+", "INTEGER"),
        "bigint": (r"[+-]?\d+", "BIGINT"),
        "decimal": (r"[+-]?0*\d{1,38}", "VARCHAR"),
        "double": (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf", "VARCHAR"),
        "date": (date_pattern, "DATE"),
        "timestamp": (
            date_pattern + r"([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?",
            "TIMESTAMP",
        ),
        "boolean": ("(?i)true|false", "VARCHAR"),
        "string": ("(?s).*", "VARCHAR"),
    }[type_name]
    return f"({value} IS NULL OR regexp_full_match({value}, '{pattern}') AND TRY_CAST({value} AS {sql_type}) NOTNULL)"


def parse_fields_lenient(line: str) -> str:
    content_pattern = r'(?:[^"\\]|\\.|\\$)*'
    return rf"""list_transform(
        regexp_extract_all(',' || {line}, '(?s),((?:"(?:[^"\\]|\\.?|"")*)?[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN regexp_full_match(field, '(?s)"{content_pattern}"?')
                 THEN replace(regexp_extract(field, '(?s)^"({content_pattern})', 1), '\"', '"') ELSE field END, ''))"""


IS_ENERGY_OUTLIER = f"""(
    SELECT {IS_OUTLIER.replace("value", "energy_kwh")}
    FROM (SELECT {quantile(0.25)} AS q1, {quantile(0.75)} AS q3, {FENCES}
          FROM (SELECT every_row.energy_kwh AS value FROM meter_export every_row)))"""

FINITE_AGGREGATES = """
    count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (WHERE isfinite(value)) AS value_count,
    avg(value) FILTER (WHERE isfinite(value)) AS mean,
    stddev_samp(value) FILTER (WHERE isfinite(value)) AS stddev,
    min(value) FILTER (WHERE isfinite(value)) AS min, max(value) FILTER (WHERE isfinite(value)) AS max"""

TEXT_AGGREGATES = f"""
    coalesce(sum(value_count) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count, min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length, first(value ORDER BY {FREQUENCY_ORDER}) AS most_occurred"""

INFERRED_TYPE = (
    "CASE WHEN count(value) = 0 THEN 'string' "
    + " ".join(
        f"WHEN bool_and({matches_type('value', type_name)}) THEN '{type_name}'"
        for type_name in (
            "int",
            "bigint",
            "decimal",
            "double",
            "date",
            "timestamp",
            "boolean",
        )
    )
    + " ELSE 'string' END"
)

LISTING_CTE = """
listing AS (
    SELECT *, 's3://' || bucket_name || '/' || object_key AS s3_path,
           regexp_replace(bucket_name || '/' || object_key, '[^/]*$', '') AS feed,
           CASE WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv'
                WHEN content_length = 0 THEN 'empty' END AS rejection
    FROM landed_files),
versions AS (
    FROM listing QUALIFY file_id = max(file_id) OVER (PARTITION BY s3_path, modified_at)),
feed_files AS (
    SELECT *, lag(file_id) OVER (PARTITION BY feed ORDER BY modified_at, file_id) AS previous_file_id,
           row_number() OVER (PARTITION BY feed ORDER BY modified_at, file_id) AS place
    FROM listing WHERE rejection IS NULL AND file_id IN (SELECT file_id FROM file_lines))"""

UPLOADS_CTE = f"""
split_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
           {parse_fields_lenient("line_text")} AS fields
    FROM file_lines WHERE trim(line_text, ' ') != ''),
records AS (FROM split_lines WHERE NOT is_header),
header_fields AS (
    SELECT file_id, (generate_subscripts(fields, 1) - 1)::INT AS ordinal, unnest(fields) AS field
    FROM split_lines WHERE is_header),
names AS (
    SELECT file_id, ordinal,
           CASE WHEN field IS NULL THEN '_c' || ordinal
                WHEN count(*) OVER (PARTITION BY file_id, lower(field)) > 1 THEN field || ordinal
                ELSE field END AS column_name
    FROM header_fields),
cells AS (
    SELECT file_id, line_no, ordinal, column_name, fields[ordinal + 1] AS value
    FROM records JOIN names USING (file_id)),
file_columns AS (
    SELECT *, CASE WHEN data_type IN ('int', 'bigint', 'decimal', 'double') THEN 'numeric'
                   WHEN data_type = 'string' THEN 'text' ELSE 'other' END AS column_class
    FROM (SELECT file_id, ordinal, column_name, {INFERRED_TYPE} AS data_type
          FROM names LEFT JOIN cells USING (file_id, ordinal, column_name) GROUP BY ALL)),
typed_cells AS (
    SELECT file_id, line_no, ordinal, column_name, column_class,
           CASE WHEN data_type IN ('int', 'bigint', 'decimal') THEN TRY_CAST(value AS HUGEINT)::VARCHAR
                WHEN data_type = 'double' THEN (TRY_CAST(value AS DOUBLE) + 0.0)::VARCHAR
                WHEN data_type = 'timestamp' THEN TRY_CAST(value AS TIMESTAMP)::VARCHAR
                WHEN data_type = 'boolean' THEN lower(value) ELSE value END AS value
    FROM cells JOIN file_columns USING (file_id, ordinal, column_name)),
file_totals AS (
    SELECT file_id, count(record) AS row_count, count(record) - count(DISTINCT record) AS total_duplicates,
           coalesce(sum(len(record) - list_count(record)), 0)::BIGINT AS total_missing_cells,
           (SELECT count(*) FROM names WHERE names.file_id = files.file_id) AS column_count
    FROM (SELECT DISTINCT file_id FROM file_lines) files
    LEFT JOIN (SELECT file_id, list(value ORDER BY ordinal) AS record FROM typed_cells GROUP BY file_id, line_no)
    USING (file_id) GROUP BY file_id),
file_summaries AS (
    SELECT *, {percentage("total_duplicates", "row_count")} AS duplicate_percentage,
           {percentage("total_missing_cells", "row_count * column_count")} AS missing_percentage
    FROM file_totals)"""
