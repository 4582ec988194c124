"""Duplicate detection, key discovery, cleaning and imputation for the export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyport.functions.text import email_identity, phone_identity
from tallyport.jobs import cleaning
from tallyport.jobs.loading import load_typed
from tallyport.operators import dependencies, duplicates, filling
from tallyport.operators.table import for_each_table
from tallyport.plans import sql
from tallyport.plans.warehouse import CONTACT_SCHEMA, EXPORTS, NARROW_EXPORTS
from tallyport.session import new_work_folder
from tallyport.sources.tables import read_table, read_tables


def _read_accounts(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "account_export")


def duplicate_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each duplicated account row once, with its occurrence count."""
    return duplicates.duplicate_rows(_read_accounts(spark, warehouse))


DUPLICATE_ROWS_SQL = (
    "SELECT *, count(*) AS copies FROM account_export GROUP BY ALL HAVING count(*) > 1"
)


def key_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find account IDs with conflicting rows and list the columns that differ."""
    return duplicates.find_key_conflicts(_read_accounts(spark, warehouse), "account_id")


KEY_CONFLICTS_SQL = f"""
WITH differing AS (
    SELECT id AS account_id, column_name
    FROM (SELECT account_id AS id, COLUMNS(*)::VARCHAR FROM account_export)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
    GROUP BY id, column_name HAVING count(DISTINCT [value]) > 1)
SELECT account_id, row_count, versions, list(column_name ORDER BY ordinal) AS differing_columns
FROM (SELECT account_id, count(*) AS row_count, count(DISTINCT account_export) AS versions
      FROM account_export GROUP BY account_id)
JOIN differing USING (account_id) JOIN {sql.select_column_metadata("account_export")} USING (column_name) GROUP BY ALL"""


def key_candidates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check whether each column of each export is a candidate key after removing exact duplicates."""
    return for_each_table(
        read_tables(spark, warehouse, *EXPORTS), duplicates.key_candidates
    )


KEY_CANDIDATES_SQL = sql.for_each_table(
    EXPORTS,
    lambda table: f"""
    SELECT column_name, count(is_cell) AS distinct_rows, distinct_rows - count(value) AS null_count,
           count(DISTINCT if(column_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_count,
           distinct_rows > 0 AND distinct_rows = distinct_count AS is_key
    FROM {sql.select_columns_with_cells(f"(SELECT DISTINCT * FROM {table})")}
    GROUP BY column_name""",
)


def duplicate_account_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group account IDs that belong to the same customer, linked by shared email addresses or phone numbers."""
    match_keys = [email_identity(col("email")), phone_identity(col("phone"))]
    return duplicates.find_linked_groups(
        _read_accounts(spark, warehouse), "account_id", match_keys
    )


def fill_missing_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute missing account values, using the median for age and balance and the mode for categorical columns."""
    columns = ["age", "balance", "country", "tier", "is_active"]
    return filling.fill_missing_values(
        _read_accounts(spark, warehouse).select("account_id", *columns), columns
    )


_FILLS_SQL = {
    **{
        name: f"(SELECT {sql.quantile(0.5)} FROM (SELECT {name} AS value FROM account_export))"
        for name in ("age", "balance")
    },
    **{
        name: f"(SELECT {name} FROM account_export WHERE {name} NOTNULL GROUP BY 1 ORDER BY -count(*), 1 LIMIT 1)"
        for name in ("country", "tier", "is_active")
    },
}
FILL_MISSING_VALUES_SQL = f"""
SELECT account_id, {", ".join(f"coalesce(a.{name}, {fill_sql}) AS {name}" for name, fill_sql in _FILLS_SQL.items())},
       {" + ".join(f"(a.{name} ISNULL AND {fill_sql} NOTNULL)::INT" for name, fill_sql in _FILLS_SQL.items())}
           AS filled_count
FROM account_export a"""


def clean_and_quarantine(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write the readings to clean and quarantine tables, and return row counts by load date and disposition."""
    clean_df, quarantine_df = cleaning.clean_and_quarantine(
        read_table(spark, warehouse, "meter_export"),
        "energy_kwh",
        output or new_work_folder(spark, "cleaning"),
    )
    combined_df = clean_df.withColumn("disposition", lit("clean")).union(quarantine_df)
    return combined_df.groupBy("load_date", "disposition").agg(
        count("*").alias("row_count")
    )


CLEAN_AND_QUARANTINE_SQL = f"""
SELECT load_date, disposition, count(*) AS row_count
FROM (SELECT load_date,
             CASE WHEN row_number() OVER (PARTITION BY meter_export) > 1 THEN 'duplicate'
                  WHEN energy_kwh IS NULL THEN 'missing'
                  WHEN {sql.IS_ENERGY_OUTLIER} THEN 'outlier' ELSE 'clean' END AS disposition
      FROM meter_export)
GROUP BY ALL"""


def csv_load_typed(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Load the contacts CSV with its declared schema and quarantine records that fail validation."""
    lines_df = read_table(spark, warehouse, "bulk_csv")
    valid_df, _ = load_typed(
        lines_df, CONTACT_SCHEMA, output or new_work_folder(spark, "contacts")
    )
    return valid_df


_CONTACT_FIELDS = [
    (f"fields[{i}]", name, dtype)
    for i, (name, dtype) in enumerate(CONTACT_SCHEMA.items(), 1)
]
CSV_LOAD_TYPED_SQL = f"""
SELECT {", ".join(f"TRY_CAST({field} AS {dtype}) AS {name}" for field, name, dtype in _CONTACT_FIELDS)}
FROM (SELECT {sql.parse_fields_lenient("line_text")} AS fields
      FROM bulk_csv WHERE trim(line_text, ' ') != '' QUALIFY line_no > min(line_no) OVER ())
WHERE len(fields) = {len(CONTACT_SCHEMA)}
  AND {" AND ".join(sql.matches_type(field, dtype) for field, _, dtype in _CONTACT_FIELDS)}"""


def column_dependencies(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find functional dependencies in the accounts and readings, and count the rows that violate them."""
    return for_each_table(
        read_tables(spark, warehouse, *NARROW_EXPORTS), dependencies.column_dependencies
    )
