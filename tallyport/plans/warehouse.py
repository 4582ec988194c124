"""Warehouse table metadata and readers used by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyport.sources.tables import table_path
from tallyport.sources.uploads import Uploads, read_line_table

EXPORTS = ("account_export", "meter_export", "survey_export")
NARROW_EXPORTS = ("account_export", "meter_export")
LONG_TEXT_TABLES = ("documents", "pages", "conversations")
CATALOG_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)

# The columns of meter_export that are physical measurements.
MEASURES = ("energy_kwh", "voltage", "current_amps", "temperature", "frequency_hz")

# The declared schema of the contact list in bulk_csv.
CONTACT_SCHEMA = {
    "contact_no": "bigint",
    "full_name": "string",
    "company": "string",
    "city": "string",
    "email": "string",
    "age": "int",
    "visits": "int",
    "balance": "double",
    "is_active": "boolean",
    "signup_date": "date",
    "renewal_date": "date",
    "last_seen": "timestamp",
    "notes": "string",
}


def read_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_line_table(spark, table_path(warehouse, "file_lines"))


def read_uploads(spark: SparkSession, warehouse: str) -> Uploads:
    return Uploads(read_lines(spark, warehouse))
