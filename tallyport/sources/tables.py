"""Read Parquet tables from a warehouse folder, where each table is a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyport.session import run_concurrently
from tallyport.sources.folders import is_folder, escape_glob


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(warehouse, name))


def read_tables(
    spark: SparkSession, warehouse: str, *names: str
) -> dict[str, DataFrame]:
    """Load several tables concurrently, since each blocks on a file listing and a schema inference job."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, *(partial(read_table, spark, warehouse, name) for name in names)
            ),
        )
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(path))


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet file, or a folder of incoming Parquet files, using its current schema."""
    reader = spark.readStream.schema(read_parquet(spark, path).schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if is_folder(spark, path):
        return reader.parquet(escape_glob(path))
    # The streaming file source requires a folder or a glob, so wrap a single file name in a brace glob.
    folder, slash, name = escape_glob(path).rpartition("/")
    return reader.parquet(f"{folder}{slash}{{{name}}}")
