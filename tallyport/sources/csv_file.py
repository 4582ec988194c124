"""Read a single CSV file of any size into a typed DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_and, col, get, lit, monotonically_increasing_id

from tallyport.functions.csv_text import (
    is_blank_line,
    lenient_fields,
    lenient_split,
    lenient_value,
)
from tallyport.functions.inference import (
    SPARK_TYPES,
    compatible_type_mask,
    narrowest_type,
)
from tallyport.operators.table import Table
from tallyport.sources.folders import is_folder, no_glob_options
from tallyport.sources.layouts import with_column_names


def read_csv(spark: SparkSession, path: str, **options: str | bool) -> DataFrame:
    """Read a CSV file with a header row, inferring column types from all records.

    By default the file is split across tasks and parsed with the same lenient dialect as uploads: empty fields
    become null and ragged records are kept. Any ``options`` switch to Spark's CSV reader and are passed to it,
    e.g. ``sep=";"``, or ``multiLine=True, escape='"'`` for standard CSV. Folders also use Spark's reader.
    """
    return with_inferred_types(read_csv_as_strings(spark, path, **options))


def read_csv_as_strings(
    spark: SparkSession, path: str, **options: str | bool
) -> DataFrame:
    """Like ``read_csv``, but read every column as a string."""
    reader = spark.read.options(**no_glob_options(path))
    if options or is_folder(spark, path):
        return reader.options(**{"header": True, **options}).csv(path)

    lines = (
        reader.text(path)
        .withColumn("place", monotonically_increasing_id())
        .filter(~is_blank_line(col("value")))
    )
    header, header_row_id = lines.first() or (None, None)
    if header is None:
        return lines.select()
    names = (
        with_column_names(spark.range(1), lenient_fields(lit(header)))
        .first()
        .column_names
    )
    records = lines.filter(col("place") != header_row_id).select(
        lenient_split(col("value")).alias("fields")
    )
    return records.select(
        *(
            lenient_value(get("fields", index)).alias(name)
            for index, name in enumerate(names)
        )
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type compatible with all of its values.

    This replaces Spark's ``inferSchema`` so that a file gets the same types whether it is profiled alone or
    with other files, and to avoid parsing ``41d`` as a number or ``12:30`` as a timestamp on the current date.
    """
    table = Table(df)
    data_type = narrowest_type(bit_and(compatible_type_mask(col("value"))))
    inferred = dict(table.texts("text").groupBy("ordinal").agg(data_type).collect())
    select_exprs = [
        (
            f"cast({column.sql} as {SPARK_TYPES[inferred[column.ordinal]]})"
            if column.ordinal in inferred
            else column.sql
        )
        for column in table.columns
    ]
    return table.rows.selectExpr(*select_exprs).toDF(*df.columns)
