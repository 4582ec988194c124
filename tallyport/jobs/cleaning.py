"""Split a table into clean and quarantined rows using data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, when

from tallyport.functions.names import require_no_name_collisions
from tallyport.operators.duplicates import count_copies
from tallyport.operators.outliers import build_outlier_condition
from tallyport.operators.table import Table
from tallyport.session import cached, get_max_rows_per_task
from tallyport.sinks.tables import replace_table


def clean_and_quarantine(
    df: DataFrame,
    column_name: str,
    output_dir: str,
    disposition_name: str = "disposition",
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``<output_dir>/clean`` and ``<output_dir>/quarantine`` and return both tables.

    A quarantined row gets the first disposition that applies: ``duplicate`` for each extra copy of an
    identical row, ``missing`` if the value in ``column_name`` is null, and ``outlier`` if it is outside the
    exact IQR fences computed before cleaning. No input column may be named ``disposition_name``.
    """
    require_no_name_collisions([disposition_name], df.columns)
    table = Table(df)
    value_sql = table.column(column_name).sql
    reason = when(isnull(value_sql), "missing").when(
        build_outlier_condition(table.rows, value_sql), "outlier"
    )
    with cached(
        count_copies(table.rows, "_copies").withColumn("fault", reason)
    ) as counts_df:
        deduped_df = counts_df.drop("_copies")
        duplicates_df = _expand_duplicates(counts_df).withColumn(
            "fault", lit("duplicate")
        )
        clean_df = deduped_df.filter("fault is null").drop("fault")
        failed_df = deduped_df.filter("fault is not null")
        return (
            replace_table(clean_df.toDF(*df.columns), output_dir, "clean"),
            replace_table(
                failed_df.union(duplicates_df).toDF(*df.columns, disposition_name),
                output_dir,
                "quarantine",
            ),
        )


def _expand_duplicates(df: DataFrame) -> DataFrame:
    """Emit ``_copies - 1`` copies of each row. Large counts are chunked across tasks first to avoid skew."""
    chunk_size = get_max_rows_per_task(df.sparkSession)
    chunks_df = df.filter("_copies > 1").withColumn(
        "_lot", expr(f"explode(sequence(1L, _copies - 1, {chunk_size}))")
    )
    return (
        chunks_df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .withColumn(
            "_copy",
            expr(f"explode(array_repeat(0, int(least(_copies - _lot, {chunk_size}))))"),
        )
        .drop("_copies", "_lot", "_copy")
    )
