"""Data quality metrics updated incrementally from a stream of table rows.

State is keyed by column name, so it stays valid when a column is added to the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyport.functions.names import quoted_col
from tallyport.operators.frequencies import (
    TOP_VALUES,
    count_values,
    format_top_values,
    top_values,
)
from tallyport.operators.numeric import finite_value_aggregates
from tallyport.operators.table import Table, TableColumn
from tallyport.sinks.tables import BatchLog, KeyedTable
from tallyport.streaming.job import StreamJob


class DailyProfile(StreamJob):
    """Profile each measure by event date. Late rows update the profile for their event date."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        event_time_col: str,
        measures: Sequence[str],
    ) -> None:
        super().__init__(spark, output)
        self.time_name = event_time_col
        self.measures = measures
        schema = """
            read_date date, column_name string, row_count bigint, null_count bigint, value_count bigint,
            mean double, stddev double, min double, max double
        """
        self.table = KeyedTable(
            spark, f"{output}/profile", schema, ["read_date", "column_name"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_date = stream.withColumn(
            "read_date", quoted_col(self.time_name).cast("date")
        )
        table = Table(with_date, self.measures, ["read_date"])
        return (
            table.named(table.numbers())
            .groupBy("read_date", "column_name")
            .agg(*finite_value_aggregates())
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class TopValues(StreamJob):
    """Track the most frequent values of the given columns over the whole stream, publishing after each batch.

    Exact counts are kept in Spark's state store. They only increase, so the new top N can be computed from the
    previous top N and the values updated by the batch, without scanning the rest.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        names: Sequence[str],
        limit: int = TOP_VALUES,
    ) -> None:
        super().__init__(spark, output)
        self.names, self.limit = names, limit
        schema = (
            "column_name string, value_rank int, value_text string, value_count bigint"
        )
        self.published = BatchLog(spark, f"{output}/top_values", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        table = Table(stream, self.names)
        cells = table.cells(table.columns, TableColumn.as_text, "string")
        return count_values(table.named(cells), ["column_name"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev_top = self.published.read_last(batch_id).selectExpr(
            "column_name", "value_text as value", "value_count"
        )
        counts = batch.unionByName(prev_top).groupBy("column_name", "value")
        new_top = top_values(
            counts.agg(F.max("value_count").alias("value_count")),
            ["column_name"],
            self.limit,
        )
        self.published.write(format_top_values(new_top, "column_name"), batch_id)

    def result(self) -> DataFrame:
        return self.published.read_last()
