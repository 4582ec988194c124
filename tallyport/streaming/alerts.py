"""Alerts for incoming readings outside the outlier fences computed from their group's previous week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyport.functions.dates import next_week, week_start
from tallyport.functions.names import quoted_col
from tallyport.functions.numbers import fences, is_outlier
from tallyport.operators.outliers import select_finite_values
from tallyport.operators.quartiles import compute_five_number_summary
from tallyport.scaling.joins import Lookup
from tallyport.sinks.tables import BatchLog, replace_table
from tallyport.sources.tables import read_parquet
from tallyport.streaming.job import StreamJob


class OutlierAlerts(StreamJob):
    """Append each row whose ``measure`` is an outlier to the alert log, with all its columns and its fences.

    ``prepare_fences`` stores the fences per group and week of ``load_date``. They are reloaded for every
    batch, so they can be refreshed between batches. Rows with no matching fences raise no alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType,
        by: Sequence[str],
        measure: str,
    ) -> None:
        super().__init__(spark, output)
        self.keys = [*by, "guarded_week"]
        self.measure = measure
        self.alerts = BatchLog(
            spark,
            f"{output}/alerts",
            f"{schema.toDDL()}, lower_fence double, upper_fence double",
        )

    def prepare_fences(self, history: DataFrame) -> None:
        """Compute exact fences per group and week, and store them keyed by the following week, when they apply."""
        weekly = history.withColumn(
            "guarded_week", next_week(week_start(col("load_date")))
        )
        quartiles = compute_five_number_summary(
            select_finite_values(weekly, self.keys, self.measure), self.keys, None
        )
        weekly_fences = quartiles.select(*self.keys, "q1", "q3").withColumns(
            fences(col("q1"), col("q3"))
        )
        replace_table(weekly_fences, self.output, "fences")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("guarded_week", week_start(col("load_date")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with_fences = Lookup(
            read_parquet(batch.sparkSession, f"{self.output}/fences"), self.keys
        ).attach(batch)
        is_alert = is_outlier(
            quoted_col(self.measure).cast("double"), col("q1"), col("q3")
        )
        self.alerts.write(with_fences.filter(is_alert), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
