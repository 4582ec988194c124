"""Count duplicate rows across the loads of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, when

from tallyport.functions.fingerprints import FINGERPRINT
from tallyport.operators.table import Table
from tallyport.sinks.tables import BatchLog
from tallyport.streaming.job import StreamJob

_COUNT_COLUMNS = ("row_count", "originals", "first_day_rows")
_COUNT_SCHEMA = "load_date date, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)

# Spark's approx_top_k returns exact counts for up to this many distinct items (about 270 years of dates).
_DAYS_COUNTED = 100_000


class DuplicateSummary(StreamJob):
    """Count rows, duplicates, and duplicates first seen in an earlier load, per ``load_date``.

    Rows are duplicates if they match on every column except the load date. Spark's state store holds exact daily
    counts per row fingerprint, and a batch receives state only for the fingerprints it updates. It retracts their
    previous contribution to the totals and adds the new one, so the counts stay exact even when an original
    arrives after its duplicates, and earlier rows are never rescanned.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.tallies = BatchLog(spark, f"{output}/tallies", _COUNT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit cumulative ``copies`` per updated fingerprint and day, plus an ``arrived = 1`` row per input row."""
        compare_cols = [name for name in stream.columns if name != "load_date"]
        rows = (
            Table(stream, compare_cols, ["load_date"])
            .fingerprints()
            .select(FINGERPRINT, "load_date")
        )
        counts = expr(
            f"approx_top_k(load_date, {_DAYS_COUNTED}, {2 * _DAYS_COUNTED}) as days"
        )
        totals = (
            rows.groupBy(FINGERPRINT)
            .agg(counts)
            .select(FINGERPRINT, inline("days").alias("load_date", "copies"))
        )
        return totals.withColumn("arrived", lit(0)).union(
            rows.select("*", lit(0), lit(1))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day = col("load_date")
        window = Window.partitionBy(FINGERPRINT)
        per_day = batch.groupBy(FINGERPRINT, day).agg(
            *(F.sum(name).alias(name) for name in ("copies", "arrived"))
        )
        min_dates = {
            "is_first": F.min(day),
            "was_first": F.min(when(expr("copies > arrived"), day)),
        }
        flags = {
            name: day.eqNullSafe(min_date.over(window)).cast("int")
            for name, min_date in min_dates.items()
        }
        deltas = per_day.withColumns(flags).selectExpr(
            "load_date",
            "arrived",
            "is_first - was_first",
            "is_first * copies - was_first * (copies - arrived)",
        )
        totals = self.tallies.read_last(batch_id).union(deltas).groupBy(day)
        self.tallies.write(
            totals.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)), batch_id
        )

    def result(self) -> DataFrame:
        return self.tallies.read_last().selectExpr(
            "load_date",
            "row_count",
            "row_count - originals as total_duplicates",
            "row_count - first_day_rows as resent_count",
        )
