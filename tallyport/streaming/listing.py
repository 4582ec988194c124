"""Tables updated incrementally from the object store listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from tallyport.operators.arrivals import (
    filter_admitted,
    listing_rejection_reason,
    with_path,
)
from tallyport.operators.files import file_summaries
from tallyport.operators.summary import SUMMARY_SCHEMA
from tallyport.sinks.tables import KeyedTable
from tallyport.sources.uploads import parse_selected_uploads, read_line_table
from tallyport.streaming.job import StreamJob


class ArrivalCounts(StreamJob):
    """Count admitted and rejected uploads per bucket and day. The state holds one row per bucket and day."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = """
            bucket_name string, arrival_date date, not_csv bigint, empty_files bigint, admitted bigint,
            admitted_bytes bigint
        """
        self.table = KeyedTable(
            spark, f"{output}/counts", schema, ["bucket_name", "arrival_date"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        reason = listing_rejection_reason()
        return stream.groupBy(
            "bucket_name", col("modified_at").cast("date").alias("arrival_date")
        ).agg(
            count_if(reason == "not_csv").alias("not_csv"),
            count_if(reason == "empty").alias("empty_files"),
            count_if(reason.isNull()).alias("admitted"),
            F.sum(when(reason.isNull(), col("content_length")).otherwise(0)).alias(
                "admitted_bytes"
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentProfiles(StreamJob):
    """Maintain the summary of each path's latest readable version, and a count of its readable ``versions``.

    Each batch reads only the files it lists and upserts only their paths, without reading the target table.
    The table merges versions by modification time, so a late-arriving version never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, output: str, lines_path: str) -> None:
        super().__init__(spark, output)
        self.lines_path = lines_path
        schema = f"s3_path string, file_id bigint, modified_at timestamp_ntz, versions bigint, {SUMMARY_SCHEMA}"
        self.table = KeyedTable(
            spark, f"{output}/profiles", schema, ["s3_path"], _merge_versions
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_path(filter_admitted(stream)).select(
            "s3_path", "file_id", "modified_at"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with parse_selected_uploads(
            read_line_table(batch.sparkSession, self.lines_path), batch
        ) as uploads:
            new_versions = batch.join(file_summaries(uploads), "file_id").withColumn(
                "versions", lit(1)
            )
            agg_exprs = (
                _merge_versions(name).alias(name)
                for name in new_versions.drop("s3_path").columns
            )
            self.table.write(new_versions.groupBy("s3_path").agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _merge_versions(name: str) -> Column:
    return (
        F.sum(name)
        if name == "versions"
        else max_by(name, struct("modified_at", "file_id"))
    )
