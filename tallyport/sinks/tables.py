"""Parquet sinks: tables that are fully overwritten, and tables that are written incrementally in batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from tallyport.sources.folders import (
    exists,
    escape_glob,
    resolve_hadoop_path,
    glob_paths,
)


def reserve_output(
    spark: SparkSession, folder: str, name: str, pattern: str | None = None
) -> None:
    """Reserve ``name`` in ``folder``, or all names matching ``pattern``, as an output that reruns may overwrite.

    The first call creates a marker file next to the output. An existing output without a marker belongs to
    another writer, so it raises ``FileExistsError``.
    """
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/_{name}.replaceable")
    if file_system.exists(marker):
        return
    paths = (
        glob_paths(spark, f"{escape_glob(folder)}/{pattern}")
        if pattern
        else [f"{folder}/{name}"]
    )
    if paths and exists(spark, paths[0]):
        raise FileExistsError(
            f"{paths[0]} is not replaced, because {marker.getName()} is missing beside it."
        )
    file_system.create(marker).close()


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and read it back.

    Other contents of the folder are left untouched, as is a table of the same name created by another writer.
    """
    reserve_output(df.sparkSession, folder, name)
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class BatchLog:
    """A table partitioned by batch ID.

    Rewriting a batch overwrites its partition, and readers skip incomplete batches. Combined with a
    streaming checkpoint, this provides exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        reserve_output(self.spark, self.path, "batches", "batch=*")
        target_schema = self._read([]).drop("batch").schema
        conformed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in target_schema)
        )
        writer = conformed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the batch following the last committed one."""
        self.write(df, max(self.batch_ids(), default=-1) + 1)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in order. This lists every partition, so avoid calling it per micro-batch."""
        markers = glob_paths(self.spark, f"{escape_glob(self.path)}/batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"batch=(\d+)/_SUCCESS\Z", marker).group(1))
            for marker in markers
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self.batch_ids()).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for small results where each batch is a full snapshot.

        A micro-batch passes its own ID as ``before`` to get the preceding batch, even on replay.
        """
        return self._read(
            (self.batch_ids() if before is None else range(before))[-1:]
        ).drop("batch")

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        paths = [f"{escape_glob(self.path)}/batch={batch_id}" for batch_id in batch_ids]
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )


class KeyedTable(BatchLog):
    """A table with one current row per key, maintained by batch upserts. Batch IDs must be consecutive from 0.

    A regular batch writes only its changed rows and reads nothing. Every ``fan_in``-th batch also compacts the
    partitions since the last compaction, every ``fan_in``-th compaction merges those results, and so on. Write and
    read amplification are therefore logarithmic, and superseded partitions can be expired.

    The latest row for each key is kept, unless ``merge`` supplies an associative aggregate for each non-key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[str], Column] = lambda name: max_by(name, "batch"),
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.merge = merge
        self.fan_in = fan_in

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        ids_to_compact = set(self._covering(batch_id)) - set(
            self._covering(batch_id + 1)
        )
        if ids_to_compact:
            existing_df = self._read(sorted(ids_to_compact))
            df = self._merged(
                existing_df.union(
                    df.withColumn("batch", lit(batch_id)).select(existing_df.columns)
                )
            )
        super().write(df, batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        batch_ids = self._covering(max(self.batch_ids(), default=-1) + 1)
        df = self._read(batch_ids)
        return self._merged(df) if len(batch_ids) > 1 else df.drop("batch")

    def _covering(self, num_batches: int) -> list[int]:
        """Return the IDs of the partitions that together cover the first ``num_batches`` batches."""
        batch_ids, span = [], 1
        while num_batches:
            while num_batches % (span * self.fan_in) == 0:
                span *= self.fan_in
            batch_ids.append(num_batches - 1)
            num_batches -= span
        return batch_ids

    def _merged(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.keys, "batch")
        ]
        merged_df = df.groupBy(*self.keys).agg(
            *(self.merge(name).alias(name) for name in value_columns)
        )
        return merged_df.select(df.drop("batch").columns)
