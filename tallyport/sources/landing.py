"""Discover new CSV files in a landing folder as a stream, and read their lines."""

from __future__ import annotations

import errno
import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_millis,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyport.functions.objects import is_plain_path
from tallyport.sources.folders import exists
from tallyport.sources.store import Store

# Sentinel line number for a file that is unreadable or has changed since it was listed.
UNREADABLE = -1

# Folders that are still pending listing have a null modification time and length.
_LISTING_ENTRY_TYPE = pa.struct(
    {
        "relative_path": pa.string(),
        "modified_ms": pa.int64(),
        "content_length": pa.int64(),
    }
)
_BYTE_ORDER_MARK = "\ufeff".encode()

# A task buffers one byte range at a time, then reads ahead in small chunks to complete the range's last line.
_MAX_RANGE_BYTES = 16 * 2**20
_STEP_BYTES = 2**16

# Maximum folders a task lists in each step before pending subfolders are repartitioned. The last step is unbounded.
_FOLDERS_PER_STEP = (16, 256, math.inf)


def stream_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream with one row per new ``.csv`` file under ``folder``, without reading file contents.

    The columns are ``path``, ``relative_path``, ``modified_at`` and ``content_length``.
    Empty files and hidden files (any path segment starting with ``.`` or ``_``) are skipped.

    On each trigger the executors list the folder, and the state store deduplicates the paths. Spark's file
    source is avoided because it rescans the whole batch on the driver for every name that looks like a glob.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    store = Store(spark, folder)
    num_partitions = spark.sparkContext.defaultParallelism
    triggers = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    entries = triggers.selectExpr("''", "bigint(null)", "bigint(null)").toDF(
        *(field.name for field in _LISTING_ENTRY_TYPE)
    )
    for max_folders in _FOLDERS_PER_STEP:
        entries = _list_folders(
            entries.repartition(num_partitions, "relative_path"), store, max_folders
        )
    return entries.select(
        concat(lit(f"{store.folder}/"), "relative_path").alias("path"),
        "relative_path",
        timestamp_millis("modified_ms").alias("modified_at"),
        "content_length",
    ).dropDuplicates(["path"])


def get_file_metadata(relative_path: Column, store: Store) -> Column:
    """Return a file's ``content_length`` and ``modified_ns``, or null if it is missing, without listing folders.

    A path that could escape the store is treated as missing. If the lookup fails, both fields are null.
    """
    metadata_type = pa.struct({"content_length": pa.int64(), "modified_ns": pa.int64()})

    def stat_file(key: str) -> tuple | None:
        try:
            (info,) = store.describe([key])
        except OSError as error:
            return None if error.errno == errno.ENAMETOOLONG else (None, None)
        return (info.size, info.mtime_ns) if info.is_file else None

    def stat_files(keys: pa.Array) -> pa.Array:
        return pa.array(
            [key and stat_file(key) for key in keys.to_pylist()], metadata_type
        )

    stat_udf = arrow_udf(
        stat_files, from_arrow_type(metadata_type)
    ).asNondeterministic()
    return stat_udf(when(is_plain_path(relative_path), relative_path))


def read_lines(files: DataFrame, store: Store) -> DataFrame:
    """Read ``files`` (``file_id``, ``relative_path``, ``content_length``) into a DataFrame with one row per line.

    The executors read byte ranges directly, so names are not globbed and large files are split across tasks.
    A file that is missing, has changed size or cannot be read yields a blank line numbered ``UNREADABLE``
    instead of failing the job.
    """
    spark = files.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    range_bytes = min(max_partition_bytes, _MAX_RANGE_BYTES)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, key, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            try:
                with store.open(key) as file:
                    if file.size() != size:
                        raise OSError(f"{key} has changed.")
                    lines = _read_lines_in_range(
                        file, start, min(start + range_bytes, size)
                    )
            except OSError:
                start, lines = UNREADABLE, pa.array([b""])
            # Every line is at least one byte long, so line numbers from different ranges never overlap.
            line_nos = np.arange(start, start + len(lines))
            yield pa.record_batch(
                {
                    "file_id": np.full(len(lines), file_id),
                    "line_no": line_nos,
                    "line_text": lines,
                }
            )

    offsets = explode(
        sequence(lit(0), greatest(col("content_length") - 1, lit(0)), lit(range_bytes))
    )
    total_bytes = files.agg(F.sum("content_length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / max_partition_bytes),
    )
    ranges = files.select(
        "file_id", "relative_path", "content_length", offsets
    ).repartition(num_partitions)
    lines = ranges.mapInArrow(
        read_ranges, "file_id long, line_no long, line_text binary"
    )
    return lines.withColumn("line_text", col("line_text").cast("string"))


def _list_folders(entries: DataFrame, store: Store, max_folders: float) -> DataFrame:
    """Expand folder entries into their contents breadth-first, listing at most ``max_folders`` per task."""

    def to_record_batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, _LISTING_ENTRY_TYPE))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_folders, num_listed = deque(), 0
        for input_entries in (batch.to_pylist() for batch in batches):
            pending_folders.extend(
                entry["relative_path"]
                for entry in input_entries
                if not entry["content_length"]
            )
            yield to_record_batch(
                [entry for entry in input_entries if entry["content_length"]]
            )
        while pending_folders and num_listed < max_folders:
            children = list(_list_visible_entries(store, pending_folders.popleft()))
            pending_folders.extend(path for path, _, length in children if not length)
            num_listed += 1
            if files := [
                (path, modified_ms, length)
                for path, modified_ms, length in children
                if length
            ]:
                yield to_record_batch(files)
        yield to_record_batch([(path, None, None) for path in pending_folders])

    return entries.mapInArrow(walk, from_arrow_type(_LISTING_ENTRY_TYPE))


def _list_visible_entries(store: Store, folder: str) -> Iterator[tuple]:
    """Yield a ``_LISTING_ENTRY_TYPE`` tuple for each subfolder and non-empty CSV file, skipping hidden ones."""
    for name, info in store.children(folder):
        if name.startswith((".", "_")):
            continue
        if info.type == FileType.Directory:
            yield f"{folder}{name}/", None, None
        elif info.is_file and info.size and name.endswith(".csv"):
            yield folder + name, info.mtime_ns // 10**6, info.size


def _read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> pa.Array:
    def read_chunk(size: int, offset: int) -> bytes:
        # Treat CR as a line terminator too. CRLF produces an extra blank line, which is skipped downstream.
        return file.read_at(size, offset).replace(b"\r", b"\n")

    if start:
        buffer = bytearray(read_chunk(end - start + 1, start - 1).partition(b"\n")[2])
        if not buffer:
            return pa.array([], pa.binary())
    else:
        buffer = bytearray(read_chunk(end, 0))
    while not buffer.endswith(b"\n") and (chunk := read_chunk(_STEP_BYTES, end)):
        buffer += b"".join(chunk.partition(b"\n")[:2])
        end += len(chunk)
    buffer = buffer.removesuffix(b"\n").removeprefix(b"" if start else _BYTE_ORDER_MARK)
    return pc.split_pattern(pa.array([bytes(buffer)]), b"\n").flatten()
