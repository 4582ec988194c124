"""Exact substring deduplication using suffix arrays and the logarithmic method (Bentley and Saxe, 1980).

The index is a list of levels, each a suffix array over 1, 2, 4, ... batches of documents. A new batch gets its
own array, which is merge-scanned against every level for long matches. Levels of equal size are then merged,
like carries in a binary counter, so each entry is rewritten only a logarithmic number of times.

Each array is partitioned into buckets by suffix prefix. A batch is shuffled once; each bucket's task reads that
bucket of every level from the index directory, so the levels themselves are never shuffled. Two measures prevent
bucket skew from very common passages: exact duplicates are dropped before the shuffle, and windows that extend
beyond such a passage select their anchors from the less frequent text around it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    percentile_approx,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyport.functions.names import quoted_col
from tallyport.llm.batches import sizes_to_offsets, flatten_bytes, iter_batch_slices
from tallyport.llm.frames import pack_row, unpack_row, utf8_bytes
from tallyport.llm.spans import merge_spans, replace_spans
from tallyport.llm.suffix_arrays import FREQUENCY_BITS, SuffixArrays, frequency_cells
from tallyport.scaling.joins import Lookup
from tallyport.scaling.ordered import with_running_sums
from tallyport.session import checkpoint, scratch_folder
from tallyport.sources.folders import resolve_hadoop_path
from tallyport.sources.store import Store

# Bytes of entries that a task buffers before sorting them and emitting a run per bucket.
_RUN_BYTES = 24 * 2**20

_RUNS = pa.schema({"bucket": pa.int64(), "entries": pa.binary(), "spans": pa.binary()})
_MANIFEST = "levels.json"
_PENALTIES = "penalties.bin"


class Level(NamedTuple):
    """Metadata for a suffix array stored as a directory with one file per bucket."""

    name: str
    batches: int
    text_bytes: int
    buckets: int


class RepeatIndex:
    """Suffix array index in ``index_dir``, which all executors must be able to access. Single writer only."""

    def __init__(self, spark: SparkSession, index_dir: str) -> None:
        self._spark = spark
        self._store = Store(spark, index_dir)
        self._manifest = json.loads(self._store.read(_MANIFEST))
        self._arrays = SuffixArrays(self._manifest["window"])
        self._penalties = spark.sparkContext.broadcast(
            np.frombuffer(self._store.read(_PENALTIES), np.uint8)
        )
        self._own_levels: set[str] = set()

    @classmethod
    def create(
        cls,
        index_dir: str,
        sample_df: DataFrame,
        window: int = 100,
        bucket_bytes: int = 8 * 2**20,
    ) -> RepeatIndex:
        """Create an empty index for duplicates of ``window`` bytes, with one bucket per ``bucket_bytes`` of text.

        Substrings that are frequent in the ``text`` column of ``sample_df`` are penalised in all later anchor
        selection. This keeps the buckets balanced and does not affect the results.
        """
        store = Store(sample_df.sparkSession, index_dir)
        if store.describe([_MANIFEST])[0].is_file:
            raise FileExistsError(f"{index_dir} already holds an index.")
        store.write(
            _PENALTIES, _frequency_penalties(sample_df, SuffixArrays(window)).tobytes()
        )
        manifest = {
            "window": window,
            "bucket_bytes": bucket_bytes,
            "last_id": None,
            "levels": [],
        }
        store.write(_MANIFEST, json.dumps(manifest).encode())
        return cls(sample_df.sparkSession, index_dir)

    @property
    def levels(self) -> list[Level]:
        """The index levels, ordered from oldest and largest to newest."""
        return [Level(*fields) for fields in self._manifest["levels"]]

    def add(self, batch_df: DataFrame, remember: bool = True) -> DataFrame:
        """Find duplicate spans in a batch of ``doc_id`` and ``text``, and index it unless ``remember`` is false.

        Returns the ``doc_id``, ``start`` and ``end`` of byte ranges, which may overlap. They cover exactly the
        windows with an earlier occurrence in the index or the batch. The batch's ids must be greater than all
        indexed ids, and each must identify a single text.

        Tasks write a new level without modifying existing ones, and the manifest is committed last, so an executor
        or job failure leaves the index unchanged. Merged levels are deleted only if this instance wrote them.
        """
        texts_df = batch_df.where("doc_id is not null").select(
            col("doc_id").cast("long"), utf8_bytes(col("text")).alias("text")
        )
        first_id, last_id, text_bytes = texts_df.agg(
            F.min("doc_id"), F.max("doc_id"), F.sum(length("text"))
        ).first()
        if first_id is None:
            return texts_df.selectExpr("doc_id", "0 as start", "0 as end").limit(0)
        if (
            self._manifest["last_id"] is not None
            and first_id <= self._manifest["last_id"]
        ):
            raise ValueError(
                f"The index holds ids up to {self._manifest['last_id']}, so it cannot take {first_id}."
            )

        # Bucket counts are powers of two, so each new bucket maps to exactly one bucket of each older level.
        indexed_bytes = text_bytes + sum(level.text_bytes for level in self.levels)
        num_buckets = (
            2 ** (indexed_bytes // self._manifest["bucket_bytes"]).bit_length()
        )
        retained = self.levels
        target = Level(f"level-{uuid.uuid4().hex}", 1, text_bytes, num_buckets)
        while remember and retained and retained[-1].batches == target.batches:
            target = target._replace(
                batches=2 * target.batches,
                text_bytes=target.text_bytes + retained.pop().text_bytes,
            )
        to_merge = self.levels[len(retained) :]

        spans_df = self._merge_scan(
            self._sorted_runs(texts_df, num_buckets),
            first_id,
            target,
            to_merge if remember else None,
        )
        if remember:
            self._manifest = {
                **self._manifest,
                "last_id": last_id,
                "levels": [*retained, target],
            }
            self._store.write(_MANIFEST, json.dumps(self._manifest).encode())
            self._own_levels.add(target.name)
            for name in self._own_levels.intersection(level.name for level in to_merge):
                file_system, level_path = resolve_hadoop_path(
                    self._spark, f"{self._store.folder}/{name}"
                )
                file_system.delete(level_path, True)
        return spans_df

    def _sorted_runs(self, texts_df: DataFrame, num_buckets: int) -> DataFrame:
        """Return the batch's entries as sorted runs per bucket, with the spans of duplicates dropped in the sort."""
        arrays, penalties = self._arrays, self._penalties

        def partition_run(chunks: list[np.ndarray]) -> pa.RecordBatch:
            rows, spans = arrays.merge(chunks)
            row_buckets = arrays.buckets(rows, num_buckets)
            order, (buckets, sizes) = np.argsort(row_buckets, kind="stable"), np.unique(
                row_buckets, return_counts=True
            )
            entries = [
                arrays.compress(rows[order[i : i + size]])
                for i, size in zip(sizes_to_offsets(sizes), sizes)
            ]
            span_chunks = [
                spans[i :: len(buckets)].tobytes() for i in range(len(buckets))
            ]
            return pa.record_batch([buckets, entries, span_chunks], schema=_RUNS)

        def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks, buffered_bytes = [], 0
            for batch in batches:
                for chunk in arrays.entries(
                    batch["doc_id"].to_numpy(), batch["text"], penalties.value
                ):
                    chunks.append(chunk)
                    if (buffered_bytes := buffered_bytes + chunk.nbytes) >= _RUN_BYTES:
                        yield partition_run(chunks)
                        chunks, buffered_bytes = [], 0
            yield partition_run(chunks)

        return texts_df.mapInArrow(build_runs, from_arrow_schema(_RUNS))

    def _merge_scan(
        self,
        runs_df: DataFrame,
        first_id: int,
        target: Level,
        to_merge: list[Level] | None,
    ) -> DataFrame:
        """Match each bucket against all levels and return the duplicate spans.

        Unless ``to_merge`` is None, also merge each bucket with those levels and write it to the ``target`` level.
        """
        arrays = self._arrays
        store = self._store
        levels = self.levels

        def load_bucket(level: Level, bucket: int) -> np.ndarray:
            rows = arrays.decompress(
                store.read(f"{level.name}/{bucket % level.buckets}.zst")
            )
            return (
                rows
                if level.buckets == target.buckets
                else rows[arrays.buckets(rows, target.buckets) == bucket]
            )

        def scan_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket, new_rows = key[0].as_py(), arrays.empty
            for batch in batches:
                new_rows, duplicates = arrays.merge(
                    [new_rows, *map(arrays.decompress, batch["entries"].to_pylist())]
                )
                map_side_duplicates = np.frombuffer(
                    b"".join(batch["spans"].to_pylist()), np.int64
                ).reshape(-1, 3)
                yield _span_lists(np.concatenate([map_side_duplicates, duplicates]))

            stored = {level: load_bucket(level, bucket) for level in levels}
            candidates, duplicates = arrays.merge(
                [
                    new_rows,
                    *(
                        arrays.sharing_anchors(rows, new_rows)
                        for rows in stored.values()
                    ),
                ]
            )
            spans = np.concatenate([duplicates, arrays.repeated_windows(candidates)])
            yield _span_lists(spans[spans[:, 0] >= first_id])
            if to_merge is not None:
                merged_rows, _ = arrays.merge([new_rows, *map(stored.get, to_merge)])
                store.write(f"{target.name}/{bucket}.zst", arrays.compress(merged_rows))

        # Add an empty run per bucket so that buckets with no entries in this batch are still processed.
        empty_runs_df = self._spark.range(target.buckets).select(
            "id", lit(arrays.compress(arrays.empty)), lit(b"")
        )
        by_bucket = runs_df.union(empty_runs_df).groupBy("bucket")
        scanned_df = by_bucket.applyInArrow(
            scan_bucket, "doc_id array<long>, start array<int>, end array<int>"
        )
        spans_df = checkpoint(scanned_df)
        # The shuffle files are larger than the batch's text and are no longer needed after the checkpoint.
        scanned_df.rdd.cleanShuffleDependencies(blocking=True)
        return spans_df.select(inline(arrays_zip(*spans_df.columns)))


def remove_repeats(
    df: DataFrame,
    window: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    batches: int = 4,
    bucket_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add ``spans``, the maximal ranges of duplicate UTF-8 bytes in each text, and ``kept``, the remaining bytes.

    A byte is a duplicate if a window covering it also occurs earlier, in the same document or one with a smaller
    id. Windows are matched against the original input and never cross documents. A span boundary can fall inside
    a character, so ``kept`` is binary. Documents are added to a temporary ``RepeatIndex`` in ``batches`` id
    ranges; the number of batches does not affect the result.

    Null text is treated as empty, and texts of any length are scanned in full. Rows with a null id are excluded
    from matching and keep all their bytes. Rows with the same id and text count as one document, so duplicate rows
    do not match each other. Different texts with the same id are separate documents, ordered by SHA-256. Empty
    input produces empty output.
    """
    packed_df = _with_distinct_ids(
        pack_row(df, doc_id=quoted_col(id_col).cast("long")), text_col
    )
    texts_df = packed_df.select("doc_id", col("row")[text_col].alias("text"))
    quantiles = [i / batches for i in range(1, batches + 1)]
    boundaries = sorted(
        set(texts_df.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])
    )[:-1]

    with scratch_folder(df.sparkSession, "repeats") as index_dir:
        index, remaining_df, span_dfs = (
            RepeatIndex.create(index_dir, texts_df, window, bucket_bytes),
            texts_df,
            [],
        )
        for boundary in boundaries:
            span_dfs.append(index.add(remaining_df.where(col("doc_id") <= boundary)))
            remaining_df = texts_df.where(col("doc_id") > boundary)
        # Match the last batch without indexing it, since no later batch needs it.
        spans_df = reduce(
            DataFrame.union, span_dfs, index.add(remaining_df, remember=False)
        )

    doc_spans_df = spans_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("runs")
    )
    packed_df = packed_df.join(
        doc_spans_df.withColumn("runs", merge_spans(col("runs"))), "doc_id", "left"
    )
    deduplicated = replace_spans(utf8_bytes(col("row")[text_col]), col("spans")).cast(
        "binary"
    )
    return unpack_row(
        packed_df.withColumn("spans", coalesce("runs", array())),
        "spans",
        deduplicated.alias("kept"),
    )


def _with_distinct_ids(packed_df: DataFrame, text_col: str) -> DataFrame:
    """Renumber all documents by id and content hash if any ``doc_id`` maps to multiple texts.

    The text column is not read when the ids are already unique.
    """

    def find_duplicate_ids(df: DataFrame) -> DataFrame:
        return (
            df.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
        )

    key_cols = ["doc_id", "content"]
    hashed_df = packed_df.withColumn(
        "content", unhex(sha2(utf8_bytes(col("row")[text_col]), 256))
    )
    keys_df = hashed_df.select(key_cols).dropna().distinct()
    if find_duplicate_ids(packed_df).isEmpty() or find_duplicate_ids(keys_df).isEmpty():
        return packed_df
    numbered_df = with_running_sums(
        keys_df.selectExpr("*", "0 as all", "1 as n"), ["all"], key_cols, ["n"]
    )
    id_lookup = Lookup(numbered_df.select(*key_cols, "n_so_far"), key_cols)
    return checkpoint(
        id_lookup.attach(hashed_df, how="left").selectExpr("row", "n_so_far as doc_id")
    )


def _frequency_penalties(df: DataFrame, arrays: SuffixArrays) -> np.ndarray:
    """Return a log-scaled penalty for each substring hash cell, based on how far its count exceeds a baseline.

    All substrings are counted, but each task emits only the cells that are unusually frequent in its partition.
    """

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**FREQUENCY_BITS, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            counts += np.bincount(
                frequency_cells(arrays.anchor_hashes(flatten_bytes(texts)[0])),
                minlength=len(counts),
            )
        excess = counts - int(3 * counts.mean() + 16)
        yield pa.record_batch(
            {"cell": np.flatnonzero(excess > 0), "excess": excess[excess > 0]}
        )

    excess_df = df.select(utf8_bytes(col("text")).alias("text")).mapInArrow(
        count_cells, "cell long, excess long"
    )
    frequent_cells = (
        excess_df.groupBy("cell").agg(F.sum("excess").alias("excess")).toArrow()
    )
    penalties = np.zeros(2**FREQUENCY_BITS, np.uint8)
    penalties[frequent_cells["cell"].to_numpy()] = 1 + np.log2(
        frequent_cells["excess"].to_numpy()
    )
    return penalties


def _span_lists(spans: np.ndarray) -> pa.RecordBatch:
    """Pack spans into a single row of three list columns, which is much smaller than one row per span."""
    types = {"doc_id": np.int64, "start": np.int32, "end": np.int32}
    return pa.record_batch(
        {
            name: pa.array([values.astype(types[name])])
            for name, values in zip(types, spans.T)
        }
    )
