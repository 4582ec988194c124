"""Functional dependency discovery between columns, with violation counts (the g3 error of Kivinen and Mannila).

All metrics derive from value co-occurrence counts. Shuffling those counts would take one record per row and column
pair, so each column's values are split into a small set of *common* values and the remaining *rare* values:

- Pairs of common values are aggregated map-side, which produces a bounded number of counts per task.
- A row is shuffled once for each of its rare values, in compressed blocks. The task that receives all rows of a rare
  value can compute its co-occurrence counts with every other column.

As a result, low-cardinality columns shuffle no rows, and hot values do not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode, expr, lit, pmod

from tallyport.functions.fingerprints import comparison_key
from tallyport.operators.frequencies import count_values, top_values
from tallyport.operators.table import FLOAT_TYPES, TIME_TYPES, Table, TableColumn
from tallyport.session import get_max_rows_per_task

# Common values are encoded by index. A rare value occurs in at most about 1 / MAX_COMMON_VALUES of the rows.
MAX_COMMON_VALUES = 1024
_RARE, _NULL = MAX_COMMON_VALUES, -1
_SAMPLES_PER_COMMON_VALUE = 64

# For tables with more columns than this, each task buffers proportionally fewer rows.
_USUAL_WIDTH = 32

_COUNT_COLUMNS = (
    "pair_count",
    "determinant_values",
    "conflicting_values",
    "violating_rows",
)

# ``n`` counts rows where column ``a`` has ``code`` and ``b`` is non-null; ``agreeing`` is the top ``b`` value's count.
# Rare values are summed per bucket under a synthetic code, along with their ``values`` and ``conflicts`` counts.
_PARTIAL_COUNT_COLUMNS = ("a", "b", "code", "n", "agreeing", "values", "conflicts")


def column_dependencies(rows: DataFrame) -> DataFrame:
    """Return one row per ordered (``determinant``, ``dependent``) column pair, ignoring rows where either is null.

    ``conflicting_values`` counts the ``determinant_values`` that map to multiple dependent values, and
    ``violating_rows`` is the minimum number of rows to remove to resolve all conflicts. The dependency ``holds``
    if it has at least one row and no conflicts. All counts are exact.
    """
    table, row_count = Table(rows), rows.count()
    common = _sample_common_values(rows, row_count)
    batch_size = math.ceil(
        get_max_rows_per_task(rows.sparkSession)
        * _USUAL_WIDTH
        / max(len(common), _USUAL_WIDTH)
    )
    keys = table.rows.selectExpr(
        *(f"{_key_sql(column)} as {column.sql}" for column in table.columns)
    )
    stats = (
        _count_rare_values(
            keys, common, batch_size, buckets=row_count // batch_size + 1
        )
        .unionByName(
            _count_common_values(keys, common, batch_size), allowMissingColumns=True
        )
        .groupBy("a", "b", "code")
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in ("agreeing", "values", "conflicts")),
        )
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("pair_count"),
            expr(f"sum(if(code < {_RARE}, 1, values)) as determinant_values"),
            expr(
                f"sum(if(code < {_RARE}, int(n > agreeing), conflicts)) as conflicting_values"
            ),
            expr("sum(n - agreeing) as violating_rows"),
        )
    )
    ordinals = lit([column.ordinal for column in table.columns]).cast("array<int>")
    determinants = table.catalog().selectExpr(
        "ordinal as a", "column_name as determinant"
    )
    pairs = table.named(
        determinants.withColumn("ordinal", explode(array_remove(ordinals, col("a"))))
    )
    pair_stats = pairs.withColumnRenamed("ordinal", "b").join(stats, ["a", "b"], "left")
    return pair_stats.fillna(0, list(_COUNT_COLUMNS)).selectExpr(
        "determinant",
        "column_name as dependent",
        *_COUNT_COLUMNS,
        "pair_count > 0 and violating_rows = 0 as holds",
    )


def _key_type(column: TableColumn) -> str:
    is_integral = column.data_type.simpleString() in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "boolean",
    )
    return (
        "bigint"
        if is_integral or isinstance(column.data_type, (*FLOAT_TYPES, *TIME_TYPES))
        else "binary"
    )


def _key_sql(column: TableColumn) -> str:
    """Build SQL for a compact key of type ``_key_type``. Keys are equal if and only if the column values are."""
    if isinstance(column.data_type, (*FLOAT_TYPES, *TIME_TYPES)):
        # XXH64 is collision-free for a single value of up to eight bytes.
        return f"if({column.sql} is null, null, xxhash64({column.as_comparable()}))"
    return (
        f"bigint({column.sql})"
        if _key_type(column) == "bigint"
        else f"binary({comparison_key(column.as_text())})"
    )


def _sample_common_values(rows: DataFrame, row_count: int) -> list[pa.Array]:
    """Return each column's most frequent keys in a sample. These only affect where a row is counted."""
    sample = Table(
        rows.sample(
            min(1.0, MAX_COMMON_VALUES * _SAMPLES_PER_COMMON_VALUE / max(row_count, 1)),
            seed=0,
        )
    )

    def key_struct_sql(column: TableColumn) -> str:
        return (
            f"struct({_key_sql(column)}, null)"
            if _key_type(column) == "bigint"
            else f"struct(null, {_key_sql(column)})"
        )

    cells = sample.cells(
        sample.columns, key_struct_sql, "struct<bigint: bigint, binary: binary>"
    )
    top_keys = top_values(
        count_values(cells, ["ordinal"]), ["ordinal"], MAX_COMMON_VALUES
    )
    collected = top_keys.select("ordinal", "value.*").toArrow()
    return [
        collected.filter(pc.field("ordinal") == column.ordinal)[_key_type(column)]
        .combine_chunks()
        .drop_null()
        for column in sample.columns
    ]


def _count_common_values(
    keys: DataFrame, common: Sequence[pa.Array], batch_size: int
) -> DataFrame:
    """Count co-occurrences of common values, emitting each pair in both directions."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, batch_size):
            codes = list(map(_encode_keys, batch.columns, common))
            is_common = [
                (column_codes != _NULL) & (column_codes != _RARE)
                for column_codes in codes
            ]
            for a, b in combinations(range(len(codes)), 2):
                x, y, counts = _count_pairs(
                    codes[a], codes[b], is_common[a] & is_common[b]
                )
                if len(counts):
                    yield _int64_batch(("a", "b", "x", "y", "n"), a, b, x, y, counts)

    partial_counts = keys.mapInArrow(
        count_partition, "a long, b long, x long, y long, n long"
    )
    pair_counts = partial_counts.groupBy("a", "b", "x", "y").agg(F.sum("n").alias("n"))
    return pair_counts.selectExpr(
        "stack(2, a, b, x, b, a, y) as (a, b, code)", "n", "n as agreeing"
    )


def _count_rare_values(
    keys: DataFrame, common: Sequence[pa.Array], batch_size: int, buckets: int
) -> DataFrame:
    """Compute partial counts for rare values, and for common values where they co-occur with a rare value."""
    width = len(common)
    # Block layout: the codes of every column, followed by the rare-value keys of every column.
    types = [pa.int16()] * width + [values.type for values in common]
    schema = pa.schema((str(index), data_type) for index, data_type in enumerate(types))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, batch_size):
            codes = list(map(_encode_keys, batch.columns, common))
            rare = [
                key.take(pa.array(np.arange(len(key)), mask=code != _RARE))
                for key, code in zip(batch.columns, codes)
            ]
            encoded = pa.record_batch([*codes, *rare], schema=schema)
            for a in range(width):
                rare_indices = np.flatnonzero(codes[a] == _RARE)
                if len(rare_indices):
                    yield _compress_by_bucket(
                        encoded,
                        a,
                        rare_indices,
                        batch[width + a].to_numpy()[rare_indices],
                    )

    def aggregate_blocks(blocks: pa.Table) -> pa.Table:
        contents = zip(blocks["content"], blocks["size"].to_pylist())
        decompressed = (
            pa.decompress(content.as_buffer(), size, "zstd")
            for content, size in contents
        )
        encoded = pa.Table.from_batches(
            pa.ipc.read_record_batch(block, schema) for block in decompressed
        )
        codes = list(
            map(_with_rare_codes, encoded.columns[:width], encoded.columns[width:])
        )
        return pa.Table.from_batches(
            _count_bucket(codes, blocks["a"][0].as_py(), blocks["bucket"][0].as_py())
        )

    bucketed = keys.select(
        "*", *(pmod(F.hash(name), lit(buckets)) for name in keys.columns)
    )
    return (
        bucketed.mapInArrow(
            build_blocks, "a long, bucket long, size long, content binary"
        )
        .repartition(
            max(buckets, keys.sparkSession.sparkContext.defaultParallelism),
            "a",
            "bucket",
        )
        .groupBy("a", "bucket")
        .applyInArrow(
            aggregate_blocks,
            ", ".join(f"{name} long" for name in _PARTIAL_COUNT_COLUMNS),
        )
    )


def _count_bucket(
    codes: Sequence[np.ndarray], a: int, bucket: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for one bucket, which holds all rows for a subset of column ``a``'s rare values."""
    yield _int64_batch(_PARTIAL_COUNT_COLUMNS, *[[]] * len(_PARTIAL_COUNT_COLUMNS))
    for b, other_codes in enumerate(codes):
        not_null = other_codes != _NULL
        if b == a or not not_null.any():
            continue
        x, y, counts = _count_pairs(codes[a], other_codes, not_null)
        _, totals, max_counts = _sums_and_maxima(x, counts)
        yield _int64_batch(
            _PARTIAL_COUNT_COLUMNS,
            a,
            b,
            [_RARE + bucket],
            counts.sum(),
            max_counts.sum(),
            len(totals),
            (totals > max_counts).sum(),
        )
        yield _int64_batch(
            _PARTIAL_COUNT_COLUMNS,
            b,
            a,
            *_sums_and_maxima(y[y < _RARE], counts[y < _RARE]),
            0,
            0,
        )


def _compress_by_bucket(
    encoded: pa.RecordBatch, a: int, indices: np.ndarray, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Compress the rows at ``indices`` into one block per bucket. The columnar layout compresses well."""
    order = np.argsort(bucket_ids, kind="stable")
    buckets, offsets = np.unique(bucket_ids[order], return_index=True)
    blocks = [
        encoded.take(part).serialize() for part in np.split(indices[order], offsets[1:])
    ]
    contents = pa.array([pa.compress(block, "zstd", asbytes=True) for block in blocks])
    return _int64_batch(
        ("a", "bucket", "size"), a, buckets, list(map(len, blocks))
    ).append_column("content", contents)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their row count reaches ``rows`` or the input ends."""
    for batch in batches:
        buffered, row_count = [batch], len(batch)
        while row_count < rows and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            row_count += len(batch)
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _encode_keys(keys: pa.Array, common: pa.Array) -> np.ndarray:
    indices = pc.index_in(keys, value_set=common).fill_null(_RARE)
    return pc.if_else(keys.is_valid(), indices, _NULL).to_numpy().astype(np.int16)


def _with_rare_codes(codes: pa.ChunkedArray, rare: pa.ChunkedArray) -> np.ndarray:
    """Assign each rare value a unique code, starting at ``_RARE``."""
    return (
        codes.to_numpy()
        + rare.combine_chunks().dictionary_encode().indices.fill_null(0).to_numpy()
    )


def _count_pairs(
    x: np.ndarray, y: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct code pairs in the rows selected by ``mask``, with their counts."""
    pairs, counts = np.unique(
        x[mask].astype(np.int64) << 32 | y[mask], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _sums_and_maxima(
    codes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``codes``, with the sum and maximum of ``counts`` for each."""
    sums, maxima = np.zeros((2, codes.max(initial=0) + 1), np.int64)
    np.add.at(sums, codes, counts)
    np.maximum.at(maxima, codes, counts)
    distinct_codes = np.flatnonzero(sums)
    return distinct_codes, sums[distinct_codes], maxima[distinct_codes]


def _int64_batch(names: Sequence[str], *columns: Sequence[int] | int) -> pa.RecordBatch:
    """Build an int64 record batch, broadcasting scalars to full columns."""
    return pa.record_batch(
        [column.astype(np.int64) for column in np.broadcast_arrays(*columns)],
        names=list(names),
    )
