"""Read many CSV files at once, each with its own header and column types.

The input is a single table of lines: ``file_id``, ``line_no`` and ``line_text``. Per-file schemas are stored as
data rather than Spark schemas, so a million small uploads take the same few stages as one large upload, and
the lines of a large upload stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    substr,
    transform,
    zip_with,
)

from tallyport.functions.csv_text import lenient_value
from tallyport.functions.inference import (
    TYPE_CODES,
    TYPES_BY_CLASS,
    canonical_by_code,
    classify_type,
)
from tallyport.scaling.joins import Lookup, filter_by_keys
from tallyport.scaling.ordered import top_n_per_group
from tallyport.session import checkpoint, staged
from tallyport.sources.layouts import (
    LEADING_RECORDS,
    find_headers,
    has_content,
    infer_schemas,
    raw_fields,
    split_lines,
)
from tallyport.sources.tables import read_parquet

COLUMN_KEY = ("file_id", "ordinal")

_TASKS_PER_SPLIT = 8
_LINES_PER_CHUNK = 1024


class Uploads:
    """The CSV files in a table of lines, parsed with the lenient dialect.

    Blank lines are skipped. The first non-blank line is the header and the rest are records. Headers and
    types are inferred lazily and reused by every DataFrame derived from this object. All methods also work on
    the output of ``split_lines``, in which case they return ``fields`` in place of ``line_text``.
    """

    def __init__(self, lines: DataFrame) -> None:
        self.lines = lines.select(
            "file_id",
            "line_no",
            "line_text" if "line_text" in lines.columns else "fields",
        )

    @cached_property
    def headers(self) -> Lookup:
        """Per-file lookup of ``header_no``, ``width``, ``column_names`` and ``record_count``."""
        return Lookup(find_headers(self.lines), ["file_id"], weight="record_count")

    @cached_property
    def schemas(self) -> Lookup:
        """Per-file lookup of the ``infer_schemas`` output, plus ``type_codes`` concatenated into one string."""
        code_by_type = map_from_arrays(
            lit(list(TYPE_CODES)), lit(list(TYPE_CODES.values()))
        )
        codes = array_join(transform("data_types", lambda name: code_by_type[name]), "")
        return Lookup(
            infer_schemas(self.lines).withColumn("type_codes", codes),
            ["file_id"],
            weight="record_count",
        )

    def columns(self) -> DataFrame:
        """Return one row per file and column, with its name, type, class, ``value_count`` and ``number_count``."""
        names = posexplode("column_names").alias("ordinal", "column_name")
        columns = self.schemas.facts.select("*", names).selectExpr(
            *COLUMN_KEY,
            "column_name",
            "data_types[ordinal] as data_type",
            "value_counts[ordinal] as value_count",
            "number_counts[ordinal] as number_count",
        )
        return columns.withColumn("column_class", classify_type(col("data_type")))

    def content_lines(self) -> DataFrame:
        """Return the non-blank lines, both headers and records."""
        return self.lines.filter(has_content(self.lines))

    def record_lines(self, *metadata_cols: str, of: Lookup | None = None) -> DataFrame:
        """Return the raw record lines, joined with the given file metadata columns.

        ``of`` can be any per-file lookup that has ``header_no``. Use it to join other metadata or filter the files.
        """
        lines = (of or self.headers).attach(
            self.content_lines(), ["header_no", *metadata_cols]
        )
        return lines.filter("line_no > header_no").drop("header_no")

    def records(self) -> DataFrame:
        """Return one row per record, with one string value per header column in ``fields``."""
        fields = transform("fields", lenient_value).alias("fields")
        return _with_aligned_fields(self.record_lines("width")).select(
            "file_id", "line_no", fields
        )

    def typed_records(self) -> DataFrame:
        """Like ``records``, with each value normalized to its canonical form."""
        return _as_typed_records(self._typed_lines)

    def comparable_records(self) -> DataFrame:
        """Return records with the same equality semantics as ``typed_records``. Cheaper, but not for display."""
        return _as_typed_records(self._typed_lines, is_shown=False)

    def opening_records(self) -> DataFrame:
        """Return the first ``LEADING_RECORDS`` typed records of each file. Only a few lines per file are ranked."""
        candidates = self._typed_lines.filter(
            "opening_end is null or line_no <= opening_end"
        )
        return _as_typed_records(
            top_n_per_group(candidates, ["file_id"], ["line_no"], LEADING_RECORDS)
        )

    def cells(self, *metadata_cols: str, of: Lookup | None = None) -> DataFrame:
        """Like ``record_lines``, exploded to one row per header column with its ``ordinal`` and ``value``."""
        ordinals = expr("explode(sequence(0, width - 1)) as ordinal")
        cells = _with_values(
            self.record_lines("width", *metadata_cols, of=of), ordinals
        )
        return cells.select("file_id", "line_no", *metadata_cols, "ordinal", "value")

    def numbers(
        self,
        data_type: str = "double",
        of_types: Sequence[str] = TYPES_BY_CLASS["numeric"],
    ) -> DataFrame:
        """Return the cells of columns inferred as ``of_types`` (default: all numeric), cast to ``data_type``."""
        return self._typed_cells(of_types).selectExpr(
            *COLUMN_KEY, f"try_cast(value as {data_type}) as value"
        )

    def texts(self, *classes: str) -> DataFrame:
        """Return the cells of columns in the given type classes, with each value in its canonical form."""
        cells = self._typed_cells(
            [name for type_class in classes for name in TYPES_BY_CLASS[type_class]]
        )
        return cells.select(
            *COLUMN_KEY,
            canonical_by_code(col("value"), col("type_code")).alias("value"),
        )

    @cached_property
    def _typed_lines(self) -> DataFrame:
        metadata_cols = ["width", "type_codes", "opening_end"]
        lines = self.record_lines(*metadata_cols, of=self.schemas)
        # If the schema lookup is too large to broadcast, checkpoint the join to avoid repeating its shuffle.
        return (
            lines
            if self.schemas.is_small(["header_no", *metadata_cols])
            else checkpoint(lines)
        )

    def _typed_cells(self, types: Sequence[str]) -> DataFrame:
        cells = _with_values(
            self._typed_lines, expr("explode(sequence(0, width - 1)) as ordinal")
        )
        typed_cells = cells.withColumn("type_code", _type_code(col("ordinal")))
        return typed_cells.filter(
            col("type_code").isin([TYPE_CODES[name] for name in types])
        )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of lines, repartitioning by chunks of lines if it has too few splits to use all cores.

    Only tables of up to a few megabytes per core are shuffled. Larger ones keep their input partitioning.
    """
    lines = read_parquet(spark, path)
    splits = lines.rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < 2 * splits <= cores:
        return lines
    return lines.repartition(
        min(cores, splits * _TASKS_PER_SPLIT),
        "file_id",
        expr(f"line_no div {_LINES_PER_CHUNK}"),
    )


@contextmanager
def parsed_uploads(lines: DataFrame) -> Iterator[Uploads]:
    """Yield ``Uploads`` for multi-pass processing. Lines are read and split once, then staged in a temporary copy."""
    with staged(split_lines(lines)) as parsed:
        yield Uploads(parsed)


def parse_selected_uploads(
    lines: DataFrame, files: DataFrame
) -> AbstractContextManager[Uploads]:
    """Like ``parsed_uploads``, but first filter a much larger table of lines down to ``files``."""
    return parsed_uploads(filter_by_keys(lines, files, ["file_id"]))


def _type_code(ordinal: Column) -> Column:
    return substr("type_codes", ordinal + 1, lit(1))


def _as_typed_records(lines: DataFrame, is_shown: bool = True) -> DataFrame:
    values = transform("fields", lenient_value)
    codes = transform("fields", lambda _, ordinal: _type_code(ordinal))
    fields = zip_with(
        values, codes, lambda value, code: canonical_by_code(value, code, is_shown)
    )
    return _with_aligned_fields(lines).select(
        "file_id", "line_no", fields.alias("fields")
    )


def _with_aligned_fields(lines: DataFrame) -> DataFrame:
    """Split each line into raw ``fields``, null-padded or truncated to the ``width`` of its header."""
    align_expr = "if(size(fields) = width, fields, slice(fields || array_repeat(null, width), 1, width))"
    return lines.withColumn("fields", raw_fields(lines)).withColumn(
        "fields", expr(align_expr)
    )


def _with_values(lines: DataFrame, ordinals: Column) -> DataFrame:
    """Split each line once, and look up its ``value`` for each ``ordinal`` that the generator yields."""
    cells = lines.withColumn("fields", raw_fields(lines)).select("*", ordinals)
    return cells.withColumn("value", lenient_value(get("fields", "ordinal")))
