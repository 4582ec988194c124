"""Column-oriented view of a DataFrame for profiling.

Most metrics work on *cells*: unpivoted rows of ``ordinal`` (the column's position) and ``value``. One grouped
aggregate over cells profiles every column at once, so neither the number of scans nor the size of the
generated code grows with the number of metrics times the number of columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tallyport.functions.fingerprints import comparison_key, fingerprint
from tallyport.functions.names import quote_identifier, require_no_name_collisions

FLOAT_TYPES = (FloatType, DoubleType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# Metadata key on the cells' ``ordinal`` column that stores the source table's column count.
WIDTH = "width"

_FLAGS_PER_MASK = 63

_LOSSLESS_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


@dataclass(frozen=True)
class TableColumn:
    """Column metadata, with SQL expressions for converting the column's values.

    Expressions reference the column by position, so source names never need quoting and cannot collide
    with statistic names. They are SQL strings because parsing one string is much faster than building
    hundreds of ``Column`` objects.
    """

    ordinal: int
    name: str
    data_type: DataType

    @property
    def column_class(self) -> str:
        if isinstance(self.data_type, NumericType):
            return "numeric"
        return "text" if isinstance(self.data_type, StringType) else "other"

    @property
    def is_nested(self) -> bool:
        return isinstance(self.data_type, (ArrayType, MapType, StructType))

    @property
    def sql(self) -> str:
        return f"_{self.ordinal}"

    def as_number(self) -> str:
        return f"cast({self.sql} as double)"

    def as_comparable(self) -> str:
        """Return SQL for the value as a groupable type, since Spark cannot group by maps or variants."""
        return _to_comparable_sql(self.sql, self.data_type)

    def as_key(self) -> str:
        """Like ``as_comparable``, but replace long strings with their ``comparison_key``."""
        return (
            comparison_key(self.sql)
            if self.column_class == "text"
            else self.as_comparable()
        )

    def as_text(self) -> str:
        """Return SQL for a canonical string, so that two strings are equal if and only if the values are."""
        if self.is_nested:
            return f"to_json({self.as_comparable()}, {_LOSSLESS_JSON_OPTIONS})"
        if isinstance(self.data_type, BinaryType):
            return f"hex({self.sql})"
        return f"cast({self.as_comparable()} as string)"

    def as_field(self) -> str:
        """Like ``as_text``, but cheaper to compute and unambiguous in a comma-separated list."""
        if isinstance(self.data_type, (*FLOAT_TYPES, *TIME_TYPES)):
            # These types are slow to format. XXH64 is collision-free for a single value of up to eight bytes.
            return f"if({self.sql} is null, null, string(xxhash64({self.as_comparable()})))"
        if (
            isinstance(self.data_type, (NumericType, BooleanType, BinaryType))
            or self.is_nested
        ):
            return self.as_text()
        return f"concat(octet_length({self.as_text()}), ':', {self.as_text()})"


class Table:
    """A DataFrame wrapper that tracks the columns to profile and the optional grouping columns, ``by``."""

    def __init__(
        self,
        rows: DataFrame,
        names: Iterable[str] | None = None,
        by: Sequence[str] = (),
    ) -> None:
        self._every = [
            TableColumn(position, f.name, f.dataType)
            for position, f in enumerate(rows.schema)
        ]
        self._by_name = {column.name: column for column in reversed(self._every)}
        self.columns = (
            self._every if names is None else [self.column(name) for name in names]
        )
        self.by = list(by)
        self.rows = rows.toDF(*(column.sql for column in self._every))
        if by:
            self.rows = self.rows.withColumns(
                {name: col(self.column(name).sql) for name in by}
            )

    def column(self, name: str) -> TableColumn:
        if name not in self._by_name:
            raise ValueError(
                f"No column {name!r}; the table has {sorted(self._by_name)}."
            )
        return self._by_name[name]

    def of_class(self, *classes: str) -> list[TableColumn]:
        return [column for column in self.columns if column.column_class in classes]

    def of_type(self, *data_types: type[DataType]) -> list[TableColumn]:
        return [
            column
            for column in self.columns
            if isinstance(column.data_type, data_types)
        ]

    def cells(
        self,
        columns: Sequence[TableColumn],
        to_sql: Callable[[TableColumn], str],
        value_type: str,
    ) -> DataFrame:
        """Unpivot ``columns`` into one row per cell, with the grouping columns, ``ordinal`` and ``value``."""
        values_sql = (
            f"cast(array({', '.join(map(to_sql, columns))}) as array<{value_type}>)"
        )
        ordinals_sql = f"cast(array({', '.join(str(column.ordinal) for column in columns)}) as array<int>)"
        # Build the array in a separate projection so the generator still uses codegen on very wide tables.
        array_df = self.rows.select(*self.by, expr(f"{values_sql} as _values"))
        explode = posexplode_outer if columns else posexplode
        exploded_df = array_df.select(
            *self.by, explode("_values").alias("_position", "value")
        )
        ordinal = expr(f"{ordinals_sql}[_position]").alias(
            "ordinal", metadata={WIDTH: len(self._every)}
        )
        return exploded_df.select(*self.by, ordinal, "value")

    def numbers(self) -> DataFrame:
        """Unpivot the numeric columns, casting values to doubles."""
        return self.cells(self.of_class("numeric"), TableColumn.as_number, "double")

    def texts(self, *classes: str) -> DataFrame:
        """Unpivot the columns of the given classes, converting values to strings."""
        return self.cells(self.of_class(*classes), TableColumn.as_text, "string")

    @cached_property
    def null_masks(self) -> dict[str, Column]:
        """Per-row null bitmasks, with one bit per column packed into as many longs as needed."""
        flags: dict[str, list[str]] = {}
        for position, column in enumerate(self.columns):
            mask_index, bit = divmod(position, _FLAGS_PER_MASK)
            flags.setdefault(f"_mask{mask_index}", []).append(
                f"shiftleft(bigint({column.sql} is null), {bit})"
            )
        return {
            name: expr(_build_balanced_expr("|", bits)) for name, bits in flags.items()
        } or {"_mask0": lit(0)}

    def null_flag(self, position_sql: str) -> Column:
        """Return the ``null_masks`` bit for the column at ``position_sql``: 1 if null, otherwise 0."""
        mask = f"array({', '.join(self.null_masks)})[int({position_sql} div {_FLAGS_PER_MASK})]"
        return expr(f"getbit({mask}, {position_sql} % {_FLAGS_PER_MASK})")

    def null_total(self) -> Column:
        """Count the nulls in a row using its ``null_masks``."""
        return expr(
            _build_balanced_expr(
                "+", [f"bit_count({mask})" for mask in self.null_masks]
            )
        )

    def fingerprints(self) -> DataFrame:
        """Return the grouping columns, ``FINGERPRINT`` and ``null_masks`` of each input row."""
        masks = self.null_masks
        # concat_ws skips nulls, so include the masks to record which columns were null.
        serialized_row = expr(
            f"concat_ws(',', {', '.join([*masks, *map(TableColumn.as_field, self.columns)])})"
        )
        return self.rows.withColumns(masks).select(
            *self.by, fingerprint(serialized_row), *masks
        )

    def catalog(self, columns: Sequence[TableColumn] | None = None) -> DataFrame:
        """Return one metadata row per column: ``ordinal``, ``column_name``, ``data_type`` and ``column_class``."""
        columns = self.columns if columns is None else columns
        metadata = {
            name: pa.array(values, pa.string())
            for name, values in _get_column_metadata(columns).items()
        }
        ordinals = pa.array([column.ordinal for column in columns], pa.int32())
        return self.rows.sparkSession.createDataFrame(
            pa.table({"ordinal": ordinals, **metadata})
        )

    def pairs(self, columns: Sequence[TableColumn]) -> DataFrame:
        """Return one row per column pair, in input order: the ``pair`` index, ``column_a`` and ``column_b``."""
        column_pairs = [
            (index, a.name, b.name)
            for index, (a, b) in enumerate(combinations(columns, 2))
        ]
        pair_type = pa.struct(
            {"pair": pa.int64(), "column_a": pa.string(), "column_b": pa.string()}
        )
        return self.rows.sparkSession.createDataFrame(
            pa.Table.from_struct_array(pa.array(column_pairs, pair_type))
        )

    def named(self, stats: DataFrame) -> DataFrame:
        """Add column metadata by ``ordinal``, using a literal lookup to avoid a join."""
        metadata = _get_column_metadata(self._every)
        metadata_map = from_json(
            lit(json.dumps(metadata)), "map<string, array<string>>"
        )
        return stats.withColumns(
            {name: metadata_map[name][col("ordinal")] for name in metadata}
        )

    def per_column(
        self, columns: Sequence[TableColumn], stats: DataFrame, *count_columns: str
    ) -> DataFrame:
        """Like ``named``, but return a row for every column, with ``count_columns`` zeroed for an empty table."""
        joined_df = self.catalog(columns).join(broadcast(stats), "ordinal", "left")
        return joined_df.fillna(0, list(count_columns))


class GroupedTable(Table):
    """A table that supports arbitrary grouping column names by storing their positional aliases in ``by``."""

    def __init__(
        self, rows: DataFrame, by: Sequence[str], names: Iterable[str] | None = None
    ) -> None:
        super().__init__(rows, names)
        self._group_names = {self.column(name).sql: name for name in by}
        self.by = list(self._group_names)

    def with_group_names(self, result: DataFrame) -> DataFrame:
        """Restore the original grouping column names in a final result."""
        require_no_name_collisions(
            [name for name in result.columns if name not in self.by],
            self._group_names.values(),
        )
        return result.toDF(
            *(self._group_names.get(name, name) for name in result.columns)
        )


def for_each_table(
    tables: Mapping[str, DataFrame], metric: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a metric to tables with different schemas and union the results, tagged with ``table_name``."""
    results = [
        metric(rows).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, results)


def _build_balanced_expr(operator: str, terms: Sequence[str]) -> str:
    """Combine SQL terms with an associative operator, balancing the expression tree to limit its depth."""
    if len(terms) <= 2:
        return f" {operator} ".join(terms)
    middle = len(terms) // 2
    return f"({_build_balanced_expr(operator, terms[:middle])}) {operator} ({_build_balanced_expr(operator, terms[middle:])})"


def _get_column_metadata(columns: Sequence[TableColumn]) -> dict[str, list[str]]:
    return {
        "column_name": [column.name for column in columns],
        "data_type": [column.data_type.simpleString() for column in columns],
        "column_class": [column.column_class for column in columns],
    }


def _to_comparable_sql(sql: str, data_type: DataType, depth: int = 0) -> str:
    if isinstance(data_type, FLOAT_TYPES):
        # Adding zero normalizes -0.0 to 0.0.
        return f"({sql} + cast(0 as {data_type.simpleString()}))"
    if isinstance(data_type, VariantType):
        return f"to_json({sql})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({_to_comparable_sql(f'map_entries({sql})', ArrayType(entry_type), depth)})"
    if isinstance(data_type, ArrayType):
        lambda_var = f"item{depth}"
        element_sql = _to_comparable_sql(lambda_var, data_type.elementType, depth + 1)
        return (
            sql
            if element_sql == lambda_var
            else f"transform({sql}, {lambda_var} -> {element_sql})"
        )
    if isinstance(data_type, StructType):
        names = [quote_identifier(field.name) for field in data_type]
        fields = (
            f"{_to_comparable_sql(f'{sql}.{n}', f.dataType, depth)} as {n}"
            for n, f in zip(names, data_type)
        )
        return f"if({sql} is null, null, struct({', '.join(fields)}))"
    return sql
