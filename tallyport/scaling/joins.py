"""Skew-aware joins against lookup tables, such as per-file headers or per-column quartiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyport.functions.names import quote_identifier, quoted_col
from tallyport.session import (
    get_broadcast_threshold,
    checkpoint,
    checkpoint_with_metrics,
    get_max_rows_per_task,
)

# Cap the number of salted keys to bound the size of the broadcast key list. Any other key
# is joined unsalted and holds at most one ten-thousandth of the rows.
_MAX_SALTED_KEYS = 10_000

_MAX_IN_LIST_IDS = 10_000
_MAX_IN_LIST_STRINGS = 2_000

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


class Lookup:
    """A checkpointed lookup table with one row per key, for joining to a much larger table.

    The lookup is broadcast if its measured size is small enough, which avoids shuffling the large
    table. Otherwise a shuffle join is used, with each skewed key salted across as many tasks as its
    row count requires. Joins are null-safe.

    Skewed keys are detected by counting the large table's rows. If the lookup covers all of that table's keys
    and has a row count column, pass its name as ``weight`` to skip the count. ``heaviest`` is then its maximum.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> None:
        size_aggs = (
            expr(f"sum({_byte_size_sql(quote_identifier(field.name), field.dataType)})")
            for field in df.schema
        )
        self.facts, (self.heaviest, *sizes) = checkpoint_with_metrics(
            df, F.max(weight or lit(None)), *size_aggs
        )
        self._bytes = {name: size or 0 for name, size in zip(df.columns, sizes)}
        self.keys = list(keys)
        self._weights = (
            self.facts.select(*keys, col(weight).alias("_weight")) if weight else None
        )

    def with_facts(self, df: DataFrame) -> Lookup:
        """Build a lookup from ``df`` for the same large table, reusing the key weights. It may cover fewer keys."""
        lookup = Lookup(df, self.keys)
        lookup._weights = self._weights
        return lookup

    def is_small(self, columns: Sequence[str]) -> bool:
        """Return whether the join keys and ``columns`` fit within the broadcast threshold."""
        return sum(
            self._bytes[name] for name in (*self.keys, *columns)
        ) <= get_broadcast_threshold(self.facts.sparkSession)

    def attach(
        self, df: DataFrame, columns: Sequence[str] | None = None, how: str = "inner"
    ) -> DataFrame:
        """Add the given lookup columns (all by default) to ``df`` with an ``inner`` or ``left`` join."""
        if columns is None:
            columns = [name for name in self.facts.columns if name not in self.keys]
        aliases = {key: f"_key{position}" for position, key in enumerate(self.keys)}
        lookup_df = self.facts.select(*self.keys, *columns).toDF(
            *aliases.values(), *columns
        )
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]

        if self.is_small(columns):
            return df.join(broadcast(lookup_df), join_conditions, how).drop(
                *aliases.values()
            )

        weights = (
            df.withColumn("_weight", lit(1)) if self._weights is None else self._weights
        )
        skewed_keys = _find_skewed_keys(weights, self.keys)
        # Hashing the input partition ID spreads even identical rows. Unlike a random salt, it is stable on retry.
        hash_cols = [
            quoted_col(f.name)
            for f in df.schema
            if isinstance(f.dataType, (StringType, *_FIXED_WIDTH_TYPES))
        ]
        salt = pmod(F.hash(spark_partition_id(), *hash_cols), col("_salts"))
        df = _with_salt_count(df, skewed_keys, self.keys).withColumn("_salt", salt)
        lookup_df = _with_salt_count(
            lookup_df, skewed_keys, list(aliases.values())
        ).withColumn("_copy", explode(sequence(lit(0), col("_salts") - 1)))
        joined_df = df.join(
            lookup_df.hint("merge"),
            [*join_conditions, col("_salt") == col("_copy")],
            how,
        )
        return joined_df.drop(*aliases.values(), "_salts", "_salt", "_copy")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key exists in the lookup."""
        return self.attach(df, columns=[])

    def split_heavy(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into rows whose key ``weight`` fits one task and skewed rows (``None`` if no key is skewed)."""
        max_rows = get_max_rows_per_task(df.sparkSession)
        if (self.heaviest or 0) <= max_rows:
            return df, None
        skewed_keys = broadcast(
            self._weights.filter(col("_weight") > max_rows).select(
                xxhash64(*self.keys).alias("_hash")
            )
        )
        join_condition = xxhash64(*self.keys) == col("_hash")
        return df.join(skewed_keys, join_condition, "left_anti"), df.join(
            skewed_keys, join_condition, "left_semi"
        )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large stored table to the rows whose keys occur in ``keys_df``. Matching is null-safe.

    A small set of integer or string keys is pushed down as an IN predicate, so the scan can prune partitions and
    row groups. Any other keys fall back to a join, which requires a full table scan.
    """
    distinct_keys = keys_df.select(*keys).distinct()
    key_field, *other_fields = distinct_keys.schema
    if not other_fields and isinstance(key_field.dataType, (IntegralType, StringType)):
        name = quote_identifier(key_field.name)
        is_string = isinstance(key_field.dataType, StringType)
        literal_sql = (
            f"""'string(x"' || hex({name}) || '")'"""
            if is_string
            else f"string({name})"
        )
        limit = _MAX_IN_LIST_STRINGS if is_string else _MAX_IN_LIST_IDS
        literals = [
            row[0] for row in distinct_keys.selectExpr(literal_sql).take(limit + 1)
        ]
        if len(literals) <= limit:
            in_list = ", ".join(filter(None, literals))
            predicate = expr(f"{name} in ({in_list})" if in_list else "false")
            return df.filter(
                predicate | quoted_col(key_field.name).isNull()
                if None in literals
                else predicate
            )
    return Lookup(distinct_keys, keys).matching(df)


def merge_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames that each have at most one row per key.

    Equivalent to a null-safe full outer join, but uses one shuffle regardless of the number of inputs.
    """
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    aggregates = [
        expr(f"first({name}) ignore nulls as {name}")
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*aggregates)


def _find_skewed_keys(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes and salt counts of keys that exceed the per-task row limit."""
    salt_count = ceil(
        F.sum("_weight") / get_max_rows_per_task(weights.sparkSession)
    ).cast("int")
    salts_per_key = weights.groupBy(xxhash64(*keys).alias("_hash")).agg(
        salt_count.alias("_salts")
    )
    return checkpoint(
        salts_per_key.filter("_salts > 1")
        .orderBy(desc("_salts"), "_hash")
        .limit(_MAX_SALTED_KEYS)
    )


def _with_salt_count(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined_df = df.join(broadcast(skewed_keys), xxhash64(*keys) == col("_hash"), "left")
    return joined_df.withColumn("_salts", coalesce("_salts", lit(1))).drop("_hash")


def _byte_size_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in a row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return "8"
    overhead_sql = (
        f"16L * size({value})" if isinstance(data_type, (ArrayType, MapType)) else "0L"
    )
    return f"8 + coalesce({overhead_sql} + octet_length(string({value})), 0)"
