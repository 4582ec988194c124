"""Full-precision statistics for integer columns.

Statistics are computed as doubles, which represent integers exactly up to 2**53. Only columns that exceed
this limit are rescanned to recover the exact value of each rounded statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    struct,
    when,
)

from tallyport.scaling.joins import Lookup
from tallyport.scaling.ordered import with_running_sums
from tallyport.session import checkpoint_with_metrics

INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# Spark and upload type names for all integer types, and for those that can exceed double precision.
INTEGER_TYPE_PATTERN = r"^((tiny|small|big)?int|decimal(\(\d+,0\))?)$"
LARGE_INTEGER_TYPE_PATTERN = r"^(bigint|decimal(\(\d+,0\))?)$"

# Statistics whose result is an actual value from the column.
VALUE_STATS = ("min", "max", "median", "min_outlier", "max_outlier")

# Tie-breaking aggregates for integers that round to the same minimum or maximum.
_MIN_MAX_AGGREGATES = {
    "min": F.min,
    "max": F.max,
    "min_outlier": F.min,
    "max_outlier": F.max,
}


def with_exact_integer_stats(
    profile: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``digits``, a map of exact ``VALUE_STATS``, if any profiled integer columns exceed double precision.

    ``cells`` holds their values as ``INTEGER_DECIMAL_TYPE``. Only values that round to the median are
    shuffled and ranked.
    """
    is_large_integer = col("data_type").rlike(LARGE_INTEGER_TYPE_PATTERN) & expr(
        f"greatest(-min, max) >= {2**53}"
    )
    profile, (large_integer_count,) = checkpoint_with_metrics(
        profile, count_if(is_large_integer)
    )
    if not large_integer_count:
        return profile

    value = col("value")
    rounded_value = col("rough")
    buckets = (
        Lookup(profile.filter(is_large_integer).select(*keys, *VALUE_STATS), keys)
        .attach(cells.filter(value.isNotNull()))
        .withColumn("rough", value.cast("double"))
        .groupBy(
            *keys,
            expr("sign(rough - median) as side"),
            expr("if(rough = median, value, null) as tied"),
        )
        .agg(
            count("*").alias("n"),
            *(
                agg_fn(when(rounded_value == col(name), value)).alias(name)
                for name, agg_fn in _MIN_MAX_AGGREGATES.items()
            ),
        )
    )
    # An approximate median can miss the middle rank. In that case, use the tied value closest to that rank.
    stat_exprs = {name: agg_fn(name) for name, agg_fn in _MIN_MAX_AGGREGATES.items()}
    stat_exprs["median"] = expr(
        "coalesce(min(if(2 * n_so_far >= n_total, tied, null)), max(tied))"
    )
    stats_map = map_from_arrays(
        lit(list(stat_exprs)), array(*stat_exprs.values())
    ).alias("digits")
    buckets, (bucket_count,) = checkpoint_with_metrics(buckets, count("*"))
    exact_stats = (
        with_running_sums(buckets, keys, ["side", "tied"], ["n"], bucket_count)
        .groupBy(*keys)
        .agg(stats_map)
    )
    joined_df = profile.join(
        exact_stats.select(struct(*keys).alias("_of"), "digits"),
        struct(*keys) == col("_of"),
        "left",
    )
    return joined_df.drop("_of")


def extract_integer_stats(reports: DataFrame, column_metadata: DataFrame) -> DataFrame:
    """Extract ``VALUE_STATS`` and ``num_outliers`` for integer columns from reports read with string values.

    Reports do not store column types or positions, so ``column_metadata`` must provide the ``run_id``,
    ``ordinal``, ``data_type`` and ``column_class`` of every column in each input.
    """
    numeric_index = (
        row_number().over(Window.partitionBy("run_id").orderBy("ordinal")) - 1
    )
    numeric_metadata = column_metadata.filter("column_class = 'numeric'").withColumn(
        "place", numeric_index
    )
    entries_df = reports.select(
        "job_info.run_id",
        "outliers",
        posexplode("numeric_stats").alias("place", "stats"),
    )
    # Column names can be duplicated, so also match on min or max: a column's outliers always include one of them.
    match_condition = "o.column = stats.column and (o.min_outlier = stats.min or o.max_outlier = stats.max)"
    flattened_df = entries_df.withColumn(
        "own", expr(f"get(filter(outliers, o -> {match_condition}), 0)")
    ).select(
        "run_id",
        "place",
        "stats.*",
        "own.num_outliers",
        "own.min_outlier",
        "own.max_outlier",
    )
    integer_stats = numeric_metadata.filter(
        col("data_type").rlike(INTEGER_TYPE_PATTERN)
    ).join(flattened_df, ["run_id", "place"])
    return integer_stats.withColumns(
        {name: col(name).cast(INTEGER_DECIMAL_TYPE) for name in VALUE_STATS}
    ).selectExpr(
        "run_id",
        "ordinal",
        "column as column_name",
        *VALUE_STATS[:3],
        "num_outliers",
        *VALUE_STATS[3:],
    )
