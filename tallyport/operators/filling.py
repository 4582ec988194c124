"""Missing value imputation based on a table's own column statistics."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, signum, when
from pyspark.sql.types import DecimalType, LongType

from tallyport.functions.names import quoted_col
from tallyport.operators.frequencies import count_values, most_frequent
from tallyport.operators.quartiles import compute_five_number_summary
from tallyport.operators.table import Table, TableColumn
from tallyport.scaling.ordered import with_running_sums

# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def fill_missing_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Impute nulls in the given flat columns and add ``filled_count``, the number of imputed values per row.

    Numeric columns use the exact median and all others use the mode. Columns with no usable value
    keep their nulls. The input rows are not shuffled.
    """
    table = Table(df, names)
    medians = dict(
        compute_five_number_summary(table.numbers(), ["ordinal"], None)
        .select("ordinal", "median")
        .collect()
    )
    counts_df = count_values(
        table.texts("text", "other").filter("value is not null"), ["ordinal"]
    )
    modes = dict(counts_df.groupBy("ordinal").agg(most_frequent()).collect())

    fill_exprs, null_flags = {}, []
    for column in table.columns:
        median = medians.get(column.ordinal)
        fill_value = (
            modes.get(column.ordinal)
            if median is None
            else _full_precision_median(table, column, median)
        )
        if fill_value is not None:
            fill_exprs[column.name] = coalesce(
                quoted_col(column.name), lit(fill_value).cast(column.data_type)
            )
            null_flags.append(quoted_col(column.name).isNull().cast("int"))
    return df.withColumns({**fill_exprs, "filled_count": sum(null_flags, lit(0))})


def _full_precision_median(
    table: Table, column: TableColumn, median: float
) -> float | int | Decimal:
    """Return the median, resolving it in the column's original type if casting to double may lose precision."""
    is_wide_decimal = (
        isinstance(column.data_type, DecimalType)
        and column.data_type.precision > _DOUBLE_DIGITS
    )
    is_large_long = (
        isinstance(column.data_type, LongType) and abs(median) >= 10**_DOUBLE_DIGITS
    )
    if not (is_wide_decimal or is_large_long):
        return median

    cells_df = table.cells(
        [column], lambda col: col.sql, column.data_type.simpleString()
    ).dropna()
    sign = signum(F.col("value").cast("double") - median)
    counts_df = cells_df.groupBy(
        "ordinal", sign.alias("side"), when(sign == 0, F.col("value")).alias("value")
    ).count()
    ranked_df = with_running_sums(counts_df, ["ordinal"], ["side", "value"], ["count"])
    return (
        ranked_df.filter("2 * count_so_far >= count_total")
        .agg(F.min("value"))
        .first()[0]
    )
