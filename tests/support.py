"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
LISTING_SCHEMA = "file_id bigint, bucket_name string, object_key string, content_length bigint, modified_at timestamp_ntz"
REQUESTS_SCHEMA = "run_id string, s3_path string, requested_at timestamp_ntz"
EVENTS_SCHEMA = """
    event_id bigint, sent_at timestamp_ntz,
    records array<struct<
        event_time: timestamp_ntz, s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>
"""


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def column(spark: SparkSession, values: Iterable, data_type: str) -> DataFrame:
    """Create a DataFrame with a single column named ``x``."""
    return create_df(spark, [(value,) for value in values], f"x {data_type}")


def to_line_rows(files: dict[int, str]) -> list[tuple[int, int, str]]:
    """Split file contents into one row per line, out of order and with non-consecutive line numbers."""
    rows = [
        (file_id, 3 * i + 1, line)
        for file_id, text in files.items()
        for i, line in enumerate(text.split("\n"))
    ]
    return rows[1::2] + rows[0::2]


def make_s3_event_record(bucket: str | None, key: str | None) -> dict:
    return {
        "event_time": None,
        "s3": {"bucket": {"name": bucket}, "object": {"key": key}},
    }


def read_json(path: str | Path) -> dict:
    """Read a JSON file, failing the test on NaN or Infinity literals, which are not valid JSON."""
    return json.loads(
        Path(path).read_text(encoding="utf-8"), parse_constant=pytest.fail
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str = "column_name") -> dict:
    return {row[key]: row for row in df.collect()}


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert is_close(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return is_close(list(left.items()), list(right.items()))
    return left == right


def assert_rank_within(
    sorted_values: Sequence[float], value: float, quantile: float, relative_error: float
) -> None:
    """Assert that ``value`` occurs in ``sorted_values`` within the allowed rank error of ``quantile``."""
    target_rank = math.ceil(quantile * len(sorted_values))
    tolerance = relative_error * len(sorted_values) + 1
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def assert_matches_sql(df: DataFrame, query: str, warehouse: Path) -> None:
    with duckdb.connect() as connection:
        for table_path in warehouse.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def collect_plan_metrics(df: DataFrame, metric: str, operator: str = "") -> list[int]:
    """Execute ``df`` and return the value of ``metric`` for each matching plan operator that reports it."""

    def iter_metrics(node) -> Iterator:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from iter_metrics(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        elif operator in name and node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        for i in range(node.children().size()):
            yield from iter_metrics(node.children().apply(i))

    df.collect()
    return list(iter_metrics(df._jdf.queryExecution().executedPlan()))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (
        1,
        (
            [_sort_key(item) for item in value]
            if isinstance(value, (list, tuple))
            else value
        ),
    )
