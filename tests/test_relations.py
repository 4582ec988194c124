"""Test column correlations and functional dependencies against exact reference calculations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from tallyport import column_correlations, column_dependencies
from tallyport.operators.dependencies import MAX_COMMON_VALUES
from tallyport.session import ROWS_PER_TASK, clone_session
from tests.awkward import HASH_COLLISION_PAIR
from tests.support import assert_rows_equal, create_df, collect_plan_metrics


def pearson(xs, ys):
    pairs = [
        (Fraction(x), Fraction(y))
        for x, y in zip(xs, ys)
        if None not in (x, y) and math.isfinite(x / 2 + y / 2)
    ]
    n, (sum_x, sum_y) = len(pairs), (sum(pair[i] for pair in pairs) for i in (0, 1))
    sum_xx, sum_xy, sum_yy = (
        sum(pair[a] * pair[b] for pair in pairs) for a, b in ((0, 0), (0, 1), (1, 1))
    )
    variance_product = (n * sum_xx - sum_x**2) * (n * sum_yy - sum_y**2)
    covariance = n * sum_xy - sum_x * sum_y
    return n, (
        math.sqrt(covariance**2 / variance_product) * (1 if covariance > 0 else -1)
        if variance_product
        else None
    )


@pytest.mark.parametrize(("partitions", "batch_rows"), [(1, 10_000), (5, 7)])
def test_correlations_are_numerically_stable_at_extreme_scales_and_offsets(
    spark, partitions, batch_rows
):
    rng = random.Random(12)
    base_values = [rng.gauss(0, 1) for _ in range(120)]
    generators = {
        "plain": lambda i, x: x,
        "far": lambda i, x: 1e15 + round(3 * x + rng.random()),
        "tiny": lambda i, x: 1e-250 * (rng.random() - x),
        "huge": lambda i, x: 1.7e308 * math.tanh(x),
        "gaps": lambda i, x: rng.choice([None, math.nan, math.inf, -x, x * x]),
        "constant": lambda i, x: 0.1,
        "empty": lambda i, x: None,
        "single": lambda i, x: x if i == 9 else None,
        "rare": lambda i, x: x if i % 5 == 0 else None,
        "far where rare": lambda i, x: x + rng.random() + 1e12 * (i % 5 == 0),
        "tiny where rare": lambda i, x: x
        * (1e-180 if i % 5 == 0 else 1e100)
        * (i % 5 < 2),
        "constant where rare": lambda i, x: 0.7 if i % 5 == 0 else x,
    }
    columns = {
        name: [generate(i, x) for i, x in enumerate(base_values)]
        for name, generate in generators.items()
    }
    session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    )
    df = create_df(
        session,
        zip(*columns.values()),
        ", ".join(f"`{name}` double" for name in columns),
    )
    expected = [
        (a, b, *pearson(columns[a], columns[b])) for a, b in combinations(columns, 2)
    ]
    assert_rows_equal(
        column_correlations(
            df.selectExpr("'text' as note", "*").repartition(partitions)
        ),
        expected,
    )


def test_wide_table_correlations_match_pandas(spark, data_dir):
    survey_df = spark.read.parquet(str(data_dir / "sf0.01/survey_export.parquet"))
    expected = (
        survey_df.toArrow().to_pandas().select_dtypes("number").corr().stack().to_dict()
    )
    actual = {
        (row.column_a, row.column_b): row.correlation
        for row in column_correlations(survey_df).collect()
    }
    assert len(actual) == 201 * 100
    assert actual == pytest.approx(
        {pair: expected.get(pair) for pair in actual}, abs=1e-9
    )


def test_dependencies_match_brute_force_pair_counts(spark):
    rng = random.Random(13)
    choices = [
        [None, "a", "A", "a ", "", *HASH_COLLISION_PAIR],
        [None, 0.0, -0.0, math.nan, 1.5],
        [None, Decimal(10**20), Decimal(10**20 + 1)],
        [None],
    ]
    rows = [[rng.choice(values) for values in choices] for _ in range(300)]
    rows = [[*row, dt.date(2025, 1, 1 + len(row[0] or "") % 3)] for row in rows]
    df = create_df(
        spark,
        rows,
        "`a.b` string, value double, n decimal(21, 0), nothing int, day date",
    )

    expected = []
    for (a, determinant), (b, dependent) in permutations(enumerate(df.columns), 2):
        groups = defaultdict(Counter)
        for row in rows:
            if row[a] is not None and row[b] is not None:
                groups[repr(row[a] or 0)][repr(row[b] or 0)] += 1
        total = sum(group.total() for group in groups.values())
        violation_count = total - sum(max(group.values()) for group in groups.values())
        conflict_count = sum(len(group) > 1 for group in groups.values())
        expected.append(
            (
                determinant,
                dependent,
                total,
                len(groups),
                conflict_count,
                violation_count,
                total > 0 == violation_count,
            )
        )
    assert_rows_equal(column_dependencies(df), expected)


def test_dependencies_between_common_and_rare_values(spark):
    rng = random.Random(14)
    cardinality = 3 * MAX_COMMON_VALUES
    rows = []
    for i in range(3 * cardinality):
        meter = rng.choice([0, rng.randrange(cardinality), rng.randrange(cardinality)])
        row = [
            2**60 + i // 2,
            meter,
            Decimal(10**20 + meter),
            "x" * (i % 2 * 70) + str(i % cardinality),
            i % 2000 / 8,
        ]
        rows.append(
            [None if rng.random() < 0.1 else value for value in [*row, meter % 2 == 0]]
        )
    schema = "id long, meter int, serial decimal(21, 0), note string, level double, even boolean"
    df = create_df(
        clone_session(spark, {ROWS_PER_TASK: "1000"}), rows, schema
    ).repartition(3)

    expected = []
    for (a, determinant), (b, dependent) in permutations(enumerate(df.columns), 2):
        groups = defaultdict(list)
        for (value, _), n in Counter(
            (row[a], row[b]) for row in rows if None not in (row[a], row[b])
        ).items():
            groups[value].append(n)
        total = sum(map(sum, groups.values()))
        consistent_count = sum(map(max, groups.values()))
        conflict_count = sum(len(group) > 1 for group in groups.values())
        expected.append(
            (
                determinant,
                dependent,
                total,
                len(groups),
                conflict_count,
                total - consistent_count,
                total == consistent_count,
            )
        )
    assert_rows_equal(column_dependencies(df), expected)


def test_dependencies_shuffle_fewer_records_than_input_rows(spark):
    row_count, width = 30_000, 12
    df = spark.range(row_count, numPartitions=2).selectExpr(
        "id", *(f"id % {i + 1}" for i in range(1, width))
    )
    assert (
        sum(collect_plan_metrics(column_dependencies(df), "shuffleRecordsWritten"))
        < row_count
    )


def test_empty_and_single_column_tables(spark):
    empty_df = create_df(spark, [], "x int, y double")
    assert_rows_equal(column_correlations(empty_df), [("x", "y", 0, None)])
    assert_rows_equal(
        column_dependencies(empty_df),
        [(*pair, 0, 0, 0, 0, False) for pair in ("xy", "yx")],
    )
    for single_column_df in (spark.range(3), spark.sql("select 'text'")):
        assert (
            column_correlations(single_column_df).collect()
            == column_dependencies(single_column_df).collect()
            == []
        )
