"""Tests for numeric statistics, quartiles, outliers and sketches, using exact arithmetic as the reference."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from tallyport.operators import sketches
from tallyport.operators.distributions import numeric_histograms
from tallyport.operators.numeric import mean_and_stddev, numeric_stats, quartiles
from tallyport.operators.outliers import iqr_fences, outlier_rows, outlier_summary
from tallyport.operators.quartiles import (
    BRACKET_SKETCH_SIZE,
    DEFAULT_ACCURACY,
    QUARTILES,
    compute_five_number_summary,
)
from tallyport.operators.trimming import trim_outliers
from tests import brute_force
from tests.support import (
    assert_rank_within,
    assert_rows_equal,
    column,
    create_df,
    collect_by_key,
    write_parquet,
)

ROW_COUNT = 60
EDGE_CASE_COLUMNS = {
    "even_count": [1.0, 2.0, 3.0, 4.0],
    "single": [2.45],
    "constant": [0.1 + 0.2] * ROW_COUNT,
    "no_spread_between_quartiles": [5.0] * 7 + [6.0],
    "far_from_zero": [1e15 + (i * i) % 17 for i in range(ROW_COUNT)],
    "tiny": [1e-70, 2e-70, 9e-70],
    "huge": [1e150, 2e150, 9e150],
    "with_nan": [1.0, math.nan, 3.0],
    "only_nan": [math.nan, math.nan],
    "one_infinity": [1.0, 2.0, 3.0, 4.0, math.inf],
    "both_infinities": [-math.inf, 0.0, 0.5, 1.0, 1.5, math.inf],
    "mostly_infinite": [1.0] + [math.inf] * 8,
    "no_values": [],
}
PADDED_COLUMNS = {
    name: values + [None] * (ROW_COUNT - len(values))
    for name, values in EDGE_CASE_COLUMNS.items()
}


def create_edge_case_df(spark, partitions=7):
    return create_df(
        spark,
        zip(*PADDED_COLUMNS.values()),
        ", ".join(f"{name} double" for name in PADDED_COLUMNS),
    ).repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 7])
def test_numeric_stats_on_edge_cases(spark, partitions):
    expected = [
        (name, *brute_force.compute_numeric_stats(values).values())
        for name, values in PADDED_COLUMNS.items()
    ]
    assert_rows_equal(numeric_stats(create_edge_case_df(spark, partitions)), expected)
    assert_rows_equal(
        mean_and_stddev(create_edge_case_df(spark, partitions)),
        [(row[0], *row[2:4]) for row in expected],
    )


def test_mean_preserves_precision_with_large_offset(spark):
    stats = numeric_stats(
        column(spark, [1e15 + i % 5 for i in range(50_000)], "double")
    ).first()
    assert (stats.mean, stats.stddev, stats.skew, stats.kurtosis) == (
        1e15 + 2,
        1.4,
        0.0,
        -1.3,
    )


def test_moments_are_numerically_stable_with_extreme_outlier(spark):
    values = [1e15 + i % 7 for i in range(20_000)] + [1e15 - 1e6]
    stats_df = numeric_stats(column(spark, values, "double").repartition(3))
    assert_rows_equal(
        stats_df, [("x", *brute_force.compute_numeric_stats(values).values())]
    )


def test_outlier_summary_on_edge_cases(spark):
    expected = [
        (
            name,
            brute_force.quantile(values, 0.25),
            brute_force.quantile(values, 0.75),
            *stats.values(),
        )
        for name, values in PADDED_COLUMNS.items()
        if (stats := brute_force.compute_outlier_stats(values))
    ]
    assert {"with_nan", "mostly_infinite", "no_spread_between_quartiles"} < {
        row[0] for row in expected
    }
    assert_rows_equal(outlier_summary(create_edge_case_df(spark)), expected)


def test_iqr_fences_are_unrounded_and_skip_all_null_or_nan_columns(spark):
    fences = collect_by_key(iqr_fences(create_edge_case_df(spark)))
    assert set(PADDED_COLUMNS) - set(fences) == {"only_nan", "no_values"}
    assert fences["even_count"][1:] == (1.0, 3.0, -2.0, 6.0)
    assert fences["single"][1:] == (2.45,) * 4


def test_outlier_rows_keep_duplicates_and_exclude_boundary_values(spark):
    values = [-2.0, 1.0, 1.0, 1.0, 2.0, 2.0, 2.0, 3.0, 3.0, 3.0, 6.0, 6.5, 6.5, None]
    assert_rows_equal(
        outlier_rows(column(spark, values, "double"), "x"), [(6.5,), (6.5,)]
    )
    assert outlier_rows(column(spark, [None, math.nan], "double"), "x").count() == 0


def test_detects_nan_outliers_omitted_from_parquet_statistics(spark, tmp_path):
    path = write_parquet(
        tmp_path / "x.parquet", [(1.0,), (2.0,), (3.0,), (math.nan,)], "x double"
    )
    assert_rows_equal(outlier_rows(spark.read.parquet(path), "x"), [(math.nan,)])


def test_exact_quartiles_around_sketch_compression_threshold(any_spark):
    rng = random.Random(1)
    threshold = DEFAULT_ACCURACY // 2
    sizes = (
        1,
        2,
        5,
        BRACKET_SKETCH_SIZE,
        BRACKET_SKETCH_SIZE + 1,
        threshold - 1,
        threshold,
    )
    groups = {size: [rng.lognormvariate(0, 2) for _ in range(size)] for size in sizes}
    groups[None] = [rng.gauss(0, 1) for _ in range(150_001)] + [
        math.nan,
        math.inf,
        None,
    ]
    groups[-1] = [0.0] * 30_000 + [1.0] * 30_000
    groups[-2] = [float(i) for i in range(80_000)]
    df = create_df(
        any_spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key int, value double",
    )
    actual = (
        compute_five_number_summary(df.repartition(5), ["key"], None)
        .select("key", *QUARTILES)
        .collect()
    )
    assert {row[0]: list(row[1:]) for row in actual} == {
        key: [brute_force.quantile(values, quantile) for quantile in QUARTILES.values()]
        for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "size",
    [BRACKET_SKETCH_SIZE, BRACKET_SKETCH_SIZE + 1, 9_999, 10_000, 65_537, 700_001],
)
def test_exact_quartiles_without_grouping(spark, size):
    df = spark.range(size, numPartitions=5).selectExpr(
        f"double(id * 7919 % {size}) as x"
    )
    assert_rows_equal(
        quartiles(df),
        [
            (
                "x",
                size,
                *(math.ceil(quantile * size) - 1 for quantile in QUARTILES.values()),
            )
        ],
    )


def test_bracket_is_widened_when_quartile_falls_outside(spark, monkeypatch):
    monkeypatch.setattr("tallyport.operators.quartiles._BRACKET_MARGIN", 1e-5)
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "double(id * 7919 % 400000) as x"
    )
    assert_rows_equal(quartiles(df), [("x", 400_000, 99_999, 199_999, 299_999)])


@pytest.mark.parametrize(
    ("accuracy", "error"), [(20, 0.05), (DEFAULT_ACCURACY, 0.0001)]
)
def test_approx_quartiles_are_within_rank_error(spark, accuracy, error):
    df = spark.range(200_000, numPartitions=13).selectExpr(
        "double(id * 7919 % 200000) as x"
    )
    estimate = quartiles(df, accuracy=accuracy).first()
    for name, quantile in QUARTILES.items():
        assert_rank_within(range(200_000), estimate[name], quantile, error)


def test_trim_outliers_matches_brute_force(any_spark):
    rng = random.Random(2)
    measures = {
        "long_tail": [round(rng.lognormvariate(0, 1.5), 1) for _ in range(200)],
        "both_tails": [math.tan(rng.uniform(-1.5, 1.5)) for _ in range(198)]
        + [math.nan, -math.inf],
        "stable": [float(i % 9) for i in range(200)],
    }
    expected = []
    for name, values in measures.items():
        finite = inliers = [value for value in values if math.isfinite(value)]
        for iteration in range(len(values)):
            lower, upper = brute_force.fences(inliers)
            if lower <= min(inliers) and max(inliers) <= upper:
                expected.append(
                    (
                        name,
                        iteration,
                        len(inliers),
                        len(finite) - len(inliers),
                        lower,
                        upper,
                    )
                )
                break
            inliers = [value for value in inliers if lower <= value <= upper]
    df = create_df(
        any_spark,
        zip(*measures.values()),
        "long_tail double, both_tails double, stable double, none double",
    )
    assert max(row[1] for row in expected) > 2
    assert_rows_equal(trim_outliers(df, df.columns), expected)


def test_histogram_edges(spark):
    df = create_df(
        spark,
        [(0.0, 4), (1.0, 4), (math.inf, None), (0.5, 4)],
        "x double, constant int",
    )
    expected = [
        ("x", 0, 0.0, 0.5, 1),
        ("x", 1, 0.5, 1.0, 2),
        ("constant", 0, 4.0, 4.0, 3),
    ]
    assert_rows_equal(numeric_histograms(df, bins=2), expected)


def test_approx_distinct_counts_compare_values_in_native_type(spark):
    expected_counts = {
        "id": 50_000,
        "string(id % 900)": 900,
        "cast(id % 30 as decimal(21, 0)) + 100000000000000000000": 30,
        "array(0d, -0d, double('nan'), null)[id % 4]": 2,
        "array(array(1, null), array(null, 1), array(1))[id % 3]": 3,
        "double(null)": 0,
    }
    estimates_df = sketches.approx_distinct_counts(
        spark.range(50_000).selectExpr(*expected_counts).toDF(*expected_counts)
    )
    for name, row in collect_by_key(estimates_df).items():
        assert row.distinct_estimate == pytest.approx(expected_counts[name], rel=0.03)


def test_finds_frequent_values_in_high_cardinality_column(spark):
    values = (
        ["common"] * 30_000
        + ["just enough"] * 1_000
        + ["too rare"] * 499
        + [None] * 9_000
    )
    values += [f"unique {i}" for i in range(100_000 - len(values))]
    random.Random(3).shuffle(values)
    actual = collect_by_key(
        sketches.approx_frequent_values(column(spark, values, "string").repartition(6)),
        "value_text",
    )
    assert actual.keys() == {"common", "just enough"}
    assert all(
        abs(row.count_estimate - Counter(values)[text]) <= 200
        for text, row in actual.items()
    )


def test_quartiles_roll_up_from_small_daily_sketches(spark):
    rng = random.Random(5)
    sunday = dt.date(2025, 1, 5)
    values_by_day = {
        sunday + dt.timedelta(i): [rng.gauss(i, 1) for _ in range(n)]
        for i, n in enumerate([3, 30_000, 900])
    }
    rows = [(day, x) for day, values in values_by_day.items() for x in values] + [
        (sunday - dt.timedelta(9), math.nan)
    ]
    daily_df = sketches.build_daily_quantile_sketches(
        create_df(spark, rows, "day date, x double"), "day", ["x"]
    )
    assert max(len(row.sketch) for row in daily_df.collect()) < 16_000

    sunday_values, monday_values, tuesday_values = values_by_day.values()
    values_by_period = {
        ("day", day): values for day, values in values_by_day.items()
    } | {
        ("week", sunday - dt.timedelta(6)): sunday_values,
        ("week", sunday + dt.timedelta(1)): monday_values + tuesday_values,
        ("all", sunday - dt.timedelta(9)): sunday_values
        + monday_values
        + tuesday_values,
    }
    actual = {
        (row.period_kind, row.period_start): row
        for row in sketches.roll_up_quartiles(daily_df).collect()
    }
    assert {key: row.value_count for key, row in actual.items()} == {
        key: len(v) for key, v in values_by_period.items()
    }
    for key, values in values_by_period.items():
        for name, quantile in QUARTILES.items():
            assert_rank_within(sorted(values), actual[key][name], quantile, 0.02)
