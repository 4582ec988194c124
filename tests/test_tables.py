"""Tests for typed table metrics: special column names, nested types, empty tables and record linkage."""

import datetime as dt
import math
import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyport.functions.text import email_identity, phone_identity
from tallyport.operators import (
    distributions,
    duplicates,
    frequencies,
    missing,
    numeric,
    outliers,
    sketches,
    spelling,
)
from tallyport.operators.filling import fill_missing_values
from tallyport.operators.long_text import long_text_stats
from tallyport.operators.profile import column_profile
from tallyport.operators.report import sample_rows, table_report
from tallyport.operators.summary import missing_summary, table_shape, table_summary
from tests import awkward, brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    is_close,
    collect_by_key,
    collect_tuples,
)

MIXED_TYPES_SCHEMA = "number double, words string, day date"

# Expected output row count of each metric for an empty table with MIXED_TYPES_SCHEMA.
METRICS = {
    column_profile: 3,
    distributions.numeric_histograms: 0,
    distributions.time_column_stats: 1,
    duplicates.duplicate_rows: 0,
    duplicates.key_candidates: 3,
    frequencies.text_lengths: 1,
    frequencies.text_stats: 1,
    frequencies.value_counts: 0,
    missing.hidden_missing_values: 2,
    missing.missing_patterns: 0,
    missing.null_counts: 3,
    missing_summary: 1,
    numeric.numeric_ranges: 1,
    numeric.numeric_stats: 1,
    numeric.quartiles: 1,
    outliers.iqr_fences: 0,
    outliers.outlier_summary: 0,
    sketches.approx_distinct_counts: 3,
    sketches.approx_frequent_values: 0,
    spelling.spelling_variants: 0,
    spelling.value_formats: 0,
    table_shape: 1,
    table_summary: 1,
}


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.__name__)
def test_empty_table_has_zero_counts(spark, metric):
    result_rows = metric(create_df(spark, [], MIXED_TYPES_SCHEMA)).collect()
    assert len(result_rows) == METRICS[metric]
    for row in result_rows:
        counts = {
            name: value
            for name, value in row.asDict().items()
            if re.search("_count$|percentage", name)
        }
        counts.pop("column_count", None)
        if metric is column_profile and row.column_class != "text":
            assert counts.pop("distinct_count") is None
        assert counts == dict.fromkeys(counts, 0)


@pytest.mark.parametrize("metric", METRICS, ids=lambda metric: metric.__name__)
def test_metrics_handle_special_column_names_and_types(spark, metric):
    column_exprs = {
        "a.b": "id",
        "value": "string(id)",
        "`ordinal` ${x}'": "date '2025-01-01'",
        "count": "map(id, array(id))",
        "_0": "named_struct('in.side', map('k', id))",
        "bytes": "binary('x')",
        "json": "parse_json('[1]')",
        "nothing": "null",
    }
    result_df = metric(
        spark.range(3).selectExpr(*column_exprs.values()).toDF(*column_exprs)
    )
    assert {
        row.asDict().get("column_name", "a.b") for row in result_df.collect()
    } <= column_exprs.keys()


def test_stats_are_empty_without_columns_of_matching_type(spark):
    assert frequencies.text_stats(spark.range(3)).count() == 0
    assert numeric.numeric_stats(spark.range(3).selectExpr("string(id)")).count() == 0


@given(
    st.lists(
        st.tuples(st.sampled_from(awkward.NUMBERS), st.sampled_from(awkward.TEXTS[:4])),
        max_size=40,
    )
)
def test_summary_counts_duplicates_and_treats_only_nulls_as_missing(spark, rows):
    distinct_rows = {
        (repr(None if number is None else number + 0.0), text) for number, text in rows
    }
    duplicate_count = len(rows) - len(distinct_rows)
    null_count = sum(row.count(None) for row in rows)
    percentages = brute_force.percent(duplicate_count, len(rows)), brute_force.percent(
        null_count, 2 * len(rows)
    )
    expected = (
        len(rows),
        2,
        duplicate_count,
        percentages[0],
        null_count,
        percentages[1],
    )
    assert_rows_equal(
        table_summary(
            create_df(spark, rows, "is_null double, nullable string").repartition(3)
        ),
        [expected],
    )


@pytest.mark.parametrize(
    ("values", "copies"),
    [
        ("array(1, null), array(null, 1), array(1), array(), null, array(1)", 1),
        ("array(0f), array(-0f), array(float('nan')), array(float('nan')), null", 2),
        ("map(1, 'a', 2, 'b'), map(2, 'b', 1, 'a'), map(1, 'a'), null", 1),
        ("named_struct('a', int(null)), null", 0),
    ],
)
def test_summary_treats_nested_value_as_single_cell(spark, values, copies):
    summary = table_summary(
        spark.range(1).selectExpr(f"explode(array({values}))")
    ).first()
    assert (summary.total_duplicates, summary.total_missing_cells) == (copies, 1)


def test_duplicate_detection_respects_column_boundaries_and_null_positions(spark):
    rows = [
        ("ab", "c", [1], [2, 3]),
        ("a", "bc", [1], [2, 3]),
        ("ab", "c", [1, 2], [3]),
    ]
    rows += [
        ("x", None, None, []),
        (None, "x", None, []),
        (None, "x", [], None),
        ("", "x", [], None),
    ]
    df = create_df(
        spark, rows + rows[-1:], "a string, b string, c array<int>, d array<int>"
    )
    assert table_summary(df).first().total_duplicates == 1


def test_summary_handles_columns_spanning_multiple_bitmasks(spark):
    sparse_df = spark.range(2 * 130).selectExpr(
        *(f"if(id % 130 = {i}, 7, null)" for i in range(130))
    )
    assert_rows_equal(
        table_summary(sparse_df), [(260, 130, 130, 50.0, 260 * 129, 99.2)]
    )


def test_wide_table_profile_matches_brute_force(spark):
    rng = random.Random(6)
    value_pools = {
        "double": awkward.NUMBERS,
        "string": awkward.TEXTS,
        "boolean": [None, True, False],
    }
    columns = {
        f"c{i} {dtype}": rng.choices(
            rng.choices(value_pools[dtype], k=rng.randint(1, 9)), k=25
        )
        for i, dtype in enumerate([*value_pools] * 50)
    }
    profile = collect_by_key(
        column_profile(create_df(spark, zip(*columns.values()), ", ".join(columns)))
    )

    assert len(profile) == len(columns)
    for column_ddl, values in columns.items():
        name, dtype = column_ddl.split()
        if dtype == "double":
            expected = {
                **brute_force.compute_numeric_stats(values),
                "num_outliers": 0,
                **brute_force.compute_outlier_stats(values),
            }
        else:
            expected = (
                brute_force.compute_text_stats(values)
                if dtype == "string"
                else {"null_count": values.count(None)}
            )
            top_values, counts = zip(*brute_force.top_values(values))
            expected.update(
                top_values=[*map(brute_force.as_text, top_values)], top_counts=counts
            )
        for stat_name, value in [*profile[name].asDict().items()][4:]:
            assert is_close(value, expected.get(stat_name)), (name, stat_name)


def test_long_text_is_compared_without_truncation(any_spark):
    long_a, long_b, long_c = ("é" * 9000 + suffix for suffix in "abc")
    columns = {
        "tied": [long_c, long_b, long_c, long_b, long_a, None],
        "unique": [long_c, long_b, long_a, "\U0001f600", "\uffee", long_a + " "],
        "unique_with_null": [long_c, long_b, long_a, None, "", "a"],
        "tied_with_null": [None, "", None, "", long_a, long_b],
    }
    tables = {
        "full": create_df(
            any_spark,
            zip(*columns.values()),
            ", ".join(f"`{name}` string" for name in columns),
        ),
        "empty": create_df(any_spark, [], MIXED_TYPES_SCHEMA),
    }
    expected = [
        (
            "full",
            name,
            *brute_force.compute_text_stats(values).values(),
            brute_force.top_values(values)[0][1],
        )
        for name, values in columns.items()
    ]
    assert_rows_equal(
        long_text_stats(tables),
        [*expected, ("empty", "words", 0, 0, None, None, None, 0)],
    )


def test_missing_patterns_handles_columns_spanning_multiple_bitmasks(spark):
    df = spark.range(4).selectExpr(
        *(f"nullif(id, {i % 64 if i < 130 else 0}) as c{i}" for i in range(131))
    )
    expected = [
        ("c0,c64,c128,c130", 4, 1),
        ("c1,c65,c129", 3, 1),
        ("c2,c66", 2, 1),
        ("c3,c67", 2, 1),
    ]
    assert_rows_equal(missing.missing_patterns(df), expected)


def test_imputation_replaces_only_nulls_with_available_fill_value(spark):
    rows = [
        (1, math.nan, "b", True, None),
        (4, None, "a", False, None),
        (None, math.nan, None, None, None),
    ]
    df = create_df(
        spark, rows, "age int, balance double, tier string, active boolean, fax string"
    )
    expected = [(*rows[0], 0), (*rows[1], 0), (1, math.nan, "a", False, None, 3)]
    assert_rows_equal(fill_missing_values(df, df.columns), expected)


def test_median_imputation_preserves_precision(spark):
    df = create_df(
        spark,
        [(2**60 + 1,), (2**60 + 3,), (2**60 + 2,), (7,), (2**62,), (None,)],
        "id long",
    )
    assert (
        fill_missing_values(df, ["id"]).filter("filled_count = 1").first().id
        == 2**60 + 2
    )


def test_time_column_stats_reports_longest_gap(spark):
    timestamps = [
        dt.datetime(2025, 3, day, hour)
        for day, hour in [(1, 23), (2, 0), (2, 5), (9, 2), (12, 0)]
    ]
    df = create_df(
        spark,
        [(ts, None) for ts in [*timestamps, None]],
        "seen timestamp_ntz, never date",
    )
    expected = [
        ("seen", 1, timestamps[0], timestamps[-1], 4, 6),
        ("never", 6, None, None, 0, 0),
    ]
    assert_rows_equal(distributions.time_column_stats(df), expected)


def test_sampling_returns_complete_rows(spark):
    df = spark.range(50).selectExpr("id as rank", "least(id, 2) as part")
    assert len(set(collect_tuples(sample_rows(df))) & set(collect_tuples(df))) == 10
    assert_rows_equal(
        sample_rows(df, ["part"]).distinct().groupBy("part").count(),
        [(0, 1), (1, 1), (2, 10)],
    )


def test_accounts_are_linked_transitively_by_shared_identifiers(any_spark):
    accounts = awkward.generate_accounts(random.Random(7), 120)

    def extract_identifiers(row):
        digits = re.sub(r"\D", "", row[6] or "")
        email = (row[7] or "").strip().lower()
        return {
            digits if len(digits) >= 7 else None,
            email if "@" in email else None,
        } - {None}

    rows_with_id = [row for row in accounts if row[0] is not None]
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows_with_id, 2)
        if extract_identifiers(a) & extract_identifiers(b)
    ]
    groups = brute_force.find_connected_components(
        {row[0] for row in rows_with_id}, edges
    )
    assert max(map(len, groups.values())) > 5

    accounts_df = create_df(any_spark, accounts, awkward.ACCOUNTS_SCHEMA)
    match_keys = [email_identity(col("email")), phone_identity(col("phone"))]
    result_df = duplicates.find_linked_groups(accounts_df, "account_id", match_keys)
    assert_rows_equal(
        result_df,
        [(account_id, min(group), len(group)) for account_id, group in groups.items()],
    )


def test_conflicting_key_is_not_truncated(spark):
    key = "k" * 200
    versions = [(key, "x" * 99 + suffix, 0.0) for suffix in "aab"] + [
        ("other", None, 1.0)
    ] * 2
    df = create_df(spark, versions, "id string, a string, b double")
    assert_rows_equal(duplicates.find_key_conflicts(df, "id"), [(key, 3, 2, ["a"])])


def test_unknown_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="No column 'age'"):
        fill_missing_values(spark.range(1), ["age"])


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    rows = [
        *((text, None) for text in awkward.HASH_COLLISION_PAIR),
        ("a,1:b", "c"),
        ("a", "b,1:c"),
        ("", None),
        (None, ""),
    ]
    assert (
        table_summary(create_df(spark, rows, "x string, y string"))
        .first()
        .total_duplicates
        == 0
    )


def test_grouping_columns_support_special_names(spark):
    group_cols = ["home city", "geo.lat", "value"]
    df = create_df(
        spark,
        [("Oslo", 1.5, "v", x) for x in (1, 3)],
        "a string, b double, c string, x long",
    ).toDF(*group_cols, "x")
    results = [
        column_profile(df, group_cols).filter("column_name = 'x' and mean = 2"),
        table_summary(df, group_cols),
        table_report(df, group_cols),
        numeric.profile_by_group(df, group_cols, ["x"]),
        outliers.flag_outliers_by_group(df, group_cols, "x"),
    ]
    for result_df in results:
        assert (result_df.columns[:3], [row[:3] for row in result_df.collect()]) == (
            group_cols,
            [("Oslo", 1.5, "v")],
        )
    with pytest.raises(ValueError, match="row_count"):
        table_summary(df.withColumnRenamed("x", "row_count"), ["row_count"])
