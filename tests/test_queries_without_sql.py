"""Compare built-in queries that have no SQL equivalent with brute-force results on the edge-case warehouse.

The tables are small enough that all sketches except the persisted ones retain every value and give exact estimates.
"""

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyport.cli import QUERIES
from tallyport.operators.quartiles import QUARTILES
from tallyport.plans.warehouse import EXPORTS, MEASURES
from tests import brute_force
from tests.support import (
    assert_rank_within,
    assert_rows_equal,
    is_close,
    collect_by_key,
    collect_tuples,
)


@pytest.fixture
def run(spark, awkward_warehouse):
    return lambda name: QUERIES[name](spark, str(awkward_warehouse))


@pytest.fixture
def columns(awkward_warehouse):
    def read_columns(table_name, *type_predicates):
        table = pq.read_table(awkward_warehouse / f"{table_name}.parquet")
        selected_columns = [
            f.name
            for f in table.schema
            if not type_predicates
            or any(predicate(f.type) for predicate in type_predicates)
        ]
        return table.select(selected_columns).to_pydict()

    return read_columns


@pytest.fixture
def numbers(columns):
    numeric_columns = columns(
        "meter_export", pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal
    )
    return {
        name: [x if x is None else float(x) for x in values]
        for name, values in numeric_columns.items()
    }


def test_numeric_stats_and_medians(run, numbers):
    stats_by_column = {
        name: brute_force.compute_numeric_stats(values)
        for name, values in numbers.items()
    }
    assert_rows_equal(
        run("numeric_stats"),
        [(name, *stats.values()) for name, stats in stats_by_column.items()],
    )
    assert_rows_equal(
        run("numeric_median"),
        [(name, stats["median"]) for name, stats in stats_by_column.items()],
    )


def test_iqr_fences_and_outliers(run, numbers):
    quartiles = {
        name: [brute_force.quantile(values, p) for p in (0.25, 0.75)]
        for name, values in numbers.items()
    }
    valid_columns = [name for name in numbers if None not in quartiles[name]]
    assert_rows_equal(
        run("iqr_fences"),
        [
            (name, *quartiles[name], *brute_force.fences(numbers[name]))
            for name in valid_columns
        ],
    )
    outliers = {
        name: brute_force.compute_outlier_stats(numbers[name]) for name in valid_columns
    }
    expected = [
        (name, *quartiles[name], *stats.values())
        for name, stats in outliers.items()
        if stats
    ]
    assert_rows_equal(run("outlier_summary"), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [("wide_table_profile", "survey_export"), ("profile_report", "account_export")],
)
def test_full_table_profiles(run, columns, query, table):
    profile = collect_by_key(run(query))
    assert profile.keys() == columns(table).keys()
    for name, values in columns(table).items():
        if name in columns(table, pa.types.is_integer, pa.types.is_floating):
            expected = brute_force.compute_numeric_stats(
                values
            ) | brute_force.compute_outlier_stats(values)
        else:
            expected = (
                brute_force.compute_text_stats(values)
                if name in columns(table, pa.types.is_string)
                else {}
            )
            top_values, counts = zip(*brute_force.top_values(values))
            expected.update(
                top_values=[*map(brute_force.as_text, top_values)], top_counts=counts
            )
        assert is_close(
            {metric: profile[name][metric] for metric in expected}, expected
        ), name


def test_approx_distinct_counts(run, columns):
    def get_distinct_values(values):
        return {"NaN" if value != value else value for value in values} - {None}

    expected = [
        (
            table,
            name,
            len(values) - values.count(None),
            len(get_distinct_values(values)),
        )
        for table in EXPORTS
        for name, values in columns(table).items()
    ]
    assert_rows_equal(run("approx_distinct_counts"), expected)


def test_approx_frequent_values(run, columns):
    string_columns = columns("account_export", pa.types.is_string)
    counts = Counter(
        (name, value)
        for name, values in string_columns.items()
        for value in values
        if value is not None
    )
    row_count = len(string_columns["email"])
    actual = {
        (name, value): count
        for name, value, count in collect_tuples(run("approx_frequent_values"))
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * row_count
    }
    assert all(
        count == counts[key] >= 0.005 * row_count for key, count in actual.items()
    )


def test_overall_quartile_rollup(run, numbers):
    overall = collect_by_key(
        run("approx_quartile_rollup").filter("period_kind = 'all'")
    )
    assert overall.keys() == set(MEASURES)
    for name, row in overall.items():
        finite_values = sorted(
            x for x in numbers[name] if x is not None and math.isfinite(x)
        )
        assert row.value_count == len(finite_values)
        for quartile, probability in QUARTILES.items():
            assert_rank_within(finite_values, row[quartile], probability, 0.01)


def test_samples_are_subsets_of_source_tables(run, columns):
    accounts = Counter(map(repr, zip(*columns("account_export").values())))
    sampled_accounts = Counter(map(repr, collect_tuples(run("sample_rows"))))
    assert sampled_accounts.total() == 10 and sampled_accounts <= accounts

    record_keys = {
        (file_id, line_no) for file_id, line_no, _ in collect_tuples(run("csv_scan"))
    }
    sampled_lines = collect_tuples(run("random_sample_per_file"))
    assert set(sampled_lines) <= {
        line for line in zip(*columns("file_lines").values()) if line[:2] in record_keys
    }
    record_counts = Counter(file_id for file_id, _ in record_keys)
    assert Counter(line[0] for line in set(sampled_lines)) == {
        file_id: min(count, 10) for file_id, count in record_counts.items()
    }


def test_run_metadata(run, columns):
    requests = columns("run_requests")
    expected = [
        (
            run_id,
            path,
            path.split("/")[-1],
            path.split("/")[2],
            f"metrics/{run_id}.json",
        )
        for run_id, path in zip(requests["run_id"], requests["s3_path"])
    ]
    assert_rows_equal(
        run("run_metadata").dropna(subset="processed_at").drop("processed_at"), expected
    )
