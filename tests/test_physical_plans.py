"""Physical plan checks that guard against performance regressions on large tables."""

import re

import pytest

from tallyport.functions.fingerprints import FINGERPRINT
from tallyport.operators.arrivals import filter_admitted
from tallyport.operators.frequencies import value_counts
from tallyport.operators.missing import null_counts
from tallyport.operators.profile import column_profile
from tallyport.operators.quartiles import compute_five_number_summary
from tallyport.operators.report import sample_rows
from tallyport.operators.summary import table_summary
from tallyport.plans import numbers, tables, uploads
from tallyport.scaling.joins import Lookup, filter_by_keys
from tallyport.session import BROADCAST_BYTES, ROWS_PER_TASK, clone_session
from tallyport.sources.layouts import count_records, find_headers
from tallyport.sources.tables import read_table
from tallyport.sources.uploads import Uploads, parsed_uploads
from tests.support import (
    LINES_SCHEMA,
    assert_rows_equal,
    create_df,
    collect_plan_metrics,
    to_line_rows,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture
def verbose(spark):
    return clone_session(spark, {"spark.sql.maxMetadataStringLength": "2000"})


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_scan_count_is_independent_of_table_width(spark, tmp_path):
    scan_counts = []
    for width in (2, 60):
        columns = [
            f"{dtype}(id % {i + 2}) as {dtype}{i}"
            for i in range(width)
            for dtype in ("double", "string")
        ]
        spark.range(20).selectExpr(*columns).write.parquet(str(tmp_path / str(width)))
        scan_counts.append(
            get_final_plan(
                column_profile(spark.read.parquet(str(tmp_path / str(width))))
            ).count("FileScan")
        )
    assert scan_counts == [3, 3]


def test_top_values_are_limited_before_shuffle(spark):
    plan = get_final_plan(value_counts(spark.range(100).selectExpr("string(id)")))
    assert re.search(
        r"Exchange hashpartitioning\(ordinal#\d+, 8\).*\n.*WindowGroupLimit.*5, Partial",
        plan,
    )


def test_duplicate_count_shuffles_only_fingerprints(spark):
    plan = get_final_plan(
        table_summary(spark.range(100).selectExpr("id", "repeat(id, 50)"))
    )
    assert re.findall(r"hashpartitioning\((\w+)#\d+, 8\)", plan) == [FINGERPRINT]


def test_csv_scan_does_not_shuffle(spark, awkward_warehouse):
    plan = get_final_plan(uploads.csv_scan(spark, str(awkward_warehouse)))
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan.lower().replace(
        "unknownpartitioning", ""
    )


def test_lines_are_split_once_per_scan(spark, awkward_warehouse):
    assert (
        get_final_plan(uploads.file_value_counts(spark, str(awkward_warehouse))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_parsed_uploads_are_not_reparsed(spark, awkward_warehouse):
    with parsed_uploads(
        read_table(spark, str(awkward_warehouse), "file_lines")
    ) as parsed:
        for result_df in (
            parsed.numbers(),
            parsed.texts("text"),
            parsed.typed_records(),
            find_headers(parsed.lines),
        ):
            assert not re.search(
                r"regexp_extract_all|split\(", get_physical_plan(result_df)
            )


def test_inferred_types_fit_under_small_broadcast_threshold(spark):
    files = dict.fromkeys(
        range(100), "a,b,c,d,e,f\n1,2.5,x,true,2025-01-06,9007199254740993"
    )
    session = clone_session(spark, {BROADCAST_BYTES: str(64 * len(files))})
    parsed = Uploads(create_df(session, to_line_rows(files), LINES_SCHEMA))
    assert "BroadcastHashJoin" in get_final_plan(parsed.numbers())
    assert_rows_equal(
        parsed.numbers("bigint", of_types=["bigint"]),
        [(file_id, 5, 9007199254740993) for file_id in files],
    )


def test_header_detection_and_record_count_do_not_sort(spark, awkward_warehouse):
    lines_df = read_table(spark, str(awkward_warehouse), "file_lines")
    assert "Sort" not in get_final_plan(count_records(lines_df)) + get_final_plan(
        find_headers(lines_df)
    )


@pytest.mark.parametrize(
    "query", [tables.wide_table_profile, tables.approx_distinct_counts]
)
def test_wide_table_sketches_do_not_fall_back_to_sort_aggregation(
    spark, data_dir, query
):
    fallbacks = collect_plan_metrics(
        query(spark, str(data_dir / "sf0.001")), "numTasksFallBacked"
    )
    assert fallbacks and not any(fallbacks)


def test_kll_sketch_is_used_only_for_large_groups(spark):
    session = clone_session(spark, {ROWS_PER_TASK: "50"})
    cells_df = session.range(400, numPartitions=1).selectExpr(
        "if(id < 300, id div 3, null) as key", "double(id) as value"
    )
    group_sizes = Lookup(cells_df.groupBy("key").count(), ["key"], weight="count")
    medians_df = compute_five_number_summary(
        cells_df, ["key"], sizes=group_sizes
    ).select("key", "median")
    assert_rows_equal(
        medians_df, [*((key, 3.0 * key + 1) for key in range(100)), (None, 349.0)]
    )
    small_groups_plan, _, large_groups_plan = get_final_plan(medians_df).partition(
        "LeftAnti"
    )
    assert "kll_" not in small_groups_plan and "kll_" in large_groups_plan


def test_grouped_sampling_prefilters_rows_before_sort(spark):
    sample_df = sample_rows(
        spark.range(50_000).selectExpr("id % 2 as part", "id"), ["part"]
    )
    assert (
        20
        <= sum(collect_plan_metrics(sample_df, "numOutputRows", "BroadcastHashJoin"))
        < 400
    )


def test_mean_and_stddev_use_single_scan_without_sketch(spark, awkward_warehouse):
    plan = get_final_plan(numbers.numeric_mean_stddev(spark, str(awkward_warehouse)))
    assert plan.count("FileScan") == 1 and "ObjectHashAggregate" not in plan


def test_object_key_filter_is_pushed_down(verbose, awkward_warehouse):
    listing_df = read_table(verbose, str(awkward_warehouse), "landed_files")
    keys_df = verbose.sql("""values ("it's.csv"), ('é.csv') as keys (object_key)""")
    plan = get_physical_plan(filter_by_keys(listing_df, keys_df, ["object_key"]))
    assert "PushedFilters: [In(object_key, [it's.csv,é.csv])" in plan


def test_admission_filters_are_pushed_down(verbose, awkward_warehouse):
    plan = get_physical_plan(
        filter_admitted(read_table(verbose, str(awkward_warehouse), "landed_files"))
    )
    assert (
        "StringEndsWith(object_key,.csv)" in plan
        and "Not(EqualTo(content_length,0))" in plan
    )


def test_small_file_id_filter_is_pushed_down_without_join(verbose, awkward_warehouse):
    lines_df = read_table(verbose, str(awkward_warehouse), "file_lines")
    plan = get_physical_plan(
        filter_by_keys(lines_df, verbose.range(20).toDF("file_id"), ["file_id"])
    )
    assert "PushedFilters: [In(file_id, [" in plan and "Join" not in plan


def test_null_counts_support_parquet_aggregate_pushdown(spark, awkward_warehouse):
    settings = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    pushdown_session = clone_session(spark, settings)
    pushdown_df, baseline_df = (
        null_counts(read_table(s, str(awkward_warehouse), "account_export"))
        for s in (pushdown_session, spark)
    )
    assert "PushedAggregation: [COUNT(*)" in get_physical_plan(pushdown_df)
    assert_rows_equal(pushdown_df, collect_tuples(baseline_df))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (numbers.outliers_by_meter, {"meter_id", "energy_kwh"}),
        (
            numbers.time_column_stats,
            {"signup_date", "last_login", "load_date", "read_at"},
        ),
        (tables.table_shape, set()),
    ],
)
def test_unused_columns_are_pruned(verbose, awkward_warehouse, query, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(query(verbose, str(awkward_warehouse))),
    )
    assert schemas and set(re.findall(r"(\w+):", ",".join(schemas))) == columns
