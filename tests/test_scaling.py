"""Test that skew-safe operators match their standard equivalents and distribute work across partitions."""

import random
import threading

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, last, spark_partition_id

from tallyport.scaling.components import connected_components
from tallyport.scaling.joins import Lookup, merge_by_key, filter_by_keys
from tallyport.scaling.ordered import with_previous, with_running_sums
from tallyport.session import (
    BROADCAST_BYTES,
    checkpoint,
    clone_session,
    run_concurrently,
)
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_tuples,
)


def create_skewed_df(spark, row_count=600):
    """Create a DataFrame in which half of the rows have key 0 and a few have a null key."""
    key_expr = "case when id % 2 = 0 then 0 when id % 25 != 1 then id % 40 end as key"
    return spark.range(row_count, numPartitions=24).selectExpr(
        "id", key_expr, "id % 5 as amount"
    )


def max_partition_fraction(df):
    partition_sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(F.hash("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe(any_spark, how):
    labels = {0: "hot", None: "none", 3: "three", 99: "unused"}
    lookup = Lookup(
        create_df(any_spark, labels.items(), "key long, label string"), ["key"]
    )
    df = create_skewed_df(any_spark)
    expected = [
        (*row, labels.get(row[1]))
        for row in collect_tuples(df)
        if how == "left" or row[1] in labels
    ]
    assert_rows_equal(lookup.attach(df, how=how), expected)


def test_lookup_broadcasts_only_when_selected_columns_fit_threshold(spark):
    session = clone_session(spark, {BROADCAST_BYTES: "1000"})
    lookup = Lookup(
        create_df(session, [(0, 1, "x" * 2000)], "key long, small int, large string"),
        ["key"],
    )
    assert "SortMergeJoin" not in get_physical_plan(
        lookup.attach(create_skewed_df(session), ["small"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup.attach(create_skewed_df(session), ["large"])
    )


def test_salted_lookup_distributes_identical_rows(cramped):
    lookup = Lookup(create_df(cramped, [(0, "hot")], "key long, label string"), ["key"])
    assert (
        max_partition_fraction(lookup.attach(create_skewed_df(cramped).select("key")))
        < 0.35
    )


def test_lookup_distributes_unmatched_hot_key(cramped):
    df = create_skewed_df(cramped)
    group_sizes = Lookup(df.groupBy("key").count(), ["key"], weight="count")
    assert (
        max_partition_fraction(
            group_sizes.with_facts(group_sizes.facts.filter("key > 0")).attach(
                df, how="left"
            )
        )
        < 0.35
    )


@pytest.mark.parametrize(
    "wanted",
    [[], [None], [3, 3, None, -(2**63)], [None, *range(3, 30_000, 2)]],
    ids=["none", "null", "few", "many"],
)
def test_filter_by_keys_handles_any_key_count(spark, wanted):
    df = create_skewed_df(spark)
    filtered_df = filter_by_keys(df, create_df(spark, zip(wanted), "key long"), ["key"])
    assert_rows_equal(
        filtered_df, [row for row in collect_tuples(df) if row[1] in wanted]
    )


def test_running_sums_match_window_aggregation(any_spark):
    df = create_skewed_df(any_spark)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.sum("amount").over(window.orderBy("id")), F.sum("amount").over(window)
    )
    assert_rows_equal(
        with_running_sums(df, ["key"], ["id"], ["amount"]), collect_tuples(expected_df)
    )


def test_running_sums_distribute_large_group_across_partitions(cramped):
    session = clone_session(cramped, {"spark.sql.shuffle.partitions": "32"})
    assert (
        max_partition_fraction(
            with_running_sums(
                create_skewed_df(session).filter("key = 0"), ["key"], ["id"], ["amount"]
            )
        )
        < 0.2
    )


@pytest.mark.parametrize("is_set", ["true", "id % 7 = 0", "id = 2", "false"])
def test_previous_values_propagate_across_all_null_partitions(cramped, is_set):
    df = create_skewed_df(cramped).withColumn("mark", expr(f"if({is_set}, id, null)"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select("*", last("mark", ignorenulls=True).over(preceding_window))
    assert_rows_equal(
        with_previous(df, ["key"], ["id"], "mark"), collect_tuples(expected_df)
    )


def test_merge_by_key_preserves_keys_from_all_inputs(spark):
    left_df = create_df(spark, [(1, "a"), (None, "b")], "key int, x string")
    right_df = create_df(spark, [(None, 5), (2, 6)], "key int, y int")
    assert_rows_equal(
        merge_by_key(["key"], left_df, right_df),
        [(1, "a", None), (None, "b", 5), (2, None, 6)],
    )


def test_connected_components_on_chain_star_and_random_graphs(any_spark):
    rng = random.Random(4)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    labels = dict(
        collect_tuples(
            connected_components(
                create_df(any_spark, edges, "source long, target long")
            )
        )
    )

    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge} - {5000}, edges[:-151] + edges[-150:]
    )
    assert labels.keys() == expected.keys()
    assert all(
        labels[node] in component and labels[node] == labels[min(component)]
        for node, component in expected.items()
    )


def test_concurrent_steps_overlap_preserve_order_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=60)

    def run_step(row_count):
        barrier.wait()
        return checkpoint(spark.range(row_count))

    assert [
        df.count()
        for df in run_concurrently(spark, lambda: run_step(3), lambda: run_step(1))
    ] == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: spark.range(1), lambda: spark.range(1 // 0))
