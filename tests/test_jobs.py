"""Tests for batch job outputs and idempotency."""

import datetime as dt
import math
import random
import statistics
from pathlib import Path
from unittest import mock

import pytest

from tallyport.jobs.cleaning import clean_and_quarantine
from tallyport.jobs.loading import load_typed
from tallyport.jobs.quality_gate import run_quality_gate
from tallyport.jobs.running_profile import RunningProfile
from tallyport.jobs.runs import backfill_reports, profile_requested_runs
from tallyport.operators.duplicates import duplicate_rows
from tallyport.session import staged
from tallyport.sinks.tables import BatchLog, KeyedTable, replace_table
from tests.awkward import START
from tests.support import (
    LINES_SCHEMA,
    LISTING_SCHEMA,
    REQUESTS_SCHEMA,
    assert_rows_equal,
    create_df,
    to_line_rows,
    read_json,
    collect_tuples,
)

HOUR = dt.timedelta(hours=1)


@pytest.fixture
def store(spark):
    """Return listing and lines DataFrames: a.csv is overwritten, b.csv was never profiled and c.csv is unreadable."""
    files = {
        1: ("a.csv", 0),
        2: ("a.csv", 2),
        3: ("b.csv", 0),
        4: ("c.csv", 0),
        5: ("notes.txt", 0),
    }
    listing = [
        (file_id, "main", key, 9, START + hours * HOUR)
        for file_id, (key, hours) in files.items()
    ]
    lines = to_line_rows({1: "n\n7\n007", 2: "n\n1", 3: "x,y\n1,", 5: "text"})
    return create_df(spark, listing, LISTING_SCHEMA), create_df(
        spark, lines, LINES_SCHEMA
    )


def list_report_paths(root):
    return sorted(str(path.relative_to(root)) for path in root.rglob("*.json"))


def test_requested_runs_use_version_as_of_request_time_and_tolerate_failures(
    spark, store, tmp_path
):
    runs = {"old": ("a.csv", 1), "retry 10:00": ("a.csv", 1), "new": ("a.csv", 2)}
    runs |= {"early": ("a.csv", -1), "bad": ("c.csv", 1), "../up": ("a.csv", 1)}
    requests_df = create_df(
        spark,
        [(run, f"s3://main/{key}", START + h * HOUR) for run, (key, h) in runs.items()],
        REQUESTS_SCHEMA,
    )
    for _ in range(2):
        results_df = profile_requested_runs(requests_df, *store, str(tmp_path))
        assert list_report_paths(tmp_path) == [
            f"main/metrics/{run}.json" for run in ("new", "old", "retry 10:00")
        ]
    assert_rows_equal(
        results_df.select("run_id", "status", "file_id", "total_duplicates"),
        [
            ("old", "profiled", 1, 1),
            ("retry 10:00", "profiled", 1, 1),
            ("../up", "failed", 1, None),
            ("new", "profiled", 2, 0),
            ("early", "not_found", None, None),
            ("bad", "failed", 4, None),
        ],
    )
    for run_id, path in collect_tuples(
        results_df.select("run_id", "report_path").dropna()
    ):
        assert (
            read_json(tmp_path / path.removeprefix("s3://"))["job_info"]["run_id"]
            == run_id
        )


def test_backfill_resumes_after_interruption_and_is_idempotent(spark, store, tmp_path):
    listing_df, lines_df = store
    requests_df = create_df(
        spark, [("first", "s3://main/a.csv", START + HOUR)], REQUESTS_SCHEMA
    )
    with mock.patch.object(
        BatchLog, "write", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        backfill_reports(listing_df, requests_df, lines_df, str(tmp_path))
    reports_before_retry = list_report_paths(tmp_path)

    backfilled_df = backfill_reports(
        listing_df, requests_df, lines_df, str(tmp_path)
    ).select("file_id", "reason", "status")
    assert_rows_equal(
        backfilled_df,
        [
            (2, "overwritten", "profiled"),
            (3, "never_run", "profiled"),
            (4, "never_run", "failed"),
        ],
    )
    assert (
        backfill_reports(listing_df, requests_df, lines_df, str(tmp_path)).count() == 0
    )
    assert (
        list_report_paths(tmp_path) == reports_before_retry
        and len(reports_before_retry) == 2
    )


def test_backfill_detects_overwrite_of_previously_backfilled_file(
    spark, store, tmp_path
):
    (listing_df, lines_df), requests_df = store, create_df(spark, [], REQUESTS_SCHEMA)
    backfills = (
        backfill_reports(
            listing_df.filter(f"file_id <= {max_id}"),
            requests_df,
            lines_df,
            str(tmp_path),
        )
        for max_id in (1, 2)
    )
    assert [df.first().reason for df in backfills] == ["never_run", "overwritten"]


def test_output_column_collision_raises_unless_renamed(spark, tmp_path):
    df = create_df(
        spark, [("kept", 1, 2)] * 2, "disposition string, copies int, _copies int"
    )
    for conflicting_call in (
        lambda: clean_and_quarantine(df, "copies", str(tmp_path)),
        lambda: duplicate_rows(df),
    ):
        with pytest.raises(ValueError, match="already uses"):
            conflicting_call()
    clean_df, quarantine_df = clean_and_quarantine(
        df, "copies", str(tmp_path), disposition_name="why"
    )
    assert (collect_tuples(clean_df), collect_tuples(quarantine_df)) == (
        [("kept", 1, 2)],
        [("kept", 1, 2, "duplicate")],
    )
    assert collect_tuples(duplicate_rows(df, "times")) == [("kept", 1, 2, 2)]


def test_quality_gate_quarantines_whole_files_and_saves_updated_rules(spark, tmp_path):
    files = {
        **dict.fromkeys(range(4), "id,note\n1,\n2,a\n3,a"),
        4: "id\n1\n\n1",
        5: "id,note\n1,x\n1,x",
    }
    listing_df = create_df(
        spark,
        [(file_id, "b", f"feed/{file_id}.csv", 9, START) for file_id in files],
        LISTING_SCHEMA,
    )
    for _ in range(2):
        results_df = run_quality_gate(
            listing_df,
            create_df(spark, to_line_rows(files), LINES_SCHEMA),
            str(tmp_path),
        )
    violations = {4: ["present:note", "unique:id"], 5: ["unique:id"]}
    assert_rows_equal(
        results_df.select("file_id", "broken_rules"),
        [(file_id, violations.get(file_id, [])) for file_id in files],
    )

    released_df, quarantine_df, rules_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("released", "quarantine", "rules")
    )
    assert_rows_equal(
        released_df, [line for line in to_line_rows(files) if line[0] not in violations]
    )
    assert_rows_equal(
        quarantine_df,
        [
            (*line, violations[line[0]])
            for line in to_line_rows(files)
            if line[0] in violations
        ],
    )
    assert_rows_equal(
        rules_df,
        [
            ("b/feed/", rule)
            for rule in ("present:id", "complete:id", "numeric:id", "present:note")
        ],
    )


def test_every_record_is_either_loaded_or_quarantined_with_a_reason(spark, tmp_path):
    lines = [
        "",
        "any,header",
        "007,2025-01-31",
        ",",
        "NA,2025-01-31",
        "1,2025-02-30",
        "1",
        "1,2025-01-31,",
        " 1,",
    ]
    lines_df = create_df(spark, enumerate(lines), "line_no long, line_text string")
    for _ in range(2):
        loaded_df, quarantine_df = load_typed(
            lines_df, {"age.years": "int", "seen": "timestamp"}, str(tmp_path)
        )
    assert_rows_equal(loaded_df, [(7, dt.datetime(2025, 1, 31)), (None, None)])
    reasons = {
        4: "age.years is not a valid int",
        5: "seen is not a valid timestamp",
        6: "expected 2 fields, found 1",
        7: "expected 2 fields, found 3",
        8: "age.years is not a valid int",
    }
    assert_rows_equal(
        quarantine_df,
        [(line_no, lines[line_no], reason) for line_no, reason in reasons.items()],
    )


def test_cleaning_routes_every_row_unchanged_to_clean_or_quarantine(
    any_spark, tmp_path
):
    valid_rows = [(i, float(i)) for i in range(1, 9)] + [(0, -0.0)]
    rows = (
        valid_rows
        + [(4, 4.0)] * 3
        + [(9, None)] * 30
        + [(10, 500.0), (11, math.nan), (11, math.nan)]
    )
    for _ in range(2):
        clean_df, quarantine_df = clean_and_quarantine(
            create_df(any_spark, rows, "id int, x double"), "x", str(tmp_path)
        )
    assert sorted(map(repr, collect_tuples(clean_df))) == sorted(map(repr, valid_rows))
    invalid_rows = [
        (9, None, "missing"),
        (10, 500.0, "outlier"),
        (11, math.nan, "outlier"),
    ]
    duplicates = [(4, 4.0)] * 3 + [(9, None)] * 29 + [(11, math.nan)]
    assert_rows_equal(
        quarantine_df, invalid_rows + [(*row, "duplicate") for row in duplicates]
    )


@pytest.mark.parametrize("cuts", [[5], [0, 1, 3, 3, 1, 5]])
def test_running_profile_matches_full_recompute_regardless_of_batching(
    spark, tmp_path, cuts
):
    rng = random.Random(11)
    loads = [
        [None, math.nan],
        [1e9],
        [1e9 + rng.random() for _ in range(50)],
        [math.inf],
        [1e9 + 3, None],
        [7.0],
    ]
    load_dates = [START.date() + dt.timedelta(2 * i) for i in range(len(loads))]

    watermark = -1
    for cutoff in cuts:
        # Replace already merged loads with a sentinel value that would change the results if they were reprocessed.
        input_rows = [
            (load_dates[i], x if i > watermark else -5.0)
            for i, load in enumerate(loads)
            for x in load
        ]
        profile = RunningProfile(spark, str(tmp_path), ["x"])
        profile.merge(
            create_df(spark, input_rows, "load_date date, x double"), load_dates[cutoff]
        )
        watermark = max(watermark, cutoff)

    actual = sorted(profile.read().collect())
    assert [row.load_date for row in actual] == load_dates
    for i, row in enumerate(actual):
        values = [x for load in loads[: i + 1] for x in load]
        finite = [x for x in values if x is not None and math.isfinite(x)]
        assert row[2:5] == (len(values), values.count(None), len(finite))
        assert (row["min"], row["max"]) == (
            min(finite, default=None),
            max(finite, default=None),
        )
        assert row.mean == (
            pytest.approx(statistics.mean(finite), rel=1e-14) if finite else None
        )
        assert row.stddev == (
            pytest.approx(statistics.stdev(finite), rel=1e-5)
            if len(finite) > 1
            else None
        )


def test_batch_log_ignores_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log [1]"), "id long")
    assert log.read().count() == 0
    log.append(spark.range(2))
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{log.path}/batch=1")
    assert (log.batch_ids(), log.read().count()) == ([0], 2)
    log.append(spark.range(3))
    assert (log.batch_ids(), log.read().count(), log.read_last().count()) == (
        [0, 1],
        5,
        3,
    )


def test_upserts_are_preserved_across_snapshots_and_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value string", ["key"], fan_in=2)
    batches = [{1: "a", None: "b"}, {2: "c"}, {1: None}, {None: "d"}, {3: "e"}]
    expected = {}
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.write(create_df(spark, batches[batch_id].items(), table.schema), batch_id)
        expected |= batches[batch_id]
        assert_rows_equal(table.read(), expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_compaction_limits_read_amplification_over_many_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, value long", ["id"])
    with mock.patch.object(table, "_read", wraps=table._read) as read_spy:
        for batch_id in range(42):
            table.write(
                spark.sql(f"select {batch_id % 30} as id, {batch_id} as value"),
                batch_id,
            )
    assert sum(len(call.args[0]) for call in read_spy.call_args_list) == 35
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 7
    assert_rows_equal(table.read(), [(value % 30, value) for value in range(12, 42)])


def test_staging_directory_is_removed_on_error(spark):
    with pytest.raises(InterruptedError), staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
        assert staging_dir.exists()
        raise InterruptedError
    assert not staging_dir.exists()


def test_sinks_overwrite_only_their_own_output(spark, tmp_path):
    for row_count in (3, 2):
        assert (
            replace_table(spark.range(row_count), str(tmp_path), "own").count()
            == row_count
        )
    for name in ("theirs", "batch=0"):
        spark.range(5).write.parquet(str(tmp_path / name))
    with pytest.raises(FileExistsError, match="theirs"):
        replace_table(spark.range(1), str(tmp_path), "theirs")
    with pytest.raises(FileExistsError, match="batch=0"):
        BatchLog(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("theirs", "batch=0")
    ] == [5, 5]
