"""Tests for streaming jobs with out-of-order input, multiple micro-batches and failure recovery."""

import datetime as dt
import os
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyport.jobs.runs import profile_requested_objects
from tallyport.plans import arrivals, streams
from tallyport.plans.warehouse import MEASURES
from tallyport.session import checkpoint, clone_session
from tallyport.sources.landing import read_lines, stream_csv_files
from tallyport.sources.store import Store
from tallyport.sources.tables import read_table, stream_parquet, table_path
from tallyport.streaming.alerts import OutlierAlerts
from tallyport.streaming.duplicates import DuplicateSummary
from tallyport.streaming.landing import FolderWatcher, sweep_folder, watch_folder
from tallyport.streaming.listing import ArrivalCounts, CurrentProfiles
from tallyport.streaming.notifications import (
    ArrivalDispatcher,
    ArrivalProfiler,
    ObjectProfiler,
)
from tallyport.streaming.readings import DailyProfile, TopValues
from tests.awkward import HASH_COLLISION_PAIR, START
from tests.support import (
    EVENTS_SCHEMA,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    read_json,
    make_s3_event_record,
    collect_tuples,
    write_parquet,
)


def run_batches_with_crash(job, table_file, input_dir, deliveries=3, columns=None):
    """Stream a table in batches, crashing and restarting after the second is written but before it is committed."""
    table = pq.read_table(table_file, columns=columns)
    input_dir.mkdir()
    process = job.process

    def process_then_fail(batch_df, batch_id):
        process(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    for delivery in range(deliveries):
        pq.write_table(
            table.take([*range(delivery, len(table), deliveries)]),
            input_dir / f"{delivery}.parquet",
        )
        if delivery == 1:
            with mock.patch.object(job, "process", process_then_fail), pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                job.drain(stream_parquet(job.spark, str(input_dir)))
        job.drain(stream_parquet(job.spark, str(input_dir)))
    return job.result()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(awkward_warehouse, tmp_path):
    return lambda job, table, **options: run_batches_with_crash(
        job, awkward_warehouse / f"{table}.parquet", tmp_path / "inbox", **options
    )


@pytest.fixture
def paths(awkward_warehouse):
    return [
        table_path(str(awkward_warehouse), name)
        for name in ("landed_files", "file_lines")
    ]


def test_arrival_counts(spark, run, output, awkward_warehouse):
    result_df = run(ArrivalCounts(spark, output), "landed_files")
    assert_matches_sql(result_df, streams.STREAM_ARRIVAL_COUNTS_SQL, awkward_warehouse)


def test_current_profiles(spark, run, output, paths, awkward_warehouse):
    result_df = run(CurrentProfiles(spark, output, paths[1]), "landed_files")
    assert_matches_sql(result_df, streams.CURRENT_PROFILES_SQL, awkward_warehouse)


def test_daily_profile(spark, run, output, awkward_warehouse):
    result_df = run(DailyProfile(spark, output, "read_at", MEASURES), "meter_export")
    assert_matches_sql(result_df, streams.STREAM_DAILY_PROFILE_SQL, awkward_warehouse)


def test_top_values(spark, run, output, awkward_warehouse):
    job = TopValues(spark, output, ["site", "alarm", "estimated"])
    assert_matches_sql(
        run(job, "meter_export", deliveries=5),
        streams.STREAM_VALUE_COUNTS_SQL,
        awkward_warehouse,
    )
    assert job.published.batch_ids() == [0, 1, 2, 3, 4]


def test_duplicate_summary(any_spark, run, output, awkward_warehouse):
    result_df = run(DuplicateSummary(any_spark, output), "meter_export")
    assert_matches_sql(
        result_df, streams.STREAM_DUPLICATE_SUMMARY_SQL, awkward_warehouse
    )


def test_outlier_alerts(spark, run, output, awkward_warehouse):
    columns = ["reading_id", "load_date", "site", "energy_kwh"]
    history_df = read_table(spark, str(awkward_warehouse), "meter_export").select(
        columns
    )
    job = OutlierAlerts(spark, output, history_df.schema, ["site"], "energy_kwh")
    job.prepare_fences(history_df)
    assert_matches_sql(
        run(job, "meter_export", columns=columns),
        streams.STREAM_OUTLIER_ALERTS_SQL,
        awkward_warehouse,
    )


def test_dispatcher_creates_one_request_per_started_record(
    spark, run, output, paths, awkward_warehouse
):
    job = ArrivalDispatcher(spark, output, paths[0])
    log_df = run(job, "arrival_events")
    assert_matches_sql(
        log_df.drop("run_id"), arrivals.ARRIVAL_OUTCOMES_SQL, awkward_warehouse
    )

    started_runs = collect_tuples(
        log_df.filter("outcome = 'started'").select("run_id", "s3_path")
    )
    assert (
        len(dict(started_runs))
        == len(started_runs)
        == log_df.filter("run_id is not null").count()
        > 0
    )
    assert_rows_equal(job.requests.read().select("run_id", "s3_path"), started_runs)


def test_arrival_profiler_writes_one_report_per_file(
    spark, run, output, paths, awkward_warehouse
):
    runs_df = run(
        ArrivalProfiler(spark, output, *paths), "arrival_events", deliveries=2
    )
    assert_matches_sql(
        runs_df.drop("run_id"), arrivals.PROFILE_ON_ARRIVAL_SQL, awkward_warehouse
    )
    assert set(Path(output).glob("*/metrics/*")) == {
        Path(output, row.s3_path.split("/")[2], "metrics", f"{row.run_id}.json")
        for row in runs_df.filter("status = 'profiled'").collect()
    }


def write_landing_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())


def read_report_shapes(output_dir):
    reports = map(read_json, Path(output_dir, "metrics").iterdir())
    return [
        (r["job_info"]["s3_path"], r["summary"]["rows"], r["summary"]["columns"])
        for r in reports
    ]


def test_watch_folder_writes_one_report_per_new_csv_file(spark, tmp_path):
    landing_dir = tmp_path / "landing [x]"
    ignored_files = [
        "U.CSV",
        "a.csv.gz",
        "a.csv ",
        "n.txt",
        "_u.csv",
        ".h.csv",
        "_tmp/x.csv",
        "_day=1/x.csv",
    ]
    write_landing_files(
        landing_dir,
        {
            **dict.fromkeys(ignored_files, "x\n1\n"),
            "empty.csv": "",
            "blank.csv": "\n",
            "g[1].csv": "x\r1\r2\r",
        },
    )
    write_landing_files(
        landing_dir,
        {"a.csv": "\ufeffx,y\r\n1,2\r\n", "sub/é b%20+{c}.csv": "p,q,r\n1,2,3\n4"},
    )
    expected = [
        ("/a.csv", 1, 2),
        ("/sub/é b%20+{c}.csv", 2, 3),
        ("/g[1].csv", 2, 1),
        ("/blank.csv", 0, 0),
    ]

    # The output is inside the landing directory, so the job also sees its own output files.
    reports_df = watch_folder(spark, str(landing_dir), str(landing_dir), "/")
    assert_rows_equal(read_report_shapes(landing_dir), expected)
    assert reports_df.filter("job_info.file_name = 'a.csv'").first()["sample"] == [
        {"x": "1", "y": "2"}
    ]
    report_mtimes = {
        path: path.stat().st_mtime_ns for path in (landing_dir / "metrics").iterdir()
    }

    write_landing_files(landing_dir, {"late.csv": "x\n1\n2\n3\n"})
    os.utime(landing_dir / "late.csv", (10**9, 10**9))
    watch_folder(spark, str(landing_dir), str(landing_dir), "/")
    assert_rows_equal(read_report_shapes(landing_dir), [*expected, ("/late.csv", 3, 1)])

    write_landing_files(landing_dir, {"late.csv": "x,y,z\n"})
    sweep_folder(spark, str(landing_dir), str(landing_dir), "/")
    assert_rows_equal(
        read_report_shapes(landing_dir),
        [*expected, ("/late.csv", 3, 1), ("/late.csv", 0, 3)],
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in report_mtimes.items()
    )


def test_backlog_across_many_folders_is_processed_in_one_batch(spark, tmp_path, output):
    file_names = [f"feed {i % 40}/day {i % 2600}/part[{i}].csv" for i in range(5200)]
    landing_dir, batches = tmp_path / "landing", []
    write_landing_files(landing_dir, dict.fromkeys(file_names, "x\n"))
    watcher = FolderWatcher(spark, str(landing_dir), output)

    def record_batch_paths(batch_df, _):
        batches.append(sorted(row.relative_path for row in batch_df.collect()))

    with mock.patch.object(watcher, "process", record_batch_paths):
        watcher.drain(stream_csv_files(spark, str(landing_dir)))
        write_landing_files(landing_dir, {"feed 1/late.csv": "x\n"})
        watcher.drain(stream_csv_files(spark, str(landing_dir)))
    assert batches == [sorted(file_names), ["feed 1/late.csv"]]


def test_watcher_replays_failed_batch_on_restart(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    write_landing_files(landing_dir, {"a.csv": "x\n1\n"})
    watcher = FolderWatcher(spark, str(landing_dir), output, "")
    with mock.patch.object(watcher.runs, "write", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        watcher.drain(stream_csv_files(spark, str(landing_dir)))
    for _ in range(2):
        assert watcher.drain(stream_csv_files(spark, str(landing_dir))).count() == 1
        assert_rows_equal(watcher.runs.read().drop("run_id"), [("a.csv", "profiled")])


def test_watcher_logs_unreadable_files_and_splits_large_files(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    paths_with_colons = ["export 10:00.csv", "at 10:00 [1].csv", "d 10:00/g[1].csv"]
    large_csv = "\n" * 3000 + "n\n" + "".join(f"{i}\n" for i in range(4000))
    write_landing_files(
        landing_dir,
        {
            "large.csv": large_csv,
            **dict.fromkeys(
                ["vanished.csv", "changed.csv", *paths_with_colons], "x\n1\n"
            ),
        },
    )
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    watcher = FolderWatcher(session, str(landing_dir), output, "")

    def modify_files_then_process(batch_df, batch_id, process=watcher.process):
        listing_df = checkpoint(batch_df)
        (landing_dir / "vanished.csv").unlink()
        write_landing_files(landing_dir, {"changed.csv": "x\n"})
        process(listing_df, batch_id)

    with mock.patch.object(watcher, "process", modify_files_then_process):
        reports_df = watcher.drain(stream_csv_files(session, str(landing_dir)))
    report = reports_df.filter("job_info.file_name = 'large.csv'").first()
    assert (report.summary.rows, report["sample"]) == (
        4000,
        [{"n": str(i)} for i in range(10)],
    )
    outcomes = dict.fromkeys(["large.csv", *paths_with_colons], "profiled")
    outcomes |= {"vanished.csv": "failed", "changed.csv": "failed"}
    assert_rows_equal(watcher.runs.read().drop("run_id"), outcomes.items())


@pytest.mark.parametrize("range_bytes", [1, 2, 7])
def test_byte_range_splits_read_each_line_once(spark, tmp_path, range_bytes):
    text = "\ufeffa,é\r\n\nlonger than any range 😀\rb\n\nc\nlast"
    write_landing_files(tmp_path, {"x.csv": text})
    session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(range_bytes)}
    )
    files_df = create_df(
        session,
        [(1, "x.csv", len(text.encode()))],
        "file_id long, relative_path string, content_length int",
    )
    lines = sorted(
        read_lines(files_df, Store(session, str(tmp_path)))
        .filter("line_text != ''")
        .collect()
    )
    assert [line.line_text for line in lines] == [
        "a,é",
        "longer than any range 😀",
        "b",
        "c",
        "last",
    ]


def test_profiles_non_utf8_files(spark, tmp_path, output):
    (tmp_path / "landing").mkdir()
    # Synthetic bytes that are not valid UTF-8.
    (tmp_path / "landing" / "latin.csv").write_bytes(
        "café,n\nZoë,1\n\0\xff,2\n".encode("latin-1")
    )
    report = watch_folder(spark, str(tmp_path / "landing"), output).first()
    assert report["sample"] == [
        {"caf\ufffd": "Zo\ufffd", "n": "1"},
        {"caf\ufffd": "\0\ufffd", "n": "2"},
    ]


def test_object_profiler_profiles_each_object_version_once(spark, tmp_path, output):
    store_dir = tmp_path / "store"
    input_dir = tmp_path / "inbox"
    write_landing_files(
        store_dir,
        {
            "b/_day/.a [1].csv": "x\n1\n1\n",
            "b/empty.csv": "",
            "b/notes.txt": "x",
            "../outside.csv": "x\n",
        },
    )
    outcomes = {
        "_day/.a [1].csv": "profiled",
        "empty.csv": "empty",
        "notes.txt": "not_csv",
        "gone.csv": "not_found",
    }
    outcomes |= {"../../outside.csv": "not_found", "n" * 300 + ".csv": "not_found"}
    job = ObjectProfiler(spark, str(store_dir), output)

    def publish_and_process_event(event_id):
        records = [make_s3_event_record("b", key) for key in [*outcomes, None]]
        write_parquet(
            input_dir / f"{event_id}.parquet",
            [(event_id, START, records)] * 2,
            EVENTS_SCHEMA,
        )
        return (
            job.drain(stream_parquet(spark, str(input_dir)))
            .filter("outcome = 'profiled'")
            .first()
        )

    first = publish_and_process_event(1)
    repeated = publish_and_process_event(2)
    write_landing_files(store_dir, {"b/_day/.a [1].csv": "x\n1\n"})
    overwritten = publish_and_process_event(3)
    assert first == repeated and (
        first.size_bytes,
        first.file_name,
        first.total_duplicates,
    ) == (6, ".a [1].csv", 1)
    assert (overwritten.size_bytes, overwritten.total_duplicates) == (4, 0)
    report_paths = {
        f"s3://{path.relative_to(output)}" for path in Path(output).glob("*/metrics/*")
    }
    assert (
        report_paths == {first.report_path, overwritten.report_path}
        and len(report_paths) == 2
    )
    expected_log = [
        (None, "malformed"),
        *((f"s3://b/{key}", outcome) for key, outcome in outcomes.items()),
    ]
    assert_rows_equal(job.log.read().select("s3_path", "outcome"), expected_log * 3)


def test_profile_requested_objects_preserves_run_ids(spark, tmp_path, output):
    write_landing_files(tmp_path / "store", {"b/a.txt": "x\n1\n"})
    requests = [
        ("one 10:00", "s3://b/a.txt"),
        ("two", "s3://b/a.txt"),
        ("_hidden", "s3://b/a.txt"),
        ("typo", "b/a.txt"),
    ]
    result_df = profile_requested_objects(
        create_df(spark, requests, "run_id string, s3_path string"),
        f"{tmp_path}/store",
        output,
    )
    expected = [
        ("one 10:00", "profiled", 1),
        ("two", "profiled", 1),
        ("_hidden", "failed", None),
    ]
    assert_rows_equal(
        result_df.select("run_id", "status", "row_count"),
        [*expected, ("typo", "not_found", None)],
    )
    assert sorted(path.name for path in Path(output, "b/metrics").iterdir()) == [
        "one 10:00.json",
        "two.json",
    ]


def test_duplicate_summary_batch_receives_only_affected_state(spark, tmp_path, output):
    job = DuplicateSummary(spark, output)
    batch_sizes = []

    def count_then_process(batch_df, batch_id, process=job.process):
        batch_sizes.append((batch_df := checkpoint(batch_df)).count())
        process(batch_df, batch_id)

    with mock.patch.object(job, "process", count_then_process):
        for day, texts in enumerate(
            [[*HASH_COLLISION_PAIR, *map(str, range(5000))], ["0"] * 10]
        ):
            rows = [(START.date() + dt.timedelta(day), text) for text in texts]
            write_parquet(
                tmp_path / f"inbox/{day}.parquet", rows, "load_date date, text string"
            )
            result_df = job.drain(stream_parquet(spark, str(tmp_path / "inbox")))
    # The second batch has ten input rows plus two daily state rows for one duplicate group. Only counts are persisted.
    assert (
        batch_sizes[1] == 12
        and sum(map(len, map(pq.read_table, Path(output).rglob("*.parquet")))) == 3
    )
    assert_rows_equal(result_df.drop("load_date"), [(5002, 0, 0), (10, 10, 10)])
