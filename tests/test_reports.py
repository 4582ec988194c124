"""Parse saved reports with Python's JSON parser and compare them with independently computed profiles."""

import datetime as dt
import json
import math
import random
from decimal import Decimal
from pathlib import Path

import pytest

from tallyport import profile_csv_file, profile_table, read_csv, read_reports
from tallyport.jobs.reports import write_load_reports, get_storage_root
from tallyport.jobs.runs import execute_runs
from tallyport.operators.report import flatten_reports
from tallyport.session import clone_session
from tallyport.sources.store import to_arrow_settings
from tests import awkward, brute_force
from tests.support import (
    LINES_SCHEMA,
    assert_rows_equal,
    create_df,
    is_close,
    collect_by_key,
    to_line_rows,
    read_json,
    collect_tuples,
)

# Synthetic customer data.
MIXED_TYPES_CSV = """id,amount,name,city,active,signup
1,10.0,Ann,Oslo,true,2024-01-01
2,12.5,Bo,Oslo,false,2024-01-01
3,11.0,Ann,,true,2024-01-02
4,13.25,Zoë,Lima,true,2024-01-02
5,,Cy,,,2024-01-03
5,,Cy,,,2024-01-03
6,14.0,Ann,Oslo,false,
7,9.5,Dmitri,,true,2024-01-04
8,250.0,Eve,Lima,true,2024-01-05
9,-80.0,Fay,,false,2024-01-06
10,12.0,,Rome,true,2024-01-01
11,10.5,Bo,Rome,true,2024-01-07
"""


def write_text_file(directory, text, name="upload.csv"):
    (directory / name).write_text(text, encoding="utf-8")
    return str(directory / name)


def assert_sections(report, expected):
    assert [*report] == [*expected, "job_info"]
    for section, content in expected.items():
        assert is_close(report[section], content), f"{report[section]} != {content}"


def test_report_for_mixed_type_csv(spark, tmp_path):
    path = write_text_file(tmp_path, MIXED_TYPES_CSV, "mixed [1] 100%.csv")
    report_path = profile_csv_file(spark, path, "run-1")
    report = read_json(report_path)

    assert report_path == str(tmp_path / "metrics" / "run-1.json")
    assert report["summary"] == {
        "rows": 12,
        "columns": 6,
        "duplicates": {"total_duplicates": 1, "duplicate_percentage": 8.3},
        "missing": {"total_missing_cells": 11, "missing_percentage": 15.3},
    }
    assert [[*entry.values()] for entry in report["numeric_stats"]] == [
        ["id", 0, 5.9, 3.2, 1, 11, 5, 0.1, -1.1],
        ["amount", 2, 26.3, 83.7, -80.0, 250.0, 11.0, 2.0, 3.6],
    ]
    assert report["outliers"] == [
        {
            "column": "amount",
            "num_outliers": 2,
            "min_outlier": -80.0,
            "max_outlier": 250.0,
        }
    ]
    header, *records = (
        [field or None for field in line.split(",")]
        for line in MIXED_TYPES_CSV.splitlines()
    )
    assert_sections(report, brute_force.build_report(header, records))

    processed_at = dt.datetime.fromisoformat(report["job_info"].pop("processed_at"))
    assert report["job_info"] == {
        "run_id": "run-1",
        "file_name": "mixed [1] 100%.csv",
        "s3_path": path,
    }
    assert (
        read_reports(spark, report_path).first().job_info.processed_at == processed_at
    )

    profiles = collect_by_key(flatten_reports(read_reports(spark, report_path)))
    assert [profiles[name].column_class for name in header] == ["numeric"] * 2 + [
        "text"
    ] * 2 + ["other"] * 2
    assert (profiles["active"].top_values, profiles["active"].top_counts) == (
        ["true", "false", None],
        [7, 3, 2],
    )
    assert (
        profiles["id"].num_outliers,
        profiles["amount"].num_outliers,
        profiles["active"].null_count,
    ) == (None, 2, None)


@pytest.mark.parametrize(
    "upload",
    [
        awkward.Upload([], []),
        awkward.Upload(["a", "b"], []),
        awkward.Upload(
            ["a", "a", None, "A"],
            [["1", None, "NaN"], ["2", None, "1.0", "x", "surplus"]],
        ),
        awkward.Upload(
            ["a.b", "count", "is_null"],
            [["3000000000", "a", "1" * 21], ["007", "a", "2"], ["7", "z"]],
        ),
    ],
    ids=[
        "blank",
        "header only",
        "repeated names and ragged records",
        "awkward names and wide numbers",
    ],
)
def test_reports_for_edge_case_files(spark, tmp_path, upload):
    report_path = profile_csv_file(spark, write_text_file(tmp_path, upload.text), "odd")
    assert_sections(
        read_json(report_path),
        brute_force.build_report(upload.names, upload.fitted_records),
    )


def test_batched_uploads_are_profiled_independently(any_spark, tmp_path):
    uploads = awkward.generate_uploads(random.Random(8), 60)
    lines_df = create_df(
        any_spark,
        to_line_rows({file_id: upload.text for file_id, upload in uploads.items()}),
        LINES_SCHEMA,
    )
    runs = [
        (f"run-{file_id}", file_id, "bucket", f"s3://bucket/{file_id}.csv")
        for file_id in uploads
    ]
    schema = "run_id string, file_id long, bucket_name string, s3_path string"
    execute_runs(create_df(any_spark, runs, schema), lines_df, str(tmp_path))

    assert len(list((tmp_path / "bucket" / "metrics").iterdir())) == len(uploads)
    for file_id, upload in uploads.items():
        report = read_json(tmp_path / "bucket" / "metrics" / f"run-{file_id}.json")
        assert_sections(
            report, brute_force.build_report(upload.names, upload.fitted_records)
        )


def test_schema_inference_uses_all_partitions(spark, tmp_path):
    path = write_text_file(
        tmp_path, "\nn,day\n" + "1,2025-01-01\n" * 3000 + "0.5,2025-01-01 10:00:00\n"
    )
    df = read_csv(
        clone_session(spark, {"spark.sql.files.maxPartitionBytes": "5000"}), path
    )
    assert df.rdd.getNumPartitions() > 5
    assert (df.dtypes, df.count()) == (
        [("n", "double"), ("day", "timestamp_ntz")],
        3001,
    )


def test_read_csv_forwards_reader_options(spark, tmp_path):
    path = write_text_file(tmp_path, 'a;b\n1;"x\ny ""z"""\n')
    assert read_csv(spark, path).count() == 2
    assert collect_tuples(
        read_csv(spark, path, sep=";", multiLine=True, escape='"')
    ) == [(1, 'x\ny "z"')]


@pytest.mark.parametrize(
    "run_id", ["nightly 10:00 [é]", "r" * 181], ids=["odd characters", "long"]
)
def test_report_is_named_by_verbatim_run_id_and_overwritten_on_rerun(
    spark, tmp_path, run_id
):
    root = tmp_path / "a root é"
    for row_count in (3, 5):
        report_path = profile_table(
            spark.range(row_count), "numbers", run_id, str(root)
        )
    assert report_path == f"{root}/metrics/{run_id}.json"
    assert [str(path) for path in tmp_path.rglob("*") if path.is_file()] == [
        report_path
    ]
    for path in (report_path, str(root)):
        assert collect_tuples(
            read_reports(spark, path).select("job_info.run_id", "summary.rows")
        ) == [(run_id, 5)]


def test_run_id_and_output_root_are_validated_before_reading_input(spark, tmp_path):
    missing_path = str(tmp_path / "missing.csv")
    with pytest.raises(ValueError, match="run id"):
        profile_csv_file(spark, missing_path, "../../up")
    for root in (write_text_file(tmp_path, "a file, not a folder"), "nowhere://bucket"):
        with pytest.raises(OSError, match="Cannot write"):
            profile_csv_file(spark, missing_path, "run", root)


def test_hadoop_credentials_map_to_arrow_filesystem_settings():
    # Dummy credentials for testing.
    hadoop_conf = {
        "fs.s3a.access.key": "any",
        "fs.s3a.bucket.b.access.key": "own",
        "fs.s3a.endpoint": "s3.test",
    }
    hadoop_conf["fs.azure.account.key.me.blob.test"] = "key"
    expected_s3 = (
        "S3FileSystem",
        {"access_key": "own", "endpoint_override": "s3.test"},
        "b",
    )
    expected_azure = (
        "AzureFileSystem",
        {"account_name": "me", "account_key": "key"},
        "c",
    )
    assert (
        to_arrow_settings("s3a", "b", hadoop_conf),
        to_arrow_settings("wasbs", "c@me.blob.test", hadoop_conf),
    ) == (expected_s3, expected_azure)


def test_read_csv_matches_upload_parsing(spark, tmp_path):
    df = read_csv(
        spark,
        write_text_file(tmp_path, 'a,b\n1,x\n\t\n2,"\n3,y\na,b\n', "at 10:00 [1].csv"),
    )
    assert collect_tuples(df) == [
        ("1", "x"),
        ("\t", None),
        ("2", None),
        ("3", "y"),
        ("a", "b"),
    ]


def test_large_integers_keep_full_precision(any_spark, tmp_path):
    serials = [10**37 + offset for offset in (5, 1, 9, 3, 7, 2, 8, 4)] + [3 - 10**37]
    records = [(serial, 2**53 + i, i, i / 2) for i, serial in enumerate(serials, 1)]
    text = "serial,id,small,share\n" + "".join(
        ",".join(map(str, record)) + "\n" for record in records
    )
    report = read_json(
        profile_csv_file(any_spark, write_text_file(tmp_path, text), "whole")
    )
    expected = [
        [3 - 10**37, 10**37 + 4, 10**37 + 9],
        [2**53 + 1, 2**53 + 5, 2**53 + 9],
        [1, 5, 9],
        [0.5, 2.5, 4.5],
    ]
    assert repr(
        [
            [entry["min"], entry["median"], entry["max"]]
            for entry in report["numeric_stats"]
        ]
    ) == repr(expected)
    assert [*report["outliers"][0].values()] == ["serial", 1, 3 - 10**37, 3 - 10**37]


def test_report_serialization_is_lossless(spark, tmp_path):
    day = dt.date(2025, 1, 6)
    timestamp = dt.datetime(2025, 3, 9, 2, 30, 0, 1)
    serial = Decimal("123456789012345678901.50")
    rows = [
        (day, timestamp, serial, math.nan, -math.inf, None),
        (day + dt.timedelta(1), *[None] * 5),
    ]
    schema = "day date, moment timestamp_ntz, serial decimal(23, 2), a double, b double, c double"
    report_dir = write_load_reports(
        create_df(spark, rows, schema), "day", "readings", str(tmp_path)
    )

    assert sorted(path.name for path in Path(report_dir).iterdir()) == [
        "load-2025-01-06.json",
        "load-2025-01-07.json",
    ]
    report = read_json(Path(report_dir) / "load-2025-01-06.json")
    assert [*report["sample"][0].values()] == [
        str(day),
        str(timestamp),
        str(serial),
        "NaN",
        "-Infinity",
        None,
    ]
    assert json.dumps(report["numeric_stats"][-1]).count("null") == 8

    report_row = (
        read_reports(spark, report_dir)
        .filter("job_info.run_id = 'load-2025-01-06'")
        .first()
    )
    assert is_close(
        [entry["max"] for entry in report_row.numeric_stats[1:]],
        [math.nan, -math.inf, None],
    )


def test_report_round_trips_long_column_names(spark, tmp_path):
    # In a headerless file, the first row's values become column names, regardless of length.
    names = ["n" * 60_000, "b" * 10_001, 'é\\"😀' * 20_000, "7" * 4000]
    report_path = profile_csv_file(
        spark, write_text_file(tmp_path, f"{','.join(names)}\nx,true,false,1\n"), "long"
    )
    assert [*read_json(report_path)["sample"][0]] == names
    assert read_reports(spark, report_path).first()["sample"] == [
        dict(zip(names, ["x", "true", "false", "1"]))
    ]
    flattened_df = flatten_reports(read_reports(spark, report_path)).select(
        "column_name", "column_class", "top_values"
    )
    assert_rows_equal(
        flattened_df,
        zip(
            names,
            ["text", "other", "other", "numeric"],
            [["x"], ["true"], ["false"], None],
        ),
    )


def test_read_reports_returns_no_rows_for_missing_directory(spark, tmp_path):
    assert read_reports(spark, str(tmp_path / "metrics")).count() == 0


@pytest.mark.parametrize(
    ("path", "root"),
    [
        ("s3a://bucket/data/x.csv", "s3a://bucket"),
        ("hdfs://node/data/x.csv", "hdfs://node/data"),
        ("x.csv", "."),
    ],
)
def test_default_storage_root(path, root):
    assert get_storage_root(path) == root
