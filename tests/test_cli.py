"""Tests for the CLI and the session's shared folder."""

from types import SimpleNamespace

import pytest

from tallyport.cli import QUERIES, main
from tallyport.session import new_work_folder, get_shared_folder
from tests.support import read_json


def test_profile_prints_report_path(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("a;b\n1;x\n")
    main(
        [
            "profile",
            str(tmp_path / "in.csv"),
            "--root",
            str(tmp_path / "out"),
            "--option",
            "sep",
            ";",
        ]
    )
    assert read_json(capsys.readouterr().out.strip())["sample"] == [{"a": 1, "b": "x"}]


def test_query_prints_result_or_writes_parquet(
    spark, awkward_warehouse, tmp_path, capsys
):
    main(["query", "run_metadata", str(awkward_warehouse)])
    assert "metrics/run-0.json" in capsys.readouterr().out
    main(
        [
            "query",
            "file_admission",
            str(awkward_warehouse),
            "--output",
            str(tmp_path / "admission"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "admission")).count() == 60


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second and first.startswith(
        spark.conf.get("spark.checkpoint.dir", get_shared_folder(spark))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
