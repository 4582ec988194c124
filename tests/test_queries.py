"""Compare each built-in query that has a reference SQL statement with DuckDB's result for that statement."""

import inspect
import re

import pyarrow.parquet as pq
import pytest

from tallyport.cli import QUERIES
from tallyport.session import clone_session
from tests.support import assert_matches_sql, get_physical_plan

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# These queries read tables that are missing from the edge-case warehouse.
OTHER_TABLES = {"catalog_summary", "long_text_profile"}
# These queries run against the edge-case warehouse in the streaming tests.
STREAMING_QUERIES = {name for name in STATEMENTS if name.startswith("stream_")} | {
    "current_profiles",
    "profile_on_arrival",
}


@pytest.fixture(scope="module")
def empty_warehouse(data_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("empty")
    for table_path in (data_dir / "sf0.001").glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), warehouse_dir / table_path.name
        )
    return warehouse_dir


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_warehouse, name):
    assert_matches_sql(
        QUERIES[name](spark, str(empty_warehouse)), STATEMENTS[name], empty_warehouse
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_warehouse(spark, data_dir, name):
    result_df = QUERIES[name](spark, str(data_dir / "sf0.01"))
    assert_matches_sql(result_df, STATEMENTS[name], data_dir / "sf0.01")
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name",
    [name for name in STATEMENTS if name not in OTHER_TABLES | STREAMING_QUERIES],
)
def test_large_data_code_paths_match_sql_on_edge_cases(
    cramped, awkward_warehouse, name
):
    # Some test timestamps fall in this time zone's DST gap, which must not affect the results.
    session = clone_session(cramped, {"spark.sql.session.timeZone": "America/New_York"})
    assert_matches_sql(
        QUERIES[name](session, str(awkward_warehouse)),
        STATEMENTS[name],
        awkward_warehouse,
    )
