"""Tests that queries with a SQL definition match it and avoid unscalable physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from peerlake.definitions import has_sql_definition
from peerlake.operators.ordered import HOT_GROUP_SETTING
from peerlake.registry import ready_made_queries
from tests.comparing import assert_matches_sql_definition

QUERIES = ready_made_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_sql_definition(name)]

UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python in a task": r"EvalPython|InPandas|InArrow",
    "a sort in one task": r"Sort \[.*\n.*Exchange SinglePartition",
}


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    for description, pattern in UNSCALABLE_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"{description} in\n{plan}"


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since each mostly waits."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]
    write_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        write_parquet(writer, path)

    def compare(name: str) -> None:
        result = QUERIES[name](spark, data_dir)
        assert_scalable(result)
        assert_matches_sql_definition(result, name, data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "small_dir":
            patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        if request.param == "awkward_dir":
            spark.conf.set(HOT_GROUP_SETTING, "20")
        futures = {name: pool.submit(compare, name) for name in selected_queries}
    spark.conf.unset(HOT_GROUP_SETTING)
    return futures


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(3) a, range(3) b",
        "SELECT rank() OVER (ORDER BY -id) FROM range(100)",
    ],
)
def test_detects_unscalable_plans(spark, statement):
    with pytest.raises(AssertionError):
        assert_scalable(spark.sql(statement))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("search_routines", "EqualTo(file_name,routines.csv)"),
    ],
)
def test_predicate_and_projection_pushdown(spark, small_dir, capsys, name, pushed):
    QUERIES[name](spark, small_dir).explain("formatted")
    assert pushed in capsys.readouterr().out
