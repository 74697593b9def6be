"""Check that each exact query matches its reference SQL and has a scalable physical plan."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from matchframe.operators.skew import find_hot_keys
from matchframe.queries import (
    cleaning,
    definitions,
    exports,
    features,
    forecasts,
    form,
    ingest,
    playoffs,
    streams,
)
from matchframe.sources.schemas import INPUT_TABLES
from tests.builders import (
    LARGE_DATA_CONF,
    make_arrow_table,
    get_physical_plan,
    settings,
)
from tests.compare import diff_tables, connect_duckdb
from tests.odd_tables import write_edge_case_tables

QUERIES = {
    name: getattr(module, name)
    for module in (
        ingest,
        exports,
        cleaning,
        form,
        features,
        playoffs,
        forecasts,
        streams,
    )
    for name in definitions.names()
    if hasattr(module, name)
}


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    assert (
        re.findall("CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df))
        == []
    )
    return df


@pytest.fixture(scope="class")
def written_steps_are_scalable_too() -> Iterator[None]:
    """Check the plan of every DataFrame written, since a query that writes its output returns only a file scan."""
    original_init = DataFrameWriter.__init__
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, assert_scalable_plan(df)),
        )
        yield


def problems(spark: SparkSession, name: str, data_dir: str, expect_rows: bool) -> str:
    result = assert_scalable_plan(QUERIES[name](spark, data_dir))
    expected = connect_duckdb(data_dir).sql(definitions.sql(name)).to_arrow_table()
    if expect_rows and not expected.num_rows:
        return "there is nothing to compare"
    return diff_tables(result.toArrow(), expected)


@contextmanager
def checks_of(
    request, spark: SparkSession, data_dir: str, expect_rows: bool = True
) -> Iterator[dict[str, Future]]:
    """Run the checks for a class's selected tests concurrently, since one small query underutilizes Spark."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(problems, spark, name, data_dir, expect_rows)
            for name in names
        }
        pool.shutdown(cancel_futures=True)


class ReferenceQueryChecks:
    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, checks, name):
        assert checks[name].result() == ""


class TestOnLeagueData(ReferenceQueryChecks):
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, small_dir, written_steps_are_scalable_too):
        with checks_of(request, spark, small_dir) as futures:
            yield futures


class TestOnOddRowsWithHotKeysInAnotherTimeZone(ReferenceQueryChecks):
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, tmp_path_factory):
        data_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        with settings(
            spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "America/St_Johns"}
        ):
            with checks_of(request, spark, data_dir) as futures:
                yield futures


class TestOnEmptyTables(ReferenceQueryChecks):
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("empty")
        for name in INPUT_TABLES:
            pq.write_table(make_arrow_table(name, []), data_dir / f"{name}.parquet")
        with checks_of(request, spark, str(data_dir), expect_rows=False) as futures:
            yield futures


def test_plan_check_detects_cross_join_on_write(
    spark, workspace, written_steps_are_scalable_too
):
    with pytest.raises(AssertionError):
        workspace.save("pairs", spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_edge_case_tables_have_hot_keys(spark, as_if_huge, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    assert find_hot_keys(
        form.team_game_log(spark, data_dir), ["team_id", "season"], ["game_id"]
    )
    assert find_hot_keys(
        forecasts.pick_winners(spark, data_dir),
        ["model_name", "league_id"],
        ["game_id"],
    )
