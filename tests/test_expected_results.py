"""Test that queries match their reference SQL, where available, and use scalable physical plans."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.messy import MessyDataGenerator
from tests.support import Folder, assert_matches_expected, configured
from tradeloom.queries import expected
from tradeloom.queries.registry import QUERIES

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if name in expected.names()]

# Simulate large inputs: no auto-broadcast, and groups span partitions. The messy data crosses this zone's DST change.
ADVERSE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Europe/London",
}


@pytest.fixture(scope="module", params=["messy", "sf0.01"])
def computed(request, spark, data_root, tmp_path_factory):
    """Run the queries on one dataset, capturing results and the physical plans of collects, writes and checkpoints."""
    data_dir, settings, plans, query_names = (
        str(data_root / request.param),
        {},
        [],
        list(QUERIES),
    )
    if request.param == "messy":
        data_dir = (
            Folder(tmp_path_factory.mktemp("messy"))
            .add(**MessyDataGenerator(seed=1).tables())
            .path
        )
        settings, query_names = ADVERSE_SPARK_CONF, QUERIES_WITH_EXPECTED_SQL

    def patch_method(target_class: type, method_name: str, get_df=lambda df: df):
        original = getattr(target_class, method_name)

        def record_plan(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return original(self, *args, **kwargs)

        return mock.patch.object(target_class, method_name, record_plan)

    # Query planning dominates the runtime on tables this small, so run several queries concurrently.
    with (
        configured(spark, settings),
        patch_method(DataFrame, "checkpoint"),
        patch_method(DataFrame, "toArrow"),
        patch_method(DataFrameWriter, "parquet", lambda writer: writer._df),
        ThreadPoolExecutor(6) as pool,
    ):
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        wait(futures.values())
    return SimpleNamespace(data_dir=data_dir, results=futures, plans="\n".join(plans))


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(name, computed):
    result = computed.results[name].result()
    assert_matches_expected(result, name, computed.data_dir)
    assert result.num_rows > 0


def test_plans_avoid_cartesian_joins_and_row_wise_python_udfs(computed):
    assert all(future.result().num_columns for future in computed.results.values())
    operators = set(re.findall(r"[A-Z][A-Za-z]+", computed.plans))
    assert {"SortMergeJoin", "Window"} <= operators
    assert not operators & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


def test_only_sketches_and_backlog_schedule_use_python_udfs(computed):
    python_operators = re.findall(r"(?:EvalPython|InPandas|InArrow) .*", computed.plans)
    assert all(
        re.search(r"slice#|band_keys", operator) for operator in python_operators
    ), python_operators


def test_every_window_is_partitioned(computed):
    assert "windowspecdefinition" in computed.plans
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )",
        computed.plans,
    )
