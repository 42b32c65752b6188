"""Plan checks: batch jobs stay in built-in expressions and never run an unpartitioned
window over raw rows, and scans read only the columns a job needs."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.plans import catalog

STREAM_BACKED = {"line_ingest", "buffered_sink"}
# A window's partition columns come first; without any, its order does. Only the totals of an ordered scan's buckets may do that.
UNPARTITIONED = re.compile(r"windowspecdefinition\((?!_tm1_b#)[^,]* (ASC|DESC) ")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(catalog.JOBS) - STREAM_BACKED))
def test_batch_plan(spark, name):
    plan = _plan(catalog.JOBS[name](spark, f"{data_root()}/sf0.01"))
    assert "EvalPython" not in plan
    assert not UNPARTITIONED.search(plan)


def test_unpartitioned_windows_are_noticed(spark):
    number = lambda w: F.row_number().over(w.orderBy("id"))
    assert UNPARTITIONED.search(_plan(spark.range(3).select(number(Window))))
    assert not UNPARTITIONED.search(_plan(spark.range(3).select(number(Window.partitionBy("id")))))


def test_scans_are_pruned_and_filtered(spark):
    volume = _plan(catalog.JOBS["stock_running_volume"](spark, f"{data_root()}/sf0.01"))
    assert "ReadSchema: struct<seq:bigint,stock:string,volume:int>" in volume
    profit = _plan(catalog.JOBS["monthly_profit_sql"](spark, f"{data_root()}/sf0.01"))
    assert "EqualTo(category,Category5)" in profit
    assert "ReadSchema: struct<month:string,category:string,amount:int>" in profit
