"""The hot-key scan must give the same answer however the order column is cut into buckets."""

import pytest

from tests.conftest import assert_same_rows, data_root, duck, duck_rows, spark_rows
from tidemark.operators import market
from tidemark.operators.counts import count_batches, count_trigger
from tidemark.operators.lateness import ts_micros
from tidemark.operators.running import running_average, running_extremes, running_peak
from tidemark.operators.windows import sessions
from tidemark.plans import market as market_plan
from tidemark.plans import numbers, purchases
from tidemark.sources.tables import read_table
from pyspark.sql import functions as F

WIDTHS = [1, 7, 500]


def _dir():
    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("width", WIDTHS)
def test_running_extremes(spark, width):
    p = read_table(spark, _dir(), "purchases").select("seq", "month", "amount")
    got = spark_rows(running_extremes(p, "month", "amount", bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), purchases.MONTH_RUNNING_AGGREGATES_SQL))


@pytest.mark.parametrize("width", WIDTHS)
def test_running_average(spark, width):
    p = read_table(spark, _dir(), "purchases").select("seq", "month", "amount")
    got = spark_rows(running_average(p, "month", "amount", bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), purchases.MONTH_RUNNING_AVERAGE_SQL))


@pytest.mark.parametrize("width", WIDTHS)
def test_count_batches(spark, width):
    p = read_table(spark, _dir(), "number_pairs")
    got = spark_rows(count_batches(p, "key", "value", members=True, bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), numbers.COUNT_BATCH_MEMBERS_SQL))


@pytest.mark.parametrize("width", WIDTHS)
def test_count_trigger(spark, width):
    p = read_table(spark, _dir(), "number_pairs")
    got = spark_rows(count_trigger(p, "key", "value", bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), numbers.PAIRS_COUNT_TRIGGER_SQL))


@pytest.mark.parametrize("width", WIDTHS)
def test_late_rule(spark, width):
    t = read_table(spark, _dir(), "trades")
    got = spark_rows(market.late_rows(t, ts_micros("ts"), market.MINUTE, bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), market_plan.LATE_TRADES_SQL))


@pytest.mark.parametrize("width", WIDTHS)
def test_minute_report(spark, width):
    t = read_table(spark, _dir(), "trades")
    got = spark_rows(market.minute_report(t, bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), market_plan.STOCK_MINUTE_REPORT_SQL))


@pytest.mark.parametrize("width", WIDTHS)
def test_alerts_per_trade(spark, width):
    t = read_table(spark, _dir(), "trades")
    got = spark_rows(market.large_moves_per_trade(t, bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), market_plan.LARGE_MOVE_ALERTS_PER_TRADE_SQL))


@pytest.mark.parametrize("width", WIDTHS)
def test_running_peak(spark, width):
    t = read_table(spark, _dir(), "trades").select("seq", "stock", "price")
    got = spark_rows(running_peak(t, "stock", "price", bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), market_plan.STOCK_RUNNING_PEAK_SQL))


@pytest.mark.parametrize("width", [1, 3, 50])
def test_sessions(spark, width):
    t = read_table(spark, _dir(), "trades").select("stock", "ts", "volume")
    aggs = [F.count(F.lit(1)).alias("trades"), F.sum("volume").cast("bigint").alias("volume")]
    got = spark_rows(sessions(t, ["stock"], "ts", 30 * 60 * 1_000_000, aggs, bucket_width=width))
    assert_same_rows(got, duck_rows(duck(_dir()), market_plan.TRADE_SESSIONS_SQL))


@pytest.mark.parametrize("width", [1, 3, 50])
def test_session_totals(spark, width):
    from tidemark.operators.windows import session_totals

    t = read_table(spark, _dir(), "trades").select("stock", "ts", "volume")
    out = session_totals(t, ["stock"], "ts", 30 * 60 * 1_000_000, "volume", "trades", "volume", bucket_width=width)
    got = spark_rows(out.select("stock", "session_start", "session_end", "trades", "volume"))
    assert_same_rows(got, duck_rows(duck(_dir()), market_plan.TRADE_SESSIONS_SQL))
