"""The streamed trade analysis equals the batch jobs, however the feed is cut into files, runs and triggers."""

import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, spark_rows
from tidemark.operators import market
from tidemark.plans import live
from tidemark.plans.market import alert_text, report_lines
from tidemark.sources.tables import read_table
from tidemark.streaming import trades
from tidemark.streaming.outputs import read_line_parts, read_parts


def _land(rows, folder, cuts):
    """Write ``rows`` as one file for each range of ``seq``, in order."""
    for low, high in zip(cuts, cuts[1:]):
        rows.where(F.col("seq").between(low, high - 1)).coalesce(1).write.mode("append").parquet(folder)


def _cuts(rows, parts):
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    return [low + (high + 1 - low) * i // parts for i in range(parts + 1)]


def _late_by_batches(rows, size):
    """Trades kept by the rule of the micro-batched report, one after another."""
    kept, passed = [], None
    for i in range(0, len(rows), size):
        for r in rows[i : i + size]:
            end = r["ts"].replace(second=0, microsecond=0).timestamp() + 60
            if passed is None or end > passed:
                kept.append(r)
        passed = max([r["ts"].timestamp() for r in rows[i : i + size]] + ([passed] if passed else []))
    return kept


@pytest.mark.parametrize("size", [1, 700])
def test_report_is_whole_after_every_run(spark, tmp_path, size):
    source, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    rows = read_table(spark, f"{data_root()}/sf0.001", "trades")
    cuts = _cuts(rows, 5)
    for part in (cuts[:3], cuts[2:]):
        _land(rows, source, part)
        trades.minute_report_stream(spark, source, out, ck, batch_size=size, files_per_trigger=1)
        landed = rows.where(F.col("seq") < part[-1])
        if size == 1:
            want = market.minute_report(landed)
        else:
            kept = spark.createDataFrame(_late_by_batches(landed.orderBy("seq").collect(), size), rows.schema)
            want = market.minute_report(kept, drop_late_rows=False)
        got = read_parts(spark, f"{out}/report/table")
        assert_same_rows(spark_rows(got.select(want.columns)), spark_rows(want))
    assert_same_rows(spark_rows(read_line_parts(spark, f"{out}/report/lines")), spark_rows(report_lines(want).select("line")))


def test_analysis_runs_until_stopped_and_goes_on(spark, tmp_path):
    source, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    data = f"{data_root()}/sf0.001"
    lines = read_table(spark, data, "live_lines")
    cuts = _cuts(lines, 3)
    query = None
    for part in (cuts[:2], cuts[1:3]):
        _land(lines, source, part)
        query = query or trades.trade_analysis_stream(spark, source, out, ck, trigger="continuous", interval="0 seconds")
        query.processAllAvailable()
        time.sleep(0.1)
    query.stop()
    _land(lines, source, cuts[2:])
    trades.trade_analysis_stream(spark, source, out, ck)
    for name, render, want in (
        ("report", report_lines, market.minute_report(live._good_trades(spark, data))),
        ("alert", alert_text, market.large_moves(live._good_trades(spark, data))),
    ):
        got = read_parts(spark, f"{out}/{name}/table")
        assert_same_rows(spark_rows(got.select(want.columns)), spark_rows(want))
        assert_same_rows(spark_rows(read_line_parts(spark, f"{out}/{name}/lines")), spark_rows(render(want).select("line")))
    bad = read_parts(spark, f"{out}/quarantine")
    assert bad.count() + live._good_trades(spark, data).count() == lines.where("feed = 'trades'").count() and bad.count()
