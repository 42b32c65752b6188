"""Whole jobs on the lines of live feeds: trades, staff and resignations in one arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import exclude_ordered
from tidemark.operators.market import large_moves, minute_report
from tidemark.operators.scan import Running, ordered_scan
from tidemark.plans.landing import LOAD_EMPLOYEES_SQL, LOAD_TRADES_SQL
from tidemark.plans.market import LARGE_MOVE_ALERTS_SQL, alert_text, report_lines
from tidemark.plans.staff import headcount_lines
from tidemark.sources.landing import feed_lines, parse_employees, parse_trades
from tidemark.sources.tables import read_table


def _good_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = feed_lines(read_table(spark, data_dir, "live_lines"), "trades")
    return parse_trades(lines).where("ok").drop("ok")


def raw_large_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per five-minute window whose max price moved more than 5 %, from the good trade lines."""
    return large_moves(_good_trades(spark, data_dir))


def live_trade_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute report's lines and the alert lines of the same trades, told apart by ``output``.

    The report judges lateness by one-minute windows and the alerts by five-minute windows.
    """
    trades = _good_trades(spark, data_dir)
    outputs = {"report": report_lines(minute_report(trades)), "alert": alert_text(large_moves(trades))}
    report, alert = (
        lines.select(F.lit(name).alias("output"), "window_start", "line") for name, lines in outputs.items()
    )
    return report.unionByName(alert)


def live_department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each staff line whose id has not resigned before it, the headcount of its department so far."""
    return headcounts(read_table(spark, data_dir, "live_lines"))


def headcounts(lines: DataFrame) -> DataFrame:
    """The running headcounts of raw staff and resignation lines."""
    staff, resigned = (
        parse_employees(feed_lines(lines, feed)).where("ok").select("seq", "id", "department_id")
        for feed in ("employees", "resignations")
    )
    kept = exclude_ordered(staff, resigned).select("seq", "department_id")
    return headcount_lines(ordered_scan(kept, ["department_id"], "seq", [Running("headcount", "count", F.lit(1))]))


# Plain SQL (DuckDB dialect) stating what the jobs return. Used by the tests.

RAW_LARGE_MOVE_ALERTS_SQL = f"""
WITH landing_lines AS (SELECT * FROM live_lines),
trades AS (SELECT * FROM ({LOAD_TRADES_SQL}) WHERE ok)
SELECT * FROM ({LARGE_MOVE_ALERTS_SQL})
"""

_PEOPLE = f"""
WITH landing_lines AS (
  SELECT seq, 'employees' AS feed, line FROM live_lines WHERE feed IN ('employees', 'resignations')
), people AS (
  SELECT p.*, l.feed, l.arrival_ts FROM ({LOAD_EMPLOYEES_SQL}) p JOIN live_lines l USING (seq) WHERE ok
)
"""

STAFF_REGISTER_SQL = _PEOPLE + """
SELECT id, last(name ORDER BY seq) AS name, last(designation ORDER BY seq) AS designation, last(department ORDER BY seq) AS department,
       last(department_id ORDER BY seq) AS department_id, count(*) AS lines,
       first(arrival_ts ORDER BY seq) AS first_seen, last(arrival_ts ORDER BY seq) AS last_seen,
       (SELECT first(r.arrival_ts ORDER BY r.seq) FROM people r WHERE r.feed = 'resignations' AND r.id = s.id) AS resigned_at
FROM people s WHERE feed = 'employees' GROUP BY id
"""

LIVE_DEPARTMENT_HEADCOUNT_SQL = _PEOPLE + """, kept AS (
  SELECT * FROM people s WHERE feed = 'employees' AND NOT EXISTS (
    SELECT 1 FROM people r WHERE r.feed = 'resignations' AND r.id = s.id AND r.seq < s.seq)
)
SELECT seq, department_id, headcount, department_id || ' -> ' || headcount AS line
FROM (SELECT *, count(*) OVER (PARTITION BY department_id ORDER BY seq) AS headcount FROM kept)
"""
