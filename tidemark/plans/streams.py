"""Jobs that run as streams over the tables' files and return what they wrote.

Each run uses a fresh folder under the session's checkpoint root for its
checkpoint and output, and is started twice: the second start resumes from the
checkpoint and must add nothing, which is the restart guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.market import REPORT_BODY, alert_text, report_lines
from tidemark.plans.purchases import MONTH_RUNNING_AGGREGATES_SQL
from tidemark.session import run_folder
from tidemark.sources import small_files
from tidemark.sources.tables import SCHEMAS, table_path
from tidemark.streaming import jobs, staff, trades
from tidemark.streaming.outputs import read_parts


def _source(data_dir: str, table: str) -> str:
    # A glob takes the table whether it is stored as one file or as a folder of files.
    return table_path(data_dir, table)[:-1] + "[t]"


def line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines landed into a table once each, across a stop and a restart."""
    run = run_folder(spark, "line_ingest")
    for _ in range(2):
        jobs.ingest_lines(spark, _source(data_dir, "landing_lines"), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select("seq", "feed", "arrival_ts", "line")


def buffered_sink(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Every keyed-feed row delivered in files of at most ``threshold`` rows, read back."""
    run = run_folder(spark, "buffered_sink")
    for _ in range(2):
        jobs.buffered_sink_stream(spark, _source(data_dir, "number_pairs"), f"{run}/out", f"{run}/checkpoint", threshold)
    mounted = small_files.mounted_folder(spark, f"{run}/out")
    if mounted:
        return small_files.read_small_files(spark, mounted, SCHEMAS["number_pairs"])
    return spark.read.parquet(f"{run}/out").select("seq", "key", "value", "event_ms", "arrival_ts")


def month_running_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four labelled updates of the month's figures after every purchase, from the stream's update table."""
    run = run_folder(spark, "month_running_updates")
    for _ in range(2):
        jobs.month_running_stream(spark, _source(data_dir, "purchases"), f"{run}/table", f"{run}/checkpoint")
    figures = {
        "Sum": ("running_sum", None),
        "Minimum": ("running_min", None),
        "Min By": ("running_min", "min_by_seq"),
        "Max By": ("running_max", "max_by_seq"),
    }
    updates = [
        F.struct(
            F.lit(label).alias("label"),
            F.col(value).cast("bigint").alias("value"),
            (F.col(holder) if holder else F.lit(None)).cast("bigint").alias("from_seq"),
        )
        for label, (value, holder) in figures.items()
    ]
    table = jobs.latest_rows(spark, f"{run}/table", ["seq"]).drop("label")
    each = table.select("seq", "month", F.inline(F.array(*updates)))
    return each.select("seq", "label", "month", "value", "from_seq")


def minute_report_updates(spark: SparkSession, data_dir: str, batch_size: int = 5000) -> DataFrame:
    """The one-minute report of streamed trades, whose lateness is judged ``batch_size`` trades at a time."""
    run = run_folder(spark, "minute_report_updates")
    for _ in range(2):
        trades.minute_report_stream(spark, _source(data_dir, "trades"), f"{run}/out", f"{run}/checkpoint", batch_size)
    return read_parts(spark, f"{run}/out/report/table")


def live_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report lines and alert lines that the trade analysis writes about the live feed's raw lines."""
    run = run_folder(spark, "live_trade_lines")
    for _ in range(2):
        trades.trade_analysis_stream(spark, _source(data_dir, "live_lines"), f"{run}/out", f"{run}/checkpoint")
    report, alert = (
        render(read_parts(spark, f"{run}/out/{name}/table")).select(F.lit(name).alias("output"), "window_start", "line")
        for name, render in (("report", report_lines), ("alert", alert_text))
    )
    return report.unionByName(alert)


def live_large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-move alerts of the live feed's raw trade lines, from the stream that writes their sentences."""
    run = run_folder(spark, "live_large_moves")
    for _ in range(2):
        trades.trade_analysis_stream(spark, _source(data_dir, "live_lines"), f"{run}/out", f"{run}/checkpoint", outputs="alert")
    return read_parts(spark, f"{run}/out/alert/table")


def live_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running headcounts of the live feed's raw staff lines, from the stream that keeps the department table."""
    run = run_folder(spark, "live_headcounts")
    for _ in range(2):
        staff.live_headcount_stream(spark, _source(data_dir, "live_lines"), f"{run}/out", f"{run}/checkpoint")
    return read_parts(spark, f"{run}/out/rows").select("seq", "department_id", "headcount", "line")


def staff_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's latest staff record and since when they have resigned, from the live feed's raw lines."""
    run = run_folder(spark, "staff_register")
    for _ in range(2):
        staff.staff_register_stream(spark, _source(data_dir, "live_lines"), f"{run}/out", f"{run}/checkpoint")
    return staff.read_staff_register(spark, f"{run}/out")


def ordered_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per department from two streamed feeds, where a resignation removes only later staff rows."""
    run = run_folder(spark, "ordered_headcounts")
    sources = [_source(data_dir, table) for table in ("employees", "resignations")]
    for _ in range(2):
        staff.exclude_ordered_stream(spark, sources[0], f"{run}/out", f"{run}/checkpoint", exclusions=sources[1])
    return read_parts(spark, f"{run}/out/table").groupBy("department_id").agg(F.count(F.lit(1)).alias("headcount"))


def month_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of each month in sessions of arrival time, from the stream's update table."""
    run = run_folder(spark, "month_sessions")
    for _ in range(2):
        jobs.month_sessions_stream(spark, _source(data_dir, "purchases"), f"{run}/table", f"{run}/checkpoint")
    table = jobs.latest_rows(spark, f"{run}/table", ["month", "session_start"])
    return table.select("month", "session_start", "session_end", "total", "purchases", "mean")


# Plain SQL (DuckDB dialect) stating what the stream's update table holds. Used by the tests.
MONTH_RUNNING_UPDATES_SQL = f"""
WITH figures AS (
  SELECT r.*, p.amount AS running_max
  FROM ({MONTH_RUNNING_AGGREGATES_SQL}) r LEFT JOIN purchases p ON p.seq = r.max_by_seq
)
SELECT seq, 'Sum' AS label, month, running_sum AS value, NULL AS from_seq FROM figures
UNION ALL SELECT seq, 'Minimum', month, running_min, NULL FROM figures
UNION ALL SELECT seq, 'Min By', month, running_min, min_by_seq FROM figures
UNION ALL SELECT seq, 'Max By', month, running_max, max_by_seq FROM figures
"""

# The one-minute report when lateness is judged by earlier batches of 5,000 trades.
MINUTE_REPORT_UPDATES_SQL = """
WITH numbered AS (
  SELECT *, epoch_us(ts) AS t_us, (row_number() OVER (ORDER BY seq) - 1) // 5000 AS part FROM trades
), parts AS (
  SELECT part, max(max(t_us)) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM numbered GROUP BY part
), kept AS (
  SELECT * FROM numbered JOIN parts USING (part) WHERE prior_max IS NULL OR t_us - (t_us % 60000000) + 60000000 > prior_max
)
""" + REPORT_BODY.format(w=60_000_000)
