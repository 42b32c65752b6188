"""Every batch job by name, and how each writes its result when run on its own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import landing, live, market, numbers, people, purchases, staff, streams, text
from tidemark.sources import sinks
from tidemark.sources.landing import split_lines
from tidemark.sources.tables import read_table

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_trades": landing.load_trades,
    "load_purchases": landing.load_purchases,
    "load_employees": landing.load_employees,
    "load_number_pairs": landing.load_number_pairs,
    "raw_trade_minute_report": landing.raw_trade_minute_report,
    "raw_monthly_profit": landing.raw_monthly_profit,
    "raw_count_batch_sum": landing.raw_count_batch_sum,
    "raw_department_headcount": landing.raw_department_headcount,
    "raw_large_move_alerts": live.raw_large_move_alerts,
    "live_trade_analysis": live.live_trade_analysis,
    "live_department_headcount": live.live_department_headcount,
    "month_running_updates": streams.month_running_updates,
    "word_count": text.word_count,
    "tokenize_lines": text.tokenize_lines,
    "approx_word_count": text.approx_word_count,
    "stock_minute_report": market.stock_minute_report,
    "stock_minute_report_as_written": market.stock_minute_report_as_written,
    "large_move_alerts": market.large_move_alerts,
    "large_move_alerts_per_trade": market.large_move_alerts_per_trade,
    "late_trades": market.late_trades,
    "stock_hourly_stats": market.stock_hourly_stats,
    "stock_report_lines": market.stock_report_lines,
    "alert_lines": market.alert_lines,
    "dedupe_trades": market.dedupe_trades,
    "daily_price_bars": market.daily_price_bars,
    "late_trade_corrections": market.late_trade_corrections,
    "price_spikes": market.price_spikes,
    "similar_stocks": market.similar_stocks,
    "watermark_delay_report": market.watermark_delay_report,
    "feed_quality_report": landing.feed_quality_report,
    "stock_running_volume": market.stock_running_volume,
    "stock_running_peak": market.stock_running_peak,
    "trade_volume_tumbling": market.trade_volume_tumbling,
    "trade_volume_sliding": market.trade_volume_sliding,
    "trade_sessions": market.trade_sessions,
    "market_volume_tumbling": market.market_volume_tumbling,
    "trade_price_quantiles": market.trade_price_quantiles,
    "count_batch_sum": numbers.count_batch_sum,
    "count_batch_members": numbers.count_batch_members,
    "count_batch_reduce": numbers.count_batch_reduce,
    "pairs_count_trigger": numbers.pairs_count_trigger,
    "parity_routing": numbers.parity_routing,
    "unkeyed_tumbling_sum": numbers.unkeyed_tumbling_sum,
    "pair_running_totals": numbers.pair_running_totals,
    "pair_tumbling_totals": numbers.pair_tumbling_totals,
    "late_number_pairs": numbers.late_number_pairs,
    "month_running_aggregates": purchases.month_running_aggregates,
    "month_running_aggregates_as_written": purchases.month_running_aggregates_as_written,
    "month_running_average": purchases.month_running_average,
    "month_running_average_as_written": purchases.month_running_average_as_written,
    "monthly_profit_sql": purchases.monthly_profit_sql,
    "monthly_profit_fluent": purchases.monthly_profit_fluent,
    "category_month_profit": purchases.category_month_profit,
    "month_tumbling_totals": purchases.month_tumbling_totals,
    "month_sliding_totals": purchases.month_sliding_totals,
    "month_session_totals": purchases.month_session_totals,
    "month_count_trigger": purchases.month_count_trigger,
    "monthly_best_sellers": purchases.monthly_best_sellers,
    "purchase_daily_totals": purchases.purchase_daily_totals,
    "approx_distinct_products": purchases.approx_distinct_products,
    "month_tumbling_triples_as_written": purchases.month_tumbling_triples_as_written,
    "department_headcount": staff.department_headcount,
    "department_headcount_running": staff.department_headcount_running,
    "department_headcount_ordered": staff.department_headcount_ordered,
    "exclude_resigned": staff.exclude_resigned,
    "exclude_resigned_ordered": staff.exclude_resigned_ordered,
    "department_distinct_headcount": staff.department_distinct_headcount,
    "approx_department_distinct_headcount": staff.approx_department_distinct_headcount,
    "person_location_window_join": people.person_location_window_join,
    "person_location_join": people.person_location_join,
    "location_flows": people.location_flows,
    "staff_register": streams.staff_register,
    "line_ingest": streams.line_ingest,
    "buffered_sink": streams.buffered_sink,
}


def _parquet(spark: SparkSession, df: DataFrame, out: str) -> None:
    df.write.mode("overwrite").parquet(out)


def _report(spark: SparkSession, df: DataFrame, out: str) -> None:
    _parquet(spark, df, f"{out}/table")
    sinks.write_text_lines(market.report_lines(df), f"{out}/lines")


def _alerts(spark: SparkSession, df: DataFrame, out: str) -> None:
    _parquet(spark, df, f"{out}/table")
    sinks.write_text_lines(market.alert_text(df), f"{out}/lines")


def _headcount(spark: SparkSession, df: DataFrame, out: str) -> None:
    sinks.write_text_lines(df, f"{out}/lines")
    sinks.upsert_batch(df.select("department_id", "headcount"), 0, f"{out}/table")


def _routed(spark: SparkSession, df: DataFrame, out: str) -> None:
    # One folder per label: label=even and label=odd.
    df.write.mode("overwrite").partitionBy("label").parquet(out)


def _row_lines(spark: SparkSession, df: DataFrame, out: str) -> None:
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns])
    sinks.write_text_lines(df.select(line.alias("line")), out)


def _quarantine(spark: SparkSession, df: DataFrame, out: str) -> None:
    _parquet(spark, df, f"{out}/quarantine")


def _csv_table(spark: SparkSession, df: DataFrame, out: str) -> None:
    sinks.insert_into_csv_table(spark, df, "result_sink", "month STRING, sum BIGINT", out)


WRITERS: dict[str, Callable[[SparkSession, DataFrame, str], None]] = {
    "stock_minute_report": _report,
    "raw_trade_minute_report": _report,
    "large_move_alerts": _alerts,
    "raw_large_move_alerts": _alerts,
    "department_headcount": _headcount,
    "raw_department_headcount": _headcount,
    "parity_routing": _routed,
    "monthly_profit_sql": _row_lines,
    "raw_monthly_profit": _row_lines,
    "count_batch_sum": _row_lines,
    "count_batch_members": _row_lines,
    "count_batch_reduce": _row_lines,
    "raw_count_batch_sum": _row_lines,
    "monthly_profit_fluent": _csv_table,
    "price_spikes": _quarantine,
}


# Jobs that start from raw lines set the bad lines of their feed aside: its table and name.
RAW_FEEDS = {
    "raw_trade_minute_report": ("landing_lines", "trades"),
    "raw_monthly_profit": ("landing_lines", "purchases"),
    "raw_count_batch_sum": ("landing_lines", "pairs"),
    "raw_department_headcount": ("landing_lines", "employees"),
    "raw_large_move_alerts": ("live_lines", "trades"),
}


def write_result(spark: SparkSession, name: str, df: DataFrame, out: str, data_dir: str | None = None) -> None:
    """Write job ``name``'s result to ``out`` in that job's output form (Parquet by default).

    Jobs over raw lines write their result under ``out/result`` and the feed's bad
    lines (seq, feed, line) under ``out/quarantine`` when ``data_dir`` is given.
    """
    writer = WRITERS.get(name, _parquet)
    if name in RAW_FEEDS and data_dir is not None:
        writer(spark, df, f"{out}/result")
        table, feed = RAW_FEEDS[name]
        _, bad = split_lines(read_table(spark, data_dir, table), feed)
        bad.write.mode("overwrite").parquet(f"{out}/quarantine")
        return
    writer(spark, df, out)
