"""Streams equal batch results, and stopped-and-resumed streams lose and repeat nothing."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators import market
from tidemark.operators.counts import count_batches, count_trigger
from tidemark.operators.text import word_counts
from tidemark.sources import small_files
from tidemark.sources.tables import DOCUMENTS, LANDING_LINES, NUMBER_PAIRS, TRADES
from tidemark.streaming import jobs
from tidemark.streaming import staff as staff_jobs
from tidemark.streaming.outputs import read_parts

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 9, 0, tzinfo=UTC)


def _pairs(spark, start, stop):
    # Made-up keyed numbers for the test: three keys, a hot one, nulls and negatives.
    rows = []
    for seq in range(start, stop):
        key = 1 if seq % 3 else (2 if seq % 2 else 3)
        value = None if seq % 17 == 0 else (seq * 7 % 23) - 5
        rows.append((seq, key, value, 1_772_409_600_000 + seq * 700, T0 + dt.timedelta(seconds=seq)))
    return spark.createDataFrame(rows, NUMBER_PAIRS)


def _land(df, folder, parts):
    # The portion lands as ``parts`` files written one after another, in seq order.
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        piece = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        piece.coalesce(1).write.mode("append").parquet(folder)


def test_count_batches_stream_equals_batch_across_restarts(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    whole = _pairs(spark, 1, 400)
    for lo, hi in [(1, 137), (137, 255), (255, 400)]:
        _land(_pairs(spark, lo, hi), landing, 3)
        jobs.count_batches_stream(spark, landing, out, ck, size=10, members=True, files_per_trigger=1)
    got = spark_rows(spark.read.parquet(out).select("key", "batch", "members", "total"))
    want = spark_rows(count_batches(whole, "key", "value", members=True))
    assert_same_rows(got, want)


def test_micro_batch_rewrites_only_its_own_keys_state(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up keyed numbers for the test: 500 keys, then two keys alone, then all again.
    keys = [range(500), [7, 8], [7], [8], range(500)]
    rows = [(1000 * i + k, k, k + i, 0, T0) for i, some in enumerate(keys) for k in some]
    df = spark.createDataFrame(rows, NUMBER_PAIRS)
    for i in range(len(keys)):
        _land(df.where(F.floor(F.col("seq") / 1000) == i), landing, 1)
        jobs.count_batches_stream(spark, landing, out, ck, size=2)
    assert_same_rows(spark_rows(spark.read.parquet(out).select("key", "batch", "total")), spark_rows(count_batches(df, "key", "value", size=2)))
    written = [len(glob.glob(f"{ck}/carried/totals/{i}/bucket=*")) for i in range(len(keys))]
    assert written[0] > 50 and max(written[1:4]) <= 2


def test_count_trigger_stream_equals_batch(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for lo, hi in [(1, 101), (101, 233)]:
        _land(_pairs(spark, lo, hi), landing, 2)
        jobs.count_trigger_stream(spark, landing, out, ck, every=5)
    got = spark_rows(jobs.latest_rows(spark, out, ["key", "rows"]).drop("mean"))
    want = spark_rows(count_trigger(_pairs(spark, 1, 233), "key", "value"))
    assert_same_rows(got, want)


def test_pair_totals_update_table(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    for lo, hi in [(1, 90), (90, 200)]:
        _land(_pairs(spark, lo, hi), landing, 2)
        jobs.pair_totals_stream(spark, landing, table, ck)
    got = spark_rows(jobs.latest_rows(spark, table, ["key"]).select("key", "total", "rows", "last_seq"))
    want_df = _pairs(spark, 1, 200).groupBy("key").agg(
        F.sum("value").alias("total"), F.count("value").alias("rows"), F.max("seq").alias("last_seq")
    )
    assert_same_rows(got, spark_rows(want_df))


def test_word_count_stream_counts_each_document_once(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    # Made-up documents for the test, with a repeat and a null text.
    batches = [
        [(1, "Été, a_b don't 42!", "fr", "web", 18), (2, None, "en", "web", 0)],
        [(3, "The the THE, a_b.", "en", "web", 17), (4, "Été, a_b don't 42!", "fr", "web", 18)],
    ]
    all_docs = []
    for docs in batches:
        all_docs += docs
        spark.createDataFrame(docs, DOCUMENTS).coalesce(1).write.mode("append").parquet(landing)
        jobs.word_count_stream(spark, landing, table, ck)
    got = spark_rows(jobs.latest_rows(spark, table, ["word"]).select("word", "count"))
    want = spark_rows(word_counts(spark.createDataFrame(all_docs, DOCUMENTS)))
    assert_same_rows(got, want)
    assert dict(got)["the"] == 3 and dict(got)["a_b"] == 3


def test_buffered_sink_bounds_files_and_keeps_every_row(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _pairs(spark, 1, 26).coalesce(1).write.parquet(landing)
    jobs.buffered_sink_stream(spark, landing, out, ck, threshold=10)
    jobs.buffered_sink_stream(spark, landing, out, ck, threshold=10)
    sizes = sorted(pq.read_metadata(f).num_rows for f in glob.glob(f"{out}/**/*.parquet", recursive=True))
    assert sizes == [5, 10, 10]
    got = spark_rows(spark.read.parquet(out).select("seq", "key", "value", "event_ms", "arrival_ts"))
    assert_same_rows(got, spark_rows(_pairs(spark, 1, 26)))


def test_buffered_sink_shares_one_file_among_tasks(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _pairs(spark, 1, 1008).coalesce(1).write.parquet(landing)
    want = spark_rows(_pairs(spark, 1, 1008))
    jobs.buffered_sink_stream(spark, landing, out, ck, threshold=10)
    files = glob.glob(f"{out}/**/*.parquet", recursive=True)
    assert sorted(pq.read_metadata(f).num_rows for f in files) == [7] + [10] * 100
    assert len({os.path.dirname(f) for f in files}) > 1
    assert_same_rows(spark_rows(small_files.read_small_files(spark, out, NUMBER_PAIRS)), want)
    # A new checkpoint replays the batch, which replaces the one before.
    jobs.buffered_sink_stream(spark, landing, out, f"{ck}2", threshold=10)
    assert_same_rows(spark_rows(spark.read.parquet(out).drop("batch_id")), want)


def test_line_ingest_keeps_lines_byte_for_byte(spark, tmp_path):
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    # Made-up raw lines for the test, with blanks, tabs, case, non-ASCII, empty and repeated lines.
    lines = [(1, "pairs", T0, "3,4"), (2, "employees", T0, " AB12,Renée\t,X,Y,Z "), (3, "pairs", T0, ""),
             (4, "pairs", T0, "3,4"), (5, "trades", T0, "02/01/2024,09:00:05,100.5,10")]
    spark.createDataFrame(lines[:3], LANDING_LINES).write.parquet(landing)
    jobs.ingest_lines(spark, landing, table, ck)
    spark.createDataFrame(lines[3:], LANDING_LINES).write.mode("append").parquet(landing)
    jobs.ingest_lines(spark, landing, table, ck)
    jobs.ingest_lines(spark, landing, table, ck)
    got = spark_rows(spark.read.parquet(table))
    assert_same_rows(got, spark_rows(spark.createDataFrame(lines, LANDING_LINES)))


def test_ordered_exclusion_stream_equals_batch(spark, tmp_path):
    from tidemark.operators.joins import exclude_ordered
    from tidemark.sources.tables import STAFF

    staff_dir, res_dir, out, ck = (str(tmp_path / x) for x in ("staff", "res", "out", "ck"))
    # Made-up staff and resignation feeds for the test, sharing one arrival order.
    staff = [(s, f"ID{s % 7}", "n", "d", "x", f"D{s % 3}") for s in range(1, 60) if s % 5]
    resigned = [(s, f"ID{s % 7}", "n", "d", "x", "D0") for s in range(5, 60, 10)]
    for lo, hi in [(1, 25), (25, 60)]:
        spark.createDataFrame([r for r in staff if lo <= r[0] < hi], STAFF).coalesce(1).write.mode("append").parquet(staff_dir)
        spark.createDataFrame([r for r in resigned if lo <= r[0] < hi], STAFF).coalesce(1).write.mode("append").parquet(res_dir)
        staff_jobs.exclude_ordered_stream(spark, staff_dir, out, ck, exclusions=res_dir)
    want = exclude_ordered(spark.createDataFrame(staff, STAFF), spark.createDataFrame(resigned, STAFF))
    got = read_parts(spark, f"{out}/table").select(*want.columns)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_rows_out_of_order_stop_count_batches(spark, tmp_path):
    landing, out, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    _pairs(spark, 50, 60).coalesce(1).write.parquet(landing)
    jobs.count_batches_stream(spark, landing, out, ck)
    _pairs(spark, 1, 9).coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="arrived after"):
        jobs.count_batches_stream(spark, landing, out, ck)


def test_month_running_stream_equals_batch(spark, tmp_path):
    from tidemark.operators.running import running_extremes
    from tidemark.sources.tables import PURCHASES

    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ck")
    # Made-up purchases for the test, with null amounts and ties.
    rows = [(s, dt.date(2026, 6, 1), ["June", "July", "june"][s % 3], "C", "P", None if s % 11 == 0 else s * 13 % 7,
             T0 + dt.timedelta(seconds=s)) for s in range(1, 80)]
    df = spark.createDataFrame(rows, PURCHASES)
    for lo, hi in [(1, 40), (40, 80)]:
        df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(landing)
        jobs.month_running_stream(spark, landing, table, ck)
    got = jobs.latest_rows(spark, table, ["seq"]).drop("label")
    want = running_extremes(df.select("seq", "month", "amount"), "month", "amount")
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_month_windows_and_sessions_streams(spark, tmp_path):
    from tidemark.operators.windows import sessions, windowed_totals
    from tidemark.sources.tables import PURCHASES

    landing = str(tmp_path / "in")
    # Made-up purchases for the test, arriving in bursts.
    rows = [(s, dt.date(2026, 6, 1), "June" if s % 2 else "July", "C", "P", s % 9,
             T0 + dt.timedelta(milliseconds=50 * s + 1500 * (s // 10))) for s in range(1, 90)]
    df = spark.createDataFrame(rows, PURCHASES)
    df.coalesce(1).write.parquet(landing)
    jobs.month_windows_stream(spark, landing, str(tmp_path / "w"), str(tmp_path / "wck"), slide="1 second")
    aggs = [F.sum("amount").cast("bigint").alias("total"), F.count(F.lit(1)).alias("purchases"),
            (F.sum("amount") / F.count(F.lit(1))).alias("mean")]
    want = windowed_totals(df, ["month"], "arrival_ts", "2 seconds", "1 second", aggs=aggs)
    got = jobs.latest_rows(spark, str(tmp_path / "w"), ["month", "window_start"])
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_sessions_grow_across_micro_batches(spark, tmp_path):
    from tidemark.operators.windows import session_totals
    from tidemark.sources.tables import PURCHASES

    landing, table, ck = (str(tmp_path / n) for n in ("in", "table", "ck"))
    # Made-up purchases for the test: bursts that the cuts between files go through, and a month without a name.
    rows = [(s, dt.date(2026, 6, 1), ["June", "July", None][s % 3], "C", "P", s % 9,
             T0 + dt.timedelta(milliseconds=300 * s + 1100 * (s // 17))) for s in range(1, 120)]
    df = spark.createDataFrame(rows, PURCHASES)
    for lo, hi in [(1, 40), (40, 75), (75, 120)]:
        _land(df.where(F.col("seq").between(lo, hi - 1)), landing, 3)
        jobs.month_sessions_stream(spark, landing, table, ck, files_per_trigger=1)
        want = session_totals(df.where(F.col("seq") < hi), ["month"], "arrival_ts", 1_000_000, "amount", "purchases")
        got = jobs.latest_rows(spark, table, ["month", "session_start"])
        assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def _table_source(table):
    from tests.conftest import data_root

    return f"{data_root()}/sf0.001/{table}.parque[t]"


def test_window_join_stream_equals_batch(spark, tmp_path):
    from tests.conftest import data_root
    from tidemark.plans import people

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.window_join_stream(spark, _table_source("persons"), out, ck, pings=_table_source("locations"))
    want = people.person_location_window_join(spark, f"{data_root()}/sf0.001").select("line")
    assert_same_rows(spark_rows(spark.read.text(out)), spark_rows(want))


def test_month_count_trigger_stream_equals_batch(spark, tmp_path):
    from tests.conftest import data_root
    from tidemark.plans import purchases

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.count_trigger_stream(spark, _table_source("purchases"), out, ck, feed="purchases", key="month", value="amount")
    want = purchases.month_count_trigger(spark, f"{data_root()}/sf0.001")
    got = jobs.latest_rows(spark, out, ["month", "rows"])
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_exact_late_rule_across_micro_batches(spark, tmp_path):
    from tests.conftest import data_root
    from tidemark.sources.tables import read_table

    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    trades = read_table(spark, f"{data_root()}/sf0.001", "trades")
    lo, hi = trades.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // 3 + 1
    for i in range(3):
        part = trades.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.late_split_stream(spark, landing, out, ck)
    want_late = market.late_rows(trades, F.unix_micros("ts"), market.MINUTE)
    got_late = spark.read.parquet(f"{out}/late").drop("batch_id")
    assert want_late.count() > 0
    assert_same_rows(spark_rows(got_late.select(*want_late.columns)), spark_rows(want_late))


def test_late_number_pairs_stream_equals_batch(spark, tmp_path):
    from tests.conftest import data_root
    from tidemark.operators.lateness import ms_micros
    from tidemark.sources.tables import read_table

    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    pairs = read_table(spark, f"{data_root()}/sf0.01", "number_pairs")
    mid = pairs.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    for part in (pairs.where(F.col("seq") < mid), pairs.where(F.col("seq") >= mid)):
        part.coalesce(1).write.mode("append").parquet(landing)
        jobs.late_split_stream(spark, landing, out, ck, table="number_pairs", time_col="event_ms", window_micros=2_000_000)
    want = market.late_rows(pairs, ms_micros("event_ms"), 2_000_000)
    got = spark.read.parquet(f"{out}/late").drop("batch_id")
    assert want.count() > 0
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))
