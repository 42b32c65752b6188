"""Small hand-built inputs with exact expected results, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import double_text, timestamp_text
from tidemark.operators import market
from tidemark.operators.counts import count_batches, count_trigger
from tidemark.operators.joins import exclude, exclude_ordered
from tidemark.operators.running import running_ratio_as_written
from tidemark.operators.text import tokens
from tidemark.operators.windows import sessions, windowed_totals
from tidemark.plans.numbers import route_parity

UTC = dt.timezone.utc

# Made-up trades for the test: one stock on one morning, with a late row last.
TRADES = [
    (1, "09:00:05", 100.0, 10),
    (2, "09:00:40", 104.0, 40),
    (3, "09:01:10", 102.0, 20),
    (4, "09:03:00", 110.0, 50),
    (5, "09:05:00", 99.0, 25),
    (6, "09:05:30", 111.0, 5),
    (7, "09:10:00", 120.0, 0),
    (8, "09:10:20", 118.0, 0),
    (9, "09:11:00", 120.0, 30),
    (10, "09:04:59", 500.0, 99),
]


def _ts(clock):
    h, m, s = map(int, clock.split(":"))
    return dt.datetime(2024, 1, 2, h, m, s, tzinfo=UTC)


@pytest.fixture()
def trades(spark):
    rows = [(seq, "S", _ts(c), p, v, _ts(c)) for seq, c, p, v in TRADES]
    return spark.createDataFrame(
        rows, "seq BIGINT, stock STRING, ts TIMESTAMP, price DOUBLE, volume INT, arrival_ts TIMESTAMP"
    )


def test_minute_report(trades):
    got = market.minute_report(trades).orderBy("window_start").collect()
    want = [
        ("09:00:05", "09:00:40", 104.0, 100.0, 40, 10, 0.0, 0.0),
        ("09:01:10", "09:01:10", 102.0, 102.0, 20, 20, -1.9231, -50.0),
        ("09:03:00", "09:03:00", 110.0, 110.0, 50, 50, 7.8431, 150.0),
        ("09:05:00", "09:05:30", 111.0, 99.0, 25, 5, 0.9091, -50.0),
        ("09:10:00", "09:10:20", 120.0, 118.0, 0, 0, 8.1081, -100.0),
        ("09:11:00", "09:11:00", 120.0, 120.0, 30, 30, 0.0, None),
    ]
    assert len(got) == len(want)
    for r, w in zip(got, want):
        assert r.first_ts.strftime("%H:%M:%S") == w[0]
        assert r.last_ts.strftime("%H:%M:%S") == w[1]
        assert (r.max_price, r.min_price, r.max_volume, r.min_volume) == w[2:6]
        assert r.price_change == pytest.approx(w[6], abs=1e-4)
        assert (r.volume_change is None and w[7] is None) or r.volume_change == pytest.approx(w[7])


def test_minute_report_as_written_divides_by_zero(trades):
    rows = market.minute_report_as_written(trades).orderBy("first_ts").collect()
    assert rows[-1].volume_change == float("inf")


def test_large_moves_per_window(trades):
    rows = market.large_moves(trades).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.ts.strftime("%H:%M:%S") == "09:10:00"
    assert r.change == pytest.approx(8.1081, abs=1e-4)
    assert (r.previous_max, r.current_max) == (111.0, 120.0)


def test_large_moves_per_trade(trades):
    rows = market.large_moves_per_trade(trades).orderBy("seq").collect()
    assert [r.seq for r in rows] == [5, 7, 8, 9]
    assert rows[0].change == pytest.approx(-10.0)
    assert (rows[0].previous_max, rows[0].current_max) == (110.0, 99.0)
    for r in rows[1:]:
        assert r.ts.strftime("%H:%M:%S") == "09:10:00"
        assert (r.previous_max, r.current_max) == (111.0, 120.0)


def test_late_row_is_dropped(trades):
    late = market.late_rows(trades, F.unix_micros("ts"), market.MINUTE).collect()
    assert [r.seq for r in late] == [10]


def test_tokens_split_at_non_ascii(spark):
    docs = spark.createDataFrame([(1, "Été, a_b don't 42!"), (2, None)], "doc_id BIGINT, text STRING")
    got = [(r.position, r.word) for r in tokens(docs).orderBy("position").collect()]
    assert got == [(1, "t"), (2, "a_b"), (3, "don"), (4, "t"), (5, "42")]


def test_parity_of_negative_numbers(spark):
    df = spark.createDataFrame([(1, -3), (2, -4), (3, None), (4, 0)], "seq BIGINT, value BIGINT")
    got = {r.seq: r.label for r in route_parity(df).collect()}
    assert got == {1: "odd", 2: "even", 4: "even"}


def test_sliding_windows_hold_each_row_twice(spark):
    df = spark.createDataFrame([(0,), (1000,), (2000,)], "ms BIGINT").withColumn("t", F.timestamp_millis("ms"))
    out = windowed_totals(df, [], "t", "2 seconds", "1 second", aggs=[F.count(F.lit(1)).alias("n")])
    got = sorted((int(r.window_start.timestamp() * 1000), r.n) for r in out.collect())
    assert got == [(-1000, 1), (0, 2), (1000, 2), (2000, 1)]


def test_session_gap_is_inclusive(spark):
    df = spark.createDataFrame([("k", 0), ("k", 1000), ("k", 2001)], "k STRING, ms BIGINT").withColumn(
        "t", F.timestamp_millis("ms")
    )
    out = sessions(df, ["k"], "t", 1_000_000, [F.count(F.lit(1)).alias("n")])
    got = sorted(
        (int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000), r.n) for r in out.collect()
    )
    assert got == [(0, 2000, 2), (2001, 3001, 1)]


def test_short_tail_gives_no_batch(spark):
    df = spark.createDataFrame([(i, 1, i) for i in range(1, 10)], "seq BIGINT, key BIGINT, value BIGINT")
    assert count_batches(df, "key", "value").count() == 0


def test_number_pair_batches(spark):
    rows = [(i, i % 2 + 1, i) for i in range(100)]
    df = spark.createDataFrame(rows, "seq BIGINT, key BIGINT, value BIGINT")
    got = {(r.key, r.batch): r.total for r in count_batches(df, "key", "value").collect()}
    assert [got[(1, b)] for b in range(1, 6)] == [90, 290, 490, 690, 890]
    assert [got[(2, b)] for b in range(1, 6)] == [100, 300, 500, 700, 900]
    members = count_batches(df, "key", "value", members=True).where("key = 1 AND batch = 1").first()
    assert members.members == " 0 2 4 6 8 10 12 14 16 18"


def test_count_trigger_and_average_as_written(spark):
    amounts = [12, 10, 38, 41, 39, 14, 41, 20, 17, 23]
    df = spark.createDataFrame([(i + 1, "June", a) for i, a in enumerate(amounts)], "seq BIGINT, month STRING, amount INT")
    fired = sorted((r.rows, r.total) for r in count_trigger(df, "month", "amount").collect())
    assert fired == [(5, 140), (10, 255)]
    ratios = [r.ratio for r in running_ratio_as_written(df, "month", "amount").orderBy("seq").collect()]
    assert ratios[0] == float("inf")
    assert ratios[1] == pytest.approx(0.2)
    assert ratios[2] == pytest.approx(0.15384615)


def test_ordered_exclusion_keeps_rows_before_resignation(spark):
    staff = spark.createDataFrame([(1, "A1"), (3, "A1"), (4, "B2")], "seq BIGINT, id STRING")
    resigned = spark.createDataFrame([(2, "A1")], "seq BIGINT, id STRING")
    assert sorted(r.seq for r in exclude_ordered(staff, resigned).collect()) == [1, 4]
    assert sorted(r.seq for r in exclude(staff, resigned).collect()) == [4]


def test_double_text_layouts(spark):
    cases = {
        104.0: "104.0", -1.9230769230769231: "-1.9230769230769231", 1.0e7: "1.0E7", 9999999.999999998: "9999999.999999998",
        0.001: "0.001", 0.00099: "9.9E-4", 1e23: "1.0E23", -0.0: "-0.0", 1.7976931348623157e308: "1.7976931348623157E308",
        float("inf"): "Infinity", float("-inf"): "-Infinity", float("nan"): "NaN", None: "null",
    }
    rows = spark.createDataFrame([(v,) for v in cases], "v DOUBLE").select(double_text(F.col("v"))).collect()
    assert [r[0] for r in rows] == list(cases.values())


def test_timestamp_text(spark):
    rows = [
        (dt.datetime(2024, 1, 2, 9, 10, 0, tzinfo=UTC),),
        (dt.datetime(2024, 1, 2, 9, 10, 5, tzinfo=UTC),),
        (dt.datetime(2024, 1, 2, 9, 10, 0, 120000, tzinfo=UTC),),
        (dt.datetime(2024, 1, 2, 9, 10, 5, 123456, tzinfo=UTC),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "ts TIMESTAMP")
    got = [r.t for r in df.select(timestamp_text(F.col("ts")).alias("t")).collect()]
    assert got == ["2024-01-02T09:10", "2024-01-02T09:10:05", "2024-01-02T09:10:00.120", "2024-01-02T09:10:05.123456", "null"]


def test_double_text_column(spark):
    df = spark.createDataFrame([(1.0e7,), (None,), (-0.5,)], "d DOUBLE")
    assert [r.t for r in df.select(double_text(F.col("d")).alias("t")).collect()] == ["1.0E7", "null", "-0.5"]


# Made-up raw feed lines for the test, good and damaged.
LINES = [
    (1, "trades", "02/01/2024,09:00:05,100.5,10"),
    (2, "trades", "31/06/2024,09:00:05,100.5,10"),
    (3, "trades", "02/01/2024,24:00:05,100.5,10"),
    (4, "trades", "02/01/2024,09:00:05, 100.5 ,10,extra"),
    (5, "trades", "02/01/2024,09:00:05,100.5, 10"),
    (6, "trades", "02/01/2024,09:00:05,100.5,2147483648"),
    (7, "pairs", "3,32898,,"),
    (8, "pairs", "19"),
    (9, "pairs", "17,4448O"),
    (10, "purchases", "29-02-2024,February,Category5 ,Bat,12"),
    (11, "purchases", " 22-11-2026 , November,Category9,Rendor,3\t"),
    (12, "employees", "AB12,Renée ,Dev,Ops"),
    (13, "employees", "AB12,Renée ,Dev,Ops,X1,more"),
    (14, "trades", ""),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(
        [(s, f, dt.datetime(2024, 1, 1, tzinfo=UTC), line) for s, f, line in LINES],
        "seq BIGINT, feed STRING, arrival_ts TIMESTAMP, line STRING",
    )
