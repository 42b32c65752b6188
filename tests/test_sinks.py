"""Writers round-trip their rows exactly."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tidemark.plans.catalog import write_result
from tidemark.sources import sinks


def test_text_lines_round_trip(spark, tmp_path):
    # Made-up lines for the test, including blanks, tabs and non-ASCII text.
    lines = [(" a,b ",), ("Renée\t42",), ("x",), ("x",)]
    df = spark.createDataFrame(lines, "line STRING")
    sinks.write_text_lines(df, str(tmp_path / "t"))
    assert_same_rows(spark_rows(sinks.read_text_lines(spark, str(tmp_path / "t"))), lines)


def test_declared_csv_table(spark, tmp_path):
    df = spark.createDataFrame([("June", 339), ("July", 859)], "m STRING, s BIGINT")
    sinks.insert_into_csv_table(spark, df, "profit_sink", "month STRING, sum BIGINT", str(tmp_path / "c"))
    got = spark_rows(spark.table("profit_sink"))
    assert_same_rows(got, [("June", 339), ("July", 859)])


def test_update_table_keeps_latest_row(spark, tmp_path):
    path = str(tmp_path / "u")
    sinks.upsert_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k STRING, n BIGINT"), 0, path)
    sinks.upsert_batch(spark.createDataFrame([("a", 3)], "k STRING, n BIGINT"), 1, path)
    # A replayed batch replaces its earlier attempt.
    sinks.upsert_batch(spark.createDataFrame([("a", 2)], "k STRING, n BIGINT"), 1, path)
    got = spark_rows(sinks.read_update_table(spark, path, ["k"]).select("k", "n"))
    assert_same_rows(got, [("a", 2), ("b", 1)])


def test_parity_routing_writes_two_folders(spark, tmp_path):
    df = spark.createDataFrame([(1, 3, "odd"), (2, -4, "even")], "seq BIGINT, value BIGINT, label STRING")
    write_result(spark, "parity_routing", df, str(tmp_path / "p"))
    even = spark.read.parquet(str(tmp_path / "p" / "label=even"))
    odd = spark.read.parquet(str(tmp_path / "p" / "label=odd"))
    assert [r.value for r in even.collect()] == [-4] and [r.value for r in odd.collect()] == [3]


def test_bounded_files(spark, tmp_path):
    rows = [(i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)) for i in range(25)]
    df = spark.createDataFrame(rows, "seq BIGINT, ts TIMESTAMP").coalesce(1)
    sinks.write_bounded_files(df, str(tmp_path / "b"), threshold=10)
    counts = spark.read.parquet(str(tmp_path / "b")).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in counts) == [5, 10, 10]


def test_update_table_stays_small(spark, tmp_path):
    path, rows = str(tmp_path / "t"), {}
    table = sinks.UpdateTable(path, ["k"], merge_every=4)
    for batch in range(14):
        # Made-up updates of seven keys, one of them by a later object, as after a restart.
        table = sinks.UpdateTable(path, ["k"], merge_every=4) if batch == 6 else table
        new = {f"k{(batch * n) % 7}": batch for n in (1, 2)}
        rows |= new
        table.upsert(spark.createDataFrame(list(new.items()), "k STRING, n BIGINT"), batch)
        assert dict(spark_rows(sinks.read_update_table(spark, path, ["k"]).select("k", "n"))) == rows
    parts = sinks.written_parts(spark, path, "batch_id=")
    assert [p for p in parts if p >= 6] == [8, 9, 10, 11, 12, 13] and sinks.written_parts(spark, f"{path}/_merged")[-2:] == [7, 11]
