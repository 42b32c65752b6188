"""Streamed headcounts equal the batch job, whichever feed's portion lands first."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck, duck_rows, spark_rows
from tidemark.plans import live
from tidemark.sources.tables import STAFF, read_table
from tidemark.streaming import jobs, staff
from tidemark.streaming.outputs import read_line_parts, read_parts


def _checked(spark, out, lines):
    want = live.headcounts(lines)
    got = read_parts(spark, f"{out}/rows")
    assert_same_rows(spark_rows(got.select(want.columns)), spark_rows(want))
    assert_same_rows(spark_rows(read_line_parts(spark, f"{out}/lines")), spark_rows(want.select("line")))
    latest = want.groupBy("department_id").agg(F.max("headcount").alias("headcount"))
    table = jobs.latest_rows(spark, f"{out}/table", ["department_id"])
    assert_same_rows(spark_rows(table.select(latest.columns)), spark_rows(latest))


@pytest.mark.parametrize("first", ["employees", "resignations"])
def test_headcounts_wait_for_the_slower_feed(spark, tmp_path, first):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    lines = read_table(spark, f"{data_root()}/sf0.001", "live_lines").where("feed != 'trades'")
    half = lines.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    feeds = {name: (lines.where(F.col("feed") == name), str(tmp_path / name)) for name in ("employees", "resignations")}
    second = "resignations" if first == "employees" else "employees"
    for _, folder in feeds.values():
        lines.limit(0).write.parquet(folder)
    landed = None
    for name, early in ((first, True), (second, True), (second, False), (first, False)):
        rows, folder = feeds[name]
        part = rows.where(F.col("seq") <= half if early else F.col("seq") > half)
        part.coalesce(1).write.mode("append").parquet(folder)
        landed = part if landed is None else landed.unionByName(part)
        staff.live_headcount_stream(spark, feeds["employees"][1], out, ck, exclusions=feeds["resignations"][1])
        _checked(spark, out, landed)


def test_headcounts_of_one_folder_with_both_feeds(spark, tmp_path):
    source, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    lines = read_table(spark, f"{data_root()}/sf0.01", "live_lines")
    lines.repartitionByRange(3, "seq").sortWithinPartitions("seq").write.parquet(source)
    staff.live_headcount_stream(spark, source, out, ck)
    _checked(spark, out, lines)
    bad = read_parts(spark, f"{out}/quarantine")
    assert bad.count() and {r.feed for r in bad.select("feed").distinct().collect()} <= {"employees", "resignations"}


def test_rows_behind_their_own_feed_stop_the_stream(spark, tmp_path):
    rows, gone, out, ck = (str(tmp_path / n) for n in ("rows", "gone", "out", "ck"))
    # Made-up staff rows: an earlier one of the same feed lands in a second run.
    spark.createDataFrame([(10, "A", "n", "d", "x", "D")], STAFF).write.parquet(rows)
    spark.createDataFrame([], STAFF).write.parquet(gone)
    staff.exclude_ordered_stream(spark, rows, out, ck, exclusions=gone)
    spark.createDataFrame([(5, "B", "n", "d", "x", "D")], STAFF).write.mode("append").parquet(rows)
    with pytest.raises(Exception, match="arrived after"):
        staff.exclude_ordered_stream(spark, rows, out, ck, exclusions=gone)


def test_register_is_the_same_for_any_portions(spark, tmp_path):
    source, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    lines = read_table(spark, f"{data_root()}/sf0.001", "live_lines").where("feed != 'trades'")
    lines.limit(0).write.parquet(source)
    # Later lines land first in part, in several runs of several micro-batches each.
    for part in (2, 0, 1):
        lines.where(F.col("seq") % 3 == part).repartition(7).write.mode("append").parquet(source)
        staff.staff_register_stream(spark, source, out, ck, files_per_trigger=1)
    want = duck_rows(duck(f"{data_root()}/sf0.001"), live.STAFF_REGISTER_SQL)
    assert_same_rows(spark_rows(staff.read_staff_register(spark, out)), want)
