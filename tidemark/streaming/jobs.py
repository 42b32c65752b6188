"""Streaming jobs. Each reads a replayable folder as a file stream, keeps its
progress in a checkpoint folder and writes through an exactly-once sink, so it
can be stopped at any point and started again with the same arguments.

``trigger="available"`` processes what has landed and stops (a restartable batch
run); ``trigger="continuous"`` keeps polling every ``interval``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.counts import complete_batches, count_trigger, started_batches
from tidemark.operators.lateness import mark_late
from tidemark.operators.market import MINUTE
from tidemark.operators.running import running_figures
from tidemark.operators.scan import Running
from tidemark.sources.landing import split_lines
from tidemark.operators.text import word_counts
from tidemark.operators.windows import session_totals
from tidemark.session import prepare, use_rocksdb_state
from tidemark.sources import sinks, small_files
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import staff, text_files, trades
from tidemark.streaming.carried import Carried, OutOfOrderError
from tidemark.streaming.outputs import write_part


def read_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` found under ``source`` (a file, folder or glob)."""
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _start(writer, trigger: str, interval: str) -> StreamingQuery:
    if trigger == "available":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval).start()


def _run(writer, trigger: str, interval: str) -> StreamingQuery:
    query = _start(writer, trigger, interval)
    if trigger == "available":
        query.awaitTermination()
    return query


def ingest_lines(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Land raw feed lines into a Parquet table, each input row exactly once, unchanged."""
    lines = read_stream(spark, source, "landing_lines", files_per_trigger)
    writer = lines.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def count_batches_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    size: int = 10,
    members: bool = False,
    files_per_trigger: int | None = None,
    as_lines: bool = False,
    reducer: Callable[[Column], Column] = F.sum,
    quarantine: str = "",
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Per key, each complete batch of ``size`` values folded by ``reducer``, written once to ``output``:
    Parquet rows, or with ``as_lines`` comma-separated text lines.

    The open batch of each key is carried from one micro-batch to the next inside the
    checkpoint, so a stop in the middle of a batch loses and repeats nothing. With ``quarantine`` the source
    holds raw landing lines, whose bad ones go there.
    """
    pairs = read_stream(spark, source, "landing_lines" if quarantine else "number_pairs", files_per_trigger)
    state = Carried(f"{checkpoint}/carried")

    def write(batch: DataFrame, batch_id: int) -> None:
        if quarantine:
            batch, bad = split_lines(batch, "pairs")
            write_part(bad, quarantine, batch_id)
        rows = batch.select("seq", "key", "value").where(F.col("value").isNotNull()).persist()
        numbered = state.at(batch_id).scan(rows, ["key"], "seq", [Running("n", "count", F.lit(1))])
        waiting = state.read_buckets(batch.sparkSession, "open", numbered.schema, state.touched)
        started = started_batches(waiting.unionByName(numbered), "key", "value", "seq", size, reducer, rows=True).persist()
        done = complete_batches(started, "key", "value", size, members)
        if as_lines:
            line = F.concat_ws(",", *[F.col(c).cast("string") for c in done.columns])
            sinks.write_text_lines(done.select(line.alias("line")), f"{output}/batch_id={batch_id}")
        else:
            done.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        still_open = started.where(F.col("values") < size).select("key", F.inline("rows"))
        state.write_buckets(still_open.select(numbered.columns), "open", "key", state.touched)
        started.unpersist()
        rows.unpersist()

    writer = pairs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def count_trigger_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    every: int = 5,
    feed: str = "number_pairs",
    key: str = "key",
    value: str = "value",
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Per key, on every ``every``-th non-null value, the count, sum and mean since the start, each
    written to an update table keyed by ``key`` and ``rows``.

    Works on any feed with a ``seq`` column: number pairs by key, purchases by month
    (``feed="purchases", key="month", value="amount"``).
    """
    rows = read_stream(spark, source, feed, files_per_trigger).select("seq", key, value)
    state = Carried(f"{checkpoint}/carried")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fired = count_trigger(batch, key, value, every=every, scan=state.at(batch_id).scan)
        sinks.upsert_batch(fired.withColumn("mean", F.col("total") / F.col("rows")), batch_id, table)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def update_table_stream(
    aggregated: DataFrame,
    table: str,
    checkpoint: str,
    keys: list[str],
    label: str | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Upsert the rows an aggregation changed in each micro-batch into an update table with one row for each of ``keys``."""
    use_rocksdb_state(aggregated.sparkSession)
    kept = sinks.UpdateTable(table, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept.upsert(batch, batch_id, label)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def word_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Word counts over streamed documents, kept current per word in an update table."""
    docs = read_stream(spark, source, "documents").select("text")
    return update_table_stream(word_counts(docs), table, checkpoint, ["word"], **kw)


def pair_totals_stream(spark: SparkSession, source: str, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running total, value count and last seq per key, upserted each micro-batch."""
    pairs = read_stream(spark, source, "number_pairs")
    totals = pairs.groupBy("key").agg(
        F.sum("value").cast("bigint").alias("total"), F.count("value").alias("rows"), F.max("seq").alias("last_seq")
    )
    return update_table_stream(totals, table, checkpoint, ["key"], **kw)


def windowed_sum_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, size: str = "2 seconds", **kw
) -> StreamingQuery:
    """Row count and value sum of all keys per event-time window, upserted each micro-batch."""
    pairs = read_stream(spark, source, "number_pairs").withColumn("event_ts", F.timestamp_millis("event_ms"))
    sums = pairs.groupBy(F.window("event_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("value").cast("bigint").alias("total")
    )
    out = sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "total")
    return update_table_stream(out, table, checkpoint, ["window_start"], **kw)


def buffered_sink_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    threshold: int = 10,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Deliver every row to ``output`` in files of at most ``threshold`` rows, short tails included.

    Each micro-batch is written under its batch id, replacing an earlier attempt of
    the same batch, so replays after a restart deliver every row exactly once.
    """
    pairs = read_stream(spark, source, "number_pairs")
    mounted = small_files.mounted_folder(spark, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{mounted or output}/batch_id={batch_id}"
        if mounted and not os.path.exists(folder):
            small_files.write_small_files(batch, folder, threshold)
        else:
            sinks.write_bounded_files(batch, folder, threshold)

    writer = pairs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def month_running_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    label: str = "running",
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """After every purchase, the month's running sum, count, mean, minimum and maximum and the rows that
    hold them, each update written with its label to an update table keyed by seq."""
    buys = read_stream(spark, source, "purchases", files_per_trigger).select("seq", "month", "amount")
    state = Carried(f"{checkpoint}/carried")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sinks.upsert_batch(running_figures(batch, "month", "amount", scan=state.at(batch_id).scan), batch_id, table, label)
        batch.unpersist()

    writer = buys.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def month_windows_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    size: str = "2 seconds",
    slide: str | None = None,
    delay: str | None = None,
    **kw,
) -> StreamingQuery:
    """Per month: sum, count and mean of amount in arrival-time windows, upserted each micro-batch.

    With ``delay``, windows that ended so long before the latest purchase leave the state, and purchases for them are dropped.
    """
    buys = read_stream(spark, source, "purchases").where(F.col("amount").isNotNull())
    buys = buys.withWatermark("arrival_ts", delay) if delay else buys
    w = F.window("arrival_ts", size, slide) if slide else F.window("arrival_ts", size)
    totals = buys.groupBy("month", w.alias("w")).agg(
        F.sum("amount").cast("bigint").alias("total"), F.count(F.lit(1)).alias("purchases")
    )
    out = totals.select(
        "month",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "total",
        "purchases",
        (F.col("total") / F.col("purchases")).alias("mean"),
    )
    return update_table_stream(out, table, checkpoint, ["month", "window_start"], **kw)


def month_sessions_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    gap_seconds: int = 1,
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Per month: sum, count and mean of amount in sessions of arrival time, in an update table by month and start.

    A session is there from its first purchase on and grows until ``gap_seconds`` pass without one. Open sessions are carried from one
    micro-batch to the next. Files have to land in the order of ``arrival_ts``.
    """
    buys = read_stream(spark, source, "purchases", files_per_trigger).select("month", "amount", "arrival_ts")
    state, kept = Carried(f"{checkpoint}/sessions"), sinks.UpdateTable(table, ["month", "session_start"])
    gap = gap_seconds * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("amount").isNotNull()).persist()
        new = session_totals(batch, ["month"], "arrival_ts", gap, "amount", "purchases")
        before = state.at(batch_id).read(batch.sparkSession, "open", new.schema)
        reached = F.timestamp_micros(F.unix_micros(F.max("session_end")) - gap)
        (first,), (last,) = batch.agg(F.min("arrival_ts")).first(), before.agg(reached).first()
        if first and last and first < last:
            raise OutOfOrderError(f"a purchase of {first} arrived after one of {last}")
        # Only a month's first new session can touch its open one.
        open_one = before.select(F.col("month").alias("_tm_month"), F.col("session_start").alias("_tm_start"), F.col("session_end").alias("_tm_end"))
        touches = new["month"].eqNullSafe(open_one["_tm_month"]) & (new["session_start"] <= open_one["_tm_end"])
        start = F.coalesce("_tm_start", "session_start").alias("session_start")
        grown = new.join(open_one, touches, "left").select("month", start, "session_end", "total", "purchases")
        merged = before.unionByName(grown).groupBy("month", "session_start").agg(
            F.max("session_end").alias("session_end"), F.sum("total").alias("total"), F.sum("purchases").alias("purchases")
        )
        kept.upsert(merged.withColumn("mean", F.col("total") / F.col("purchases")), batch_id)
        latest = merged.groupBy("month").agg(F.max_by(F.struct(*merged.columns), "session_start").alias("last"))
        state.write(latest.select("last.*"), "open")
        batch.unpersist()

    writer = buys.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/query")
    return _run(writer, trigger, interval)


def parse_lines_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    feed: str = "trades",
    quarantine: str = "",
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Strictly parse one feed of streamed landing lines: good rows to ``output``,
    bad lines (seq, feed, line) to ``quarantine``, both once per micro-batch."""
    lines = read_stream(spark, source, "landing_lines").where(F.col("feed") == feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = split_lines(batch, feed)
        good.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def window_join_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pings: str = "",
    size: str = "100 seconds",
    delay: str = "0 seconds",
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Pair each person (from ``source``) with each location ping (from ``pings``) of the same
    id in the same event-time window; both streams carry watermarks, so join state is
    dropped once a window can receive no more rows. Writes the joined text lines."""
    persons = read_stream(spark, source, "persons").withWatermark("ts", delay)
    persons = persons.select("person_id", "name", F.window("ts", size).alias("pw"), F.col("ts").alias("person_ts"))
    located = read_stream(spark, pings, "locations").withWatermark("ts", delay)
    located = located.select(
        F.col("seq").alias("location_seq"), F.col("person_id").alias("ping_person"), "location", F.window("ts", size).alias("lw"), "ts"
    )
    joined = persons.join(
        located, (F.col("person_id") == F.col("ping_person")) & (F.col("pw") == F.col("lw")), "inner"
    )
    text = joined.select(
        F.concat(
            F.lit("("),
            F.col("person_id").cast("string"),
            F.lit(","),
            F.coalesce(F.col("name"), F.lit("null")),
            F.lit(","),
            F.coalesce(F.col("location"), F.lit("null")),
            F.lit(")"),
        ).alias("value")
    )
    writer = text.writeStream.format("text").option("path", output).option("checkpointLocation", checkpoint)
    return _run(writer, trigger, interval)


def raw_count_batches_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, size: int = 10, trigger: str = "available", interval: str = "10 seconds"
) -> StreamingQuery:
    """Landing lines to batch-sum text lines in ``output/batches``, in one query; bad lines go to ``output/quarantine``."""
    return count_batches_stream(
        spark, source, f"{output}/batches", checkpoint, size, as_lines=True, quarantine=f"{output}/quarantine", trigger=trigger, interval=interval
    )


def late_split_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    table: str = "trades",
    time_col: str = "ts",
    window_micros: int = MINUTE,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Split a stream into on-time rows (``output/kept``) and late rows (``output/late``)
    by the exact zero-delay rule, across micro-batches.

    A row is late when its window ended at or before the largest event time of all
    rows that arrived before it. Within a micro-batch that is the bucketed ordered
    scan; the largest event time of earlier batches is carried in the checkpoint
    folder. Each batch writes under its id, so a replay replaces itself. Files must
    land in ``seq`` order. ``time_col`` is a timestamp, or epoch
    milliseconds when the table is ``number_pairs``.
    """
    rows = read_stream(spark, source, table)
    state = Carried(f"{checkpoint}/event_time")
    event = F.col(time_col) * F.lit(1000) if table == "number_pairs" else F.unix_micros(F.col(time_col))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest = batch.select(event.alias("latest")).agg(F.max("latest").alias("latest"))
        before = state.at(batch_id).read(batch.sparkSession, "latest", latest.schema)
        earlier = before.agg(F.max("latest")).first()[0]
        marked = mark_late(batch, event, window_micros, earlier_max=F.lit(earlier).cast("bigint")).persist()
        marked.where(~F.col("late")).drop("late").write.mode("overwrite").parquet(f"{output}/kept/batch_id={batch_id}")
        marked.where(F.col("late")).drop("late").write.mode("overwrite").parquet(f"{output}/late/batch_id={batch_id}")
        state.write(before.unionByName(latest).agg(F.max("latest").alias("latest")), "latest")
        marked.unpersist()
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/split")
    return _run(writer, trigger, interval)


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current content of an update table written by these jobs."""
    return sinks.read_update_table(spark, table, keys)


JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "ingest_lines": ingest_lines,
    "count_batches": count_batches_stream,
    "count_trigger": count_trigger_stream,
    "word_count": word_count_stream,
    "pair_totals": pair_totals_stream,
    "windowed_sum": windowed_sum_stream,
    "buffered_sink": buffered_sink_stream,
    "month_running": month_running_stream,
    "month_windows": month_windows_stream,
    "month_sessions": month_sessions_stream,
    "parse_lines": parse_lines_stream,
    "window_join": window_join_stream,
    "raw_count_batches": raw_count_batches_stream,
    "late_split": late_split_stream,
    "land_text": text_files.land_text_stream,
    "minute_report": trades.minute_report_stream,
    "large_moves": trades.large_moves_stream,
    "trade_analysis": trades.trade_analysis_stream,
    "exclude_ordered": staff.exclude_ordered_stream,
    "live_headcount": staff.live_headcount_stream,
    "staff_register": staff.staff_register_stream,
}
