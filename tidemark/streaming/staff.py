"""Staff feeds with exclusions as streams: two feeds in one arrival order, whichever lands first.

A staff row can only be judged when every earlier exclusion is known. So rows wait until both feeds have come past
them, and are then judged for good. When all landed input has been read, the rows that still wait are judged by what is there.
They stand in the last part of the output, which the next run replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.joins import exclude_ordered
from tidemark.operators.scan import Running
from tidemark.plans.staff import headcount_lines
from tidemark.session import prepare
from tidemark.sources.landing import parse_employees, split_lines
from tidemark.sources.sinks import UpdateTable, read_update_table, upsert_batch
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.carried import Carried, OutOfOrderError
from tidemark.streaming.outputs import LAST, write_lines, write_part

ROWS, EXCLUSIONS = "employees", "resignations"
COLUMNS = ["seq", "id", "name", "designation", "department", "department_id"]


class Judged:
    """Staff rows whose earlier exclusions are all known, micro-batch by micro-batch.

    Carried on are how far each folder's feed has come, the rows that wait, and each id's first exclusion.
    """

    def __init__(self, path: str):
        self.state = Carried(path)

    def _settle(self, ready: DataFrame, state: Carried) -> DataFrame:
        """The rows of ``ready`` that no exclusion comes before."""
        excluded = ready.where(F.col("feed") == EXCLUSIONS).select("id", "seq")
        every = state.read(ready.sparkSession, "excluded", excluded.schema).unionByName(excluded)
        every = every.groupBy("id").agg(F.min("seq").alias("seq"))
        state.write(every, "excluded")
        return exclude_ordered(ready.where(F.col("feed") == ROWS).select(COLUMNS), every)

    def add(self, rows: DataFrame, batch_id: int, folders: int) -> DataFrame:
        """Rows of one micro-batch in, rows judged for good out. A row without ``feed`` only tells how far its ``folder`` has come."""
        spark, state = rows.sparkSession, self.state.at(batch_id)
        new = rows.groupBy("folder").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
        before = state.read(spark, "progress", new.schema)
        known = {r["folder"]: r["last"] for r in before.collect()}
        for r in new.collect():
            if r["first"] <= known.get(r["folder"], r["first"] - 1):
                raise OutOfOrderError(f"row {r['first']} arrived after row {known[r['folder']]} of its feed")
            known[r["folder"]] = r["last"]
        state.write(before.unionByName(new).groupBy("folder").agg(F.min("first").alias("first"), F.max("last").alias("last")), "progress")
        passed = min(known.values()) if len(known) == folders else None
        rows = rows.where(F.col("feed").isNotNull()).drop("folder")
        waiting = state.read(spark, "waiting", rows.schema).unionByName(rows)
        ready = F.coalesce(F.col("seq") <= F.lit(passed).cast("bigint"), F.lit(False))
        state.write(waiting.where(~ready), "waiting")
        return self._settle(waiting.where(ready), state)

    def still_open(self, spark: SparkSession) -> DataFrame | None:
        """Waiting rows, judged by the exclusions known so far; None before the first micro-batch."""
        state = self.state.after_last(spark, "excluded").frozen()
        return self._settle(state.written(spark, "waiting", state.batch_id - 1), state) if state.batch_id else None


def _follow(
    rows: DataFrame, checkpoint: str, folders: int, write: Callable[[DataFrame, int, bool], None],
    trigger: str, interval: str, prepared: Callable[[DataFrame, int], DataFrame],
) -> StreamingQuery:
    """Run a stream of staff rows; ``write`` gets the judged rows, their part and whether they are final."""
    spark, judged = rows.sparkSession, Judged(f"{checkpoint}/judged")

    def show_open(shown: bool) -> None:
        waiting = judged.still_open(spark)
        if waiting is not None:
            write(waiting if shown else waiting.limit(0), LAST, False)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write(judged.add(prepared(batch, batch_id), batch_id, folders), batch_id, True)
        batch.unpersist()

    show_open(False)
    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/query")
    if trigger != "available":
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    show_open(True)
    return query


def _folders(spark: SparkSession, sources: dict[str, str], table: str, files_per_trigger: int | None) -> DataFrame:
    """The files of several folders as one stream; ``folder`` tells them apart."""
    prepare(spark)
    every = None
    for folder, source in sources.items():
        reader = spark.readStream.schema(SCHEMAS[table])
        reader = reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader
        rows = reader.parquet(source).withColumn("folder", F.lit(folder))
        every = rows if every is None else every.unionByName(rows)
    return every


def exclude_ordered_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    exclusions: str = "",
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Staff rows not preceded by a resignation of their id, from two tables in one arrival order.

    Kept rows go to ``output/table``. Each table's files have to land in ``seq`` order; which table lands first doesn't matter.
    """
    sources = {ROWS: source, EXCLUSIONS: exclusions}
    rows = _folders(spark, sources, "employees", files_per_trigger).withColumn("feed", F.col("folder"))
    write = lambda kept, part, final: write_part(kept, f"{output}/table", part)
    return _follow(rows, checkpoint, len(sources), write, trigger, interval, lambda batch, _: batch)


def live_headcount_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    exclusions: str = "",
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Headcounts from raw lines: after each staff line whose id has not resigned before it, its department's count so far.

    ``source`` holds both feeds, or ``exclusions`` is a second folder with the resignation lines. Counts go to ``output/rows`` and as text to
    ``output/lines``, each department's latest one to the update table ``output/table``, and bad lines to ``output/quarantine``.
    """
    sources = {ROWS: source} | ({EXCLUSIONS: exclusions} if exclusions else {})
    lines = _folders(spark, sources, "landing_lines", files_per_trigger)
    counts = Carried(f"{checkpoint}/counts")

    def prepared(batch: DataFrame, batch_id: int) -> DataFrame:
        parts = [split_lines(batch, feed) for feed in (ROWS, EXCLUSIONS)]
        write_part(parts[0][1].unionByName(parts[1][1]), f"{output}/quarantine", batch_id)
        good = parts[0][0].withColumn("feed", F.lit(ROWS)).unionByName(parts[1][0].withColumn("feed", F.lit(EXCLUSIONS)))
        # Every line tells how far its folder has come, good or bad, of these feeds or others.
        return batch.select("folder", "seq").join(good, "seq", "left")

    def write(kept: DataFrame, part: int, final: bool) -> None:
        state = counts.at(part) if final else counts.after_last(spark, "totals_parts").frozen()
        scanned = state.scan(kept.select("seq", "department_id"), ["department_id"], "seq", [Running("headcount", "count", F.lit(1))])
        rows = headcount_lines(scanned).persist()
        write_part(rows, f"{output}/rows", part)
        write_lines(rows.select("line"), f"{output}/lines", part)
        latest = F.max_by("headcount", "seq").alias("headcount")
        upsert_batch(rows.groupBy("department_id").agg(latest), part, f"{output}/table")
        rows.unpersist()

    return _follow(lines, checkpoint, len(sources), write, trigger, interval, prepared)


def staff_register_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """A register of everybody on the staff feed, from raw staff and resignation lines that may land in any order.

    The update table ``output/table`` keeps one row per id; ``read_staff_register`` shows it. Bad lines go to ``output/quarantine``.
    """
    lines = _folders(spark, {ROWS: source}, "landing_lines", files_per_trigger).where(F.col("feed").isin(ROWS, EXCLUSIONS))
    table = UpdateTable(f"{output}/table", ["id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_employees(batch, "feed", "line", F.col("arrival_ts").alias("at")).persist()
        write_part(parsed.where("NOT ok").select("seq", "feed", "line"), f"{output}/quarantine", batch_id)
        on_staff, seen = F.col("feed") == ROWS, F.struct("seq", "at")
        record = F.struct("seq", "name", "designation", "department", "department_id", "at")
        new = parsed.where("ok").groupBy("id").agg(
            F.max(F.when(on_staff, record)).alias("latest"), F.min(F.when(on_staff, seen)).alias("first"),
            F.min(F.when(~on_staff, seen)).alias("resigned"), F.count_if(on_staff).alias("lines"),
        )
        if batch_id:
            # Only rows of earlier micro-batches count, so a replayed one adds nothing twice.
            before = read_update_table(spark, f"{output}/table", ["id"], until=batch_id - 1).join(new.select("id"), "id", "left_semi")
            new = before.unionByName(new).groupBy("id").agg(
                F.max("latest").alias("latest"), F.min("first").alias("first"), F.min("resigned").alias("resigned"), F.sum("lines").alias("lines")
            )
        table.upsert(new, batch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if trigger != "available":
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_staff_register(spark: SparkSession, output: str) -> DataFrame:
    """Each person's latest record, how many staff lines told of them, from when to when, and since when they have resigned."""
    fields = [f"latest.{name}" for name in ("name", "designation", "department", "department_id")]
    seen = [F.col(f"{of}.at").alias(name) for of, name in (("first", "first_seen"), ("latest", "last_seen"), ("resigned", "resigned_at"))]
    return read_update_table(spark, f"{output}/table", ["id"]).where("lines > 0").select("id", *fields, "lines", *seen)
