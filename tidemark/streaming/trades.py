"""The trade analysis on live feeds: minute reports and large-move alerts from one stream.

Everything happens in one query, so it can run until stopped or to the end of what has landed. A window's figures
are minima and maxima. They are gathered from each micro-batch, merged with those of earlier ones, and sent out once no trade
can reach the window any more. How the feed is cut into files, portions and runs doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.lateness import ts_micros, window_end_micros
from tidemark.operators.market import FIVE_MINUTES, MINUTE, moves_between, with_changes
from tidemark.operators.scan import Running, ordered_scan
from tidemark.plans.market import alert_text, report_lines
from tidemark.session import prepare
from tidemark.sources.landing import split_lines
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.carried import Carried, OutOfOrderError
from tidemark.streaming.outputs import LAST, write_lines, write_part


@dataclass(frozen=True)
class Report:
    """What is written about windows of ``micros``.

    ``figures`` are merged by their aggregate, and ``rows`` turns windows with figures into result rows. It also gets each stock's
    window before them, which isn't ``given`` and has no result row. A window whose ``needed`` figure is
    missing is left out.
    """

    micros: int
    figures: dict[str, tuple[Callable, Column]]
    rows: Callable[[DataFrame], DataFrame]
    lines: Callable[[DataFrame], DataFrame]
    needed: str
    batch_size: int = 1


def _report_rows(windows: DataFrame) -> DataFrame:
    columns = ["max_price", "min_price", "max_volume", "min_volume"]
    times = [F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts")]
    rows = with_changes(windows.select("stock", "window_start", "window_end", *times, *columns, "given"))
    return rows.where("given").drop("given")


def _alert_rows(threshold: float) -> Callable[[DataFrame], DataFrame]:
    def rows(windows: DataFrame) -> DataFrame:
        # An earlier window has none before it here, so its alert can't come again.
        return moves_between(windows.select(
            "stock", "window_start", F.col("peak.ts").alias("ts"), F.col("peak.price").alias("current_max")
        ), threshold)

    return rows


def minute_report(batch_size: int = 1, micros: int = MINUTE) -> Report:
    """Trade times, price and volume range of each stock's minutes, with the change against its previous one.

    Trades are judged in arrival order, ``batch_size`` at a time: a trade is late if its window ended before an
    earlier batch's latest trade.
    """
    arrived = F.struct("seq", "ts")
    figures = {
        "first": (F.min, arrived), "last": (F.max, arrived),
        "max_price": (F.max, F.col("price")), "min_price": (F.min, F.col("price")),
        "max_volume": (F.max, F.col("volume")), "min_volume": (F.min, F.col("volume")),
    }
    return Report(micros, figures, _report_rows, report_lines, "first", batch_size)


def large_moves(threshold: float = 5.0, micros: int = FIVE_MINUTES) -> Report:
    """Windows whose largest price moved by more than ``threshold`` percent from the stock's previous window with a price."""
    peak = F.when(F.col("price") > 0, F.struct("price", (-F.col("seq")).alias("earliest"), "ts"))
    return Report(micros, {"peak": (F.max, peak)}, _alert_rows(threshold), alert_text, "peak")


@dataclass
class Clock:
    """How many trades were read, and the largest event times: before the batch in progress, and within it."""

    rows: int = 0
    last_seq: int | None = None
    complete: int | None = None
    current: int | None = None

    def passed(self, batch_size: int) -> int | None:
        """The largest event time that the next trade is judged by."""
        times = [self.complete] + [self.current] * (self.rows % batch_size == 0)
        return max((t for t in times if t is not None), default=None)


CLOCK = "rows BIGINT, last_seq BIGINT, complete BIGINT, current BIGINT"


class Windows:
    """The open windows of one report, carried from one micro-batch to the next."""

    def __init__(self, report: Report, path: str):
        self.report, self.state = report, Carried(path)

    def _clock(self, spark: SparkSession) -> Clock:
        row = self.state.read(spark, "clock", spark.createDataFrame([], CLOCK).schema).first()
        return Clock(*row) if row else Clock()

    def _judged(self, trades: DataFrame, clock: Clock) -> tuple[DataFrame, Clock]:
        """The trades that aren't late, and the clock after them."""
        size, passed = self.report.batch_size, clock.passed(self.report.batch_size)
        event = trades.withColumn("_tm_event", ts_micros("ts"))
        if size == 1:
            scanned = ordered_scan(event, [], "seq", [Running("_tm_prior", "max", F.col("_tm_event"))], inclusive=False)
            found = event.agg(F.count("*"), F.min("seq"), F.max("seq"), F.lit(None), F.max("_tm_event")).first()
        else:
            first = clock.rows // size
            numbered = ordered_scan(event, [], "seq", [Running("_tm_n", "count", F.lit(1))])
            numbered = numbered.withColumn("_tm_part", F.floor((F.col("_tm_n") + F.lit(clock.rows - 1)) / size))
            parts = numbered.groupBy("_tm_part").agg(F.max("_tm_event").alias("_tm_event"), F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"))
            if clock.rows % size:  # the batch in progress goes on
                known = F.when(F.col("_tm_part") == first, F.greatest("_tm_event", F.lit(clock.current).cast("bigint")))
                parts = parts.withColumn("_tm_event", F.coalesce(known, "_tm_event"))
            prior = ordered_scan(parts, [], "_tm_part", [Running("_tm_prior", "max", F.col("_tm_event"))], inclusive=False)
            scanned = numbered.join(prior.select("_tm_part", "_tm_prior"), "_tm_part")
            last = F.struct("_tm_part", "_tm_event", "_tm_prior")
            found = prior.agg(F.sum("n"), F.min("low"), F.max("high"), F.max(last)["_tm_prior"], F.max(last)["_tm_event"]).first()
        n, low, high, complete, current = found
        if clock.last_seq is not None and low is not None and low <= clock.last_seq:
            raise OutOfOrderError(f"trade {low} arrived after trade {clock.last_seq}")
        prior = F.greatest("_tm_prior", F.lit(passed).cast("bigint"))
        late = F.coalesce(window_end_micros(F.col("_tm_event"), self.report.micros) <= prior, F.lit(False))
        complete = max((t for t in (complete, passed) if t is not None), default=None)
        after = Clock(clock.rows + n, high, complete, current) if n else clock
        return scanned.where(~late), after

    def _rows(self, spark: SparkSession, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Result rows of the windows, and each stock's last window for the next ones."""
        before = self.state.read(spark, "previous", windows.schema)
        both = before.withColumn("given", F.lit(False)).unionByName(windows.withColumn("given", F.lit(True)))
        rows = self.report.rows(both)
        latest = F.max_by(F.struct(*windows.columns), "window_start").alias("_tm_last")
        return rows, before.unionByName(windows).groupBy("stock").agg(latest).select("_tm_last.*")

    def add(self, trades: DataFrame, batch_id: int) -> DataFrame:
        """Result rows of the windows that no later trade can reach; ``trades`` are those of one micro-batch."""
        spark, report = trades.sparkSession, self.report
        self.state.at(batch_id)
        kept, clock = self._judged(trades, self._clock(spark))
        window = F.window("ts", f"{report.micros} microseconds")
        new = kept.groupBy("stock", window.alias("_tm_w")).agg(*[merge(of).alias(name) for name, (merge, of) in report.figures.items()])
        new = new.select("stock", F.col("_tm_w.start").alias("window_start"), F.col("_tm_w.end").alias("window_end"), *report.figures)
        open_before = self.state.read(spark, "open", new.schema)
        merged = open_before.unionByName(new).groupBy("stock", "window_start", "window_end").agg(
            *[merge(name).alias(name) for name, (merge, _) in report.figures.items()]
        ).where(F.col(report.needed).isNotNull())
        passed = F.lit(clock.passed(report.batch_size)).cast("bigint")
        closed = F.coalesce(F.unix_micros("window_end") <= passed, F.lit(False))
        self.state.write(merged.withColumn("closed", closed), "windows")
        windows = self.state.written(spark, "windows")
        self.state.write(windows.where("NOT closed").drop("closed"), "open")
        rows, previous = self._rows(spark, windows.where("closed").drop("closed"))
        self.state.write(previous, "previous")
        self.state.write(spark.createDataFrame([Row(**vars(clock))], CLOCK).coalesce(1), "clock")
        return rows

    def still_open(self, spark: SparkSession) -> DataFrame | None:
        """Result rows of the windows that are open after the last micro-batch; None before the first."""
        self.state.after_last(spark, "clock")
        if self.state.batch_id == 0:
            return None
        return self._rows(spark, self.state.written(spark, "open", self.state.batch_id - 1))[0]


@dataclass
class Analysis:
    """Writes the results of some reports: ``table`` and ``lines`` below each report's name in ``output``."""

    output: str
    checkpoint: str
    reports: dict[str, Report]
    windows: dict[str, Windows] = field(init=False)

    def __post_init__(self):
        self.windows = {name: Windows(report, f"{self.checkpoint}/{name}") for name, report in self.reports.items()}

    def _write(self, name: str, rows: DataFrame, part: int) -> None:
        rows = rows.persist()
        write_part(rows, f"{self.output}/{name}/table", part)
        write_lines(self.reports[name].lines(rows), f"{self.output}/{name}/lines", part)
        rows.unpersist()

    def add(self, trades: DataFrame, batch_id: int) -> None:
        for name, windows in self.windows.items():
            self._write(name, windows.add(trades, batch_id), batch_id)

    def show_open(self, spark: SparkSession, shown: bool) -> None:
        """Write the windows that are still open as the last part, or empty that part."""
        for name, windows in self.windows.items():
            rows = windows.still_open(spark)
            if rows is not None:
                self._write(name, rows if shown else rows.limit(0), LAST)


def _follow(
    rows: DataFrame, analysis: Analysis, split: Callable[[DataFrame, int], DataFrame], trigger: str, interval: str
) -> StreamingQuery:
    spark = rows.sparkSession
    analysis.show_open(spark, False)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        analysis.add(split(batch, batch_id), batch_id)
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{analysis.checkpoint}/query")
    if trigger != "available":
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    analysis.show_open(spark, True)
    return query


def _read(spark: SparkSession, source: str, table: str, files_per_trigger: int | None) -> DataFrame:
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(source)


def minute_report_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    batch_size: int = 1,
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """The one-minute report of a trade table's files: rows in ``output/report/table``, text in ``output/report/lines``.

    Lateness is judged ``batch_size`` trades at a time, however the files are cut. Files have to land in ``seq`` order.
    """
    analysis = Analysis(output, checkpoint, {"report": minute_report(batch_size)})
    return _follow(_read(spark, source, "trades", files_per_trigger), analysis, lambda batch, _: batch, trigger, interval)


def large_moves_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    threshold: float = 5.0,
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Large-move alerts of a trade table's files: rows in ``output/alert/table``, sentences in ``output/alert/lines``."""
    analysis = Analysis(output, checkpoint, {"alert": large_moves(threshold)})
    return _follow(_read(spark, source, "trades", files_per_trigger), analysis, lambda batch, _: batch, trigger, interval)


def trade_analysis_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    outputs: str = "report,alert",
    threshold: float = 5.0,
    files_per_trigger: int | None = None,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """The whole analysis of raw trade lines: the one-minute report and the large-move alerts (or one of them).

    Rows and text lines go to ``output/report`` and ``output/alert``, and bad lines to ``output/quarantine``. With
    ``trigger="available"`` the windows that are still open at the end come out too; a later run replaces them.
    """
    known = {"report": minute_report(), "alert": large_moves(threshold)}
    analysis = Analysis(output, checkpoint, {name: known[name] for name in outputs.split(",")})

    def split(batch: DataFrame, batch_id: int) -> DataFrame:
        trades, bad = split_lines(batch, "trades")
        write_part(bad, f"{output}/quarantine", batch_id)
        return trades

    return _follow(_read(spark, source, "landing_lines", files_per_trigger), analysis, split, trigger, interval)
