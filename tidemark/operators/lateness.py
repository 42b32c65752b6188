"""The zero-delay watermark rule, made exact and repeatable for tables.

A row is late when the end of its event-time window is at or before the largest
event time among all rows that arrived before it (any key). This is what a
zero-delay watermark does to a stream if every row were its own micro-batch; on
a table it depends only on the data, so results are the same on every run.
The running maximum over all rows is a global ordered scan, done in parallel
by :func:`tidemark.operators.scan.ordered_scan` with ``keys=[]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_BUCKET_WIDTH, Running, ordered_scan


# Rows that one task of the scan without keys sorts; its second level keeps the number of buckets small.
KEYLESS_BUCKET_WIDTH = 1 << 16


def window_end_micros(event_micros: Column, window_micros: int) -> Column:
    """End of the epoch-aligned half-open window holding ``event_micros``."""
    return event_micros - F.pmod(event_micros, F.lit(window_micros)) + F.lit(window_micros)


def mark_late(
    df: DataFrame,
    event_micros: Column,
    window_micros: int,
    order: str = "seq",
    flag: str = "late",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    earlier_max: Column | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row's window ended at or before the prior maximum event time.

    ``event_micros`` is the event time in microseconds since the epoch. The first
    row is never late. Late rows never raise the maximum (their time lies before
    it), so judging against all earlier rows or only the kept ones is the same.
    ``earlier_max`` is the largest event time (microseconds) of rows that came
    before all of ``df``, when ``df`` continues an earlier input (a micro-batch).
    """
    scanned = ordered_scan(
        df.withColumn("_tm_event", event_micros),
        [],
        order,
        [Running("_tm_prior_max", "max", F.col("_tm_event"))],
        inclusive=False,
        bucket_width=min(bucket_width, KEYLESS_BUCKET_WIDTH),
    )
    prior = F.col("_tm_prior_max") if earlier_max is None else F.greatest(F.col("_tm_prior_max"), earlier_max)
    late = F.coalesce(window_end_micros(F.col("_tm_event"), window_micros) <= prior, F.lit(False))
    return scanned.withColumn(flag, late).drop("_tm_event", "_tm_prior_max")


def watermark_lead(df: DataFrame, event_micros: Column, window_micros: int, order: str = "seq", name: str = "lead") -> DataFrame:
    """Add ``name``: how many microseconds the largest earlier event time lies past the end of the row's window.

    A watermark that waits for a delay drops the rows whose lead is at least that delay. The first row has no lead.
    """
    newest = Running("_tm_newest", "max", event_micros)
    scanned = ordered_scan(df, [], order, [newest], inclusive=False, bucket_width=KEYLESS_BUCKET_WIDTH)
    return scanned.withColumn(name, F.col("_tm_newest") - window_end_micros(event_micros, window_micros)).drop("_tm_newest")


def ts_micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def ms_micros(epoch_ms: str) -> Column:
    return F.col(epoch_ms) * F.lit(1000)
