"""Output folders of streams that also show what is still open when their input ends.

Each micro-batch writes a part under its id, so a replayed one replaces itself. What can still change stands in one more
part, ``LAST``. It is written when all landed input has been read, and emptied when the stream goes on, so that
nothing is ever in two parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import sinks

LAST = (1 << 62) - 1


def write_part(rows: DataFrame, folder: str, part: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/{sinks.BATCH_COL}={part}")


def write_lines(lines: DataFrame, folder: str, part: int) -> None:
    sinks.write_text_lines(lines, f"{folder}/{sinks.BATCH_COL}={part}")


def read_parts(spark: SparkSession, folder: str) -> DataFrame:
    """All parts' rows."""
    return spark.read.parquet(folder).drop(sinks.BATCH_COL)


def read_line_parts(spark: SparkSession, folder: str) -> DataFrame:
    """All parts' text lines (column ``line``)."""
    return spark.read.text(folder).select(F.col("value").alias("line"))
