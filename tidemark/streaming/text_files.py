"""Plain text files of several feeds, landed as numbered lines.

A line's number follows from counts alone: lines landed before, lines of earlier files and of earlier blocks of its file,
and its place in its block. Only these counts are put in order, never the lines, so a file of any size is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import prepare
from tidemark.streaming.carried import Carried, OutOfOrderError
from tidemark.streaming.outputs import read_parts, write_part

LANDED = "feed STRING, last_file STRING, lines BIGINT"


def number_lines(lines: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with their ``position`` in their feed, and what has landed after them.

    ``lines`` has ``feed``, ``file``, ``block`` (where a task began to read the file), ``row`` (increasing within a block, without gaps)
    and ``line``. ``landed`` tells each feed's last file and number of lines so far.
    """
    blocks = lines.groupBy("feed", "file", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("feed").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = landed.select("feed", F.col("lines").alias("before"))
    starts = blocks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(before, "feed", "left")
    starts = starts.select("feed", "file", "block", (F.coalesce("before", F.lit(0)) + F.col("earlier") - F.col("first") + 1).alias("shift"))
    numbered = lines.join(starts, ["feed", "file", "block"]).select("feed", (F.col("row") + F.col("shift")).alias("position"), "line")
    new = blocks.groupBy("feed").agg(F.max("file").alias("last_file"), F.sum("n").alias("lines"))
    return numbered, landed.unionByName(new).groupBy("feed").agg(F.max("last_file").alias("last_file"), F.sum("lines").alias("lines"))


def land_text_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: str = "available",
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Land the lines of all text files in ``source/FEED/`` and the folders below, once each.

    ``output`` gets ``feed``, ``position`` (1, 2, ... in the order of file names and places), ``line`` (unchanged, without its end: a line feed, a carriage
    return or both) and ``arrival_ts``. Files may be added between runs and while the stream runs. A file whose name comes before one that
    has already landed stops the stream, as its lines would have to be numbered anew.
    """
    prepare(spark)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    text = spark.readStream.option("recursiveFileLookup", "true").text(source)
    file = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    below = F.substring_index(file, f"{root.rstrip('/')}/", -1)
    lines = text.select(
        F.substring_index(below, "/", 1).alias("feed"), below.alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    state = Carried(f"{checkpoint}/landed")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("row", F.monotonically_increasing_id()).persist()
        landed = state.at(batch_id).read(batch.sparkSession, "feeds", spark.createDataFrame([], LANDED).schema)
        first = batch.groupBy("feed").agg(F.min("file").alias("file")).join(landed, "feed")
        late = first.where(F.col("file") <= F.col("last_file")).first()
        if late:
            raise OutOfOrderError(f"file {late['file']} arrived after {late['last_file']}")
        numbered, landed = number_lines(batch, landed)
        write_part(numbered.withColumn("arrival_ts", F.current_timestamp()), output, batch_id)
        state.write(landed, "feeds")
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/query")
    if trigger != "available":
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def landed_lines(spark: SparkSession, output: str) -> DataFrame:
    """All landed lines of all feeds."""
    return read_parts(spark, output)
