"""Very many small Parquet files on a mounted folder, written and read by Arrow inside Spark's tasks.

On such folders Hadoop starts two processes for every file it creates, to set permissions, which takes far longer than writing
a few rows. Other storage goes through Spark's own writer (``sinks.write_bounded_files``).
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import prepare

READ_AT_ONCE = 200
# Dictionaries, statistics and compression cost more than they save in files of a few rows.
PLAIN = {"store_schema": False, "use_dictionary": False, "write_statistics": False, "compression": "none"}


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain name of a folder on a mounted file system, or None if ``path`` is elsewhere."""
    full = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = full.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        return None
    return unquote(urlparse(path).path) if path.startswith("file:") else path


def write_small_files(df: DataFrame, folder: str, threshold: int) -> None:
    """Write ``df`` as a new ``folder`` of files with at most ``threshold`` rows each, spread over all tasks.

    Only the last file of each of its partitions may be shorter. The folder appears at once when all files are complete.
    """
    spark = prepare(df.sparkSession)
    begun = os.path.join(os.path.dirname(folder), f"_begun-{uuid.uuid4().hex}")
    row = F.monotonically_increasing_id()
    numbered = df.withColumn("_tm_row", row).withColumns({
        "_tm_part": F.shiftright("_tm_row", 33), "_tm_group": F.expr(f"(_tm_row & {(1 << 33) - 1}) div {int(threshold)}")
    })
    order = ["_tm_part", "_tm_group", "_tm_row"]
    spread = numbered.repartition(spark.sparkContext.defaultParallelism, *order[:2]).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every attempt of a task has its own folder; only those of successful ones are reported.
        own, files, rest = f"{begun}/{uuid.uuid4().hex}", 0, None
        for batch in _with_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            if rest is None:
                return
            keys = [rest.column(c).to_numpy() for c in order[:2]]
            new = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1
            edges = [0, *new.tolist(), *([rest.num_rows] if batch is None else [])]
            rows = rest.drop_columns(order)
            os.makedirs(own, exist_ok=True)
            for start, end in zip(edges, edges[1:]):
                pq.write_table(rows.slice(start, end - start), f"{own}/{files:08}.parquet", **PLAIN)
                files += 1
            rest = rest.slice(edges[-1])
        yield pa.record_batch([pa.array([own])], ["folder"])

    written = [r["folder"] for r in spread.mapInArrow(write, "folder STRING").collect()]
    complete = f"{begun}/complete"
    os.makedirs(complete)
    for number, own in enumerate(written):
        os.rename(own, f"{complete}/task={number}")
    open(f"{complete}/_SUCCESS", "w").close()
    os.rename(complete, folder)
    shutil.rmtree(begun)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches with rows, then None."""
    yield from (b for b in batches if b.num_rows)
    yield None


def read_small_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the folders below ``folder`` that ``write_small_files`` wrote; a task reads many files."""
    prepare(spark)
    parts = [f"{p.path}/{t.name}" for p in os.scandir(folder) if p.is_dir() and not p.name.startswith("_") for t in os.scandir(p.path) if t.is_dir()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                files = sorted(f.path for f in os.scandir(parts[number]))
                for i in range(0, len(files), READ_AT_ONCE):
                    tables = [pq.ParquetFile(f, memory_map=True).read(use_threads=False) for f in files[i : i + READ_AT_ONCE]]
                    yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, schema)
