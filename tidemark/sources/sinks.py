"""Writers: text lines, declared CSV tables, update tables and size-bounded files.

Every writer is idempotent for a given target (it overwrites or is keyed by a
micro-batch id), so a retried task or a replayed micro-batch never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one UTF-8 text line per row (overwrite)."""
    df.select(F.col(line_col).cast("string")).write.mode("overwrite").text(path)


def declare_csv_table(spark: SparkSession, name: str, schema_ddl: str, path: str) -> None:
    """Declare a typed, headerless CSV table over ``path`` as a temporary view.

    Bad rows fail the read instead of turning into NULLs.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} ({schema_ddl}) USING csv "
        f"OPTIONS (path '{path}', header 'false', mode 'FAILFAST', "
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    )


def insert_into_csv_table(spark: SparkSession, df: DataFrame, name: str, schema_ddl: str, path: str) -> None:
    """Cast ``df`` to the table's columns and store it as the declared CSV table at ``path``.

    Blanks around values are kept, and a repeated run replaces the rows of the last one.
    """
    schema = spark.createDataFrame([], schema_ddl).schema
    cast = df.select(*[F.col(df.columns[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    keep_blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    cast.write.mode("overwrite").options(header="false", **keep_blanks).csv(path)
    declare_csv_table(spark, name, schema_ddl, path)


def write_bounded_files(df: DataFrame, path: str, threshold: int = 10, mode: str = "overwrite") -> None:
    """Write Parquet files holding at most ``threshold`` rows each; the last short group is kept."""
    df.write.mode(mode).option("maxRecordsPerFile", threshold).parquet(path)


# Update tables: each micro-batch's changed rows land under their batch id,
# replacing anything an earlier attempt of that batch wrote. The current table
# is the latest row per key across batches. A table that is written through
# ``UpdateTable`` also has merged copies, each of which stands for all batches up to its own.

BATCH_COL = "batch_id"
MERGED = "_merged"


def upsert_batch(batch: DataFrame, batch_id: int, path: str, label: str | None = None) -> None:
    """Record the changed rows of micro-batch ``batch_id`` in the update table at ``path``."""
    out = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
    if label is not None:
        out = out.withColumn("label", F.lit(label))
    out.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def written_parts(spark: SparkSession, folder: str, prefix: str = "", finished: bool = True) -> list[int]:
    """The numbers of the parts below ``folder``, in order; by default only of those whose job has finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path(folder))] if files.exists(path(folder)) else []
    numbered = [n for n in names if n.startswith(prefix) and n[len(prefix) :].isdigit()]
    return sorted(int(n[len(prefix) :]) for n in numbered if not finished or files.exists(path(f"{folder}/{n}/_SUCCESS")))


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _latest(spark: SparkSession, path: str, keys: list[str], until: int | None = None) -> DataFrame:
    """For each key its latest row and the batch that wrote it, up to batch ``until``."""
    # A replayed batch finds its own merged copy, which must not count.
    merged = [m for m in written_parts(spark, f"{path}/{MERGED}") if until is None or m < until]
    since = merged[-1] if merged else -1
    batches = [b for b in written_parts(spark, path, f"{BATCH_COL}=") if b > since and (until is None or b <= until)]
    history = spark.read.parquet(*[f"{path}/{BATCH_COL}={b}" for b in batches]) if batches or not merged else None
    if merged:
        base = spark.read.parquet(f"{path}/{MERGED}/{since}")
        history = base if history is None else base.unionByName(history, allowMissingColumns=True)
    row = F.struct(*history.columns)
    return history.groupBy(*keys).agg(F.max_by(row, BATCH_COL).alias("_tm_row")).select("_tm_row.*")


def read_update_table(spark: SparkSession, path: str, keys: list[str], until: int | None = None) -> DataFrame:
    """The current rows of an update table: for each key, the row of the latest batch, or of the latest one up to ``until``."""
    return _latest(spark, path, keys, until).drop(BATCH_COL)


class UpdateTable:
    """An update table of one row for each of ``keys``, which stays about as small as its content.

    After every ``merge_every`` micro-batches the latest rows are merged into a new copy. It counts from the moment it is
    complete, so readers see the old copy with its later changes or the new one. Parts that the copy before it
    already stood for are deleted if this object wrote them.
    """

    def __init__(self, path: str, keys: list[str], merge_every: int = 16):
        self.path, self.keys, self.merge_every = path, keys, merge_every
        self._made: list[tuple[int, str]] = []

    def upsert(self, batch: DataFrame, batch_id: int, label: str | None = None) -> None:
        upsert_batch(batch, batch_id, self.path, label)
        self._made.append((batch_id, f"{self.path}/{BATCH_COL}={batch_id}"))
        if (batch_id + 1) % self.merge_every:
            return
        spark = batch.sparkSession
        before = [m for m in written_parts(spark, f"{self.path}/{MERGED}") if m < batch_id]
        copy = f"{self.path}/{MERGED}/{batch_id}"
        _latest(spark, self.path, self.keys, batch_id).write.mode("overwrite").parquet(copy)
        old = [part for part in self._made if before and part[0] <= before[-1] and part[1] != f"{self.path}/{MERGED}/{before[-1]}"]
        self._made = [part for part in self._made if part not in old] + [(batch_id, copy)]
        for _, folder in old:
            delete_folder(spark, folder)


def read_text_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """Read UTF-8 text files as one row per line (column ``name``), the text-scan source."""
    return spark.read.text(path).withColumnRenamed("value", name)
