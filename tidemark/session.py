"""Session settings and shared folders used by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for date and window arithmetic, adaptive
# execution for runtime broadcast choice, partition coalescing and skew splits,
# and Arrow batches that stay small with long texts.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}

# Spark removes a query's shuffle files as soon as the query is over.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a session that may come from elsewhere,
    and make this package importable by the session's Python workers."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per Spark application.

    State processors and vectorized functions run in Python workers on the
    executors, which import them by module name.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tidemark-code-"), "tidemark.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    if sc.master.startswith("local"):
        # Local Python runners that start before the archive arrives (the streaming
        # state runner) find the package through the workers' environment.
        parent = os.path.dirname(package_dir)
        current = sc.environment.get("PYTHONPATH", "")
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in (parent, current) if p)
    _SHIPPED.add(sc.applicationId)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful streaming jobs keep their state in RocksDB (which may outgrow an executor's memory)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. A local session without it
    gets a fresh scratch folder, recorded back into the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def materialize(df, name: str = "table"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from it.

    For a derived table read several times (the input of a prefix scan is read
    twice, and scans nest): the work behind it runs once, and the copy is columnar
    and compressed, unlike a row checkpoint. A fresh folder is used for every call. What was
    shuffled for the copy is removed with it, so that a job of many copies needs the disk of one.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"materialized/{name}")
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)
