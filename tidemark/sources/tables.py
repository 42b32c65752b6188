"""Typed input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import prepare

TRADES = "seq BIGINT, stock STRING, ts TIMESTAMP, price DOUBLE, volume INT, arrival_ts TIMESTAMP"
PURCHASES = (
    "seq BIGINT, date DATE, month STRING, category STRING, product STRING, amount INT, "
    "arrival_ts TIMESTAMP"
)
STAFF = (
    "seq BIGINT, id STRING, name STRING, designation STRING, department STRING, "
    "department_id STRING"
)
PERSONS = "person_id BIGINT, name STRING, ts TIMESTAMP"
LOCATIONS = "seq BIGINT, person_id BIGINT, location STRING, ts TIMESTAMP"
NUMBER_PAIRS = "seq BIGINT, key BIGINT, value BIGINT, event_ms BIGINT, arrival_ts TIMESTAMP"
LANDING_LINES = "seq BIGINT, feed STRING, arrival_ts TIMESTAMP, line STRING"
DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

SCHEMAS = {
    "trades": TRADES,
    "purchases": PURCHASES,
    "employees": STAFF,
    "resignations": STAFF,
    "persons": PERSONS,
    "locations": LOCATIONS,
    "number_pairs": NUMBER_PAIRS,
    "landing_lines": LANDING_LINES,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))
