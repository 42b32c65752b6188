"""Staff jobs: headcounts per department with resigned staff excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import plain_text
from tidemark.operators.approx import distinct_estimate
from tidemark.operators.joins import exclude, exclude_ordered
from tidemark.operators.scan import Running, ordered_scan
from tidemark.sources.tables import read_table


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "resignations")


def exclude_resigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows whose id is not on the resignation feed."""
    staff, resigned = _feeds(spark, data_dir)
    return exclude(staff, resigned, "id")


def exclude_resigned_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows that arrived before any resignation of their id."""
    staff, resigned = _feeds(spark, data_dir)
    return exclude_ordered(staff, resigned, "id", "seq")


def headcount_lines(counts: DataFrame) -> DataFrame:
    """Add the ``department_id -> headcount`` text line."""
    return counts.withColumn(
        "line", F.concat(plain_text(F.col("department_id")), F.lit(" -> "), plain_text(F.col("headcount")))
    )


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per department id after excluding every resigned id."""
    kept = exclude_resigned(spark, data_dir)
    counts = kept.groupBy("department_id").agg(F.count(F.lit(1)).alias("headcount"))
    return headcount_lines(counts)


def department_headcount_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each kept staff row, the running row count of its department."""
    kept = exclude_resigned(spark, data_dir).select("seq", "department_id")
    out = ordered_scan(kept, ["department_id"], "seq", [Running("headcount", "count", F.lit(1))])
    return out.select("seq", "department_id", "headcount")


def department_headcount_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount per department where a resignation removes only later staff rows."""
    kept = exclude_resigned_ordered(spark, data_dir)
    return kept.groupBy("department_id").agg(F.count(F.lit(1)).alias("headcount"))


def department_distinct_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staff ids per department after exclusion."""
    kept = exclude_resigned(spark, data_dir)
    return kept.groupBy("department_id").agg(F.count_distinct("id").alias("staff"))


def approx_department_distinct_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct staff ids per department after exclusion."""
    kept = exclude_resigned(spark, data_dir)
    return distinct_estimate(kept, ["department_id"], "id", "staff_estimate")


# Plain SQL (DuckDB dialect) stating what the staff jobs return. Used by the tests.

EXCLUDE_RESIGNED_SQL = """
SELECT e.* FROM employees e WHERE NOT EXISTS (SELECT 1 FROM resignations r WHERE r.id = e.id)
"""

EXCLUDE_RESIGNED_ORDERED_SQL = """
SELECT e.* FROM employees e WHERE NOT EXISTS (SELECT 1 FROM resignations r WHERE r.id = e.id AND r.seq < e.seq)
"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT department_id, count(*) AS headcount,
       coalesce(department_id, 'null') || ' -> ' || count(*)::VARCHAR AS line
FROM (""" + EXCLUDE_RESIGNED_SQL + """) GROUP BY department_id
"""

DEPARTMENT_HEADCOUNT_RUNNING_SQL = """
SELECT seq, department_id,
       count(*) OVER (PARTITION BY department_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS headcount
FROM (""" + EXCLUDE_RESIGNED_SQL + """)
"""

DEPARTMENT_HEADCOUNT_ORDERED_SQL = """
SELECT department_id, count(*) AS headcount FROM (""" + EXCLUDE_RESIGNED_ORDERED_SQL + """) GROUP BY department_id
"""

DEPARTMENT_DISTINCT_HEADCOUNT_SQL = """
SELECT department_id, count(DISTINCT id) AS staff FROM (""" + EXCLUDE_RESIGNED_SQL + """) GROUP BY department_id
"""
