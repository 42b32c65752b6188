"""Grouped totals: the SQL and fluent monthly-profit queries and plain per-group sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Total profit per month for one category, ascending by the total.
MONTHLY_PROFIT_SQL = """
SELECT month, SUM(amount) AS sum1
FROM {table}
WHERE category = :category
GROUP BY month
ORDER BY sum1
"""


def monthly_profit_sql(spark: SparkSession, table: str, category: str = "Category5") -> DataFrame:
    """Run the monthly-profit query as SQL text over a registered table or view."""
    return spark.sql(MONTHLY_PROFIT_SQL.format(table=table), args={"category": category})


def monthly_profit_fluent(purchases: DataFrame, category: str = "Category5") -> DataFrame:
    """The same query in the DataFrame API; the total column is named ``sum``."""
    return (
        purchases.where(F.col("category") == category)
        .groupBy("month")
        .agg(F.sum("amount").alias("sum"))
        .orderBy("sum")
    )


def group_totals(df: DataFrame, keys: list[str], value: str, total: str = "total", count: str = "purchases") -> DataFrame:
    """Sum of non-null ``value`` (NULL if none) and row count per group; NULL keys group together."""
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(total), F.count(F.lit(1)).alias(count))
