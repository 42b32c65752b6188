"""Person and location-ping joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import plain_text
from tidemark.operators.joins import window_equi_join
from tidemark.operators.neighbours import with_neighbours
from tidemark.sources.tables import read_table

JOIN_WINDOW = "100 seconds"


def person_location_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location ping with the name of its person; unmatched rows on either side drop."""
    persons = read_table(spark, data_dir, "persons").select("person_id", "name")
    pings = read_table(spark, data_dir, "locations").select("seq", "person_id", "location")
    joined = pings.join(persons, on="person_id", how="inner")
    return joined.select(F.col("seq").alias("location_seq"), "person_id", "name", "location")


def joined_line(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "line",
        F.concat(
            F.lit("("),
            plain_text(F.col("person_id")),
            F.lit(","),
            plain_text(F.col("name")),
            F.lit(","),
            plain_text(F.col("location")),
            F.lit(")"),
        ),
    )


def person_location_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons paired with pings of the same id in the same 100-second event-time window."""
    persons = read_table(spark, data_dir, "persons").select("person_id", "name", F.col("ts").alias("person_ts"))
    pings = read_table(spark, data_dir, "locations").select("seq", "person_id", "location", "ts")
    joined = window_equi_join(persons, pings, "person_id", "person_ts", "ts", JOIN_WINDOW)
    out = joined.select(F.col("seq").alias("location_seq"), "person_id", "name", "location", "window_start")
    return joined_line(out)


def location_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often people move from one place to another, and how many people do.

    A move is two pings of a person in a row with different places. Case and spaces around a place don't matter.
    """
    pings = read_table(spark, data_dir, "locations")
    places = pings.select("seq", "person_id", "ts", F.lower(F.trim("location")).alias("to_place")).where("to_place != ''")
    moves = with_neighbours(places, "person_id", "to_place", previous="from_place").where("from_place != to_place")
    # One row per person first, so that counting people needs no second copy of the moves.
    each = moves.groupBy("from_place", "to_place", "person_id").agg(F.count("*").alias("moves"))
    return each.groupBy("from_place", "to_place").agg(F.sum("moves").alias("moves"), F.count("*").alias("people"))


# Plain SQL (DuckDB dialect) stating what the join jobs return. Used by the tests.

PERSON_LOCATION_JOIN_SQL = """
SELECT l.seq AS location_seq, l.person_id, p.name, l.location
FROM locations l JOIN persons p ON p.person_id = l.person_id
"""

LOCATION_FLOWS_SQL = """
WITH places AS (
  SELECT person_id, ts, seq, lower(trim(location, ' ')) AS to_place FROM locations WHERE trim(location, ' ') != ''
), steps AS (
  SELECT *, lag(to_place) OVER (PARTITION BY person_id ORDER BY ts, seq) AS from_place FROM places
)
SELECT from_place, to_place, count(*) AS moves, count(DISTINCT person_id) AS people
FROM steps WHERE from_place != to_place GROUP BY ALL
"""

PERSON_LOCATION_WINDOW_JOIN_SQL = """
SELECT l.seq AS location_seq, l.person_id, p.name, l.location,
       make_timestamp(epoch_us(l.ts) - epoch_us(l.ts) % 100000000) AT TIME ZONE 'UTC' AS window_start,
       '(' || l.person_id::VARCHAR || ',' || coalesce(p.name, 'null') || ',' || coalesce(l.location, 'null') || ')' AS line
FROM locations l JOIN persons p
  ON p.person_id = l.person_id
 AND epoch_us(p.ts) - epoch_us(p.ts) % 100000000 = epoch_us(l.ts) - epoch_us(l.ts) % 100000000
"""
