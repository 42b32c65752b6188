"""Word jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import words
from tidemark.operators.approx import frequent_items
from tidemark.operators.text import tokens, word_counts
from tidemark.sources.tables import read_table

# Words with at least this share of all tokens are reported by the frequent-word job.
FREQUENT_SHARE = 1 / 1000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all documents."""
    return word_counts(documents(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every document with its position."""
    return tokens(documents(spark, data_dir))


def approx_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the words that make up at least 1/1000 of all tokens."""
    all_words = documents(spark, data_dir).select(F.explode(words(F.col("text"))).alias("word"))
    return frequent_items(all_words, "word", FREQUENT_SHARE)


# Plain SQL (DuckDB dialect) stating what the word jobs return. Used by the tests.

WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS word FROM documents
) WHERE word <> '' GROUP BY word
"""
