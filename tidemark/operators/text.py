"""Word tokens and word counts over documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import words


def tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word: (doc_id, position, word), positions 1-based over kept words."""
    exploded = docs.select(id_col, F.posexplode(words(F.col(text_col))).alias("_tm_pos", "word"))
    return exploded.select(id_col, (F.col("_tm_pos") + 1).cast("bigint").alias("position"), "word")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every word; counted with map-side combine, one row per word."""
    return (
        docs.select(F.explode(words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
