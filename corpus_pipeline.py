"""Turn raw documents into training sequences: one stage after another, each on what the last one kept.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last keep the columns of
``docs``. ``run`` writes every stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_benchmark_questions
from tidemark.llm.language import UNDETERMINED, allow_labelled, identify_languages, learn_languages
from tidemark.llm.near_duplicates import ROW, keep_one_of_each, numbered, only
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import redact_personal_data
from tidemark.llm.queries import tokenizer_path
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach, and store it as ``lang``.

    Documents without a letter, null texts included, go, and so do those that are unlike all labelled ones.
    """
    model = allow_labelled(learn_languages(docs, usable=F.lit(True)), docs)
    found = identify_languages(docs, model, reject_unlike=True)
    kept = found.where(F.col("lang_pred") != UNDETERMINED)
    return kept.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs, width=5).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a question of the ``benchmark`` table."""
    rows = numbered(docs)
    found = find_benchmark_questions(rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    leaks = materialize(found.select(F.col("doc_id").alias(ROW)).distinct(), "leaks")
    return only(rows, leaks, "left_anti", ROW).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by placeholders."""
    redacted = redact_personal_data(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' token ids into sequences of power-of-two lengths."""
    return pack_documents(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the whole ``documents`` table: the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
