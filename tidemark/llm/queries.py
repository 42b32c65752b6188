"""The text operators applied to the tables of a data folder, with digests in place of long values."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_benchmark_questions
from tidemark.llm.id_planes import read_ids, write_ids
from tidemark.llm.labels import labelled_sample
from tidemark.llm.language import identify_languages, learn_languages
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import find_personal_data
from tidemark.llm.quality_rules import judge, learn_from
from tidemark.llm.repeated_passages import remove_repeated_passages
from tidemark.llm.token_alignment import align_tokenizers
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.toxicity import learn_toxicity, score_toxicity
from tidemark.llm.word_model import score_texts
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names, the byte-level one by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """The document's part of a division by a checksum of its id, from 0 to ``parts`` - 1."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from about 20,000 labelled ones outside the held-out fourth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = learn_toxicity(labelled_sample(docs, labels, "toxic", most=20_000))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    model = learn_languages(docs, usable=~held_out)
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model finds every document, learned from six sevenths of them."""
    held_out = fold(7) == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), usable=~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it.

    The rules are learned from about 20,000 labelled documents.
    """
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", most=20_000)
    return judge(docs, learn_from(sample)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def token_id_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed planes and describe each from what is read back."""
    path = run_folder(spark, "token_ids")
    write_ids(read_table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=2)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of power-of-two lengths, each a training sequence without padding."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds 512."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(), limit=512)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by shingles of four words."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return find_benchmark_questions(docs, benchmark)


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece-based tokenizer fit together in every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), width=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
