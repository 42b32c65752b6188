"""Bounded samples of labelled documents, to learn small models from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``most`` labelled documents, or of all if fewer.

    A hash of the id picks them, so every label and source has its share. At most a few hundred KB of ids
    and labels are sent to the executors, and no text is moved. Rows without id or label are left out.
    """
    usable = labels.select("doc_id", F.col(label).cast("double").alias(label)).dropna()
    share = most / max(usable.count(), 1)
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id")
