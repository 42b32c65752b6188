"""Pack token ids into training sequences without padding and without mixing documents.

A document's ids are cut into pieces whose lengths are powers of two: as many of the longest
length as fit, then one for each binary digit of the rest. Pieces of equal length form a bucket,
from which batches of one shape can be drawn. Each piece is a sequence of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoded, read_tokenizer
from tidemark.llm.texts import id_and_text
from tidemark.session import prepare

PIECES = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"


def binary_lengths(totals: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The piece lengths of each document, longest first, and how many pieces each has."""
    digits = [1 << k for k in range(longest.bit_length() - 2, -1, -1)]
    counts = np.stack([totals // longest, *((totals & d) > 0 for d in digits)], axis=1).astype(np.int64)
    lengths = np.repeat(np.tile([longest, *digits], len(totals)), counts.reshape(-1))
    return lengths, counts.sum(axis=1)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048) -> DataFrame:
    """One row for each piece of each document, with its ids as little-endian 32-bit integers.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all its ids with
    ``end_id``, which follows every document. ``longest`` is a power of two. A null or empty text
    gives one piece with the end id alone; repeated rows and rows without ``doc_id`` are packed like
    others; an empty table gives no pieces; further columns are ignored.

    ``sequence_id`` is unique in the result. No shuffle is needed: rows are packed where they are read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    prepare(docs.sparkSession)
    content = read_tokenizer(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, ids, at in encoded(batches, content, end_id):
            totals = np.diff(at)
            lengths, pieces = binary_lengths(totals, longest)
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            owner = np.repeat(np.arange(len(totals)), pieces)
            data = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
            )
            columns = [doc_id.take(pa.array(owner)), offsets[:-1] - at[:-1][owner], lengths, totals[owner], data]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "length", "doc_tokens", "ids"])

    packed = id_and_text(docs).mapInArrow(pack, PIECES)
    return packed.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the pieces as Parquet with a folder for each length, to draw batches from."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
