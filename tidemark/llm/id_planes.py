"""A compact table of token ids: blocks of ids turned into bit or byte planes, each compressed.

The ids of consecutive documents form chunks. A chunk's ids are cut into blocks of a fixed size,
the last one padded with zeros. In each block the ids' first bits (or bytes) come first, then the
second ones, and so on; such planes repeat much more than whole ids do. Each plane is compressed
with zstandard. The chunks are rows of a Parquet table that is also the index: it tells which
documents and which ids a chunk holds, so that a reader can skip the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoded, read_tokenizer
from tidemark.llm.texts import id_and_text
from tidemark.session import prepare

BLOCK_IDS = 4096
CHUNK_IDS = 1 << 18
CHUNKS = (
    "part BIGINT, chunk BIGINT, part_start BIGINT, n_ids BIGINT, unit STRING, planes ARRAY<BINARY>, "
    "doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>"
)


def to_planes(ids: np.ndarray, unit: str = "byte", level: int = 3) -> list[bytes]:
    """Transpose blocks of ids and compress each plane; planes of zeros alone at the end are left out."""
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, "<u4")
    padded[: len(ids)] = ids
    planes = padded.view(np.uint8).reshape(blocks, BLOCK_IDS, 4)
    planes = planes[:, :, : (int(ids.max(initial=0)).bit_length() + 7) // 8]
    if unit == "bit":
        planes = np.unpackbits(planes, axis=2, bitorder="little")
    planes = planes.transpose(2, 0, 1)
    if unit == "bit":
        planes = np.packbits(planes, axis=2)
    press = zstandard.ZstdCompressor(level=level)
    return [press.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int, unit: str = "byte") -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    blocks = -(-n_ids // BLOCK_IDS)
    if not planes:
        return np.zeros(n_ids, np.uint32)
    plain = zstandard.ZstdDecompressor()
    each = np.stack([np.frombuffer(plain.decompress(p), np.uint8).reshape(blocks, -1) for p in planes])
    if unit == "bit":
        each = np.unpackbits(each, axis=2)
    each = each.transpose(1, 2, 0)
    if unit == "bit":
        each = np.packbits(each, axis=2, bitorder="little")
    out = np.zeros((blocks * BLOCK_IDS, 4), np.uint8)
    out[:, : each.shape[2]] = each.reshape(blocks * BLOCK_IDS, -1)
    return out.reshape(-1).view("<u4")[:n_ids]


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, unit: str = "byte") -> None:
    """Encode all documents and write their ids to ``path`` in ascending order of ``doc_id``.

    ``end_id`` follows each document's ids. A null or empty text is stored as the end id alone; rows
    without ``doc_id`` come first; repeated rows are all stored, next to each other; an empty table
    gives an empty one; further columns are ignored.
    """
    prepare(docs.sparkSession)
    content = read_tokenizer(tokenizer)

    def chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chunk, start = TaskContext.get().partitionId(), 0, 0
        held: list[tuple] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate([h[1] for h in held])
            values = {
                "part": part, "chunk": chunk, "part_start": start, "n_ids": len(ids), "unit": unit,
                "planes": to_planes(ids, unit), "doc_ids": [d for h in held for d in h[0]],
                "doc_tokens": np.concatenate([h[2] for h in held]).tolist(),
            }
            return pa.RecordBatch.from_pylist([values], schema)

        for doc_id, ids, at in encoded(batches, content, end_id):
            names, first = doc_id.to_pylist(), 0
            while first < len(names):
                room = CHUNK_IDS - sum(len(h[1]) for h in held)
                last = max(first + 1, int(np.searchsorted(at, at[first] + room, "right")) - 1)
                held.append((names[first:last], ids[at[first] : at[last]], np.diff(at[first : last + 1])))
                first = last
                if (n := sum(len(h[1]) for h in held)) >= CHUNK_IDS or first < len(names):
                    yield row()
                    held, chunk, start = [], chunk + 1, start + n
        if held:
            yield row()

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [(c, pa.int64()) for c in ("part", "chunk", "part_start", "n_ids")]
        + [("unit", pa.string()), ("planes", pa.list_(pa.binary())), ("doc_ids", longs), ("doc_tokens", longs)]
    )
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(chunk_rows, CHUNKS).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids from a table of planes: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    prepare(spark)
    chunks = spark.read.parquet(path)
    # A row for each part of the table, so a single task adds them up with ease.
    totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids = from_planes(row["planes"], row["n_ids"], row["unit"])
                at = np.concatenate([[0], np.cumsum(row["doc_tokens"])])
                data = pa.Array.from_buffers(
                    pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids)]
                )
                columns = [row["doc_ids"], at[:-1] + row["part_start"] + row["before"], np.diff(at)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), data], ["doc_id", "start", "n_tokens", "ids"]
                )

    return chunks.join(F.broadcast(before), "part").mapInArrow(
        documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
