"""Text columns as flat byte arrays: slicing of Arrow batches, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

# The six ASCII characters that separate words.
_SEPARATORS = [9, 10, 11, 12, 13, 32]
_IS_WORD_BYTE = np.ones(256, bool)
_IS_WORD_BYTE[_SEPARATORS] = False

_ODD = np.uint64(0x9E3779B97F4A7C15)
_U = np.uint64


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and the named columns, nothing else."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row.

    After the last one, Arrow's spare memory goes back to the system, since Python workers live on.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        total, first = np.cumsum(size), 0
        while first < len(size):
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row begins and the last one ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    flat = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return flat, at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_PLAIN = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] = _PLAIN[97:123]
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS = {base: _powers(base, SLICE_BYTES + 2) for base in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    return _POWERS[base][:n] if n <= len(_POWERS[base]) else _powers(base, n)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``fold`` lower-cases A-Z first.

    Sums of ``value * base^position`` taken at both ends of a span give its polynomial,
    and the inverse power takes out where the span stands.
    """
    values = (_FOLDED if fold else _PLAIN)[data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(data)), out=sums[1:])
    own = (sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts]
    return mix(own + (ends - starts).astype(np.uint64) * _ODD)


class Words:
    """The words of a slice of documents: maximal runs of bytes that are not separators.

    ``first[i]`` to ``first[i + 1]`` are the words of row i.
    """

    def __init__(self, column: pa.Array):
        self.data, self.at = flat_bytes(column)
        inside = _IS_WORD_BYTE[self.data]
        cut = np.zeros(len(inside) + 1, bool)  # a row begins here
        cut[self.at] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        self.starts = np.flatnonzero(inside & (~before | cut[:-1]))
        self.ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self.first = np.searchsorted(self.starts, self.at)

    def hashes(self, fold: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, fold)

    def strings(self) -> pa.Array:
        """The words themselves, in order."""
        inside = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        keep = _IS_WORD_BYTE[self.data]
        return pa.Array.from_buffers(
            pa.large_string(), len(self.starts), [None, pa.py_buffer(inside.astype(np.int64)), pa.py_buffer(self.data[keep])]
        )


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each window of ``width`` consecutive words (of one document or many)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out ^ words[k : k + n]) * _U(_BASE) + _ODD
        out ^= out >> _U(29)
    return mix(out)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashed shingles of one document; the whole sequence if it is shorter."""
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else np.zeros(0, np.uint64)
