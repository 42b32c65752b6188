"""Count a byte-level BPE tokenizer's tokens with finite-state transducers compiled from its merges.

One transducer cuts texts into pieces (``pretokens``). Another reads a piece byte by byte; each of
its transitions says by how much the number of tokens of what has been read changes. A state holds
what later bytes can still depend on: each place where a token that is not complete may have begun,
the token before that place, and how many tokens lie between. States are compiled when first met.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import RecentPieces, byte_alphabet, encoder, read_tokenizer, special_strings
from tidemark.llm.pretokens import Pieces
from tidemark.llm.texts import id_and_text, slices
from tidemark.session import prepare

MOST_STATES = 400_000
NEVER = 1 << 62


class Merges:
    """Which tokens may stand next to each other, from the merge list alone."""

    def __init__(self, tokenizer_json: str):
        to_byte = {ord(c): b for b, c in byte_alphabet().items()}
        plain = lambda s: s.translate(to_byte).encode("latin-1")
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.rank: dict[tuple[bytes, bytes], int] = {}
        for rank, pair in enumerate(json.loads(tokenizer_json)["model"]["merges"]):
            left, right = map(plain, pair.split(" ") if isinstance(pair, str) else pair)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
        self._free: dict[tuple[bytes, bytes], bool] = {}
        self.tokens = {bytes([b]) for b in range(256)}
        self.tokens |= {t for t, pair in self.parts.items() if self._first_across(*pair) == pair}
        self.begun = {t[:k] for t in self.tokens for k in range(1, len(t))}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at one end of a token, smallest first, each with the rank that uses it up."""
        edge, used = [], NEVER
        while True:
            edge.append((token, used))
            if token not in self.parts:
                return edge[::-1]
            used, token = self.rank[self.parts[token]], self.parts[token][side]

    def _first_across(self, left: bytes, right: bytes) -> tuple[bytes, bytes] | None:
        """The first merge over the border of two tokens' texts, if there is one."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_used), (b, b_used) = ends[i], starts[j]
            rank = self.rank.get((a, b), NEVER)
            if rank < a_used and rank <= b_used:  # of equal pairs, the left one merges first
                return a, b
            if a_used == b_used == NEVER:
                return None
            if a_used <= b_used:
                i += 1
            else:
                j += 1

    def may_follow(self, left: bytes, right: bytes) -> bool:
        free = self._free.get((left, right))
        if free is None:
            if len(self._free) > MOST_STATES:
                self._free.clear()
            free = self._free[left, right] = self._first_across(left, right) is None
        return free


class CountingTransducer:
    """Reads a piece and adds up the token counts on its way."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._forget()

    def _forget(self) -> None:
        start = ((b"", b"", 0),)
        self._numbers, self._states, self._goes = {start: 0}, [start], [{}]

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        merges, open_places, found = self._merges, [], None
        for begun, before, count in self._states[number]:
            begun += bytes([byte])
            if found is None and begun in merges.tokens and (not before or merges.may_follow(before, begun)):
                found = begun, count + 1
            if begun in merges.begun:
                open_places.append((begun, before, count))
        last, change = found
        state = (*((b, t, n - change) for b, t, n in open_places), (b"", last, 0))
        goal = self._numbers.setdefault(state, len(self._states))
        if goal == len(self._states):
            self._states.append(state)
            self._goes.append({})
        self._goes[number][byte] = goal, change
        return goal, change

    def count(self, piece: bytes) -> int:
        if len(self._states) > MOST_STATES:
            self._forget()
        state = total = 0
        for byte in piece:
            state, change = self._goes[state].get(byte) or self._compile(state, byte)
            total += change
        return total


class TokenCounter:
    def __init__(self, tokenizer_json: str):
        self._json, self._special = tokenizer_json, special_strings(tokenizer_json)
        self._count = RecentPieces(CountingTransducer(Merges(tokenizer_json)).count)

    def _between_specials(self, text: str) -> list[str]:
        """The text cut at special strings, each of which is one token by itself."""
        parts = [text]
        for special in self._special:
            parts = [x for p in parts for x in p.split(special)]
        return parts

    def counts(self, texts: list[str]) -> np.ndarray:
        if any(s in t for t in texts for s in self._special):
            parts = [self._between_specials(t) for t in texts]
            owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
            total = np.bincount(owner, self.counts([x for p in parts for x in p]), len(texts))
            return total.astype(np.int64) + [len(p) - 1 for p in parts]
        pieces = Pieces(texts)
        numbers, distinct = pieces.distinct()
        each = np.fromiter(map(self._count, distinct), np.int64, len(distinct))
        total = np.concatenate([[0], np.cumsum(each[numbers])])[pieces.first]
        out = np.diff(total)
        for i in pieces.unsure:  # the library's own Unicode tables decide
            out[i] = len(encoder(self._json).encode([texts[i]])[0])
        return out


@cache
def counter(tokenizer_json: str) -> TokenCounter:
    """One for each Python worker, so that compiled states serve all its tasks."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``, for each row.

    A null or empty text has no tokens; repeated rows and rows without ``doc_id`` each get their
    row; further columns are ignored. Nothing is shuffled.
    """
    prepare(docs.sparkSession)
    content = read_tokenizer(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            n = counter(content).counts(part.column("text").to_pylist())
            columns = [part.column("doc_id"), part.column("n_bytes"), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    texts = id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(count, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
