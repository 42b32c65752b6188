"""Token ids of whole texts as the tokenizers library gives them, each distinct piece encoded once."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.pretokens import Pieces
from tidemark.llm.texts import slices

CACHED_PIECES = 100_000
CACHED_BYTES = 64


@cache
def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to be sent to the executors (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class RecentPieces:
    """Remembers a function's value for the pieces asked for lately, in bounded memory."""

    def __init__(self, of: Callable[[bytes], object]):
        self._of, self._new, self._old = of, {}, {}

    def __call__(self, piece: bytes):
        value = self._new.get(piece)
        if value is None:
            value = self._old.get(piece)
            if value is None:
                value = self._of(piece)
            if len(piece) <= CACHED_BYTES:
                if len(self._new) >= CACHED_PIECES:
                    self._new, self._old = {}, self._new
                self._new[piece] = value
        return value

    def each(self, pieces: list[bytes]) -> list:
        """The value of every piece, looked up together."""
        new, old = self._new, self._old
        values = list(map(new.get, pieces))
        for i, value in enumerate(values):
            if value is None:
                piece = pieces[i]
                value = old.get(piece)
                if value is None:
                    value = self._of(piece)
                if len(piece) <= CACHED_BYTES:
                    new[piece] = value
                values[i] = value
        if len(new) >= CACHED_PIECES:
            self._new, self._old = {}, new
        return values


def special_strings(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer takes as single tokens wherever they occur in a text."""
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` numbers, one range after another."""
    total = np.cumsum(lengths)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + lengths, lengths)


class Encoder:
    """Encodes texts with one tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._special = special_strings(tokenizer_json)
        self._letters = byte_alphabet()
        self._ids = RecentPieces(self._piece_ids)

    def _piece_ids(self, piece: bytes) -> bytes:
        tokens = self._model.tokenize(piece.decode("latin-1").translate(self._letters))
        return array("I", [t.id for t in tokens]).tobytes()

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin and the last ones end."""
        whole = {i: self._whole(t) for i, t in enumerate(texts) if any(s in t for s in self._special)}
        pieces = Pieces([("" if i in whole else t) for i, t in enumerate(texts)] if whole else texts)
        whole |= {int(i): self._whole(texts[i]) for i in pieces.unsure}
        numbers, distinct = pieces.distinct()
        each = self._ids.each(distinct)
        length = np.fromiter(map(len, each), np.int64, len(each)) // 4
        known = np.frombuffer(b"".join(each), np.uint32)
        lengths = length[numbers]
        ids = known[ranges((np.cumsum(length) - length)[numbers], lengths)]
        at = np.concatenate([[0], np.cumsum(lengths)])[pieces.first]
        if whole:
            parts = [whole.get(i, ids[at[i] : at[i + 1]]) for i in range(len(texts))]
            at = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            ids = np.concatenate(parts)
        return ids, at


@cache
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each Python worker, so that it keeps what it has learned from task to task."""
    return Encoder(tokenizer_json)


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int):
    """For slices of ``doc_id`` and ``text``: the ids column, all token ids with ``end_id`` after
    each document, and where each document's ids begin."""
    for part in slices(batches):
        ids, at = encoder(tokenizer_json).encode(part.column("text").to_pylist())
        ids = np.insert(ids, at[1:], end_id)
        yield part.column("doc_id"), ids, at + np.arange(len(at))
