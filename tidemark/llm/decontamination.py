"""Find documents that contain benchmark questions, also with other numbers, names or units.

Numbers, names and units are replaced by placeholders of their type, in questions and documents
alike. Windows of five such words are joined by their hash. Where a document has a telling window of a
question, the whole question is laid over the document at that place. If most of its windows fit, the
values behind the placeholders are compared: a changed question uses the same new value wherever the
old one stood, an accidental match doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import ranges
from tidemark.llm.texts import Words, id_and_text, slices, span_hashes, window_hashes
from tidemark.session import prepare

WIDTH = 5
LEAST_PLAIN = 3  # windows with fewer words of their own don't lead to a question that has better ones
ALIGNED = 1 << 21  # words that are compared at once
BLOCK_BYTES = 64 << 20
NUMBER, NAME, UNIT = 1, 2, 3

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
)
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
    "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros percent meter meters metre metres "
    "kilometer kilometers degree degrees"
)

_KEPT = np.zeros(256, bool)  # letters, digits, white space and everything beyond ASCII
_KEPT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *range(9, 14), 32]] = True


def _hashes_of(listed: str) -> np.ndarray:
    words = Words(pa.array([listed]))
    return np.sort(words.hashes())


_NUMBERS, _UNITS = _hashes_of(NUMBER_WORDS), _hashes_of(UNITS)


class Templates:
    """The words of several texts without punctuation, their types, and the hashed windows."""

    def __init__(self, column: pa.Array):
        words = Words(column)
        keep = _KEPT[words.data]
        data = words.data[keep]
        accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # capitals from A with grave to thorn
        capitals = accented[(data[accented] >= 0x80) & (data[accented] < 0x9F) & (data[accented] != 0x97)]
        data[capitals] += 32
        at = np.concatenate([[0], np.cumsum(keep)])
        starts, ends = at[words.starts], at[words.ends]
        real = ends > starts
        starts, ends = starts[real], ends[real]
        self.first = np.concatenate([[0], np.cumsum(real)])[words.first]
        self.words = span_hashes(data, starts, ends, fold=True)
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
        capital = (data >= 65) & (data < 91)
        second = np.minimum(starts + 1, len(data) - 1)
        self.types = np.zeros(len(starts), np.uint8)
        self.types[capital[starts] & (ends > starts + 1) & ~capital[second]] = NAME
        self.types[np.isin(self.words, _UNITS)] = UNIT
        self.types[(digits[ends] > digits[starts]) | np.isin(self.words, _NUMBERS)] = NUMBER
        plain = np.concatenate([[0], np.cumsum(self.types == 0)])
        n = max(0, len(starts) - WIDTH + 1)
        self.owner = np.repeat(np.arange(len(column)), np.diff(self.first))
        whole = np.flatnonzero(self.owner[:n] == self.owner[WIDTH - 1 :][:n])
        self.needed = np.bincount(self.owner[whole], minlength=len(column))
        literal = window_hashes(self.words, WIDTH)
        typed = window_hashes(np.where(self.types > 0, self.types.astype(np.uint64), self.words), WIDTH)
        own = (plain[WIDTH : WIDTH + n] - plain[:n])[whole]
        some = (own > 0) & (own < WIDTH)
        mixed = whole[some]
        # Every window as it stands, so that other capitals don't matter, and those with placeholders.
        self.places = np.concatenate([whole, mixed])
        self.windows = np.concatenate([literal[whole], typed[mixed]])
        self.plain = np.concatenate([np.full(len(whole), WIDTH), own[some]])


@dataclass
class Questions:
    """The telling windows of a block of questions, sorted by hash, and what is needed to compare all words."""

    ids: np.ndarray
    needed: np.ndarray  # windows of each question
    hashes: np.ndarray
    places: np.ndarray  # where each window begins in ``words``
    words: np.ndarray
    types: np.ndarray
    owner: np.ndarray
    first: np.ndarray  # where each question begins in ``words``

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Questions:
        own = Templates(pa.array(texts, pa.string()))
        most = np.zeros(len(ids), np.int64)
        typed = own.plain < WIDTH
        np.maximum.at(most, own.owner[own.places[typed]], own.plain[typed])
        telling = np.flatnonzero(own.plain >= np.minimum(most, LEAST_PLAIN)[own.owner[own.places]])
        order = telling[np.argsort(own.windows[telling], kind="stable")]
        return cls(
            np.array(ids, object), own.needed, own.windows[order], own.places[order], own.words, own.types, own.owner, own.first
        )

    def maybe(self) -> np.ndarray:
        """A table by the last 20 bits of a hash: whether any window has them."""
        table = np.zeros(1 << 20, bool)
        table[self.hashes & np.uint64((1 << 20) - 1)] = True
        return table

    def found_in(self, column: pa.Array, maybe: np.ndarray, share: float) -> list[tuple]:
        """(row, question, windows found, windows it has, whether values differ) of each question found."""
        own = Templates(column)
        likely = np.flatnonzero(maybe[own.windows & np.uint64((1 << 20) - 1)])
        low = np.searchsorted(self.hashes, own.windows[likely], "left")
        times = np.searchsorted(self.hashes, own.windows[likely], "right") - low
        there, here = self.places[ranges(low, times)], np.repeat(own.places[likely], times)
        here, there = self._aligned(own, here, there)
        pair = own.owner[here] * len(self.ids) + self.owner[there]
        order = np.argsort(pair, kind="stable")
        out = []
        for part in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1) if len(order) else []:
            question = self.owner[there[part[0]]]
            if len(part) < share * self.needed[question] or len(np.unique(there[part])) < share * self.needed[question]:
                continue
            good, changed = self._consistent(own, here[part], there[part])
            n = len(np.unique(there[part][good]))
            if n >= share * self.needed[question]:
                out.append((own.owner[here[part[0]]], self.ids[question], n, self.needed[question], changed))
        return out

    def _aligned(self, own: Templates, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All windows that fit, in word or type, where questions are laid over documents at the given windows."""
        laid = np.unique(np.stack([own.owner[here], self.owner[there], here - there], axis=1), axis=0)
        length = np.diff(self.first)[laid[:, 1]]
        block = np.cumsum(length) // ALIGNED
        found = [(here[:0], there[:0])]
        for part in np.split(np.arange(len(laid)), np.flatnonzero(np.diff(block)) + 1):
            row, question, shift = (np.repeat(c, length[part]) for c in laid[part].T)
            old = ranges(self.first[laid[part, 1]], length[part])
            new = old + shift
            inside = (new >= own.first[row]) & (new < own.first[row + 1])
            new = np.where(inside, new, 0)
            same_type = (self.types[old] > 0) & (self.types[old] == own.types[new])
            fits = np.concatenate([[0], np.cumsum(inside & (same_type | (self.words[old] == own.words[new])))])
            at = np.flatnonzero(fits[WIDTH:] - fits[:-WIDTH] == WIDTH)
            at = at[old[at] + WIDTH <= self.first[question[at] + 1]]
            found.append((new[at], old[at]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def _consistent(self, own: Templates, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, bool]:
        """Which windows use for every value of the question the one that mostly stands for it, and for no other value."""
        new = own.words[here[:, None] + np.arange(WIDTH)]
        old = self.words[there[:, None] + np.arange(WIDTH)]
        slots = (self.types[there[:, None] + np.arange(WIDTH)] > 0) & (old != 0)
        pairs, which, times = np.unique(np.stack([old[slots], new[slots]], axis=1), axis=0, return_inverse=True, return_counts=True)
        usual, taken = np.zeros(len(pairs), bool), (set(), set())
        for k in np.argsort(-times, kind="stable"):
            if not any(int(value) in known for value, known in zip(pairs[k], taken)):
                usual[k] = True
                for value, known in zip(pairs[k], taken):
                    known.add(int(value))
        agrees = np.ones(new.shape, bool)
        agrees[slots] = usual[which.reshape(-1)]
        good = agrees.all(axis=1)
        return good, bool((old != new)[good].any())


def find_benchmark_questions(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """A row for each document and question (``item_id``) of which it has at least ``share`` of the windows.

    ``n_windows`` of the question's ``item_windows`` were found; ``changed`` tells that numbers, names or units
    differ. Null texts and questions under five words are never found. Repeated rows of a document are each
    reported; equal questions too. The benchmark is read in blocks of a bounded size, each of which is
    held against all documents, so documents are not shuffled.
    """
    spark = docs.sparkSession
    prepare(spark)
    schema = "doc_id BIGINT, item_id BIGINT, n_windows BIGINT, item_windows BIGINT, changed BOOLEAN"
    names = ["doc_id", "item_id", "n_windows", "item_windows", "changed"]

    def search(questions: Questions) -> DataFrame:
        shared = spark.sparkContext.broadcast(questions)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            maybe = known.maybe()
            for part in slices(batches):
                if found := known.found_in(part.column("text"), maybe, share):
                    rows, *values = zip(*found)
                    columns = [part.column("doc_id").take(pa.array(rows))]
                    columns += [pa.array([None if v is None else int(v) for v in c], pa.int64()) for c in values[:3]]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(values[3], pa.bool_())], names)

        return id_and_text(docs).mapInArrow(find, schema)

    out, ids, texts, size = spark.createDataFrame([], schema), [], [], 0
    for item in benchmark.select("item_id", "text").dropna(subset=["text"]).toLocalIterator():
        ids.append(item["item_id"])
        texts.append(item["text"])
        size += len(item["text"])
        if size >= BLOCK_BYTES:
            out, ids, texts, size = out.union(search(Questions.of(ids, texts))), [], [], 0
    return out.union(search(Questions.of(ids, texts))) if ids else out
