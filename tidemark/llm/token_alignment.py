"""Align the tokens of two tokenizers over whole texts, and tell which pairs of tokens belong together.

Tokens are cut into groups wherever both tokenizers end one, and all tokens of a group are linked with each
other. A first pass counts, for each pair of ids, the documents that link it. The distinct pairs get a minimal
perfect hash, which numbers them without gaps. Counts then become dense vectors indexed by that number, which
are summed as a tree. A second pass aligns the documents again and looks their pairs up. The table keeps each
pair at its number, so a pair that it doesn't have is recognised.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tidemark.llm.encoding import byte_alphabet, ranges, read_tokenizer
from tidemark.llm.texts import mix, slices
from tidemark.session import materialize, prepare

SLICE_BYTES = 4 << 20
KEPT_UNITS = 400_000
HELD_PAIRS = 1 << 21
TABLE_PAIRS = 1 << 23  # pairs in one lookup table: about 130 MB in each Python worker
CHUNK = 1 << 14  # counts in one piece of a dense vector
VECTORS, BRANCHES = 256, 16  # at most so many dense vectors are made, and so many sums of them in the tree's middle
_U = np.uint64
_ID = 0xFFFFFFFF
_SPACE = "▁"

# A text is cut before a space that follows a visible character: no token of either kind lies across such a place.
_UNIT = re.compile(r"\s*(?:\S++(?:[^\S ]\s*)?)*")
_SPACES = re.compile(r"\s ")
_BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ACROSS = re.compile(f"[^{_SPACE}]{_SPACE}")


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(first, append=len(values))


class Aligner:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        content = json.loads(byte_level_json)
        letters = {ord(c): b for b, c in byte_alphabet().items()}
        named = {i: token for token, i in content["model"]["vocab"].items()}
        a_bytes = [named.get(i, "").translate(letters).encode("latin-1") for i in range(max(named) + 1)]
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        b_bytes = [
            bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self._bytes = a_bytes, b_bytes
        self._encode_bytes = self._byte_encoder(byte_level_json, content, a_bytes)
        self.n_b, self.n_pairs = len(b_bytes), len(a_bytes) * len(b_bytes)  # a pair's number is a * n_b + b
        self._lengths = [np.array([len(b) for b in of]) for of in self._bytes]
        self._lone_space = self._pieces.piece_to_id(_SPACE)
        self._whole_texts = any(_ACROSS.search(p) for p in pieces)
        self._names = [f"{i}{sign}" for sign in ",|;" for i in range(max(map(len, self._bytes)))]

    @staticmethod
    def _byte_encoder(byte_level_json: str, content: dict, tokens: list[bytes]) -> Callable[[str], list[int]]:
        """Encodes a text with the byte-level tokenizer; special strings are plain text.

        Most vocabularies number their tokens in the order of merges. These need no list of merges, which is several times faster.
        """
        merges, vocab = content["model"]["merges"], content["model"]["vocab"]
        made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {tokens[i]: i for token, i in vocab.items() if token not in special}
        if made == sorted(made) and len(ranks) == len(merges) + 256:
            return Encoding("byte level", pat_str=_BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        tokenizer = Tokenizer.from_str(byte_level_json)
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def units(self, text: str) -> list[str]:
        """The text in parts that both tokenizers treat alone, each without the space before it; none if it is empty."""
        if not text:
            return []
        if self._whole_texts:
            return [text]
        if text[0] != " " and not _SPACES.search(text):
            return text.split(" ")
        return [u[1:] for u in _UNIT.findall(f" {text}") if u]

    def _encode(self, units: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """For both tokenizers all ids and each unit's number of ids, and which units keep their bytes.

        A unit that doesn't keep them has no ids. Byte-level units are joined again to be encoded in one go, up to one that ends in white space.
        """
        whole = "".join(units).encode()
        last = [i + 1 for i, u in enumerate(units) if u[-1].isspace()]
        a = [self._encode_bytes("".join(units[i:j])) for i, j in zip([0, *last], [*last, len(units)])]
        b = [ids or [self._lone_space] for ids in self._pieces.encode([u[1:] for u in units], num_threads=1)]
        flat = [list(chain.from_iterable(ids)) for ids in (a, b)]
        if any(b"".join(map(table.__getitem__, ids)) != whole for ids, table in zip(flat, self._bytes)):
            if len(units) == 1:
                return [np.zeros(0, np.int64)] * 2, [np.zeros(1, np.int64)] * 2, np.zeros(1, bool)
            halves = self._encode(units[: len(units) // 2]), self._encode(units[len(units) // 2 :])
            both = lambda part: [np.concatenate(of) for of in zip(halves[0][part], halves[1][part])]
            return both(0), both(1), np.concatenate([halves[0][2], halves[1][2]])
        until = np.cumsum([len(u.encode()) for u in units])
        ids = [np.array(f, np.int64) for f in flat]
        ends = [np.searchsorted(np.cumsum(length[of]), until, "right") for of, length in zip(ids, self._lengths)]
        return ids, [np.diff(e, prepend=0) for e in ends], np.ones(len(units), bool)

    def align(self, units: list[str]) -> Units:
        """Cut the tokens of each unit into groups and link them."""
        ids, counts, same = self._encode(units)
        ends = [np.cumsum(length[of]) for of, length in zip(ids, self._lengths)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(cuts, e) for e in ends]
        unit_of = np.repeat(np.arange(len(units)), counts[0])[np.searchsorted(groups[0], np.arange(len(cuts)))]

        # Equal ids of a group count once, with their number, so a long group of repeated tokens stays small.
        distinct, times = zip(*(counted(g << 32 | of) for g, of in zip(groups, ids)))
        group = distinct[0] >> 32
        starts = np.searchsorted(distinct[1] >> 32, np.arange(len(cuts) + 1))
        partners = np.diff(starts)[group]
        b = ranges(starts[group], partners)
        pair = np.repeat((distinct[0] & _ID) * self.n_b, partners) + (distinct[1][b] & _ID)
        n = np.repeat(times[0], partners) * times[1][b]
        pairs = np.bincount(unit_of[np.repeat(group, partners)], minlength=len(units))
        at = np.cumsum(pairs) - pairs
        links = np.add.reduceat(np.append(n, 0), at) * (pairs > 0)
        sums = np.stack([*counts, np.bincount(unit_of, minlength=len(units)), links])

        # Ids in the order of their groups, each with the sign that follows it.
        side, number, of = np.repeat([0, 1], [len(i) for i in ids]), np.concatenate(groups), np.concatenate(ids)
        order = np.argsort(number * 2 + side, kind="stable")
        side, number, of = side[order], number[order], of[order]
        last = np.append((side[1:] != side[:-1]) | (number[1:] != number[:-1]), True)[: len(of)]
        names, parts = self._names, (of + len(self._names) // 3 * np.where(last, side + 1, 0)).tolist()
        until = np.cumsum(counts[0] + counts[1]).tolist()
        written = ["".join([names[i] for i in parts[a:b]]) for a, b in zip([0, *until], until)]
        return Units(sums, same, pair, n, at, pairs, written)


class Units(NamedTuple):
    """What is known of some units: their sums, linked pairs and written groups."""

    sums: np.ndarray  # tokens of both kinds, groups and links of each
    same: np.ndarray  # whether both tokenizers give its bytes back
    pair: np.ndarray  # all units' distinct pairs, end to end
    times: np.ndarray  # how often the unit links the pair
    at: np.ndarray  # where a unit's pairs begin
    pairs: np.ndarray  # how many it has
    written: list[str]

    def and_then(self, more: Units) -> Units:
        joined = [np.concatenate(both, axis=-1) for both in zip(self[:-1], more[:-1])]
        joined[4][len(self.at) :] += len(self.pair)
        return Units(*joined, self.written + more.written)


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Alignments:
    """Aligns slices of texts, and remembers the units it has met lately (one object in each Python worker)."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.using = Aligner(byte_level_json, piece_model)
        self._forget()

    def _forget(self) -> None:
        self._numbers, self.units = _Numbers({"": 0}), self.using.align([" "])
        self._table, self._scores = None, np.zeros((2, 0), np.int64)

    def read(self, texts: list[str]) -> None:
        """Align the texts: ``unit`` are their units, ``at`` is where each text begins and ``whole`` whether it has tokens."""
        if len(self._numbers) > KEPT_UNITS:
            self._forget()
        known, get, flat, at = len(self._numbers), self._numbers.__getitem__, [], [0]
        for text in texts:
            flat += map(get, self.using.units(text))
            at.append(len(flat))
        self.unit, self.at = np.array(flat, np.int64), np.array(at)
        if len(self._numbers) > known:
            self.units = self.units.and_then(self.using.align([f" {u}" for u in islice(self._numbers, known, None)]))
        broken = np.concatenate([[0], np.cumsum(~self.units.same[self.unit])])
        self.whole = np.diff(broken[self.at]) == 0

    def per_text(self, of_units: np.ndarray) -> np.ndarray:
        """Each text's sum of a value of its units."""
        total = np.concatenate([[0], np.cumsum(of_units[self.unit])])
        return np.where(self.whole, np.diff(total[self.at]), 0)

    def linked(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, and how many texts link each."""
        text = np.repeat(np.arange(len(self.whole)), np.diff(self.at))
        keep = self.whole[text]
        used = counted(text[keep] * len(self._numbers) + self.unit[keep])[0]
        text, unit = np.divmod(used, len(self._numbers))
        n = self.units.pairs[unit]
        pair = self.units.pair[ranges(self.units.at[unit], n)]
        each = counted(np.repeat(text * self.using.n_pairs, n) + pair)[0]
        return counted(each % self.using.n_pairs)

    def scores(self, table: PairTable) -> np.ndarray:
        """Each unit's links that are their first id's commonest, and the sum of its links' counts."""
        if self._table is not table:
            self._table, self._scores = table, np.zeros((2, 0), np.int64)
        done = self._scores.shape[1]
        if done < len(self.units.at):
            first = self.units.at[done]
            counts, best = table.look_up(self.units.pair[first:])
            values = np.stack([best, counts]) * self.units.times[first:]
            total = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
            at = self.units.at[done:] - first
            self._scores = np.concatenate([self._scores, total[:, at + self.units.pairs[done:]] - total[:, at]], axis=1)
        return self._scores

    def group_digests(self) -> list[str]:
        """The digest of each text's groups, written as their ids; empty for texts without tokens."""
        written, unit, at = self.units.written, self.unit.tolist(), self.at.tolist()
        return [
            sha256("".join([written[u] for u in unit[a:b]])[:-1].encode()).hexdigest() if ok and b > a else ""
            for a, b, ok in zip(at, at[1:], self.whole.tolist())
        ]


@cache
def alignments(byte_level_json: str, piece_model: bytes) -> Alignments:
    return Alignments(byte_level_json, piece_model)


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps.

    Each level hashes the keys into a bit table. Keys that have a place for themselves stay there; the others go on to the next,
    smaller level. A key's number is the count of bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self._levels, before = [], 0
        while len(keys):
            size = 2 * len(keys) + 64
            place = self._place(keys, len(self._levels), size)
            alone = np.bincount(place, minlength=size) == 1
            words = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view(_U)
            ranks = before + np.concatenate([[0], np.cumsum(np.bitwise_count(words))])
            self._levels.append((size, words, ranks[:-1]))
            before, keys = ranks[-1], keys[~alone[place]]
        self.size = int(before)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(_U) + _U((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % _U(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that wasn't there at first gets any number or -1."""
        out, rest = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(self._levels):
            place = self._place(keys[rest], level, size)
            word, bit = words[place >> 6], (place & 63).astype(_U)
            here = (word >> bit & _U(1)).astype(bool)
            out[rest[here]] = (ranks[place >> 6] + np.bitwise_count(word & ((_U(1) << bit) - _U(1))))[here]
            rest = rest[~here]
        return out


class PairTable:
    """How many documents link each pair, and whether its first id has no commoner pair."""

    def __init__(self, number: PerfectHash, pairs: np.ndarray, times: np.ndarray, n_b: int):
        self._number, self._pairs, self._n_b = number, np.empty_like(pairs), n_b
        self.times, self.best = times, np.zeros(len(times), bool)
        self._pairs[number(pairs)] = pairs

    def highest(self, most: np.ndarray) -> None:
        np.maximum.at(most, self._pairs // self._n_b, self.times)

    def mark_best(self, most: np.ndarray) -> None:
        self.best = self.times == most[self._pairs // self._n_b]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs' counts and whether they are their first ids' best; 0 and false for pairs of other tables."""
        if not len(self._pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        place = self._number(pairs)
        here = (place >= 0) & (self._pairs[place] == pairs)
        return np.where(here, self.times[place], 0), here & self.best[place]


def _pair_counts(docs: DataFrame, using: tuple[str, bytes]) -> DataFrame:
    """``pair`` and ``n``, the documents of a part of a task that link it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            pairs, which = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for part in slices(batches, SLICE_BYTES):
            texts = alignments(*using)
            texts.read(part.column("text").to_pylist())
            held.append(texts.linked())
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                yield merged()
                held, size = [], 0
        if held:
            yield merged()

    return docs.select("text").mapInArrow(count, "pair BIGINT, n BIGINT")


def _summed(vectors: DataFrame, *keys: str) -> DataFrame:
    """One dense vector for each key: the sum of its vectors."""

    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(v.as_buffer(), np.int64) for v in group.column("counts")], axis=0)
        return group.slice(0, 1).set_column(group.schema.get_field_index("counts"), "counts", pa.array([total.tobytes()], pa.binary()))

    return vectors.groupBy(*keys).applyInArrow(add, vectors.schema)


def _table(counts: DataFrame, n_b: int) -> PairTable:
    """The lookup table of the pairs in ``counts``: their hash, made of the distinct pairs, and the summed vectors."""
    spark = counts.sparkSession
    pairs = counts.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64)
    number = PerfectHash(pairs)
    sent = spark.sparkContext.broadcast(number)

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-sent.value.size // CHUNK) * CHUNK, np.int64)
        for part in batches:
            np.add.at(total, sent.value(part.column("pair").to_numpy()), part.column("n").to_numpy())
        chunks = total.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([chunks[c].tobytes() for c in used], pa.binary())], ["chunk", "counts"])

    vectors = counts.coalesce(VECTORS).mapInArrow(to_vectors, "chunk BIGINT, counts BINARY")
    vectors = vectors.withColumn("branch", F.spark_partition_id() % BRANCHES)
    times = np.zeros((-(-number.size // CHUNK), CHUNK), np.int64)
    for row in _summed(_summed(vectors, "chunk", "branch"), "chunk").toLocalIterator():
        times[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    return PairTable(number, pairs, times.reshape(-1)[: number.size], n_b)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, most: int = TABLE_PAIRS) -> DataFrame:
    """For each row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``byte_level`` is the path of a byte-level tokenizer (A), ``pieces`` that of a sentencepiece model (B); both get the text with a space
    before it and take special strings as plain text. ``count_sum`` adds up, over all links, how many documents link the
    same ids, and ``n_best`` counts links that are their A id's commonest. ``groups_sha256`` digests the groups' ids
    (``a1,a2|b1;a3|b2``). Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens: zeros and an
    empty digest. Repeated rows and rows without an id count like any others; other columns are ignored.

    A lookup table holds about ``most`` pairs. If there are more, the second pass runs once for each table, and the results are added.
    """
    prepare(docs.sparkSession)
    with open(pieces, "rb") as file:
        using = (read_tokenizer(byte_level), file.read())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(_pair_counts(rows, using), "linked_tokens")
    distinct = counts.agg(F.count_distinct("pair")).first()[0]
    tables = -(-distinct // most) or 1
    part_of = F.pmod(F.xxhash64("pair"), F.lit(tables))
    known = alignments(*using).using
    built = [_table(counts.where(part_of == k) if tables > 1 else counts, known.n_b) for k in range(tables)]
    highest = np.zeros(known.n_pairs // known.n_b, np.int64)
    for table in built:
        table.highest(highest)
    for table in built:
        table.mark_best(highest)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def passed(table: PairTable, first: bool) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(table)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, SLICE_BYTES):
                texts = alignments(*using)
                texts.read(part.column("text").to_pylist())
                own = texts.units.sums if first else np.zeros_like(texts.units.sums)
                columns = [texts.per_text(c) for c in (*own, *texts.scores(sent.value))]
                digests = texts.group_digests() if first else [""] * part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in part.schema.names if c != "text"), *map(pa.array, columns), pa.array(digests, pa.string())],
                    [*(c for c in part.schema.names if c != "text"), *names, "groups_sha256"],
                )

        kept = rows if tables == 1 else rows.withColumn("row", F.monotonically_increasing_id())
        fields = "doc_id BIGINT" if tables == 1 else "doc_id BIGINT, row BIGINT"
        order = ["doc_id", "text"] if tables == 1 else ["doc_id", "row", "text"]
        return kept.select(*order).mapInArrow(look_up, f"{fields}, {', '.join(f'{n} BIGINT' for n in names)}, groups_sha256 STRING")

    found = passed(built[0], True)
    if tables == 1:
        return found
    for table in built[1:]:
        found = found.unionByName(passed(table, False))
    sums = [F.sum(n).alias(n) for n in names]
    return found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums, F.max("groups_sha256").alias("groups_sha256")).drop("row")
