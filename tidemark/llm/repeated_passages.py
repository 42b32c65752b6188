"""Remove passages that an earlier document already has, by compacting a graph of repeated word sequences.

Some places of each text are nodes: the short word sequences whose hash is the smallest within some window. So
texts that share a window share its nodes, and one node in about 22 words is enough. The words from one node to
the next are an edge, a k-mer of varying length. Where all documents that come by a node go on along the same edge,
nothing branches, and the edges compact to one path. All its documents have all its windows, so its smallest document decides.
Only windows that reach beyond such a path, and whose own node is repeated, are compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import Words, mix, powers, slices
from tidemark.session import materialize, prepare

NODE_WORDS = 8
BROADCAST_NODES = 4_000_000
_U = np.uint64
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_OTHER = _U(0xA5A5A5A55A5A5A5A)
_TOP = _U((1 << 64) - 1)


class Sequences:
    """Hashes of any runs of consecutive words, each in constant time."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_BASE, len(words)), out=self._sums[1:])
        self._inverse = powers(_INVERSE, len(words) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def nodes(words: np.ndarray, first: np.ndarray, width: int, node: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the nodes of some texts begin, their hashes, and the hash of each window's own node.

    ``first`` tells where each text's words begin. Each window of ``width`` words of one text has a node of ``node`` words.
    """
    if len(words) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    until = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(words))
    hashes = np.full(len(words), _TOP)
    inside = np.flatnonzero(at + node <= until)
    hashes[inside] = Sequences(words)(inside, inside + node) >> _U(1)
    span = width - node + 1
    least = _sliding(np.minimum, hashes, span)
    least[at[: len(least)] + width > until[: len(least)]] = 0
    edge = np.zeros(span - 1, np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, least, edge]), span)
    found = np.flatnonzero(highest == hashes)
    return found, hashes[found], least


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _node_rows(docs: DataFrame, width: int, node: int) -> DataFrame:
    """Each node of each text: its place, and the edges that lead to it and on from it (0 at the ends of a text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            hashes = words.hashes()
            at, own, _ = nodes(hashes, words.first, width, node)
            text = np.searchsorted(words.first, at, "right") - 1
            same = text[1:] == text[:-1]
            edges = np.where(same, Sequences(hashes)(at[:-1], at[1:] + node) | _U(1), 0) if len(at) else np.zeros(0, np.uint64)
            before, after = (np.concatenate(e)[: len(at)] for e in (([_U(0)], edges), (edges, [_U(0)])))
            columns = [part.column(c).take(pa.array(text)) for c in ("doc_id", "digest")]
            place = pa.array((at - words.first[text]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*columns, place, *map(_signed, (own, before, after))], names)

    names = ["doc_id", "digest", "place", "node", "before", "after"]
    return docs.mapInArrow(find, "doc_id BIGINT, digest INT, place INT, node BIGINT, before BIGINT, after BIGINT")


def _judge(doc_id: int, at: np.ndarray, hashes: np.ndarray, least: np.ndarray, known: dict[str, np.ndarray], width: int, node: int):
    """Runs of windows that paths show to be repeated, and the windows that have to be compared.

    ``at`` and ``hashes`` are the text's nodes, ``least`` the hash of each window's own node. Only that one is sure to be a node in
    every text that has the window.
    """
    place = np.searchsorted(at, known["place"])
    low, high = np.full(len(at), doc_id), np.full(len(at), doc_id)
    low[place], high[place] = known["low"], known["high"]
    onward, back = np.zeros(len(at), bool), np.zeros(len(at), bool)
    onward[place], back[place] = known["onward"], known["back"]

    starts = np.arange(len(least))
    own = np.searchsorted(at, starts)
    while len(other := np.flatnonzero(hashes[own] != least)):
        own[other] += 1
    # A window lies on a path if nothing branches between the last node not after its start and the first not before its end.
    breaks = np.concatenate([[0], np.cumsum(~(onward[:-1] & back[1:]))])
    left, right = np.searchsorted(at, starts, "right") - 1, np.searchsorted(at, starts + width - node)
    on_path = (left >= 0) & (right < len(at)) & (low[own] < high[own])
    on_path &= breaks[np.minimum(right, len(at) - 1)] == breaks[np.maximum(left, 0)]
    repeated = on_path & (low[own] < doc_id)
    open_ = ~on_path & (low[own] < high[own])
    change = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
    return change[::2], change[1::2] - change[::2], np.flatnonzero(open_)


def _windows(found: DataFrame, width: int, node: int) -> DataFrame:
    """Runs of repeated windows (``length`` of them from ``start``), and single windows with hashes to compare."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            hashes = words.hashes()
            at, own, least = nodes(hashes, words.first, width, node)
            cut = np.searchsorted(at, words.first)
            lists = part.column("nodes")
            flat, offsets = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            fields = {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}
            out = []
            for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                first, known = words.first[i], {k: v[offsets[i] : offsets[i + 1]] for k, v in fields.items()}
                mine, windows = slice(cut[i], cut[i + 1]), slice(first, words.first[i + 1] - width + 1)
                start, length, single = _judge(doc_id, at[mine] - first, own[mine], least[windows], known, width, node)
                out.append((np.full(len(start) + len(single), i), np.append(start, single), np.append(length, 0 * single), first))
            text, start, length = (np.concatenate([o[k] for o in out]).astype(np.int64) for k in range(3))
            begin = start + np.repeat([o[3] for o in out], [len(o[0]) for o in out]).astype(np.int64)
            one, two = (Sequences(h)(begin, begin + width) for h in (hashes, mix(hashes ^ _OTHER)))
            columns = [part.column(c).take(pa.array(text)) for c in ("doc_id", "digest")]
            columns += [pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)), _signed(one), pa.array((two >> _U(32)).astype(np.uint32).view(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "start", "length", "one", "two"])

    return found.select("doc_id", "digest", "text", "nodes").mapInArrow(
        judge, "doc_id BIGINT, digest INT, start INT, length INT, one BIGINT, two INT"
    )


def _covered(gone: DataFrame, width: int) -> DataFrame:
    """The runs of words that each text's runs of repeated windows cover, joined where they touch."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            runs, n = part.column("runs").flatten(), part.column("runs").value_lengths().to_numpy()
            start, length = (runs.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            text = np.repeat(np.arange(len(n)), n)
            end = text << 32 | start + length - 1 + width  # texts stay apart in one order
            begin, reached = text << 32 | start, np.maximum.accumulate(end)
            first = np.flatnonzero(np.append(True, begin[1:] > reached[:-1])[: len(begin)])
            until = np.append(reached[first[1:] - 1], reached[-1:])
            spans = pa.StructArray.from_arrays([pa.array((v & 0xFFFFFFFF).astype(np.int32)) for v in (begin[first], until - begin[first])], ["start", "length"])
            at = np.searchsorted(text[first], np.arange(len(n) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("digest"), pa.ListArray.from_arrays(pa.array(at), spans)], part.schema.names)

    return gone.mapInArrow(join, "doc_id BIGINT, digest INT, runs ARRAY<STRUCT<start: INT, length: INT>>")


def _sized(lists: DataFrame, column: str) -> DataFrame:
    """The written lists, sent to all executors if they are few enough; else the texts move to them."""
    entries = lists.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(lists) if entries <= BROADCAST_NODES else lists


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """For each row ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that are left, joined by spaces.

    Words are separated by ASCII white space and compared as they are. A word goes if it is in a window of ``width`` words that
    also stands in a document with a smaller ``doc_id``, whatever that one loses itself. Shorter texts stay, as do repetitions
    within a document and rows that share their id. Null texts are empty. Rows without an id stay whole and are
    no source. Other columns are ignored. ``width`` is at least 16.
    """
    prepare(docs.sparkSession)
    node = min(NODE_WORDS, width // 2)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.hash("text").alias("digest"), "text")
    usable = texts.where("doc_id IS NOT NULL")
    every = materialize(_node_rows(usable, width, node), "nodes")

    # Aggregates are written before they are joined: Spark can then split the rows of a hot node or window over several tasks.
    alone = lambda edge: (F.min(edge) == F.max(edge)) & (F.min(edge) != 0)
    repeated = every.groupBy("node").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), alone("after").alias("onward"), alone("before").alias("back")
    ).where("low < high")
    repeated = materialize(repeated, "repeated")
    entry = F.struct("place", "low", "high", "onward", "back")
    lists = every.select("doc_id", "digest", "place", "node").join(repeated, "node")
    lists = materialize(lists.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_set(entry)).alias("nodes")), "repeated_nodes")

    windows = materialize(_windows(usable.join(_sized(lists, "nodes"), ["doc_id", "digest"]), width, node), "windows")
    single = windows.where("length = 0")
    first = single.groupBy("one", "two").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    later = single.join(materialize(first.drop("high"), "first_windows"), ["one", "two"]).where("doc_id > low").withColumn("length", F.lit(1))
    run = F.struct("start", "length")
    gone = windows.where("length > 0").select("doc_id", "digest", run.alias("run")).union(later.select("doc_id", "digest", run))
    gone = _covered(gone.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_set("run")).alias("runs")), width)
    gone = materialize(gone, "covered")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = Words(part.column("text"))
            runs = part.column("runs")
            flat, n = runs.flatten(), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            start, length = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            start = start + np.repeat(words.first[:-1], n)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            keep = np.cumsum(change[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(keep)])[words.first]
            kept = words.strings().filter(pa.array(keep)).cast(pa.string())
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), kept), " ")
            total = np.diff(words.first)
            columns = [part.column("doc_id"), pa.array(total), pa.array(total - np.diff(left)), joined]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    marked = texts.join(_sized(gone, "runs"), ["doc_id", "digest"], "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(cut, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING")
