"""Group documents that share most of their word shingles.

SuperMinHash gives each document a signature: every shingle draws a random rank order of the
signature's places and lowers the values there, the first place by less than one, the second by one to
two, and so on. Places are thus filled evenly, which makes signatures more exact than independent
minima, and a document is done as soon as no later rank could lower anything.

Signatures are cut into bands. Documents that agree in a band are candidates; candidates are compared
on their full shingle sets, and the links that hold are joined into groups. Documents with equal
sets are compared only once. In a band's bucket everything is first compared with the bucket's
smallest member. Only members that this leaves in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.texts import Words, id_and_text, mix, shingles, slices
from tidemark.session import materialize, prepare

BANDS, BAND_ROWS = 32, 5  # two documents of similarity 0.8 miss each other once in 300,000 times
SLICE_BYTES = 1 << 20
BROADCAST_IDS = 500_000
BLOCK_MEMBERS, BLOCK_SHINGLES = 400, 400_000
TABLE_COLUMNS = 4096
ROW, FILE, PLACE = "_row_number", "_file", "_place_in_file"
_U = np.uint64


def signatures(sets: list[np.ndarray], places: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The SuperMinHash signature of each set of hashed shingles (at most 256 places)."""
    out = np.full((len(sets), places), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = np.empty((0, places), np.uint8)
    for rank in range(places):
        if not len(elements):
            break
        drawn = mix(elements + _U((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        chosen = rank + ((drawn & _U(0xFFFFFFFF)) * _U(places - rank) >> _U(32)).astype(np.intp)
        if rank == 0:
            place = chosen
        else:
            each = np.arange(len(elements))
            place = order[each, chosen].astype(np.intp)
            order[each, chosen] = order[:, rank]
        np.minimum.at(flat, owner * places + place, _U(rank << 32) | drawn >> _U(32))
        open_sets = out.max(axis=1) >= _U(rank + 1 << 32)
        keep = open_sets[owner]
        if rank == 0:
            order = np.tile(np.arange(places, dtype=np.uint8), (int(keep.sum()), 1))
            order[np.arange(len(order)), chosen[keep]] = 0
        elif not keep.all():
            order = order[keep]
        elements, owner = elements[keep], owner[keep]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature; keys of different bands differ."""
    bands = signature.reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_ROWS):
        keys = mix(keys + bands[:, :, k])
    return keys.view(np.int64)


def _set_lists(part: pa.RecordBatch, width: int) -> list[np.ndarray]:
    words = Words(part.column("text"))
    hashes, first = words.hashes(fold=True), words.first
    return [shingles(hashes[a:b], width) for a, b in zip(first[:-1], first[1:])]


def _lists(values: np.ndarray, lengths) -> pa.Array:
    at = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, the size and a 128-bit digest of each text's shingle set, and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            sets = _set_lists(part, width)
            keys = band_keys(signatures(sets))
            digest = [(np.sum(mix(s)), np.sum(mix(s ^ _U(0xA5A5A5A5)))) for s in sets]
            one, two = (np.array([d[k] for d in digest], np.uint64).view(np.int64) for k in (0, 1))
            sizes = np.array([len(s) for s in sets], np.int64)
            columns = [part.column("doc_id"), *(pa.array(c) for c in (sizes, one, two)), _lists(keys.reshape(-1), [BANDS] * len(sets))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "one", "two", "bands"])

    return id_and_text(docs).mapInArrow(
        sketch, "doc_id BIGINT, n_shingles BIGINT, one BIGINT, two BIGINT, bands ARRAY<BIGINT>"
    )


def only(docs: DataFrame, ids: DataFrame, how: str = "left_semi", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in ``ids`` (or isn't, with "left_anti").

    Texts stay where they are if the ids are few enough to be sent to every executor.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)


def _full_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the whole shingle set of the documents in ``ids``."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            sets = _set_lists(part, width)
            values = _lists(np.concatenate(sets).view(np.int64), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["doc_id", "shingles"])

    return id_and_text(only(docs, ids)).mapInArrow(full_sets, "doc_id BIGINT, shingles ARRAY<BIGINT>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share at least ``percent`` of their union."""
    of = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return both.where(100 * shared >= percent * union).select("a", "b")


def links_between(sets: list[np.ndarray], groups: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that join different groups, as places in ``sets``; none that others make needless.

    All intersections are counted at once, by products of membership tables of some shingles each.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = row[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.unique(column[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + TABLE_COLUMNS, TABLE_COLUMNS))
    for low, high in zip(edges[:-1], edges[1:]):
        table = np.zeros((len(sets), TABLE_COLUMNS), np.float32)
        table[row[low:high], column[low:high] % TABLE_COLUMNS] = 1
        shared += table @ table.T
    union = sizes[:, None] + sizes[None] - shared
    known = np.array(groups)
    near = np.triu((100 * shared >= percent * union) & (known[:, None] != known[None]), 1)
    parent = {g: g for g in groups}

    def top(g: int) -> int:
        while parent[g] != g:
            parent[g] = g = parent[parent[g]]
        return g

    out = []
    for a, b in zip(*(x.tolist() for x in np.nonzero(near))):
        if (x := top(groups[a])) != (y := top(groups[b])):
            parent[x] = y
            out.append((a, b))
    return out


def _links_in_buckets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members (``band``, ``first_id``, ``component``) of one bucket in different groups.

    A bucket is dealt into blocks of bounded size, and each two blocks meet in one task. So work is
    spread however large a bucket is, and only links leave the task.
    """
    sized = members.groupBy("band").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("first_id", "band"), F.col("blocks")).cast("int")
    dealt = members.join(sized, "band").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "band", "first_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def compare(block: pa.Table) -> pa.Table:
        ids, values = block.column("first_id").to_pylist(), block.column("shingles").combine_chunks()
        flat, at = values.values.to_numpy(), values.offsets.to_numpy()
        each = [flat[a:b] for a, b in zip(at[:-1], at[1:])]
        links = links_between(each, block.column("component").to_pylist(), percent)
        columns = [pa.array([ids[pair[k]] for pair in links], pa.int64()) for k in (0, 1)]
        return pa.Table.from_arrays(columns, ["a", "b"])

    named = sets.withColumnRenamed("doc_id", "first_id")
    return dealt.join(named, "first_id").groupBy("band", "low", "high").applyInArrow(compare, "a BIGINT, b BIGINT")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are separated by ASCII white space, and A-Z counts as a-z. Documents are linked if their sets of
    ``width``-word shingles share at least ``percent`` of their union; a text of fewer words is one shingle.
    ``component_id`` is the smallest id that a document is linked with, directly or through others, and
    only that document is ``kept``. Null and empty texts are linked with nothing. Rows that repeat an id stand for one
    document, so they share its group. Rows without an id are kept, without a group.
    """
    prepare(docs.sparkSession)
    known = materialize(sketches(docs, width), "sketches")
    usable = known.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(
        usable.groupBy("one", "two", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")),
        "classes",
    )
    banded = classes.select("first_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(banded.join(buckets.drop("n"), "band"), "buckets")

    pairs = shared.where("first_id > hub").select(F.col("hub").alias("a"), F.col("first_id").alias("b")).distinct()
    members = materialize(shared.select(F.col("first_id").alias("doc_id")).distinct(), "members")
    sets = materialize(_full_sets(docs, members, width), "shingles")
    links = materialize(_confirmed(pairs, sets, percent), "links")
    groups = materialize(components(links), "groups")

    # Members of one bucket that are still in different groups.
    grouped = shared.join(groups, shared["first_id"] == groups["node"], "left").select(
        "band", "first_id", "hub", "n_shingles", F.coalesce("component", "first_id").alias("component")
    )
    apart = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = materialize(grouped.where("first_id > hub").join(apart.select("band"), "band"), "apart")
    more = materialize(_links_in_buckets(apart, sets, percent), "links")
    if not more.isEmpty():
        groups = materialize(components(links.union(more)), "groups")

    named = materialize(
        classes.select("one", "two", "n_shingles", "first_id")
        .join(groups, classes["first_id"] == groups["node"], "left")
        .select("one", "two", "n_shingles", F.coalesce("component", "first_id").alias("component")),
        "named",
    )
    found = known.drop("bands").join(named, ["one", "two", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in the column ``ROW``, the same whenever it is read.

    Rows of files are numbered by where they stand, which takes no copy of their texts. Other rows, and those
    that a join or an explosion has repeated, are written with their numbers.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(PLACE))
    except AnalysisException:
        placed = None
    if placed is not None:
        files = placed.select(FILE).distinct().withColumn("_file_number", F.row_number().over(Window.orderBy(FILE)))
        files = materialize(files, "files")
        row = F.col("_file_number").cast("long") * (1 << 40) + F.col(PLACE)
        rows = placed.join(F.broadcast(files), FILE).select(*docs.columns, row.alias(ROW))
        total, distinct = rows.agg(F.count("*"), F.count_distinct(ROW)).first()
        if total == distinct:
            return rows
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``.

    Repeated rows and rows without an id are rows like any others. Null and empty texts are all kept.
    """
    rows = numbered(docs)
    groups = group_near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), width, percent)
    groups = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    groups = materialize(groups, "grouped")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    dropped = materialize(groups.select(ROW).join(kept, ROW, "left_anti"), "dropped")
    return only(rows, dropped, "left_anti", ROW).drop(ROW)
