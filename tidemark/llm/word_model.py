"""Score texts by a language model of words after words, smoothed by deleted interpolation.

A word's chance mixes how often it follows the word before it, how often it occurs at all, and an equal
share for each known word and one for an unknown word. How much the word before counts depends on how
frequent it is. All weights are learned by expectation-maximisation on counts of documents that the
frequencies leave out; afterwards all training documents count.

All words and all pairs of words are counted, and all counts are used. The commonest words, at most
``COMMON`` by construction, are sent to all executors, and so are the pairs of the most frequent ones. All other
pairs go to buckets, packed, together with the texts they stand in: a bucket has all places of its pairs,
so it counts them and adds up what they mean for each text, and only these sums travel back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import Words, id_and_text, mix, slices
from tidemark.session import materialize, prepare

PLACE_BITS = 20
COMMON = 1 << PLACE_BITS
FREQUENT = 1 << 11  # fewer words than that are frequent; no pair but theirs makes up a larger share of all tokens
BUCKET_TOKENS = 1_000_000  # of training texts; bounds the memory of a task
END = -1  # stands for the end of a text among the hashes of words
_NEGATIVE = np.uint64(1 << 63)  # set in all hashes, so that none equals a place
_PAIR_BITS = 2 * PLACE_BITS
_SPREAD = 0x9E3779B97F4A7C15 % (1 << _PAIR_BITS)  # odd, so multiplying by it can be undone
_U = np.uint64


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the texts' words in lower case, an end after each text, and where each text begins."""
    words = Words(column)
    at = words.first + np.arange(len(words.first))
    tokens, is_word = np.full(at[-1], END, np.int64), np.ones(at[-1], bool)
    is_word[at[1:] - 1] = False
    tokens[is_word] = (words.hashes(fold=True) | _NEGATIVE).view(np.int64)
    return tokens, at


def _places(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted list, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[place] == values, place, -1)


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before.view(_U) * _U(0x9E3779B97F4A7C15) + word.view(_U))


def _planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: small numbers leave long runs of zeros, which Spark compresses."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def bucket_of(word: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of rare words, given by their hashes."""
    return (((word.view(_U) << _U(1)) >> _U(32)) * _U(buckets) >> _U(32)).astype(np.int64)


def pack_pairs(before: np.ndarray, word: np.ndarray, mark: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes | None, bytes]]:
    """Pairs of words and a mark for each, packed by bucket: the bucket, keys, other words (for pairs with a rare word) and marks.

    Words are places (common ones) or hashes (rare ones). A pair with a rare word goes to the bucket of that word, or of its
    second word if both are rare. Buckets are ranges of sorted keys, and steps between sorted keys are small.
    """
    edges = np.array([-(-(i << 32) // buckets) for i in range(buckets)], _U)
    rare = (before < 0) | (word < 0)
    for some in (np.flatnonzero(~rare), np.flatnonzero(rare)):
        if not len(some):
            continue
        first, second, others = before[some], word[some], None
        if rare[some[0]]:
            last = second < 0
            keys, shift = np.where(last, second, first).view(_U) << _U(1) | last.astype(_U), 32
            others = np.where(last, first, second)
        else:
            keys, shift = (first << PLACE_BITS | second).view(_U) * _U(_SPREAD) & _U((1 << _PAIR_BITS) - 1), _PAIR_BITS - 32
        order = np.argsort(keys)
        keys, marks = keys[order], mark[some[order]]
        others = None if others is None else others[order]
        cuts = np.append(np.searchsorted(keys >> _U(shift), edges), len(keys))
        for bucket in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[bucket], cuts[bucket + 1])
            steps = np.diff(keys[own], prepend=_U(0))
            yield int(bucket), _planes(steps), None if others is None else _planes(others[own]), _planes(marks[own])


def unpack_pairs(keys: bytes, others: bytes | None, marks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first words, second words and marks of packed pairs."""
    key, mark = np.cumsum(_from_planes(keys, _U), dtype=_U), _from_planes(marks, np.uint32)
    if others is None:
        pair = (key * _U(pow(_SPREAD, -1, 1 << _PAIR_BITS)) & _U((1 << _PAIR_BITS) - 1)).view(np.int64)
        return pair >> PLACE_BITS, pair & (COMMON - 1), mark
    rare, other, last = (key >> _U(1) | _NEGATIVE).view(np.int64), _from_planes(others, np.int64), (key & _U(1)).astype(bool)
    return np.where(last, other, rare), np.where(last, rare, other), mark


def mixture_weights(chances: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation: the weights of ``chances`` (one row each) under which ``counts`` are likeliest."""
    weights = np.full(len(chances), 1 / len(chances))
    for _ in range(rounds if counts.sum() else 0):
        share = weights[:, None] * chances
        weights = (share / np.maximum(share.sum(axis=0), 1e-300) * counts).sum(axis=1) / counts.sum()
    return 0.999 * weights + 0.001 / len(weights)


def _size(n: np.ndarray) -> np.ndarray:
    """The number of binary digits of each count."""
    return np.frexp(n.astype(float))[1]


def pair_weights(sizes: np.ndarray, steps: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How much the word before counts, by the binary digits of its own count.

    ``steps`` tell how many times likelier the word before makes a word than its own frequency does, in eighths
    of a bit (NaN: it never stood there), and ``held`` how often that was so. A size without counts takes the next smaller one's weight.
    """
    weights = np.zeros(65)
    for size in range(1, len(weights)):
        of = sizes == size
        gain = np.nan_to_num(np.exp2(steps[of] / 8))
        weights[size] = mixture_weights(np.stack([gain, np.ones(len(gain))]), held[of])[0] if of.any() else weights[size - 1]
    return weights


@dataclass
class Counts:
    """How often pairs, their first words and their second words occur, and how often in texts that are left out at first."""

    n: np.ndarray
    held: np.ndarray
    n_before: np.ndarray
    held_before: np.ndarray
    n_own: np.ndarray
    held_own: np.ndarray


class Bucket:
    """All places of a bucket's pairs: ``which`` pair stands at each and in which ``doc`` of its slice, and the pairs' counts.

    ``cuts`` tell where the places of each of the ``slices`` begin, and where the last ones end.
    """

    def __init__(self, table: pa.Table, times: np.ndarray, held: np.ndarray):
        """``times`` and ``held`` count the common words; the table has packed pairs and counts of some rare words."""
        packed = table.filter(pc.is_valid(table["keys"]))
        self.slices = packed["slice"].to_pylist()
        parts = [unpack_pairs(*(c.as_py() for c in row)) for row in zip(packed["keys"], packed["others"], packed["marks"])]
        self.cuts = np.cumsum([0, *(len(p[0]) for p in parts)])
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))
        before, self.word, mark = (np.concatenate(c) for c in zip(empty, *parts))
        del packed, parts
        self.doc, usable, left_out = mark >> 2, mark & 2 > 0, mark & 3 == 3
        _, first, self.which = np.unique(_pair_hashes(before, self.word), return_index=True, return_inverse=True)
        count = lambda which, some, size: (np.bincount(which[usable[some]], minlength=size), np.bincount(which[left_out[some]], minlength=size))

        # Every place of a rare word as second word is here; counts of rare first words before them were looked up.
        is_rare = np.flatnonzero(self.word < 0)
        rare, own = np.unique(self.word[is_rare], return_inverse=True)
        asked = table.filter(pc.is_valid(table["hash"]))
        hashes = np.concatenate([rare, asked["hash"].to_numpy()])
        order = np.argsort(hashes, kind="stable")
        self._rare, self._times = hashes[order], (times, held)
        self._rare_times = [np.concatenate([c, asked[k].to_numpy()])[order] for c, k in zip(count(own, is_rare, len(rare)), ("n", "held"))]
        self.counts = Counts(*count(self.which, slice(None), len(first)), *self.counts_of(before[first]), *self.counts_of(self.word[first]))

    def counts_of(self, words: np.ndarray) -> list[np.ndarray]:
        """How often each word occurs, and how often in texts that are left out at first."""
        common, place = words >= 0, _places(words, self._rare)
        out = []
        for known, rare in zip(self._times, self._rare_times):
            found = np.append(rare, 0)[place]
            found[common] = known[words[common]]
            out.append(found)
        return out


def score_texts(docs: DataFrame, usable: Column, common: int = COMMON) -> DataFrame:
    """Learn from the rows that are ``usable`` and score every row.

    Tokens are a text's words in lower case (A-Z only) and one end. ``base_score`` sums the logarithms (base 10) of add-one
    word frequencies, ``score`` those of the model; ``n_known`` counts tokens that training texts have, and
    ``train_tokens`` all of these texts' tokens. A null or empty text has only its end. Repeated rows
    and rows without an id each get their row. Without usable rows all scores are 0. ``common``, at most ``COMMON``, bounds how many
    words are sent to the executors; scores don't depend on it.
    """
    prepare(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    left_out = F.pmod(F.xxhash64("doc_id", "text"), F.lit(10)) == 0
    rows = id_and_text(docs, F.coalesce(usable, F.lit(False)).alias("usable")).withColumn("held", left_out)
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    training = rows.where("usable")

    def counted(keys_of, *names: str) -> DataFrame:
        """How often training texts have each key, and how often those have it that are left out at first.

        ``keys_of`` gives the tokens that have a key and the key's columns for these; the first column determines the others.
        """

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                tokens, at = _tokens(part.column("text"))
                some, *keys = keys_of(tokens)
                held = np.repeat(part.column("held").to_numpy(zero_copy_only=False), np.diff(at))[some]
                distinct, first, which = np.unique(keys[0], return_index=True, return_inverse=True)
                n, n_held = np.bincount(which, minlength=len(distinct)), np.bincount(which[held], minlength=len(distinct))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*(k[first] for k in keys), n, n_held)], [*names, "n", "held"])

        each = training.select("text", "held").mapInArrow(count, ", ".join(f"{c} BIGINT" for c in (*names, "n", "held")))
        return each.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("held").alias("held"))

    words = materialize(counted(lambda tokens: (slice(None), tokens), "hash"), "words")
    total, kinds, total_held = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum("held"), F.lit(0))).first()
    share = _word_share(words, total, kinds)
    single = lambda n, of=max(total, 1): share * n / of + (1 - share) / (kinds + 1)
    buckets = 1 + total // BUCKET_TOKENS

    # No more than ``common`` words can each make up this share of all tokens.
    table = words.where(F.col("n") > total / common).toPandas().sort_values("hash")
    known, times, held = (table[c].to_numpy(np.int64) for c in ("hash", "n", "held"))
    sent = broadcast((known, times, held, np.append(times > total / min(common, FREQUENT), False)))

    def pairs_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each token's place among the common words or -1, its word and the one before it, and whether both are frequent.

        Common words are named by their places, others by their hashes. An end stands before the first word of a text.
        """
        known, _, _, frequent = sent.value
        own = _places(tokens, known)
        word = np.where(own >= 0, own, tokens)
        return own, word, np.roll(word, 1), frequent[own] & np.roll(frequent[own], 1)

    def special_pairs(tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs of frequent words by number, and pairs of rare words with the first one and the second one's bucket."""
        _, word, before, frequent = pairs_of(tokens)
        some = np.flatnonzero(frequent | (word < 0) & (before < 0))
        word, before, frequent = word[some], before[some], frequent[some]
        pair = np.where(frequent, before << PLACE_BITS | word, (_pair_hashes(before, word) | _NEGATIVE).view(np.int64))
        return some, pair, np.where(frequent, 0, before), np.where(frequent, 0, bucket_of(word, buckets))

    special = materialize(counted(special_pairs, "pair", "hash", "bucket"), "special_pairs")
    asked = materialize(special.where("pair < 0").select("hash", "bucket").distinct().join(words, "hash"), "rare_words")
    table = special.where("pair >= 0").select("pair", "n", "held").toPandas().sort_values("pair")
    listed, n, n_held = (table[c].to_numpy(np.int64) for c in ("pair", "n", "held"))
    before, own = listed >> PLACE_BITS, listed & (COMMON - 1)
    frequent_pairs = Counts(n, n_held, times[before], held[before], times[own], held[own])

    def by_bucket(texts: DataFrame, known_of=None) -> DataFrame:
        """The texts' other pairs by bucket, and for each slice of texts the ids and what ``known_of`` tells of them."""

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                tokens, at = _tokens(part.column("text"))
                own, word, before, frequent = pairs_of(tokens)
                flag = lambda name: part.column(name).to_numpy(zero_copy_only=False).astype(np.uint32)
                mark = np.repeat(np.arange(part.num_rows, dtype=np.uint32) * 4 + flag("usable") * 2 + flag("held"), np.diff(at))
                rest, first = np.flatnonzero(~frequent), part.column("row")[0].as_py()
                packed = pack_pairs(before[rest], word[rest], mark[rest], buckets)
                out = [{"slice": first, **dict(zip(("bucket", "keys", "others", "marks"), values))} for values in packed]
                if known_of:
                    sums = known_of(at, own, word, before, frequent)
                    out.append({"slice": first, "bucket": first % buckets, "doc_ids": part.column("doc_id").to_pylist(), "sums": sums})
                yield pa.RecordBatch.from_pylist(out, dealt_columns)

        dealt_columns = pa.schema([
            ("bucket", pa.int64()), ("keys", pa.binary()), ("others", pa.binary()), ("marks", pa.binary()),
            ("doc_ids", pa.list_(pa.int64())), ("sums", pa.list_(pa.float64())), ("slice", pa.int64()),
        ])
        dealt = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "usable", "held", "row").mapInArrow(
            deal, "bucket BIGINT, keys BINARY, others BINARY, marks BINARY, doc_ids ARRAY<BIGINT>, sums ARRAY<DOUBLE>, slice BIGINT"
        )
        return dealt.unionByName(asked, allowMissingColumns=True).groupBy("bucket")

    def gains(c: Counts) -> pd.DataFrame:
        """How many times likelier the word before makes a word than its own frequency does, for texts left out at first."""
        rest = c.n_before - c.held_before
        gain = (c.n - c.held) / np.maximum(rest, 1) / single(c.n_own - c.held_own, max(total - total_held, 1))
        step = np.where(gain > 0, np.round(8 * np.log2(np.where(gain > 0, gain, 1))), np.nan)
        table = pd.DataFrame({"size": _size(rest), "step": step, "held": c.held})
        return table[(c.held > 0) & (rest > 0)].groupby(["size", "step"], dropna=False, as_index=False).sum()

    def learn(table: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(gains(Bucket(table, *sent.value[1:3]).counts), steps, preserve_index=False)

    steps = pa.schema([("size", pa.int64()), ("step", pa.float64()), ("held", pa.int64())])
    learned = materialize(by_bucket(training).applyInArrow(learn, "size BIGINT, step DOUBLE, held BIGINT"), "gains")
    table = pd.concat([learned.groupBy("size", "step").agg(F.sum("held").alias("held")).toPandas(), gains(frequent_pairs)])
    table = table.groupby(["size", "step"], dropna=False, as_index=False).sum()
    weights = pair_weights(*(table[c].to_numpy(float) for c in ("size", "step", "held")))

    def more_by_pair(c: Counts) -> np.ndarray:
        """What the word before adds to a word's score."""
        weight = weights[_size(c.n_before)]
        return np.log10(1 + weight / (1 - weight) * c.n / np.maximum(c.n_before, 1) / single(c.n_own))

    base = lambda n: np.log10(n + 1) - np.log10(total + kinds + 1)
    alone = lambda n: np.log10(single(n) * (1 - weights[_size(n)]))
    model = broadcast((base(times), alone(times), listed, more_by_pair(frequent_pairs)))

    def known_of(at: np.ndarray, own: np.ndarray, word: np.ndarray, before: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """Each text's tokens, known tokens, base score and score, as far as common words and pairs of frequent ones tell."""
        base, alone, listed, more = model.value
        each, is_common, pairs = np.zeros((4, len(own))), own >= 0, np.flatnonzero(frequent)
        each[0], each[1] = 1, is_common
        each[2, is_common], each[3, is_common] = base[own[is_common]], alone[own[is_common]]
        place = _places(before[pairs] << PLACE_BITS | word[pairs], listed)
        each[3, pairs[place >= 0]] += more[place[place >= 0]]
        return np.add.reduceat(each, at[:-1], axis=1).ravel()

    def add_up(table: pa.Table) -> pa.Table:
        """What the bucket's pairs and rare words add to the texts' numbers, for each slice of texts."""
        bucket, found = Bucket(table, *sent.value[1:3]), []
        more = more_by_pair(bucket.counts)
        for number, start, end in zip(bucket.slices, bucket.cuts, bucket.cuts[1:]):
            doc, word = bucket.doc[start:end], bucket.word[start:end]
            rare = np.flatnonzero(word < 0)
            n, size = bucket.counts_of(word[rare])[0], int(doc.max()) + 1
            n_known, base_score, score = (np.bincount(doc[rare], values, size) for values in (n > 0, base(n), alone(n)))
            score = score + np.bincount(doc, more[bucket.which[start:end]], size)
            # Steps of 2^-24 are fine enough for a part of a score and leave most of its low bytes zero.
            sums = np.concatenate([n_known, base_score, np.round(score * 2**24) / 2**24])
            places = np.flatnonzero(sums)
            found.append({"slice": number, "size": size, "places": _planes(np.diff(places, prepend=0)), "more": _planes(sums[places])})
        own = table.filter(pc.is_valid(table["doc_ids"])).select(["slice", "doc_ids", "sums"])
        own = own.cast(pa.schema([parts.field(name) for name in own.column_names]))
        return pa.concat_tables([pa.Table.from_pylist(found, parts), own], promote_options="default")

    parts = pa.schema([
        ("slice", pa.int64()), ("size", pa.int64()), ("places", pa.binary()), ("more", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())), ("sums", pa.list_(pa.float64())),
    ])

    def finish(table: pa.Table) -> pa.Table:
        """The rows of a slice of texts."""
        own = table.filter(pc.is_valid(table["doc_ids"]))
        sums = own["sums"].combine_chunks().flatten().to_numpy().reshape(4, -1).copy()
        rest = table.filter(pc.is_valid(table["places"])).select(["size", "places", "more"])
        for size, places, more in zip(*(c.to_pylist() for c in rest.columns)):
            measure, doc = np.divmod(np.cumsum(_from_planes(places, np.int64)), size)
            sums[measure + 1, doc] += _from_planes(more, np.float64)
        whole = lambda values: np.round(values).astype(np.int64)
        return pa.table({
            "doc_id": own["doc_ids"].combine_chunks().flatten(), "n_tokens": whole(sums[0]), "n_known": whole(sums[1]),
            "train_tokens": np.full(sums.shape[1], total), "base_score": sums[2], "score": sums[3],
        })

    sums = by_bucket(rows, known_of).applyInArrow(
        add_up, "slice BIGINT, size BIGINT, places BINARY, more BINARY, doc_ids ARRAY<BIGINT>, sums ARRAY<DOUBLE>"
    )
    return sums.groupBy("slice").applyInArrow(
        finish, "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE"
    )


def _word_share(words: DataFrame, total: int, kinds: int) -> float:
    """How much a word's own frequency weighs against an equal share for all, learned from the counts left out.

    Counts enter in steps of an eighth of a bit, so what reaches the driver has a fixed size.
    """
    if not total:
        return 0.0
    rest = F.col("n") - F.col("held")
    steps = words.where("held > 0").groupBy(F.when(rest > 0, F.round(F.log2(rest) * 8)).alias("step"))
    table = steps.agg(F.sum("held").alias("held")).toPandas()
    own = np.nan_to_num(np.exp2(table["step"].to_numpy(float) / 8)) / total
    return float(mixture_weights(np.stack([own, np.full(len(own), 1 / (kinds + 1))]), table["held"].to_numpy(float))[0])
