"""Identify languages by how short each one's statistics can make a text.

Prediction by partial matching: for each language a tree of contexts, up to three symbols long,
tells how often each symbol followed. A symbol that never followed the longest context costs an
escape and is looked up after the next shorter one, down to a uniform choice. The counts are frozen
after learning, so a text's code length is a sum of looked-up costs, and the language with the
shortest code wins.

Symbols are the bytes of the lower-cased text; runs of characters other than letters count as one
blank. The commonest bytes beyond ASCII have symbols of their own, the others share one.

Texts in languages that were never learned take nearly as many bits for each symbol as texts of one learned
language take under another one's statistics. That tells them apart on request.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import flat_bytes, id_and_text, slices
from tidemark.session import prepare

UNDETERMINED = "und"
SYMBOLS = 64
ORDERS = 3
PRIOR = 20  # symbols

_FOLDED = np.zeros(256, np.uint8)  # other ASCII characters become 0, a blank
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def _codes(column: pa.Array, symbol_of: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of the texts with the three before it, as one number, and where each text begins.

    What comes before a text is blank, so no text has a part in another one's contexts.
    """
    data, at = flat_bytes(column)
    folded = np.insert(_FOLDED[data], np.repeat(at[:-1], ORDERS), 0)
    at = at + ORDERS * np.arange(len(at))
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 0) | (folded[:-1] != 0)
    before = (at[:-1, None] + np.arange(ORDERS)).reshape(-1)
    keep[before] = True
    symbols = symbol_of[folded[keep]].astype(np.uint32)
    codes = symbols.copy()
    for back in range(1, ORDERS + 1):
        codes[back:] |= symbols[:-back] << np.uint32(bits * back)
    real = np.ones(len(folded), bool)
    real[before] = False
    return codes[real[keep]], np.concatenate([[0], np.cumsum(keep & real)])[at]


@dataclass
class LanguageModel:
    """Costs in bits. ``codes`` are the symbol groups met in learning; ``costs[l]`` has what each
    costs in language l, ``shorter[l]`` what a symbol costs after two others, and ``escapes[l]``
    what leaving a context of three costs. ``own[l]`` is what a symbol of the labelled texts costs on average, and
    ``most[l]`` lies halfway between that and what one of the most similar other language costs."""

    languages: list[str]
    symbol_of: np.ndarray
    codes: np.ndarray
    costs: np.ndarray
    shorter: np.ndarray
    escapes: np.ndarray
    own: np.ndarray
    most: np.ndarray

    @cached_property
    def _place(self) -> np.ndarray:
        place = np.full(SYMBOLS ** (ORDERS + 1), -1, np.int32)
        place[self.codes] = np.arange(len(self.codes))
        return place

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """The bits that each text takes, one row for each language."""
        return self.measure(column)[0]

    def measure(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The bits that each text takes, one row for each language, and how many symbols it has."""
        codes, at = _codes(column, self.symbol_of, 6)
        place = self._place[codes]
        new = np.flatnonzero(place < 0)
        after_two, after_three = codes[new] % SYMBOLS**ORDERS, codes[new] // SYMBOLS
        out = np.zeros((len(self.languages), len(column)))
        for k, costs in enumerate(self.costs):
            bits = costs[place]
            bits[new] = self.shorter[k][after_two] + self.escapes[k][after_three]
            out[k] = np.diff(np.concatenate([[0], np.cumsum(bits, dtype=np.float64)])[at])
        return out, np.diff(at)

    def is_unlike(self, bits: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Whether each text costs too much to be in the language that makes it shortest."""
        return self.prices(bits, symbols) > self.most[bits.argmin(axis=0)]

    def prices(self, bits: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The bits for a symbol of each text in its cheapest language.

        Some symbols at the usual price are added to every text, so that a few odd ones don't condemn a short one.
        """
        return (bits.min(axis=0) + PRIOR * self.own[bits.argmin(axis=0)]) / (symbols + PRIOR)


def _costs(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One language's costs of ``codes``, of symbols after two others, and of escapes after three."""
    chance = np.full(1, 1 / SYMBOLS)
    for order in range(ORDERS + 1):
        # Shorter contexts are the ends of the longer ones.
        size = SYMBOLS ** (order + 1)
        times = np.bincount(codes % size, counts, size).reshape(-1, SYMBOLS)
        total, kinds = times.sum(axis=1, keepdims=True), (times > 0).sum(axis=1, keepdims=True)
        met = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, kinds / met, 1.0)
        lower = np.tile(chance.reshape(-1, SYMBOLS) if order else np.full((1, SYMBOLS), chance[0]), (SYMBOLS if order else 1, 1))
        if order == ORDERS:
            own = times.reshape(-1)[codes] / met[codes // SYMBOLS, 0]
            own = np.where(own > 0, own, escape[codes // SYMBOLS, 0] * chance[codes % SYMBOLS**ORDERS])
            return -np.log2(own), -np.log2(chance), -np.log2(escape[:, 0])
        chance = np.where(times > 0, times / met, escape * lower).reshape(-1)
    raise AssertionError


def learn_languages(docs: DataFrame, usable: Column, per_language: int = 500) -> LanguageModel:
    """Learn the values of ``lang`` from the texts of rows that are ``usable``.

    About ``per_language`` documents of each language, picked by a hash of their id, are read whole;
    this bound is what keeps the model small. Rows without ``lang`` or text teach nothing.
    """
    prepare(docs.sparkSession)
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(picked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            langs = np.array(part.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                own = part.column("text").filter(pa.array(langs == lang))
                codes, times = np.unique(_codes(own, np.arange(256), 8)[0], return_counts=True)
                columns = [pa.array([lang] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang STRING, code BIGINT, n BIGINT")
    table = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    return _freeze(table["lang"].to_numpy(), table["code"].to_numpy(), table["n"].to_numpy())


def _freeze(langs: np.ndarray, raw: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Costs from how often each group of four bytes occurs in each language."""
    common = np.argsort(-np.bincount(raw & 255, counts, 256), kind="stable")
    high = [b for b in common if b >= 128][: SYMBOLS - 28]
    symbol_of = np.full(256, SYMBOLS - 1, np.uint8)
    symbol_of[0] = 0
    symbol_of[97:123] = np.arange(1, 27)
    symbol_of[high] = 27 + np.arange(len(high))
    codes = np.zeros(len(raw), np.int64)
    for back in range(ORDERS + 1):
        codes |= symbol_of[(raw >> 8 * back) & 255].astype(np.int64) << 6 * back
    languages, every = sorted(set(langs)), np.unique(codes)
    times = [np.bincount(np.searchsorted(every, codes[langs == lang]), counts[langs == lang], len(every)) for lang in languages]
    each = [_costs(every, t) for t in times]
    costs, shorter, escapes = (np.array([e[k] for e in each], np.float32) for k in range(3))
    # What a symbol of each language's texts costs in each language; a uniform choice stands in for a missing second language.
    rates = np.array([[(t * c).sum() / max(t.sum(), 1) for t in times] for c in costs]).reshape(len(languages), len(languages))
    own = rates.diagonal().copy()
    others = np.where(np.eye(len(languages), dtype=bool), np.log2(SYMBOLS), rates).min(axis=1, initial=np.log2(SYMBOLS))
    return LanguageModel(languages, symbol_of, every, costs, shorter, escapes, own, (own + others) / 2)


def allow_labelled(model: LanguageModel, docs: DataFrame) -> LanguageModel:
    """Let texts cost as much as the dearest one of ``docs`` that its ``lang`` rightly names, so that none of these is rejected."""
    prepare(docs.sparkSession)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bits, symbols = model.measure(part.column("text"))
            best, prices = bits.argmin(axis=0), model.prices(bits, symbols)
            right = np.array(model.languages, object)[best] == np.array(part.column("lang").to_pylist(), object)
            most = np.zeros(len(model.languages))
            np.maximum.at(most, best[right], prices[right])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(most)), pa.int32()), pa.array(most)], ["place", "most"])

    if not model.languages:
        return model
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    most = model.most.copy()
    for row in labelled.mapInArrow(price, "place INT, most DOUBLE").groupBy("place").agg(F.max("most").alias("most")).collect():
        most[row["place"]] = max(most[row["place"]], row["most"])
    return replace(model, most=most)


def identify_languages(docs: DataFrame, model: LanguageModel, reject_unlike: bool = False) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and its ``lang_score``.

    The score is the winning language's share of the probabilities that the code lengths stand for.
    A text that is null, empty or without a letter is "und" with score 0, as is every text if no
    language was learned; of equally short codes the first language in alphabetical order wins.
    With ``reject_unlike``, so is a text that is unlike all learned languages.
    Repeated rows and missing ids don't matter. The two new columns replace any of the same names.
    """
    prepare(docs.sparkSession)
    kept = docs.drop("lang_pred", "lang_score")
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})

    names = kept.columns
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + ["lang_pred STRING", "lang_score DOUBLE"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(model.languages, object)
        for part in slices(batches):
            bits, symbols = model.measure(part.column("text").fill_null(""))
            letters = part.column("_tm_letter").to_numpy(zero_copy_only=False)
            if reject_unlike:
                letters = letters & ~model.is_unlike(bits, symbols)
            best = np.where(letters, languages[bits.argmin(axis=0)], UNDETERMINED)
            share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
            columns = [part.column(c) for c in names] + [pa.array(best, pa.string()), pa.array(np.where(letters, share, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "lang_score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return kept.withColumn("_tm_letter", has_letter).mapInArrow(identify, ", ".join(fields))
