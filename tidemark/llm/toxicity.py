"""Score texts for toxicity with a support vector machine over a string kernel.

The kernel compares two words by the subsequences of three letters that they share; letters further
apart count less. So "idxiot" stays close to "idiot". Words are also compared without what isn't a letter,
and letters that stand alone are joined, so "i.d.i.o.t" and "i d i o t" equal "idiot". Landmarks are words that labelled
texts show to matter. A text is described by how close its words come to each landmark, turned by the
Nyström method into coordinates in which a linear machine works like one with the full kernel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import ranges
from tidemark.llm.texts import Words, id_and_text, slices
from tidemark.session import prepare

DECAY = 0.7
SPAN = 5  # letters of a subsequence lie within this many places after the first
SHARPNESS = 4  # power of the kernel, so that half-similar words hardly count
LEAST = 0.15  # what is less close than this counts as not close at all
LETTERS = 27  # a-z, and one for everything else

_LETTER = np.full(256, 26, np.int32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(26)


def _subsequences(letters: np.ndarray, room: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape of subsequence: the places where one begins, its number, and its weight."""
    for second in range(1, SPAN):
        for third in range(second + 1, SPAN + 1):
            at = np.flatnonzero(room > third)
            yield at, (letters[at] * LETTERS + letters[at + second]) * LETTERS + letters[at + third], DECAY ** (third + 1)


def _letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' letters end to end, with marks at both ends of each; the word of each; what follows in it."""
    joined = Words(pa.array([" ".join(f"-{w.strip('.,;:!?')}-" for w in words.to_pylist())]))
    length = joined.ends - joined.starts
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    inside = joined.data != 32
    return _LETTER[joined.data[inside]], word, length[word] - place


def _joined_letters(letters: pa.Array, which: np.ndarray, owner: np.ndarray) -> tuple[list[str], np.ndarray]:
    """What three or more words of one letter in a row spell, and the text of each."""
    single = (pc.utf8_length(letters).to_numpy(zero_copy_only=False) == 1)[which]
    at = np.flatnonzero(single)
    runs = np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) > 0)) + 1)
    runs = [r for r in runs if len(r) >= 3]
    return ["".join(letters.take(pa.array(which[r])).to_pylist()) for r in runs], np.array([owner[r[0]] for r in runs], np.int64)


@dataclass
class ToxicityModel:
    landmarks: list[str]
    turn: np.ndarray | None = None  # Nyström's inverse square root of the landmarks' own kernel
    weights: np.ndarray | None = None
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self):
        table = np.zeros((LETTERS**3, len(self.landmarks)))
        letters, word, room = _letters_of(pa.array(self.landmarks, pa.string()))
        for at, code, weight in _subsequences(letters, room):
            np.add.at(table, (code, word[at]), weight)
        table /= np.maximum(np.sqrt((table**2).sum(axis=0)), 1e-9)
        # Few landmarks have a given subsequence, so only those are listed with it.
        code, self._landmark = np.nonzero(table)
        self._value = table[code, self._landmark]
        self._times = np.bincount(code, minlength=len(table))
        self._first = np.cumsum(self._times) - self._times

    def closeness(self, words: pa.Array) -> np.ndarray:
        """The kernel of each word with each landmark."""
        letters, word, room = _letters_of(words)
        norm, pairs, parts = np.zeros(len(words)), [np.zeros(0, np.int64)], [np.zeros(0)]
        for at, code, weight in _subsequences(letters, room):
            norm += np.bincount(word[at], minlength=len(words)) * weight**2
            hit = np.flatnonzero(self._times[code])
            times = self._times[code[hit]]
            entry = ranges(self._first[code[hit]], times)
            pairs.append(np.repeat(word[at[hit]], times) * len(self.landmarks) + self._landmark[entry])
            parts.append(self._value[entry] * weight)
        size = len(words) * len(self.landmarks)
        out = np.bincount(np.concatenate(pairs), np.concatenate(parts), size).reshape(len(words), -1)
        return np.minimum(out / np.sqrt(np.maximum(norm, 1e-9))[:, None], 1) ** SHARPNESS

    def features(self, column: pa.Array) -> np.ndarray:
        """For each text the closest that any of its words comes to each landmark."""
        found = Words(column)
        words = found.strings().dictionary_encode()
        which, owner = words.indices.to_numpy(), np.repeat(np.arange(len(column)), np.diff(found.first))
        letters = pc.replace_substring_regex(words.dictionary, r"[^\p{L}]+", "")
        joined, of = _joined_letters(letters, which, owner)
        which, owner = np.concatenate([which, len(letters) + np.arange(len(joined))]), np.concatenate([owner, of])
        known, letters = (pa.concat_arrays([w, pa.array(joined, w.type)]) for w in (words.dictionary, letters))
        gapped = pc.match_substring_regex(known, r"\p{L}[^\p{L}]+\p{L}").to_numpy(zero_copy_only=False)
        times, landmark, value = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for k in range(0, len(known), 10_000):
            near = self.closeness(known[k : k + 10_000])
            if len(some := np.flatnonzero(gapped[k : k + 10_000])):
                near[some] = np.maximum(near[some], self.closeness(letters.take(pa.array(some + k))))
            word, close = np.nonzero(near >= LEAST)
            times.append(np.bincount(word, minlength=len(near)))
            landmark.append(close)
            value.append(near[word, close])
        times, landmark, value = map(np.concatenate, (times, landmark, value))
        some = np.flatnonzero(times[which])
        entry = ranges((np.cumsum(times) - times)[which[some]], times[which[some]])
        owner = np.repeat(owner[some], times[which[some]])
        out = np.zeros((len(column), len(self.landmarks)), np.float32)
        np.maximum.at(out.reshape(-1), owner * out.shape[1] + landmark[entry], value[entry])
        return out

    def learn(self, features: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the machine to described texts, and the curve that turns its margins into probabilities."""
        own = self.closeness(pa.array(self.landmarks, pa.string()))
        values, vectors = np.linalg.eigh((own + own.T) / 2)
        self.turn = vectors / np.sqrt(np.maximum(values, 0.01)) @ vectors.T
        x = np.column_stack([features @ self.turn, np.ones(len(features))])
        sign, weights = np.where(toxic, 1.0, -1.0), np.zeros(x.shape[1])
        rare = np.where(toxic, (~toxic).sum() / max(toxic.sum(), 1), 1.0)
        for _ in range(50):  # Newton steps of the squared hinge loss
            inside = sign * (x @ weights) < 1
            own = x[inside] * rare[inside, None]
            new = np.linalg.solve(own.T @ x[inside] + np.eye(len(weights)), own.T @ sign[inside])
            if np.allclose(new, weights, atol=1e-6):
                break
            weights = new
        self.weights = weights
        margin = np.column_stack([x @ weights, np.ones(len(x))])
        curve = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(margin @ curve, -30, 30)))
            slope = margin * (p * (1 - p))[:, None]
            curve += np.linalg.solve(slope.T @ margin + 1e-3 * np.eye(2), margin.T @ (toxic - p) - 1e-3 * curve)
        self.slope, self.shift = curve

    def scores(self, column: pa.Array) -> np.ndarray:
        margin = self.features(column) @ self.turn @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _landmarks(sample: DataFrame, most: int) -> list[str]:
    """The words whose share of toxic texts exceeds their share of others most, among those in 2 % of toxic ones."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    toxic, total = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == total:
        return []
    counted = sample.select("toxic", F.explode(words).alias("word")).where(F.length("word") >= 3)
    counted = counted.groupBy("word").agg(F.sum("toxic").alias("a"), F.count("*").alias("n")).where(F.col("a") >= max(3, 0.02 * toxic))
    share = F.col("n") / total
    differs = (F.col("a") / toxic - (F.col("n") - F.col("a")) / (total - toxic)) / F.sqrt(share * (1.0001 - share))
    return [r["word"] for r in counted.orderBy(differs.desc(), "word").limit(most).collect()]


def learn_toxicity(sample: DataFrame, landmarks: int = 128) -> ToxicityModel | None:
    """Learn from ``doc_id``, ``text`` and ``toxic``, a sample small enough for the driver.

    None if it has not both kinds of texts.
    """
    prepare(sample.sparkSession)
    model = ToxicityModel(_landmarks(sample, landmarks))
    if not model.landmarks:
        return None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = model.features(part.column("text"))
            columns = [part.column("doc_id"), part.column("toxic"), pa.array([r.tobytes() for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "features"])

    schema = "doc_id BIGINT, toxic DOUBLE, features BINARY"
    table = sample.select("doc_id", "text", "toxic").mapInArrow(describe, schema).toPandas().sort_values("doc_id", kind="stable")
    features = np.frombuffer(b"".join(table["features"]), np.float32).reshape(len(table), -1)
    model.learn(features.astype(np.float64), table["toxic"].to_numpy() > 0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher if toxic is likelier) of every row.

    Null and empty texts get the score of a text without any noted word; without a model all scores are 0.
    Repeated rows and rows without an id each get their row; further columns are ignored.
    """
    prepare(docs.sparkSession)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = [part.column("doc_id"), pa.array(model.scores(part.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id BIGINT, score DOUBLE")
