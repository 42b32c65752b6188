"""Keep or drop documents by an ordered list of readable rules that is learned from labels.

Every text is described by counts of its words, characters and lines. Sequential covering then
looks for the conjunction of thresholds that best separates bad documents from good ones, prunes
it on examples that it hasn't seen, sets the examples that it covers aside and starts again. The rules
become one Spark conditional expression, tried in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import Words, id_and_text, mix, slices, span_hashes, window_hashes
from tidemark.session import prepare

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_digits", "n_marks", "n_distinct_words",
]
SYMBOL_CHARACTERS = b"#*$%&|<>"


def _per_row(of: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``of`` between the places in ``at``."""
    return np.diff(np.concatenate([[0], np.cumsum(of, dtype=np.int64)])[at])


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS, _MARKS = _among(SYMBOL_CHARACTERS), _among(b".,;:!?\"'()-")
_CAPITALS, _DIGITS = _among(bytes(range(65, 91))), _among(bytes(range(48, 58)))


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text in the column, by name."""
    words = Words(column)
    data, at, first = words.data, words.at, words.first
    rows = np.arange(len(column), dtype=np.uint64)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    characters = (data & 0xC0) != 0x80

    # Lines end before the next line feed or where their own row does.
    feeds = np.append(np.flatnonzero(data == 10), len(data))
    line_starts = np.union1d(at[:-1], feeds[:-1] + 1)
    owner = np.searchsorted(at[1:], line_starts, "right")
    line_starts, owner = line_starts[owner < len(rows)], owner[owner < len(rows)]
    line_ends = np.minimum(feeds[np.searchsorted(feeds, line_starts)], at[1:][owner])
    has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    lines, line_owner = (line_starts[has_word], line_ends[has_word]), owner[has_word]
    keys = mix(span_hashes(data, *lines) + mix(rows + np.uint64(1))[line_owner])
    repeated = np.ones(len(keys), bool)
    repeated[np.unique(keys, return_index=True)[1]] = False

    hashes, word_owner = words.hashes(), np.repeat(np.arange(len(rows)), np.diff(first))
    own = mix(rows + np.uint64(1))[word_owner]
    windows = window_hashes(hashes, 3) + own[: max(0, len(own) - 2)]
    places = np.flatnonzero(word_owner[: len(windows)] == word_owner[len(word_owner) - len(windows) :])
    _, which, times = np.unique(windows[places], return_inverse=True, return_counts=True)
    often = places[times[which] > 1]
    in_repeat = np.zeros(len(hashes), bool)
    for k in range(3):
        in_repeat[often + k] = True
    new = np.zeros(len(hashes), bool)
    new[np.unique(hashes + own, return_index=True)[1]] = True
    return {
        "n_words": np.diff(first),
        "word_chars": _per_row(characters & (np.cumsum(inside[:-1]) > 0), at),
        "n_symbols": _per_row(_SYMBOLS[data], at),
        "n_dup_lines": np.bincount(line_owner[repeated], minlength=len(rows)),
        "n_repeat_words": _per_row(in_repeat, first),
        "n_lines": np.bincount(line_owner, minlength=len(rows)),
        "n_capitals": _per_row(_CAPITALS[data], at),
        "n_digits": _per_row(_DIGITS[data], at),
        "n_marks": _per_row(_MARKS[data], at),
        "n_distinct_words": _per_row(new, first),
    }


def describe(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the columns ``more`` and the counts of every text; a null text has none of anything."""
    prepare(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = text_counts(part.column("text"))
            columns = [part.column(c) for c in ("doc_id", *more)]
            columns += [pa.array(counts[c].astype(np.int64)) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *more, *COUNTS])

    texts = id_and_text(docs, *more)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.drop("text").schema)
    return texts.mapInArrow(count, kept + ", ".join(f"{c} BIGINT" for c in COUNTS))


def measures(of) -> dict:
    """What rules may ask about, from counts given by name: Spark columns or numpy arrays."""
    words, characters = of("n_words") + 1.0, of("word_chars") + 1.0
    return {
        "words": of("n_words") + 0.0,
        "characters a word": characters / words,
        "symbols a word": of("n_symbols") / words,
        "repeated lines": of("n_dup_lines") / (of("n_lines") + 1.0),
        "repeated words": of("n_repeat_words") / words,
        "words a line": words / (of("n_lines") + 1.0),
        "capitals": of("n_capitals") / characters,
        "digits": of("n_digits") / characters,
        "marks a word": of("n_marks") / words,
        "distinct words": of("n_distinct_words") / words,
    }


@dataclass(frozen=True)
class Rule:
    """Documents that meet all ``conditions`` (measure, "<=" or ">", threshold) are bad."""

    conditions: tuple[tuple[str, str, float], ...]

    def holds(self, values: dict):
        """Whether the rule covers each example, or a Spark condition that says so."""
        met = [(values[m] <= t) if sign == "<=" else (values[m] > t) for m, sign, t in self.conditions]
        out = met[0]
        for one in met[1:]:
            out = out & one
        return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the threshold that gains most information about bad examples, until none is left that does."""
    conditions, inside = [], np.ones(len(bad), bool)
    while len(conditions) < longest and (~bad[inside]).any():
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None, None)
        for name, value in values.items():
            for edge in np.unique(np.quantile(value[inside], np.linspace(0.02, 0.98, 33))):
                for sign, met in (("<=", value <= edge), (">", value > edge)):
                    both = inside & met
                    if (q := (both & bad).sum()) and both.sum() < n:
                        gain = q * (np.log2(q / both.sum()) - np.log2(p / n))
                        if gain > best[0]:
                            best = gain, (name, sign, float(edge)), both
        if best[1] is None:
            break
        conditions.append(best[1])
        inside = best[2]
    return Rule(tuple(conditions))


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.8, longest: int = 4, most: int = 20
) -> list[Rule]:
    """A decision list from labelled examples; what no rule covers is good.

    Every third example is kept for pruning. A rule counts only if at least ``precision`` of what
    it covers there is bad. Fewer than 20 bad examples teach nothing.
    """
    rules: list[Rule] = []
    for_pruning = np.arange(len(bad)) % 3 == 2
    while len(rules) < most and bad.sum() >= 20:
        part = lambda keep: {k: v[keep] for k, v in values.items()}
        rule = _grow(part(~for_pruning), bad[~for_pruning], longest)
        seen, truth = part(for_pruning), bad[for_pruning]

        def worth(r: Rule) -> float:
            met = r.holds(seen)
            return (truth[met].sum() - (~truth[met]).sum()) / max(met.sum(), 1)

        shorter = [Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)]
        rule = max(shorter, key=worth, default=None)
        if rule is None or worth(rule) < 2 * precision - 1 or not rule.holds(seen).any():
            break
        rules.append(rule)
        left = ~rule.holds(values)
        values, bad, for_pruning = {k: v[left] for k, v in values.items()}, bad[left], for_pruning[left]
    return rules


def learn_from(sample: DataFrame, label: str = "quality") -> list[Rule]:
    """Learn from ``doc_id``, ``text`` and ``label`` (0: bad), a sample small enough for the driver."""
    table = describe(sample, label).toPandas().sort_values("doc_id", kind="stable")
    return learn_rules(measures(lambda c: table[c].to_numpy()), (table[label] == 0).to_numpy())


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is good: the rules as one conditional expression, tried in order."""
    values = measures(F.col)
    out = F.when(F.lit(False), False)
    for rule in rules:
        out = out.when(rule.holds(values), False)
    return out.otherwise(True)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The counts of every row's text with ``base_failed`` and ``kept``.

    A text of under 50 words, or with over half of its words in repeated windows of three, fails whatever the
    rules say; so null and empty texts fail. Each of repeated rows gets its own row.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = describe(docs).withColumn("base_failed", failed)
    return counted.withColumn("kept", ~F.col("base_failed") & verdict(rules))
