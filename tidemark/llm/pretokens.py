"""Split texts where a byte-level BPE tokenizer splits them, with a finite-state transducer.

The tokenizer's pattern takes contractions, runs of letters, digits or other characters with
one blank before them, and white space. Each character becomes a symbol that tells its class
and the little of what follows that matters; the transducer reads symbols and says whether a
piece begins. Symbols are cut into blocks. A block is summed up as a map from the state before it to the
state after it, the maps are composed by a prefix scan, and then all blocks run at once.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import regex

# Character classes.
LETTER, DIGIT, OTHER, BLANK, SPACE, UNSURE = range(6)
# Symbols: the classes above, then an apostrophe that may begin a contraction of one or two
# letters, white space right before other text, and the gap between two texts.
SHORT, LONG, LAST_BLANK, LAST_SPACE, GAP = range(5, 10)
N_SYMBOLS = 10
# States: what the piece being read is made of.
FRESH, IN_LETTERS, IN_DIGITS, IN_OTHER, AFTER_BLANK, IN_SPACE, ONE_MORE, TWO_MORE = range(8)
BLOCK = 512


@cache
def character_classes() -> np.ndarray:
    """The class of every code point; UNSURE where Unicode tables of different age disagree."""
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    every, at = "".join(map(chr, points)), np.array(points)
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind, major in ((r"\p{L}+", LETTER, "L"), (r"\p{N}+", DIGIT, "N")):
        for run in regex.finditer(pattern, every):
            span = at[run.start() : run.end()]
            new = np.array([unicodedata.category(c)[0] != major for c in run.group()])
            classes[span] = np.where(new, UNSURE, kind)
    for run in regex.finditer(r"\s+", every):
        classes[at[run.start() : run.end()]] = SPACE
    classes[32] = BLANK
    return classes


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, by symbol * 8 + state."""
    into = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, OTHER: IN_OTHER, SHORT: ONE_MORE, LONG: TWO_MORE}
    spaces = {BLANK: IN_SPACE, SPACE: IN_SPACE, LAST_BLANK: AFTER_BLANK, LAST_SPACE: FRESH}
    goes, begins = np.zeros(N_SYMBOLS * 8, np.uint8), np.zeros(N_SYMBOLS * 8, bool)
    for symbol in range(N_SYMBOLS):
        for state in range(8):
            if symbol == GAP:
                goal, new = FRESH, True
            elif state in (ONE_MORE, TWO_MORE):
                goal, new = (FRESH if state == ONE_MORE else ONE_MORE), False
            elif symbol in spaces:
                goal, new = spaces[symbol], not (state == IN_SPACE and symbol in (BLANK, SPACE))
            else:
                plain = IN_OTHER if symbol in (SHORT, LONG) else into[symbol]
                joined = state == AFTER_BLANK or state == plain
                goal, new = (plain, False) if joined else (into[symbol], True)
            goes[symbol * 8 + state], begins[symbol * 8 + state] = goal, new
    return goes, begins


GOES, BEGINS = _tables()


def states_before_blocks(blocks: np.ndarray) -> np.ndarray:
    """The state in which each block (a column of symbols) begins.

    A block's map is followed from all eight states until they meet, then from one.
    """
    length, n = blocks.shape
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], n, axis=1)
    for j in range(length):
        maps = GOES[blocks[j] * np.uint8(8) + maps]
        if len(maps) > 1 and j % 4 == 3 and (maps == maps[0]).all():
            maps = maps[:1]
    maps = np.broadcast_to(maps, (8, n)).copy()
    step = 1
    while step < n:  # afterwards a map leads from the very beginning to the end of its block
        maps[:, step:] = _then(maps[:, :-step], maps[:, step:])
        step *= 2
    before = np.full(n, FRESH, np.uint8)
    before[1:] = maps[FRESH, :-1]
    return before


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each column, the map that applies ``first`` and then ``second``."""
    return np.take_along_axis(second, first.astype(np.intp), axis=0)


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each symbol."""
    n = -(-len(symbols) // BLOCK)
    padded = np.full(n * BLOCK, GAP, np.uint8)
    padded[: len(symbols)] = symbols
    blocks = np.ascontiguousarray(padded.reshape(n, BLOCK).T)
    state, out = states_before_blocks(blocks), np.empty(blocks.shape, bool)
    for j in range(BLOCK):
        key = blocks[j] * np.uint8(8) + state
        out[j], state = BEGINS[key], GOES[key]
    return out.T.reshape(-1)[: len(symbols)]


def _symbols(points: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of the code points, and which of them are of an unsure class."""
    symbols = character_classes()[points]
    symbols[gaps] = GAP
    unsure = symbols == UNSURE
    if unsure.any():
        unsure &= ~_at(gaps, len(points))
        symbols[unsure] = OTHER
    white = (symbols == BLANK) | (symbols == SPACE)
    last = white.copy()
    last[:-1] &= ~(white[1:] | (symbols[1:] == GAP))
    last[-1:] = False
    marks = np.flatnonzero(points == 39)
    symbols[last] += LAST_BLANK - BLANK
    if len(marks):
        after = np.concatenate([points, [0, 0]]).astype(np.uint32)
        one, two = after[marks + 1], after[marks + 2]
        symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]
        symbols[marks[(one < 128) & (two < 128) & np.isin(one << 8 | two, pairs)]] = LONG
        symbols[gaps] = GAP
    return symbols, unsure


def _at(places: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, bool)
    out[places] = True
    return out


class Pieces:
    """The pieces of several texts. ``first[i]`` to ``first[i + 1]`` are those of text i.

    ``unsure`` lists texts with characters whose class depends on the Unicode version.
    """

    def __init__(self, texts: list[str]):
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        gaps = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        symbols, unsure = _symbols(points, gaps)
        self.unsure = np.unique(np.searchsorted(gaps, np.flatnonzero(unsure))) if unsure.any() else []
        width = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
        starts = np.flatnonzero(piece_starts(symbols))
        place = np.cumsum(width, dtype=np.int64)[starts] - width[starts]  # each gap is a piece of one byte
        self._data = joined.encode("utf-8", "surrogatepass")
        self._offsets = np.append(place, len(self._data))
        self._is_gap = symbols[starts] == GAP
        ends = np.flatnonzero(self._is_gap)
        self.first = np.concatenate([[0], ends - np.arange(len(ends))])

    def distinct(self) -> tuple[np.ndarray, list[bytes]]:
        """For each piece its number among the distinct ones, and those."""
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        ).dictionary_encode()
        return pieces.indices.to_numpy()[~self._is_gap], pieces.dictionary.to_pylist()
