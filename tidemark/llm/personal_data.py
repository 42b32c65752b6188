"""Find e-mail and IP addresses, card and phone numbers, also disguised ones, and redact them.

Plain identifiers are found by their patterns. For disguised ones, a transducer rewrites the text:
look-alike characters become the ones that they imitate, spelled digits become digits, and "(at)"
or "dot" become "@" and ".". It keeps where each character came from, so what is then found is
told in places of the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import id_and_text, slices
from tidemark.session import prepare

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, 0, done
        else:
            done = at + 1
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """The undisguised identifiers, ordered by start and then by kind."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _look_alikes() -> dict[str, str]:
    """Characters that look like a letter, digit or mark of an address, with what they imitate."""
    pairs = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝ", "ABEKMHOPCTXaeopcyxijsdqw"))  # Cyrillic
    pairs |= dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧορν", "ABEZHIKMNOPTYXopv"))  # Greek
    # Full-width and mathematical forms, and the digits of other scripts.
    for code in [*range(0x0660, 0x0DF0), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)]:
        plain = unicodedata.normalize("NFKC", chr(code))
        digit = unicodedata.digit(chr(code), None)
        if digit is not None or (len(plain) == 1 and plain.isascii()):
            pairs[chr(code)] = str(digit) if digit is not None else plain
    return pairs


LOOK_ALIKES = _look_alikes()
_DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
_WORD = f"(?:{'|'.join(_DIGITS)})"
_BEYOND_LATIN = re.compile("[\u0370-\U0010ffff]")
_DOT = r"(?: dot |[ \t]*[\[({<][ \t]*dot[ \t]*[\])}>][ \t]*)"
# Digits are read from words where at least seven follow each other, or where they touch a digit, a plus or a dot.
_SPELLED = re.compile(rf"(?:\bplus[ -]+)?\b{_WORD}(?:[ ().-]{{1,3}}{_WORD})*\b", re.IGNORECASE)
_TWO_SPELLED = re.compile(rf"[eorxn][ -]+{_WORD}[ -]+{_WORD}\b", re.IGNORECASE)
_TOUCHING = re.compile(rf"(?:[\d+][ ().-]*|dot[ \t\])}}>]+){_WORD}\b|\b{_WORD}(?:[ ().-]*\d|{_DOT})", re.IGNORECASE)
_BEFORE = re.compile(rf"(?:[\d+][ ().-]*|{_DOT})$", re.IGNORECASE)
_AFTER = re.compile(rf"[ ().-]*\d|{_DOT}", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"plus[ -]+|{_WORD}(?:[ -]+(?={_WORD}))?", re.IGNORECASE)
_BRACKETED = re.compile(r"[\[({<][ \t]*(at|dot)[ \t]*[\])}>][ \t]*", re.IGNORECASE)
# Common ends of host names, without those that are words of a sentence, such as "in" or "is".
_ENDS = (
    "com org net edu gov mil int info biz name pro io ai app dev co eu uk ie de ch fr nl es pt pl cz sk hu ro bg gr "
    "se dk fi ee lv lt ru ua tr il ae za ng ke eg cn jp kr tw hk sg th vn ph id pk au nz ca mx br ar cl pe"
)
# Without brackets, "at" counts only in "name at host dot end", with a known end if its "dot" has no brackets either.
_BARE = re.compile(
    r"(?<=[A-Za-z0-9_%+-]) at (?=[A-Za-z0-9-]+(?:(?:\.| dot )[A-Za-z0-9-]+)*"
    rf"(?: dot (?:{'|'.join(_ENDS.split())})\b|[ \t]*[\[({{<][ \t]*dot[ \t]*[\])}}>][ \t]*[A-Za-z0-9]))",
    re.IGNORECASE,
)
_BARE_DOT = re.compile(r" dot (?=\w)", re.IGNORECASE)


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """What the transducer replaces: start, end and the new character, in order and apart."""
    found = []
    if not text.isascii() and _BEYOND_LATIN.search(text) and (odd := LOOK_ALIKES.keys() & set(text)):
        found += [(i, i + 1, LOOK_ALIKES[c]) for i, c in enumerate(text) if c in odd]
    for run in _SPELLED.finditer(text) if _TWO_SPELLED.search(text) or _TOUCHING.search(text) else ():
        words = list(_SPELLED_PART.finditer(text, run.start(), run.end()))
        touches = _BEFORE.search(text, max(0, run.start() - 12), run.start()) or _AFTER.match(text, run.end())
        for m in words if touches or len(words) >= 7 else ():
            word = m[0].strip(" -").lower()
            found.append((m.start(), m.end(), _DIGITS.get(word, "+")))
    for m in _BRACKETED.finditer(text):
        start = m.start()
        while start and text[start - 1] in " \t":
            start -= 1
        found.append((start, m.end(), "@" if m[1].lower() == "at" else "."))
    dots = [(m.start(), m.end(), ".") for m in _BARE_DOT.finditer(text)]
    if found or dots:
        found += dots + [(m.start(), m.end(), "@") for m in _BARE.finditer(text)]
    found.sort()
    apart: list[tuple[int, int, str]] = []
    for one in found:
        if not apart or one[0] >= apart[-1][1]:
            apart.append(one)
    return apart


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only after rewriting, as places in ``text``."""
    rewrites = _rewrites(text)
    if not rewrites:
        return []
    parts, begins, ends, new, done = [], [], [], set(), 0
    for start, end, character in rewrites:
        parts += text[done:start], character
        begins += [*range(done, start), start]
        ends += [*range(done + 1, start + 1), end]
        new.add(len(begins) - 1)
        done = end
    parts.append(text[done:])
    begins += range(done, len(text))
    ends += range(done + 1, len(text) + 1)
    return [
        (begins[start], kind, ends[end - 1])
        for start, kind, end in plain_spans("".join(parts))
        if not new.isdisjoint(range(start, end))
    ]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and those with the disguised ones that don't overlap a plain one."""
    plain = plain_spans(text)
    starts, last_ends = [s[0] for s in plain], [0, *accumulate((s[2] for s in plain), max)]
    # Of the plain spans that begin before this one ends, none may end after it begins.
    more = [s for s in disguised_spans(text) if last_ends[bisect_left(starts, s[2])] <= s[0]]
    return plain, sorted(plain + more)


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str) -> str:
    """The text with a placeholder for each identifier; overlapping ones get the first one's."""
    parts, done = [], 0
    for start, kind, end in find_spans(text)[1]:
        if start >= done:
            parts += text[done:start], f"<{KINDS[kind].upper()}>"
        done = max(done, end)
    return "".join([*parts, text[done:]]) if done else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row: counts of plain identifiers, a digest of their spans, and all spans.

    Spans are ``kind:start:end`` in code points, ordered by start and kind, joined by commas. A null or
    empty text has none; repeated rows and rows without ``doc_id`` each get their row; further columns are
    ignored. Nothing is shuffled.
    """
    prepare(docs.sparkSession)
    schema = "doc_id BIGINT, " + ", ".join(f"n_{k} BIGINT" for k in KINDS) + ", base_sha256 STRING, spans STRING"
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            each = [find_spans(t) for t in part.column("text").to_pylist()]
            counts = [pa.array([sum(s[1] == k for s in plain) for plain, _ in each], pa.int64()) for k in range(len(KINDS))]
            digests = pa.array([hashlib.sha256(as_text(plain).encode()).hexdigest() for plain, _ in each], pa.string())
            spans = pa.array([as_text(spans) for _, spans in each], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, digests, spans], names)

    return id_and_text(docs).mapInArrow(find, schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers in ``text`` replaced by placeholders; null texts stay null."""
    prepare(docs.sparkSession)

    @F.arrow_udf("string")
    def redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([None if t is None else redacted(t) for t in column.to_pylist()], pa.string())

    return docs.withColumn("text", redact("text"))
