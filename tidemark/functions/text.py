"""Tokenizing text and rendering values as the report lines print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, ASCII digits and underscores; everything else separates.
WORD = r"[A-Za-z0-9_]+"


def words(text: Column) -> Column:
    """Array of words of ``text``: full Unicode lower-casing, then the maximal runs of word
    characters (the same as splitting at every other character and dropping empty pieces).

    Lower-casing comes first because it can turn non-ASCII letters into ASCII ones
    (the Kelvin sign becomes ``k``). NULL text gives NULL.
    """
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def double_text(value: Column) -> Column:
    """Render a double as the shortest decimal that reads back to it, laid out as Java prints doubles.

    Plain notation with at least one fractional digit for 1e-3 <= |v| < 1e7, otherwise ``d.dddE[-]n``;
    ``Infinity``, ``-Infinity``, ``NaN``; NULL gives "null". The JVM's own text isn't always the shortest, so
    15, 16 and 17 significant digits are tried.
    """
    v = value.cast("double")
    tried = F.filter(F.array(*[F.format_string(f"%.{n}e", v) for n in (14, 15, 16)]), lambda text: text.cast("double") == v)

    def lay_out(text: Column) -> Column:
        sign = F.when(text.startswith("-"), "-").otherwise("")
        digits = F.regexp_replace(F.regexp_extract(text, r"(\d\.\d+)e", 1), r"\.|0+$", "")
        digits = F.when(digits == "", "0").otherwise(digits)
        exponent = F.regexp_extract(text, r"e\+?(-?\d+)", 1).cast("int")
        after = lambda place: F.when(F.length(digits) >= place, F.substring(digits, place, F.lit(20))).otherwise("0")
        large = F.concat(F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")), F.lit("."), after(exponent + 2))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
        scientific = F.concat(F.substring(digits, 1, 1), F.lit("."), after(F.lit(2)), F.lit("E"), exponent.cast("string"))
        plain = (digits == "0") | exponent.between(-3, 6)
        return F.concat(sign, F.when(~plain, scientific).when(exponent < 0, small).otherwise(large))

    special = F.isnan(v) | (F.abs(v) == float("inf"))
    # A list of one binds the text, so that its expression isn't repeated.
    laid_out = F.transform(F.slice(tried, 1, 1), lay_out)
    return F.when(v.isNull(), "null").when(special, v.cast("string")).otherwise(F.element_at(laid_out, 1))


def joined_double_text(values: list[Column], sep: str) -> Column:
    """Several double columns as :func:`double_text` renders them, joined by ``sep``."""
    return F.concat_ws(sep, *[double_text(v) for v in values])


def timestamp_text(ts: Column) -> Column:
    """ISO local date-time as Java prints it: seconds only when not zero, fraction of 3 or 6 digits."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    seconds = F.second(ts)
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("bigint").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    tail = F.when((seconds == 0) & (micros == 0), F.lit("")).otherwise(
        F.concat(F.lit(":"), F.lpad(seconds.cast("string"), 2, "0"), fraction)
    )
    return F.when(ts.isNull(), F.lit("null")).otherwise(
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm"), tail)
    )


def plain_text(value: Column) -> Column:
    """Text of a string or integer value, with NULL printed as "null"."""
    return F.coalesce(value.cast("string"), F.lit("null"))
