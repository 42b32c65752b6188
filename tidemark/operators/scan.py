"""Running aggregates in arrival order that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in one
task, so one key holding a third of the data serializes a third of the job.
``ordered_scan`` instead cuts each key's rows into buckets of ``bucket_width``
consecutive order values (so a bucket never holds more rows than that), runs the
window inside each (key, bucket), totals each bucket, takes a prefix over the
much smaller table of bucket totals (itself scanned the same way), and adds that
prefix back: a parallel prefix scan with bounded work per task at every level.

Only associative aggregates fit: ``sum``, ``count``, ``min`` and ``max`` (the last
two also over structs, which gives min-by and max-by with tie-breaking fields).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per (key, bucket) window partition at most; bounded task memory at any scale.
DEFAULT_BUCKET_WIDTH = 1 << 20
# Levels of bucketing for a scan without keys: its prefix has one row per bucket of
# the whole table, so it is bucketed once more (2e12 rows leave 2 prefix rows). A
# keyed scan keeps one level: a key holding a third of 2e12 rows leaves ~6e5.

_LOCAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
# The aggregate that combines bucket totals into a prefix.
_PREFIX = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` over ``value``."""

    name: str
    kind: str
    value: Column

    def over(self, window) -> Column:
        return _LOCAL[self.kind](self.value).over(window).alias(self.name)


def _non_null(key: Column, data_type: T.DataType) -> Column:
    """``key`` with NULL replaced by a value of the same type (paired with an is-NULL flag)."""
    if isinstance(data_type, (T.NumericType, T.BooleanType, T.StringType, T.TimestampType, T.DateType)):
        filler = {
            T.BooleanType: F.lit(False),
            T.StringType: F.lit(""),
            T.TimestampType: F.timestamp_seconds(F.lit(0)),
            T.DateType: F.to_date(F.lit("1970-01-01")),
        }.get(type(data_type), F.lit(0).cast(data_type))
        return F.coalesce(key, filler)
    return F.coalesce(key.cast("string"), F.lit(""))


def combine(kind: str, prior: Column, local: Column) -> Column:
    """A running aggregate of ``kind`` from its value over earlier rows and over these."""
    if kind == "sum":
        return F.when(prior.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(prior, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "count":
        return F.coalesce(prior, F.lit(0)) + local
    if kind == "min":
        return F.least(prior, local)
    return F.greatest(prior, local)


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: str,
    aggregates: list[Running],
    inclusive: bool = True,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    levels: int | None = None,
) -> DataFrame:
    """Add one column per aggregate: its value over the rows of the same key up to this row.

    ``order`` must be an integral column, unique within a key (an arrival ``seq``).
    With ``inclusive=False`` the current row is left out (rows strictly before it).
    NULL key values form their own group. ``keys=[]`` scans the whole table in one
    order. The prefix over bucket totals is itself bucketed ``levels - 1`` more
    times, so no window at any level holds more than ``bucket_width`` rows, except
    the last, which holds at most rows / bucket_width**levels per key.
    """
    for a in aggregates:
        if a.kind not in _LOCAL:
            raise ValueError(f"unsupported running aggregate {a.kind!r}")
    if levels is None:
        levels = 1 if keys else 2
    tag = f"_tm{levels}_"
    # Non-null stand-ins for the key columns so the join back is a plain equi-join
    # that reuses the window's partitioning.
    part_keys: list[str] = []
    staged = df
    for i, k in enumerate(keys):
        staged = staged.withColumn(f"{tag}k{i}", _non_null(F.col(k), df.schema[k].dataType)).withColumn(
            f"{tag}n{i}", F.col(k).isNull()
        )
        part_keys += [f"{tag}k{i}", f"{tag}n{i}"]
    o = F.col(order)
    bucket = f"{tag}b"
    staged = staged.withColumn(bucket, ((o - F.pmod(o, F.lit(bucket_width))) / bucket_width).cast("bigint"))
    for i, a in enumerate(aggregates):
        staged = staged.withColumn(f"{tag}v{i}", a.value)

    upper = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*part_keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, upper)
    with_local = staged
    for i, a in enumerate(aggregates):
        with_local = with_local.withColumn(f"{tag}l{i}", _LOCAL[a.kind](f"{tag}v{i}").over(local_w))

    # Bucket totals aggregate partially before their shuffle, so it carries one row
    # per (key, bucket) per task instead of the rows.
    totals = staged.groupBy(*part_keys, bucket).agg(
        *[_LOCAL[a.kind](f"{tag}v{i}").alias(f"{tag}t{i}") for i, a in enumerate(aggregates)]
    )
    prefixes = [Running(f"{tag}p{i}", _PREFIX[a.kind], F.col(f"{tag}t{i}")) for i, a in enumerate(aggregates)]
    if levels > 1:
        # The prefix over bucket totals is itself a bucketed scan, one level up.
        prior = ordered_scan(
            totals, part_keys, bucket, prefixes, inclusive=False, bucket_width=bucket_width, levels=levels - 1
        ).select(*part_keys, bucket, *[p.name for p in prefixes])
    else:
        prior_w = (
            Window.partitionBy(*part_keys) if part_keys else Window.partitionBy(F.lit(0))
        ).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        prior = totals.select(*part_keys, bucket, *[p.over(prior_w) for p in prefixes])
    joined = with_local.join(prior, on=[*part_keys, bucket], how="left")
    return joined.select(
        *df.columns,
        *[
            combine(a.kind, F.col(f"{tag}p{i}"), F.col(f"{tag}l{i}")).alias(a.name)
            for i, a in enumerate(aggregates)
        ],
    )


def row_numbers(df: DataFrame, keys: list[str], order: str, name: str = "rn", **kw) -> DataFrame:
    """1, 2, ... per key in ``order``; the hot-key-safe form of ``row_number()``."""
    return ordered_scan(df, keys, order, [Running(name, "count", F.lit(1))], **kw)
