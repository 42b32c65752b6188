"""Each row's neighbours in its key's order of event time, without one task per key.

``lag`` and ``lead`` over a whole key put a hot key's rows into one task. Here a key's rows are cut into spans of time.
Inside a span a window finds the neighbours; across its edges they are the last and first rows of the spans beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 60 * 60 * 1_000_000


def with_neighbours(
    rows: DataFrame, key: str, value: str, previous: str | None = None, following: str | None = None, span_micros: int = DAY
) -> DataFrame:
    """Add ``value`` of the row before (``previous``) and after (``following``) each row of the same ``key``.

    Rows are ordered by ``ts`` and, where equal, by ``seq``; the first row has no previous one and the last no following one.
    ``key``, ``ts`` and ``value`` hold no nulls.
    """
    span, order = F.floor(F.unix_micros("ts") / span_micros), F.struct("ts", "seq")
    spanned = rows.withColumn("_tm_span", span)
    inside = Window.partitionBy(key, "_tm_span").orderBy("ts", "seq")
    between = Window.partitionBy(key).orderBy("_tm_span")
    local, edges, found = {}, [], {}
    for name, step, at_edge in ((previous, F.lag, F.max_by), (following, F.lead, F.min_by)):
        if name:
            local[f"_tm_{name}"] = step(value).over(inside)
            edges.append(at_edge(value, order).alias(f"_tm_edge_{name}"))
            found[name] = step(f"_tm_edge_{name}").over(between)
    beside = spanned.groupBy(key, "_tm_span").agg(*edges).select(key, "_tm_span", *[c.alias(f"_tm_edge_{n}") for n, c in found.items()])
    joined = spanned.withColumns(local).join(beside, [key, "_tm_span"])
    return joined.select(*rows.columns, *[F.coalesce(f"_tm_{n}", f"_tm_edge_{n}").alias(n) for n in found])
