"""Running aggregates that continue from one micro-batch to the next.

A micro-batch is scanned like a table, so a key's rows are split over tasks however many there are.
What the next micro-batch needs (a row per key, and open rows) is a table under this one's id, or new parts of one: a replayed
micro-batch reads what it read the first time and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.scan import DEFAULT_BUCKET_WIDTH, Running, combine, ordered_scan
from tidemark.sources.sinks import delete_folder, written_parts


# Tables with a row for each key are kept in so many parts, of which a micro-batch rewrites those of its own keys.
BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class OutOfOrderError(ValueError):
    """A row arrived after rows that it should have come before."""


class Carried:
    """The tables that each micro-batch of one stream leaves for the next, in folders below ``path``."""

    def __init__(self, path: str):
        self.path = path
        self.batch_id = 0
        self._made: set[str] = set()
        self._frozen = False
        self._bucketed: set[tuple[str, int]] = set()
        self._replaced: dict[str, int] = {}
        self.touched: list[int] = []

    def frozen(self) -> Carried:
        """The same state, but what is written to it is left out: for results that later rows can still change."""
        copy = Carried(self.path).at(self.batch_id)
        copy._frozen = True
        return copy

    def at(self, batch_id: int) -> Carried:
        """This state as micro-batch ``batch_id`` sees it."""
        self.batch_id = batch_id
        return self

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Table ``name`` as the micro-batch before this one left it; empty for the first."""
        if self.batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/{name}/{self.batch_id - 1}")

    def buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """The hash buckets that the keys of ``rows`` lie in, ``BUCKETS`` at most."""
        return sorted(r[0] for r in rows.select(_bucket(key)).distinct().collect())

    def read_buckets(self, spark: SparkSession, name: str, schema: StructType, buckets: list[int]) -> DataFrame:
        """The given buckets of table ``name`` as the last micro-batches that touched them left them."""
        parts = self._parts(spark, name)
        paths = [f"{self.path}/{name}/{parts[b]}/bucket={b}" for b in buckets if b in parts]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def write_buckets(self, table: DataFrame, name: str, key: str, buckets: list[int]) -> None:
        """Leave new versions of the given buckets, and the others as they are."""
        if self._frozen:
            return
        spark, folder = table.sparkSession, f"{self.path}/{name}"
        parts = self._parts(spark, name)
        numbered = table.withColumn("bucket", _bucket(key)).repartition("bucket")
        numbered.write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/{self.batch_id}")
        filled = written_parts(spark, f"{folder}/{self.batch_id}", "bucket=", finished=False)
        new = {b: p for b, p in parts.items() if b not in buckets} | dict.fromkeys(filled, self.batch_id)
        self.write(spark.createDataFrame(list(new.items()), "bucket INT, part BIGINT").coalesce(1), f"{name}_parts")
        # What this micro-batch has replaced is still needed if it is replayed, but not after the next one.
        for path in [p for p, replaced in self._replaced.items() if replaced < self.batch_id]:
            delete_folder(spark, path)
            del self._replaced[path]
        self._replaced |= {
            f"{folder}/{parts[b]}/bucket={b}": self.batch_id for b in buckets if (name, parts.get(b)) in self._bucketed
        }
        self._bucketed.add((name, self.batch_id))

    def _parts(self, spark: SparkSession, name: str) -> dict[int, int]:
        """The micro-batch that wrote each bucket's current version."""
        schema = spark.createDataFrame([], "bucket INT, part BIGINT").schema
        return {r["bucket"]: r["part"] for r in self.read(spark, f"{name}_parts", schema).collect()}

    def written(self, spark: SparkSession, name: str, batch_id: int | None = None) -> DataFrame:
        """Table ``name`` as this micro-batch, or the given one, has written it."""
        return spark.read.parquet(f"{self.path}/{name}/{self.batch_id if batch_id is None else batch_id}")

    def after_last(self, spark: SparkSession, name: str) -> Carried:
        """This state as the micro-batch after the last finished one will see it: the one that wrote ``name`` last."""
        return self.at(max(written_parts(spark, f"{self.path}/{name}"), default=-1) + 1)

    def write(self, table: DataFrame, name: str) -> None:
        """Leave ``table`` for the next micro-batch; of what this run wrote, the last two are kept."""
        if self._frozen:
            return
        folder = f"{self.path}/{name}"
        table.write.mode("overwrite").parquet(f"{folder}/{self.batch_id}")
        self._made.add(f"{folder}/{self.batch_id}")
        old = f"{folder}/{self.batch_id - 2}"
        if old in self._made:
            delete_folder(table.sparkSession, old)
            self._made.remove(old)

    def scan(
        self,
        batch: DataFrame,
        keys: list[str],
        order: str,
        aggregates: list[Running],
        bucket_width: int = DEFAULT_BUCKET_WIDTH,
    ) -> DataFrame:
        """``ordered_scan`` over one key column, continued from all earlier micro-batches.

        ``touched`` are the buckets of the batch's keys afterwards. Raises :class:`OutOfOrderError` if a key's rows don't follow those that it had before.
        """
        (key,) = keys
        names = [a.name for a in aggregates]
        scanned = ordered_scan(batch, keys, order, aggregates, bucket_width=bucket_width)
        totals = scanned.select(key, order, *names)
        self.touched = self.buckets_of(batch, key)
        before = self.read_buckets(batch.sparkSession, "totals", totals.schema, self.touched)
        prior = before.select(*[F.col(c).alias(f"_tm_before_{c}") for c in before.columns])
        same_key = F.col(key).eqNullSafe(F.col(f"_tm_before_{key}"))

        firsts = batch.groupBy(key).agg(F.min(order).alias("first"))
        late = firsts.join(prior, same_key).where(F.col("first") <= F.col(f"_tm_before_{order}")).first()
        if late:
            raise OutOfOrderError(f"key {late[key]}: {order} {late['first']} arrived after {late[f'_tm_before_{order}']}")

        continued = scanned.join(prior, same_key, "left").select(
            *batch.columns, *[combine(a.kind, F.col(f"_tm_before_{a.name}"), F.col(a.name)).alias(a.name) for a in aggregates]
        )
        latest = before.unionByName(continued.select(key, order, *names)).groupBy(key)
        latest = latest.agg(F.max_by(F.struct(order, *names), order).alias("_tm_last")).select(key, "_tm_last.*")
        self.write_buckets(latest, "totals", key, self.touched)
        return continued
