"""Current ratings in buckets that are replaced one by one.

The table is cut into buckets by user, each a folder of its own. A manifest names the folder of
every bucket and is published as a new version only after all of them are written, so readers
see a merge as a whole or not at all, and can still read earlier versions. A merge reads the
buckets of the delivered users and writes those in which a rating changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.joins import broadcast_if_small
from ratewise.session import materialize_counted, publish_version, published_versions, read_published

PAIR = ["user_id", "item_id"]
SCHEMA = "user_id long, item_id long, rating double, ts long, delivered boolean"


def _rank(prefix: str = "") -> Column:
    """Of two ratings the later one is current; then a delivered one, then the greater one."""
    return F.struct(*[F.col(prefix + c) for c in ("ts", "delivered", "rating")])


class RatingBuckets:
    """A table of current ratings under ``base``, one row per user and film.

    ``buckets`` counts when the table is created; each should hold a few hundred MB.
    """

    def __init__(self, spark: SparkSession, base: str, buckets: int = 32):
        self.spark, self.base, self.buckets = spark, base, buckets

    def versions(self) -> list[int]:
        return published_versions(self.spark, f"{self.base}/manifest")

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of every bucket in a version, the newest one by default."""
        manifest = read_published(self.spark, f"{self.base}/manifest", version)
        return {row["bucket"]: row["folder"] for row in manifest.collect()}

    def read(self, version: int | None = None) -> DataFrame:
        return self._read(self.folders(version).values())

    def _read(self, folders) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*folders)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _write(self, rows: DataFrame, buckets: list[int], others: dict[int, str]) -> None:
        """Writes the named buckets and publishes them together with the others."""
        data = f"{self.base}/data-{uuid.uuid4().hex}"
        rows.select("*", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(data)
        folders = others | {b: f"{data}/bucket={b}" for b in buckets}
        manifest = self.spark.createDataFrame(list(folders.items()), "bucket int, folder string")
        publish_version(manifest, f"{self.base}/manifest")

    def create(self, ratings: DataFrame) -> None:
        """Starts the table with the current ones of ``ratings``, none of them delivered."""
        rows = _current(ratings.withColumn("delivered", F.lit(False)))
        filled = [row["bucket"] for row in rows.select(self._bucket()).distinct().collect()]
        self._write(rows, filled, {})

    def merge(self, delivered: DataFrame) -> int:
        """Merges delivered ratings and returns how many buckets it replaced. Ratings that lose
        against a stored one change nothing, nor does a second merge of the same ones."""
        new, count = materialize_counted(
            _current(delivered.withColumn("delivered", F.lit(True))), f"{self.base}/merge-{uuid.uuid4().hex}"
        )
        folders = self.folders()
        named = [row["bucket"] for row in new.select(self._bucket()).distinct().collect()]
        stored = self._read([folders[b] for b in named if b in folders])
        old = stored.select(*PAIR, _rank().alias("old"))
        # The delivery is the small side; stored ratings of other pairs leave the join at once.
        winners = new.join(
            old.join(broadcast_if_small(new.select(*PAIR), rows=count), PAIR, "left_semi"), PAIR, "left"
        ).where(F.col("old").isNull() | (_rank() > F.col("old")))
        winners, won = materialize_counted(winners.drop("old"), f"{self.base}/merge-{uuid.uuid4().hex}")
        changed = [row["bucket"] for row in winners.select(self._bucket()).distinct().collect()]
        if changed:
            kept = self._read([folders[b] for b in changed if b in folders]).join(
                broadcast_if_small(winners.select(*PAIR), rows=won), PAIR, "left_anti"
            )
            self._write(kept.unionByName(winners), changed, folders)
        return len(changed)

    def changes(self, since: int) -> DataFrame:
        """Pairs that are new or rated otherwise than in version ``since``, read from the buckets
        replaced after it: ``user_id, item_id, action, old_rating, old_ts, rating, ts``."""
        before, after = self.folders(since), self.folders()
        replaced = [b for b in after if after[b] != before.get(b)]
        old = self._read([before[b] for b in replaced if b in before])
        old = old.select(*PAIR, F.col("rating").alias("old_rating"), F.col("ts").alias("old_ts"))
        new = self._read([after[b] for b in replaced]).drop("delivered")
        differs = F.col("old_ts").isNull() | (F.col("rating") != F.col("old_rating")) | (F.col("ts") != F.col("old_ts"))
        action = F.when(F.col("old_ts").isNull(), "insert").otherwise("update").alias("action")
        return new.join(old, PAIR, "left").where(differs).select(*PAIR, action, "old_rating", "old_ts", "rating", "ts")


def _current(ratings: DataFrame) -> DataFrame:
    best = ratings.groupBy(*PAIR).agg(F.max(_rank()).alias("best"))
    return best.select(*PAIR, "best.rating", "best.ts", "best.delivered")
