"""The shared intermediate tables of the rating jobs, built once and then read.

Every job starts from the same few tables: the parsed catalogue, the train/holdout split
(written as two tables, partitioned by ``split``) and the tuned penalty curves. Each is written under the session's work folder the first time a job needs it and
read back from there afterwards, as a data team's scheduled pipeline would do. Within one
application a table is built once for each state of the input; changed input files or
``forget()`` make the next job rebuild (and overwrite) it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.columns import release_year, round_to_month
from ratewise.operators.joins import lookup_join
from ratewise.operators.split import repair_cold_start, stratified_sample, unseen_keys
from ratewise.session import dataset_folder, input_name, input_state, materialize, materialize_counted
from ratewise.sources.catalogue import latest_catalogue, parse_movie_lines
from ratewise.sources.history import rating_quarantine, valid_ratings
from ratewise.sources.tables import read_movie_lines, read_ratings

SPLIT_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genres", "split"]
FEATURE_COLUMNS = SPLIT_COLUMNS + ["release_year", "rated_month"]

_built: dict[tuple, str] = {}
_objects: dict[tuple, object] = {}


def forget() -> None:
    """Forget which tables were built, so the next job rebuilds them."""
    _built.clear()
    _objects.clear()


def _key(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """What a table was built for: changed input makes another key."""
    state = input_state(spark, data_dir, ["ratings", "movie_lines", "rating_lines"])
    return spark.sparkContext.applicationId, input_name(data_dir), state, name


def memo_object(spark: SparkSession, data_dir: str, name: str, make: Callable[[], object]) -> object:
    """``make()`` once per application and input, e.g. a fitted model whose tables are written."""
    key = _key(spark, data_dir, name)
    if key not in _objects:
        _objects[key] = make()
    return _objects[key]


def has_object(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether ``memo_object`` holds this object already."""
    return _key(spark, data_dir, name) in _objects


def _memo(spark: SparkSession, data_dir: str, name: str, build: Callable[[str], DataFrame]) -> DataFrame:
    key = _key(spark, data_dir, name)
    path = _built.get(key)
    if path is None:
        path = dataset_folder(spark, data_dir, name)
        build(path)
        _built[key] = path
    return spark.read.parquet(path)


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue: one row per film id, its last listing in the file."""

    def build(path: str) -> None:
        materialize(latest_catalogue(parse_movie_lines(read_movie_lines(spark, data_dir))), path)

    return _memo(spark, data_dir, "catalogue", build)


def write_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the quarantine table of history rows with an invalid rating."""

    def build(path: str) -> None:
        materialize(rating_quarantine(read_ratings(spark, data_dir)), path)

    return _memo(spark, data_dir, "rating_quarantine", build)


def split_rows(spark: SparkSession, data_dir: str, seed: int = 1, fraction: float = 0.1) -> DataFrame:
    """Valid ratings enriched with the catalogue, each with its split.

    Columns: the six data columns, ``split``, and the bookkeeping columns ``stratum``,
    ``in_sample`` (drawn into the raw holdout) and ``returned`` (why a drawn row went back
    to train), and ``release_year``, which is read once per film. Written partitioned by
    ``split``: the train and the holdout table.
    """

    def build(path: str) -> None:
        write_quarantine(spark, data_dir)
        valid = valid_ratings(read_ratings(spark, data_dir))
        cat = catalogue(spark, data_dir)
        flagged = split_valid_ratings(valid, seed=seed, fraction=fraction)
        unseen, n_unseen = materialize_counted(unseen_keys(flagged, ["user_id", "item_id"]), f"{path}_unseen")
        repaired = repair_cold_start(flagged, unseen, unseen_rows=n_unseen)
        films = cat.select("item_id", "title", "genres", release_year("title").alias("release_year"))
        enriched = lookup_join(repaired, films, ["item_id"], measure=True)
        out = enriched.select(*SPLIT_COLUMNS, "stratum", "in_sample", "returned", "release_year")
        materialize(out, path, partition_by=["split"])

    return _memo(spark, data_dir, f"split_seed{seed}_of{fraction}", build)


def split_valid_ratings(valid: DataFrame, seed: int = 1, fraction: float = 0.1) -> DataFrame:
    """Valid rating rows with ``stratum`` and ``in_sample``: the raw stratified holdout."""
    return stratified_sample(
        valid.select("user_id", "item_id", "rating", "ts"),
        label="rating",
        key_cols=["user_id", "item_id", "ts"],
        fraction=fraction,
        seed=seed,
    )


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split rows with release year and rating month (``ts`` to the nearest month), read from
    the split without a second copy of it."""
    rows = split_rows(spark, data_dir).select(*SPLIT_COLUMNS, "release_year")
    return rows.withColumn("rated_month", round_to_month("ts"))


def feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """``features`` written as tables of their own, partitioned by ``split``."""

    def build(path: str) -> None:
        materialize(features(spark, data_dir), path, partition_by=["split"])

    return _memo(spark, data_dir, "features", build)


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows of the split (six data columns)."""
    return split_rows(spark, data_dir).where(F.col("split") == "train").select(*SPLIT_COLUMNS[:6])


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir).where(F.col("split") == "train")


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir).where(F.col("split") == "holdout")


def memo_table(spark: SparkSession, data_dir: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Writes ``make()`` once per application and input under ``name`` and reads it back."""

    def build(path: str) -> None:
        materialize(make(), path)

    return _memo(spark, data_dir, name, build)
