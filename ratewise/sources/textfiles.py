"""Readers for the raw ``::``-delimited text files, as delivered before any conversion.

* A ratings file holds ``user::film::rating::ts`` lines without a header.
* A catalogue file holds ``id::title::genres`` lines; a film listed again further down, or in a
  file whose name sorts later, supersedes the earlier listing, so the line position matters.

Both are read with ``spark.read.text`` (one row per line, split across tasks) and parsed
with the same column expressions as the Parquet line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.sources.deliveries import parsed_rating, unreadable_reason


def read_catalogue_file(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, value`` of the catalogue text file(s) at ``path``, for ``parse_movie_lines``.

    Lines are numbered from 1 through all files in the order of their names. A text file
    carries no line numbers, so each line's place within its block of the file is added to the
    number of lines in the blocks before it.
    """
    block = ["_file", "_start"]
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    # One row per block of a file, so the running total is over a small table.
    blocks = text.groupBy(*block).agg(F.count(F.lit(1)).alias("_lines"), F.min("_id").alias("_first"))
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return text.join(F.broadcast(blocks), block).select(
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"
    )


def read_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, item_id, rating, ts`` of the readable lines of the ratings text file(s).

    Ratings off the half-star scale stay; the history's own validation sets them aside.
    """
    lines = spark.read.text(path)
    return lines.where(unreadable_reason(F.col("value")).isNull()).select(*parsed_rating(F.col("value")))


def rating_file_rejects(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, value, reason`` of every line that ``read_rating_file`` leaves out."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "value")
    return lines.withColumn("reason", unreadable_reason(F.col("value"))).where("reason IS NOT NULL")
