"""The film catalogue: raw ``id::title::genres`` lines parsed into records.

The line format has no quoting, so a CSV reader is the wrong tool: a title starting with
a double quote would swallow the delimiter. Each line is split at its first two ``::``;
anything after the second stays in the genres field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import digits_to_long, release_year, split_labels


def parse_movie_lines(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per catalogue line: ``line_no, item_id, title, genres`` (and ``value``).

    One trailing carriage return is dropped and nothing else is trimmed. Missing fields
    are ''. The id text, with surrounding spaces removed, becomes a long when it is only
    ASCII digits and fits, else null, so blank and header lines keep a row with a null id.
    """
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    parts = F.split(text, "::", 3)
    fields = [
        F.col("line_no"),
        digits_to_long(F.trim(F.get(parts, 0))).alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    ]
    if keep_raw:
        fields.append(F.col("value"))
    return lines.select(*fields)


def latest_catalogue(parsed: DataFrame) -> DataFrame:
    """The catalogue proper: for each non-null item_id, its line with the greatest line_no.

    A film listed again further down the file supersedes the earlier listing.
    """
    latest = (
        parsed.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.max_by(F.struct("title", "genres"), "line_no").alias("rec"))
    )
    return latest.select("item_id", "rec.title", "rec.genres")


def catalogue_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot serve as a film record, with the first reason that applies.

    Reasons, in order: ``bad_id`` (no usable id, which covers blank and header lines),
    ``superseded`` (a later line has the same id), ``no_genres`` (empty genres field) and
    ``no_year`` (no ``(dddd)`` in the title).
    """
    parsed = parse_movie_lines(lines, keep_raw=True)
    last_line = (
        parsed.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.max("line_no").alias("last_line_no"))
    )
    flagged = parsed.join(last_line, "item_id", "left")
    reason = (
        F.when(F.col("item_id").isNull(), "bad_id")
        .when(F.col("line_no") < F.col("last_line_no"), "superseded")
        .when(F.col("genres") == "", "no_genres")
        .when(release_year("title").isNull(), "no_year")
    )
    return flagged.select("line_no", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def release_years(catalogue: DataFrame) -> DataFrame:
    """Release year of every catalogue film, read from its title."""
    return catalogue.select("item_id", "title", release_year("title").alias("release_year"))


def item_genre_labels(catalogue: DataFrame) -> DataFrame:
    """One row per film and genre label, with the label's 1-based place in the string."""
    return catalogue.select(
        "item_id", F.posexplode(split_labels("genres")).alias("pos", "genre")
    ).select("item_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")
