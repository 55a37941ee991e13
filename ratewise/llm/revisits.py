"""Resolves "not modified" revisits in web captures to the response they refer to.

A revisit says that a page had not changed, so it holds headers but no content. It is matched
as of its time: with the latest earlier full response of the same canonical URL. Where both
name an ETag or a Last-Modified time, these must agree. The resolved record has the content
and headers of the response, updated with the headers that a 304 answer may carry.

The as-of join works on narrow rows in two steps, by URL and hour and then over the hours of
a URL, so that a page captured very often is not sorted in one task.

Defined results (``outcome``): ``resolved``; ``no response`` if there is none earlier or the
URL or time is null; ``changed`` if a validator differs. Responses of the same instant are not
earlier; of several at one time the one with the largest id counts. A revisit that is repeated
gives a row each time; of responses that repeat an id one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import materialize, scratch_folder

# Headers that a 304 answer may update; all others describe content that it does not have.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, campaign parameters and final
    slash, its host in lower case, its parameters in order and escapes only for separators."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"(?<=[?&])utm_[^&]*(&|$)", "")
    path = F.regexp_replace(path, r"/?[?&]*$", "")
    for code in ("2b", "2f", "3d", "3f"):
        path = F.when(F.contains(path, F.lit("%")), F.replace(path, F.lit(f"%{code}"), F.lit(f"%{code.upper()}"))).otherwise(path)
    # Escapes that keep a separator from being one stay; broken ones leave the path as it is.
    kept = F.regexp_replace(F.regexp_replace(path, r"%(2[356BF]|3[DF])", "%25$1"), r"\+", "%2B")
    path = F.when(F.contains(path, F.lit("%")), F.coalesce(F.try_url_decode(kept), path)).otherwise(path)
    parameters = F.array_join(F.array_sort(F.split(F.regexp_extract(path, r"\?(.*)$", 1), "&")), "&")
    in_order = F.concat(F.regexp_extract(path, r"^[^?]*", 0), F.lit("?"), parameters)
    return F.concat(host, F.when(F.contains(path, F.lit("&")) & F.contains(path, F.lit("?")), in_order).otherwise(path))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``id, url, at, outcome, response_id, headers, content``.

    ``captures`` has ``id, url, at`` (timestamp), ``status`` (304 marks a revisit, 200 a full
    response), ``headers`` (map, names in lower case) and ``content``.
    """
    folder = scratch_folder(captures.sparkSession, "revisits")
    narrow = captures.select(
        "id",
        canonical_url(F.col("url")).alias("key"),
        F.unix_micros("at").alias("time"),
        F.date_trunc("hour", "at").alias("hour"),
        F.col("status") == 304,
        F.when(F.col("status") == 200, F.struct(F.unix_micros("at").alias("time"), "id")).alias("full"),
    ).toDF("id", "key", "time", "hour", "revisit", "full")
    narrow = materialize(narrow.where("(revisit OR full IS NOT NULL) AND key IS NOT NULL AND time IS NOT NULL"), f"{folder}/narrow")

    hours = Window.partitionBy("key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = narrow.groupBy("key", "hour").agg(F.max("full").alias("last")).select(
        "key", "hour", F.max("last").over(hours).alias("carried")
    )
    within = Window.partitionBy("key", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    matched = (
        narrow.withColumn("latest", F.max("full").over(within))
        .where("revisit")
        .join(carried, ["key", "hour"])
        .select("id", F.coalesce("latest", "carried")["id"].alias("response_id"))
        .dropDuplicates(["id"])
    )

    responses = captures.where("status = 200").select(
        F.col("id").alias("response_id"), F.col("headers").alias("full_headers"), F.col("content").alias("full_content")
    ).dropDuplicates(["response_id"])
    revisits = captures.where("status = 304").select("id", "url", "at", "headers")
    joined = revisits.join(matched, "id", "left").join(responses, "response_id", "left")

    def differs(name: str) -> Column:
        # A weak validator matches the strong one of the same value.
        own, other = (F.regexp_replace(F.col(c)[name], "^W/", "") for c in ("headers", "full_headers"))
        return F.coalesce(own != other, F.lit(False))

    outcome = (
        F.when(F.col("response_id").isNull(), "no response")
        .when(differs("etag") | differs("last-modified"), "changed")
        .otherwise("resolved")
    )
    none = F.create_map().cast("map<string,string>")
    update = F.map_filter(F.coalesce("headers", none), lambda k, v: k.isin(PERMITTED))
    kept = F.map_filter(F.coalesce("full_headers", none), lambda k, v: ~F.map_contains_key(update, k))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "id",
        "url",
        "at",
        "outcome",
        F.when(resolved, F.col("response_id")).alias("response_id"),
        F.when(resolved, F.map_concat(kept, update)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("full_content")).alias("content"),
    )
