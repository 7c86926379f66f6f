"""Dated versions of listing pages, and the version that was valid at a given
time.

One URL can hold a large share of all captures and requests. Whatever depends on
the order in time therefore runs in two steps: first within each hour of a URL,
which splits a hot URL over many tasks, then over the rows that the hours leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..profile import DEFAULT_PROFILE, SiteProfile
from ..session import write_table
from ..sources.captures import usable_response
from .details import parse_details

CONTENT_COLUMNS = ["listing_code", "full_title", "attributes", "description", "contact_name", "date", "images"]
# The status of a listing that was taken down.
REMOVED = 404


def fingerprint(*columns: str) -> Column:
    """A 128-bit digest of the columns' values that keeps null apart from empty."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def parse_bodies(captures: DataFrame, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse each distinct usable body of ``captures`` (body_key, usable, body)
    once; one row per body_key, written to ``folder``.

    A crawl fetches an unchanged page again and again: copies collapse before
    the shuffle, and the page reader sees one of them."""
    bodies = captures.where("usable").groupBy("body_key").agg(F.first("body").alias("body"))
    pages = bodies.select(F.col("body_key").alias("url"), F.lit(200).alias("status"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                          F.lit(True).alias("usable"), "body")
    write_table(parse_details(pages, profile).withColumnRenamed("url", "body_key"), folder)
    return captures.sparkSession.read.parquet(folder)


def counting_captures(detail_pages: DataFrame, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The captures that say what a listing was like: (url, fetched_at, removed,
    body_key, content_key), at most one per URL and time.

    Captures of one time count as one, chosen like a standing capture. One with
    status 404 says that the listing was removed; a usable one counts if its page
    yields a record; others, such as a server error, say nothing."""
    spark = detail_pages.sparkSession
    chosen = detail_pages.groupBy("url", "fetched_at").agg(F.max(F.struct(
        usable_response(F.col("status"), F.col("body")).alias("usable"), "body", "status")).alias("s"))
    keyed = chosen.select("url", "fetched_at", F.col("s.usable").alias("usable"), F.col("s.status").alias("status"),
                          F.when(F.col("s.usable"), F.md5("s.body")).alias("body_key"), F.when(F.col("s.usable"), F.col("s.body")).alias("body"))
    write_table(keyed.where(F.col("usable") | (F.col("status") == REMOVED)), f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    records = parse_bodies(captures, f"{folder}/records", profile).where("yields")
    contents = records.select("body_key", fingerprint(*CONTENT_COLUMNS).alias("content_key"))
    narrow = captures.select("url", "fetched_at", "body_key")
    return (narrow.where("body_key IS NOT NULL").join(contents, "body_key").select("url", "fetched_at", F.lit(False).alias("removed"), "body_key", "content_key")
            .unionByName(narrow.where("body_key IS NULL").select("url", "fetched_at", F.lit(True).alias("removed"), "body_key", F.lit("").alias("content_key"))))


def changes(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """The rows whose ``value`` differs from that of the row before, per ``key``
    in order of ``at``; the first row of a key always counts."""
    hour = F.date_trunc("hour", at)

    def changed(part: DataFrame, *keys: str | Column) -> DataFrame:
        before = F.lag(value).over(Window.partitionBy(*keys).orderBy(at))
        return part.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col(value))).drop("_before")

    return changed(changed(rows, key, hour), key)


def dated_versions(counting: DataFrame) -> DataFrame:
    """Runs of equal captures as versions: (url, version_no, valid_from, valid_to,
    removed, body_key)."""
    order = Window.partitionBy("url").orderBy("fetched_at")
    return changes(counting, "url", "fetched_at", "content_key").select(
        "url", F.row_number().over(order).alias("version_no"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"), "removed", "body_key")


def with_content(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Versions with the content of their page; null for removed listings."""
    content = records.select("body_key", *[F.coalesce(c, F.array().cast(records.schema[c].dataType)).alias(c) if c == "attributes" else c
                                           for c in CONTENT_COLUMNS])
    shown = versions.where("NOT removed").join(content, "body_key").drop("body_key")
    gone = versions.where("removed").drop("body_key")
    return shown.unionByName(gone, allowMissingColumns=True)


def valid_at(requests: DataFrame, versions: DataFrame, key: str, at: str, number: str = "version_no",
             since: str = "valid_from") -> DataFrame:
    """``requests`` with the ``number`` of the last version that began at or before
    ``at``, per ``key``; null without one. Numbers must rise with time.

    Requests and versions are put in one order within each hour of a key. An
    hour's requests before its first version take the last version of the hours
    before, which is looked up in a table of one row per key and hour."""
    hour = F.date_trunc("hour", "_at")
    began = versions.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.col(number).alias("_no"), F.lit(0).alias("_asks"))
    asked = requests.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(None).cast(versions.schema[number].dataType).alias("_no"),
                            F.lit(1).alias("_asks"), F.struct(*requests.columns).alias("_row"))
    events = began.unionByName(asked, allowMissingColumns=True).withColumn("_hour", hour)
    within = Window.partitionBy("_key", "_hour").orderBy("_at", "_asks")
    here = events.withColumn("_here", F.last("_no", ignorenulls=True).over(within)).where("_asks = 1")
    hours = events.groupBy("_key", "_hour").agg(F.max("_no").alias("_no"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("_key", "_hour", F.max("_no").over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    found = here.join(carried, ["_key", "_hour"], "left")
    return found.select("_row.*", F.coalesce("_here", "_carried").alias(number))
