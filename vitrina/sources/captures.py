"""Captured HTTP responses: fixed-schema readers and the standing-capture rule.

A crawler's capture log may hold several rows per request (retries,
re-fetches, rows written twice) in any order. For every request key one
capture *stands* for the request:

1. the latest ``fetched_at``;
2. among captures tied on it, a usable one before a failed one;
3. then the greatest body, then the greatest status (nulls lowest);
4. for lookups, then the greatest content type.

The rule is a ``max`` over a struct in exactly that order, so Spark computes
it as an aggregation with a map-side partial step: repeated captures of one
key (a pinned listing can hold a tenth of all rows) collapse inside each map
task before the shuffle, and no key is ever gathered whole in one place.

A capture is *usable* when its status is non-null and below 400 and its
body is non-null; a lookup must also be declared ``application/json``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import media_type

INDEX_PAGES_SCHEMA = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

DETAIL_PAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

LOOKUPS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("t", T.StringType()),
    T.StructField("h", T.StringType()),
    T.StructField("rf", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "index_pages": INDEX_PAGES_SCHEMA,
    "detail_pages": DETAIL_PAGES_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "pages": PAGES_SCHEMA,
}

TOKEN_COLUMNS = ["id", "t", "h", "rf"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass
class Captures:
    """The three capture logs of one crawl."""

    index_pages: DataFrame
    detail_pages: DataFrame
    lookups: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Captures":
        return cls(
            read_table(spark, folder, "index_pages"),
            read_table(spark, folder, "detail_pages"),
            read_table(spark, folder, "lookups"),
        )


def usable_response(status: Column, body: Column) -> Column:
    return status.isNotNull() & (status < 400) & body.isNotNull()


def usable_lookup(status: Column, body: Column, content_type: Column) -> Column:
    return (usable_response(status, body) & content_type.isNotNull()
            & (media_type(content_type) == "application/json"))


def plan_pages(spark: SparkSession, max_pages: int, stride: int, first_page: int = 0) -> DataFrame:
    """One row per planned page: ``page_no`` first_page..max_pages-1 and its offset."""
    return spark.range(first_page, max_pages).select(
        F.col("id").alias("page_no"), (F.col("id") * stride).alias("start"))


def standing_index_pages(index_pages: DataFrame, plan: DataFrame, max_pages: int, stride: int,
                         first_page: int = 0) -> DataFrame:
    """The standing capture of every planned page (left-joined to the plan).

    Captures of unplanned offsets are filtered at the scan (the offset range
    reaches the Parquet reader as a pushed filter)."""
    captures = index_pages.where(
        (F.col("start") >= F.lit(first_page * stride)) & (F.col("start") < F.lit(max_pages * stride))
        & (F.col("start") % stride == 0))
    ranked = captures.groupBy("start").agg(F.max(F.struct(
        F.col("fetched_at"),
        usable_response(F.col("status"), F.col("body")).alias("usable"),
        F.col("body"),
        F.col("status"),
    )).alias("s"))
    joined = plan.join(ranked, "start", "left")
    return joined.select(
        "page_no", "start",
        F.col("s.status").alias("status"),
        F.col("s.fetched_at").alias("fetched_at"),
        F.coalesce(F.col("s.usable"), F.lit(False)).alias("usable"),
        F.when(F.col("s.usable"), F.col("s.body")).alias("body"),
    )


def standing_detail_pages(detail_pages: DataFrame) -> DataFrame:
    """The standing capture of every distinct URL (compared exactly)."""
    return standing_captures(detail_pages, "url")


def standing_captures(pages: DataFrame, key: str) -> DataFrame:
    """The standing capture of every distinct key of an index- or listing-page log."""
    ranked = pages.groupBy(key).agg(F.max(F.struct(
        F.col("fetched_at"),
        usable_response(F.col("status"), F.col("body")).alias("usable"),
        F.col("body"),
        F.col("status"),
    )).alias("s"))
    return ranked.select(
        key,
        F.col("s.status").alias("status"),
        F.col("s.fetched_at").alias("fetched_at"),
        F.col("s.usable").alias("usable"),
        F.when(F.col("s.usable"), F.col("s.body")).alias("body"),
    )


def standing_lookups(lookups: DataFrame) -> DataFrame:
    """The standing capture of every distinct token (id, t, h, rf); a null
    member groups only with a null member."""
    ranked = lookups.groupBy(*TOKEN_COLUMNS).agg(F.max(F.struct(
        F.col("fetched_at"),
        usable_lookup(F.col("status"), F.col("body"), F.col("content_type")).alias("usable"),
        F.col("body"),
        F.col("status"),
        F.col("content_type"),
    )).alias("s"))
    return ranked.select(
        *TOKEN_COLUMNS,
        F.col("s.status").alias("status"),
        F.col("s.content_type").alias("content_type"),
        F.col("s.fetched_at").alias("fetched_at"),
        F.col("s.usable").alias("usable"),
        F.when(F.col("s.usable"), F.col("s.body")).alias("body"),
        F.col("s.body").isNotNull().alias("has_body"),
    )


def reference_sql(name: str) -> str:
    """DuckDB SQL stating a scan's result over the capture tables registered
    as views; used to test the scans."""
    import os

    with open(os.path.join(os.path.dirname(__file__), name + ".sql"), encoding="utf-8") as f:
        return f.read()
