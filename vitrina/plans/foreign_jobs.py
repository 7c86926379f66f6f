"""The page reader run on web pages of other sites (``pages``: page_id, url,
html): headers, links and labels. These pages carry none of the listing
site's markers, and many have unclosed bold tags, so they stress the reader
with deep nesting and labels thousands of characters long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..operators.extract import extract_headers, extract_labels, extract_links
from ..sources.captures import read_table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages table, spread over at least one task per core: a small
    table can sit in one Parquet row group, i.e. one scan task. Large tables
    already scan in many tasks and are not reshuffled."""
    pages = read_table(spark, folder, "pages")
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        pages = pages.repartition(cores)
    return pages


def foreign_page_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, full_title, has_article) of every page."""
    headers = extract_headers(_pages(spark, folder))
    return headers.select("page_id", strip_text("full_title_raw").alias("full_title"), "has_article")


def foreign_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link of every page, resolved against the page's own URL."""
    return extract_links(_pages(spark, folder))


def foreign_page_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Label/value pairs of every page's first article; keys are never cut."""
    return extract_labels(_pages(spark, folder)).select(
        "page_id", F.col("key_pos").cast("int"), "key", "value")
