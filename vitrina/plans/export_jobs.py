"""Export jobs: discovered columns, wide table, long form and the JSON Lines
and CSV sinks, each over a fresh crawl of the capture tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import export
from .crawl import DEFAULT_MAX_PAGES
from .listing_jobs import crawl

FULL_EXPORT_PAGES = 100


def discover_columns(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    run = crawl(spark, folder, max_pages)
    return export.discover_columns(run.listings, f"{run.folder}/columns")


def pivot_wide(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    run = crawl(spark, folder, max_pages)
    columns = export.discover_columns(run.listings, f"{run.folder}/columns")
    return export.pivot_wide(run.listings, columns)


def flat_projection(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    return export.flat_projection(crawl(spark, folder, max_pages).listings)


def sink_json(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Write the listings as JSON Lines into a fresh folder and read the
    lines back as (line_no, record)."""
    run = crawl(spark, folder, max_pages)
    out = export.write_json_lines(run.listings, f"{run.folder}/json")
    return export.read_json_lines(spark, out, f"{run.folder}/json_lines")


CSV_ROWS = T.StructType([T.StructField("row_no", T.LongType()),
                         T.StructField("cells", T.ArrayType(T.StringType()))])


def sink_csv(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Write the wide listings table as CSV into a fresh folder (nothing for
    no listings) and read the records back as (row_no, cells)."""
    run = crawl(spark, folder, max_pages)
    columns = export.discover_columns(run.listings, f"{run.folder}/columns_work")
    wide = export.pivot_wide(run.listings, columns)
    out = f"{run.folder}/csv"
    if not export.write_csv(wide, columns, out):
        return spark.createDataFrame([], CSV_ROWS)
    return export.read_csv_records(spark, out, f"{run.folder}/csv_rows", columns.count())


def full_export_run(spark: SparkSession, folder: str, max_pages: int | None = FULL_EXPORT_PAGES,
                    out: str | None = None) -> DataFrame:
    """Crawl up to 100 pages, then write JSON Lines, CSV and the wide table
    from that one result. One row: n_listings, n_columns, stop_page.
    Re-running into the same ``out`` replaces the earlier output."""
    run = crawl(spark, folder, max_pages, until="rejects")
    out = out or f"{run.folder}/export"
    result = export.export_run(run.listings, out)
    counts = run.listings.agg(F.count(F.lit(1)).alias("n_listings"))
    n_columns = result["columns"].agg(F.count(F.lit(1))).scalar()
    return counts.select("n_listings", n_columns.alias("n_columns"),
                         run.stop_page().cast("long").alias("stop_page"))


def site_export_run(spark: SparkSession, folder: str) -> DataFrame:
    """The export run over every offset the index captures reach."""
    return full_export_run(spark, folder, max_pages=None)
