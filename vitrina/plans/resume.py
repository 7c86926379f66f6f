"""The full crawl as a restartable batch job that commits page by page.

The captures are read once: the crawl's tables are prepared in the state folder,
each kept from the moment it is finished, and the listings and rejects are laid
out by page. A page is committed by one line of a log, its number in a fixed
width: a line that a stop cut short is no commit. The lines follow page order and
cost no Spark job or file each, so a site may have millions of pages. The committed
tables are the prepared rows up to the last such page. A restart goes on with the
first table that is missing or the first page that is not committed; after the last
page it changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import LISTING_COLUMNS
from ..profile import DEFAULT_PROFILE, SiteProfile
from ..session import append_lines, new_run_folder, path_exists, write_table
from ..sources.captures import Captures
from .crawl import DEFAULT_MAX_PAGES, run_crawl

_DIGITS = 12
_COMMITTED = ("listings", "rejects")


class ResumableCrawl:
    """``max_pages=None`` plans every offset the captures reach."""

    def __init__(self, spark: SparkSession, source: str, state: str, max_pages: int | None = DEFAULT_MAX_PAGES,
                 profile: SiteProfile = DEFAULT_PROFILE):
        self.spark = spark
        self.source = source
        self.state = state.rstrip("/")
        self.profile = profile
        self.max_pages = max_pages
        self.prepared = f"{self.state}/prepared-{'all' if max_pages is None else max_pages}"

    def commit_log(self) -> DataFrame:
        """(page_no): one row per commit."""
        log = f"{self.prepared}/commit-log"
        if not path_exists(self.spark, log):
            return self.spark.range(0).toDF("page_no")
        lines = self.spark.read.text(log).where(F.length("value") == _DIGITS)
        return lines.select(F.col("value").cast("long").alias("page_no"))

    def commits(self) -> list[int]:
        """The committed pages, in order."""
        return [row.page_no for row in self.commit_log().orderBy("page_no").collect()]

    def last_committed_page(self) -> int | None:
        return self.commit_log().agg(F.max("page_no")).first()[0]

    def _prepare(self) -> int:
        """Prepare the tables to commit from; returns the last page to commit
        (-1 without any), which is the first empty one if there is one."""
        plan = f"{self.prepared}/plan"
        if not path_exists(self.spark, f"{plan}/_SUCCESS"):
            crawl = run_crawl(self.spark, Captures.read(self.spark, self.source), f"{self.prepared}/crawl",
                              max_pages=self.max_pages, profile=self.profile, resume=True)
            for name in _COMMITTED:
                by_page = crawl.table(name).repartitionByRange("page_no").sortWithinPartitions("page_no")
                write_table(by_page, f"{self.prepared}/{name}")
            stop = F.min(F.when(F.col("empty"), F.col("page_no")))
            write_table(crawl.pages.agg(F.coalesce(stop, F.lit(crawl.max_pages - 1)).cast("long").alias("last_page")), plan)
        return self.spark.read.parquet(plan).first()[0]

    def run(self, stop_after_commits: int | None = None) -> None:
        """Commit the remaining pages (at most ``stop_after_commits``, as an
        outside stop would)."""
        end = self._prepare()
        last = self.last_committed_page()
        first = 0 if last is None else last + 1
        until = end + 1 if stop_after_commits is None else min(end + 1, first + stop_after_commits)
        if first < until:
            append_lines(self.spark, f"{self.prepared}/commit-log/{first:0{_DIGITS}d}-{uuid.uuid4().hex[:8]}",
                         (f"{page:0{_DIGITS}d}" for page in range(first, until)))

    def _committed(self, name: str) -> DataFrame:
        last = self.last_committed_page()
        return self.spark.read.parquet(f"{self.prepared}/{name}").where(F.col("page_no") <= F.lit(-1 if last is None else last))

    def listings(self) -> DataFrame:
        return self._committed("listings")

    def rejects(self) -> DataFrame:
        return self._committed("rejects").drop("page_no")


def listings_resume(spark: SparkSession, folder: str, max_pages: int | None = DEFAULT_MAX_PAGES) -> DataFrame:
    """Run the restartable crawl to the end in a fresh state folder and
    return its committed listings."""
    job = ResumableCrawl(spark, folder, new_run_folder(spark, "resumable"), max_pages)
    job.run()
    return job.listings().select(*LISTING_COLUMNS)


def site_listings_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The restartable crawl over every offset the index captures reach."""
    return listings_resume(spark, folder, max_pages=None)
