"""How listings changed over time, and what users saw when they asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import CONTENT_COLUMNS, counting_captures, dated_versions, valid_at, with_content
from ..profile import DEFAULT_PROFILE, SiteProfile
from ..session import new_run_folder, write_table
from ..sources.captures import read_table

VERSION_COLUMNS = ["version_no", "valid_from", "valid_to", "removed", *CONTENT_COLUMNS]


def listing_history(spark: SparkSession, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per version of every listing page: what it said, from when to
    when, and whether the listing was gone.

    Written as a table; the result reads it."""
    run = new_run_folder(spark, "history")
    counting = counting_captures(read_table(spark, folder, "detail_pages"), run, profile)
    versions = with_content(dated_versions(counting), spark.read.parquet(f"{run}/records"))
    write_table(versions.select("url", *VERSION_COLUMNS), f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def watchlist_as_of(spark: SparkSession, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each watchlist request with the version of the listing that was valid when
    it was made; captures made later change nothing but ``valid_to``."""
    history = listing_history(spark, folder, profile)
    requests = read_table(spark, folder, "watchlist").select("request_id", "url", "requested_at")
    numbered = valid_at(requests, history.select("url", "version_no", "valid_from"), "url", "requested_at")
    found = numbered.where("version_no IS NOT NULL").join(history, ["url", "version_no"])
    return found.unionByName(numbered.where("version_no IS NULL"), allowMissingColumns=True).select(
        "request_id", "url", "requested_at", *VERSION_COLUMNS)
