"""Listing-page records: parsing standing captures and deciding which pages
yield a record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..profile import DEFAULT_PROFILE, SiteProfile
from .extract import extract_details

RECORD_COLUMNS = [
    "listing_code", "full_title", "has_article", "attributes", "description",
    "contact_name", "date", "images", "ajax_data",
]


def parse_details(standing: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse standing listing-page captures (url, status, fetched_at, usable,
    body) into one record per url.

    Text fields are stripped; ``yields`` says whether the page gives a
    listing: the capture is usable and parsed, the page has an article, a
    listing code or a title, and neither the contact block nor a gallery link
    breaks it."""
    raw = extract_details(standing, profile, keep=("status", "fetched_at", "usable"))
    return raw.select(
        "url", "usable", "status", "fetched_at",
        F.coalesce(F.col("parse_error"), F.lit(False)).alias("parse_error"),
        strip_text("listing_code_raw").alias("listing_code"),
        strip_text("full_title_raw").alias("full_title"),
        "has_article", "attributes",
        strip_text("description_raw").alias("description"),
        strip_text("contact_raw").alias("contact_name"),
        F.coalesce(F.col("contact_error"), F.lit(False)).alias("contact_error"),
        strip_text("date_raw").alias("date"),
        "images", "gallery_hrefs",
        F.coalesce(F.col("gallery_error"), F.lit(False)).alias("gallery_error"),
        F.col("token").alias("ajax_data"),
    ).withColumn("yields", yields_record())


def yields_record():
    return (F.col("usable") & ~F.col("parse_error")
            & (F.coalesce(F.col("has_article"), F.lit(False))
               | F.col("listing_code").isNotNull() | F.col("full_title").isNotNull())
            & ~F.col("contact_error") & ~F.col("gallery_error"))


def detail_reject_reason():
    """Why a requested url gives no record (null when it does); expects the
    parsed columns, with ``usable`` null for a url that has no capture."""
    return (F.when(F.col("usable").isNull(), F.lit("no capture"))
            .when(~F.col("usable") & F.col("status").isNull(), F.lit("no response"))
            .when(~F.col("usable") & (F.col("status") >= 400),
                  F.concat(F.lit("status "), F.col("status").cast("string")))
            .when(~F.col("usable"), F.lit("no body"))
            .when(F.col("parse_error"), F.lit("markup rejected"))
            .when(F.col("contact_error"), F.lit("element after the contact icon"))
            .when(F.col("gallery_error"), F.lit("gallery link has a malformed host"))
            .when(~F.col("yields"), F.lit("page yields no record")))


def token_due():
    """A lookup is due when the page's token id is non-null and non-empty."""
    return F.col("ajax_data.id").isNotNull() & (F.col("ajax_data.id") != F.lit(""))


def detail_records(parsed: DataFrame) -> DataFrame:
    """The public record of every url: pages that break (contact element,
    malformed gallery link) and unusable captures keep only url and usable."""
    ok = F.col("usable") & ~F.col("parse_error") & ~F.col("contact_error") & ~F.col("gallery_error")
    return parsed.select(
        "url", "usable",
        *[F.when(ok, F.col(c)).alias(c) for c in RECORD_COLUMNS],
    )
