"""Jobs over single capture tables: scans, card fields and listing-page
records. Each takes the folder holding the capture tables and returns a
DataFrame; the heavy ones write their table into the shared folder first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cards import card_fields as clean_card_fields
from ..operators.cards import is_linked
from ..operators.details import RECORD_COLUMNS, detail_records as public_records
from ..operators.details import parse_details, token_due
from ..operators.enrich import decoded_lookups, join_phone
from ..operators.extract import extract_card_links
from ..operators.extract import extract_cards as card_pass
from ..plans.crawl import DEFAULT_MAX_PAGES, resolve_max_pages
from ..profile import DEFAULT_PROFILE, SiteProfile
from ..functions.urls import resolve_url
from ..session import filter_then_reduce, new_run_folder, write_table
from ..sources.captures import (
    TOKEN_COLUMNS,
    Captures,
    plan_pages,
    read_table,
    standing_captures,
    standing_detail_pages,
    standing_index_pages,
    standing_lookups,
    usable_lookup,
    usable_response,
)


# -- scans ------------------------------------------------------------------

# DuckDB SQL stating page_plan's result for the default profile (every
# captured offset planned), over the capture tables registered as views.
PAGE_PLAN_SQL = """
WITH plan AS (
    SELECT CAST(i AS BIGINT) AS page_no, CAST(i * 4 AS BIGINT) AS start
    FROM (SELECT unnest(range(0, coalesce((SELECT max(start) FROM index_pages) // 4 + 1, 0))) AS i)
)
SELECT p.page_no, p.start, 'https://listings.example/homelist/?start=' || CAST(p.start AS VARCHAR) AS url,
       count(c.start) AS n_captures
FROM plan p LEFT JOIN index_pages c ON c.start = p.start
GROUP BY p.page_no, p.start
"""


def page_plan(spark: SparkSession, folder: str, max_pages: int | None = None,
              profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The crawl's request plan: one row per planned page with its offset,
    its index URL and how many captured responses that offset has.

    ``max_pages=None`` plans every offset the index captures reach. The
    capture counts are a partial aggregation over the offset column alone,
    then a join to the plan on the offset."""
    captures = Captures.read(spark, folder)
    pages = resolve_max_pages(captures, max_pages, profile.stride)
    plan = plan_pages(spark, pages, profile.stride)
    counts = (captures.index_pages.select("start")
              .where((F.col("start") >= 0) & (F.col("start") < F.lit(pages * profile.stride)))
              .groupBy("start").agg(F.count(F.lit(1)).alias("n_captures")))
    url = F.concat(F.lit(f"{profile.base_url}/homelist/?start="), F.col("start").cast("string"))
    return plan.join(counts, "start", "left").select(
        "page_no", "start", url.alias("url"),
        F.coalesce(F.col("n_captures"), F.lit(0)).cast("long").alias("n_captures"))


# DuckDB SQL stating capture_coverage's result over the capture tables
# registered as views.
CAPTURE_COVERAGE_SQL = """
WITH marked AS (
  SELECT 'index_pages' AS capture_table, CAST(start AS VARCHAR) AS key, fetched_at,
         (status IS NOT NULL AND status < 400 AND body IS NOT NULL) AS usable
  FROM index_pages
  UNION ALL
  SELECT 'detail_pages', url, fetched_at, (status IS NOT NULL AND status < 400 AND body IS NOT NULL)
  FROM detail_pages
  UNION ALL
  SELECT 'lookups', CAST(to_json(struct_pack(id := id, t := t, h := h, rf := rf)) AS VARCHAR), fetched_at,
         (status IS NOT NULL AND status < 400 AND body IS NOT NULL AND content_type IS NOT NULL
          AND lower(trim(split_part(content_type, ';', 1), E' \t')) = 'application/json')
  FROM lookups
), per_key AS (
  SELECT capture_table, key, count(*) AS n_captures, max(fetched_at) AS standing_fetched_at,
         max(CASE WHEN usable THEN fetched_at END) AS last_usable_at
  FROM marked GROUP BY capture_table, key
)
SELECT capture_table, key, n_captures, standing_fetched_at, last_usable_at,
       last_usable_at IS NOT NULL AS regressed
FROM per_key
WHERE last_usable_at IS NULL OR last_usable_at < standing_fetched_at
"""


def capture_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Request keys of the three capture tables whose standing capture is a
    failure, to plan re-fetches: how many captures the key has, when the
    standing one was taken, and the last usable capture, if any
    (``regressed``: an earlier capture had succeeded).

    Only (fetched_at, usable) decides whether the standing capture is usable,
    so each table is one hash aggregation with fixed-width buffers (two
    maxima and a count) and a
    map-side partial step; bodies are tested for null at the scan and never
    shuffled. Lookup keys are the token as JSON with nulls kept, so a null
    member stays apart from an empty one."""
    index = read_table(spark, folder, "index_pages")
    detail = read_table(spark, folder, "detail_pages")
    lookups = read_table(spark, folder, "lookups")
    token = F.to_json(F.struct(*[F.col(c) for c in TOKEN_COLUMNS]), {"ignoreNullFields": "false"})
    marked = [
        index.select(F.lit("index_pages").alias("capture_table"), F.col("start").cast("string").alias("key"),
                     "fetched_at", usable_response(F.col("status"), F.col("body")).alias("usable")),
        detail.select(F.lit("detail_pages"), F.col("url"), "fetched_at",
                      usable_response(F.col("status"), F.col("body"))),
        lookups.select(F.lit("lookups"), token, "fetched_at",
                       usable_lookup(F.col("status"), F.col("body"), F.col("content_type"))),
    ]
    out = []
    for part in marked:
        part = part.toDF("capture_table", "key", "fetched_at", "usable")
        per_key = part.groupBy("capture_table", "key").agg(
            F.count(F.lit(1)).alias("n_captures"),
            F.max("fetched_at").alias("standing_fetched_at"),
            F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_usable_at"))
        # The standing capture is usable exactly when a usable capture is among the latest.
        failed = F.col("last_usable_at").isNull() | (F.col("last_usable_at") < F.col("standing_fetched_at"))
        out.append(per_key.where(failed).select(
            "capture_table", "key", "n_captures", "standing_fetched_at", "last_usable_at",
            F.col("last_usable_at").isNotNull().alias("regressed")))
    return out[0].unionByName(out[1]).unionByName(out[2])


def scan_index_pages(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES,
                     profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The standing index capture of every planned page and whether it is usable."""
    return standing_pages_of(read_table(spark, folder, "index_pages"), max_pages, profile)


def standing_pages_of(index_pages: DataFrame, max_pages: int, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    plan = plan_pages(index_pages.sparkSession, max_pages, profile.stride)
    pages = standing_index_pages(index_pages, plan, max_pages, profile.stride)
    return pages.select("page_no", "start", "status", "fetched_at", "usable", "body")


def scan_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The standing capture of every distinct listing-page URL."""
    return standing_detail_pages(read_table(spark, folder, "detail_pages"))


def scan_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The standing capture of every distinct phone token."""
    return standing_lookups(read_table(spark, folder, "lookups")).drop("has_body")


def decode_phone(spark: SparkSession, folder: str) -> DataFrame:
    """The phone of every usable standing lookup (null unless ok equals 1)."""
    decoded = decoded_lookups(standing_lookups(read_table(spark, folder, "lookups")))
    return decoded.where(F.col("usable")).select(*TOKEN_COLUMNS, "phone")


# -- index pages --------------------------------------------------------------


def raw_cards(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES,
              profile: SiteProfile = DEFAULT_PROFILE, with_html: bool = False) -> DataFrame:
    return raw_cards_of(read_table(spark, folder, "index_pages"), max_pages, profile, with_html)


def raw_cards_of(index_pages: DataFrame, max_pages: int, profile: SiteProfile = DEFAULT_PROFILE,
                 with_html: bool = False) -> DataFrame:
    """Cards of the fetched planned pages of an index capture log."""
    pages = standing_pages_of(index_pages, max_pages, profile).where(F.col("usable"))
    return card_pass(pages.select("page_no", "body"), profile, with_html=with_html)


def extract_cards(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Every card div of every fetched planned page, before any filtering."""
    return raw_cards(spark, folder, max_pages, with_html=True).select("page_no", "card_pos", "card_html")


def card_fields(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Link, id, title, category, price and thumbnail of every card."""
    return clean_card_fields(raw_cards(spark, folder, max_pages)).select(
        "page_no", "card_pos", "href", "url", "listing_id", "title", "category", "price", "image_url")


def clean_text(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Card texts stripped of Unicode whitespace; category newlines flattened."""
    return clean_card_fields(raw_cards(spark, folder, max_pages)).select(
        "page_no", "card_pos", "title", "category", "price")


def filter_linked_cards(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Cards with a link the crawler can follow."""
    cards = clean_card_fields(raw_cards(spark, folder, max_pages))
    return cards.where(is_linked()).select("page_no", "card_pos", "url")


def card_index(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Every card of the planned pages whose link resolves, with its cleaned
    fields; no listing-page join and no stop."""
    return card_index_of(read_table(spark, folder, "index_pages"), max_pages)


def card_index_of(index_pages: DataFrame, max_pages: int, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    cards = clean_card_fields(raw_cards_of(index_pages, max_pages, profile))
    return cards.where(F.col("url").isNotNull()).select(
        "page_no", "card_pos", "listing_id", "url", "title", "category", "price")


def derive_listing_id(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The listing id of every distinct resolved card URL."""
    cards = clean_card_fields(raw_cards(spark, folder, max_pages))
    return cards.where(F.col("url").isNotNull()).select("url", "listing_id").distinct()


# -- listing pages --------------------------------------------------------------


def parsed_site_details(spark: SparkSession, folder: str, out: str | None = None,
                        profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse the standing capture of every listing-page URL once and write the
    parsed table; returns it read back."""
    out = out or new_run_folder(spark, "details") + "/parsed"
    standing = standing_detail_pages(read_table(spark, folder, "detail_pages"))
    write_table(parse_details(standing, profile), out)
    return spark.read.parquet(out)


def detail_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per listing-page URL from its standing capture."""
    return public_records(parsed_site_details(spark, folder))


def _usable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("usable"))


def detail_header(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(parsed_site_details(spark, folder)).select("url", "listing_code", "full_title")


def detail_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """(url, key_pos, key, value): labels of the first article, first
    position and last value per key."""
    parsed = _usable(parsed_site_details(spark, folder)).where(F.col("has_article"))
    return parsed.select("url", F.posexplode("attributes").alias("key_pos", "pair")).select(
        "url", F.col("key_pos").cast("int"), "pair.key", "pair.value")


def detail_description_date(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(parsed_site_details(spark, folder)).select("url", "description", "date")


def detail_contact(spark: SparkSession, folder: str) -> DataFrame:
    return _usable(parsed_site_details(spark, folder)).select("url", "contact_name", "contact_error")


def detail_images(spark: SparkSession, folder: str) -> DataFrame:
    """(url, image_pos, image_url) of pages with an article and no broken
    gallery link."""
    parsed = _usable(parsed_site_details(spark, folder)).where(
        F.col("has_article") & ~F.col("gallery_error"))
    return parsed.select("url", F.posexplode("images").alias("image_pos", "image_url")).select(
        "url", F.col("image_pos").cast("int"), "image_url")


def detail_token(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _usable(parsed_site_details(spark, folder))
    return parsed.select("url", F.col("ajax_data").isNotNull().alias("has_token"),
                         *[F.col("ajax_data")[c].alias(c) for c in TOKEN_COLUMNS])


def filter_usable_details(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_site_details(spark, folder).where(F.col("yields")).select("url")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup each yielding page with a non-empty token id calls for."""
    parsed = parsed_site_details(spark, folder).where(F.col("yields") & token_due())
    return parsed.select("url", F.lit("telshow").alias("act"),
                         *[F.col("ajax_data")[c].alias(c) for c in TOKEN_COLUMNS])


def resolve_urls(spark: SparkSession, folder: str, max_pages: int = DEFAULT_MAX_PAGES,
                 profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(source, href, resolved) for every distinct card link of the planned
    pages and gallery link of the site's listing pages, resolved against the
    site base (null when the host is malformed)."""
    cards = raw_cards(spark, folder, max_pages, profile).where(F.col("href").isNotNull()).select(
        F.lit("card").alias("source"), "href")
    parsed = _usable(parsed_site_details(spark, folder, profile=profile)).where(F.col("has_article"))
    gallery = parsed.select(F.lit("gallery").alias("source"), F.explode("gallery_hrefs").alias("href"))
    links = cards.unionByName(gallery).distinct()
    return links.select("source", "href", resolve_url(F.lit(profile.base_url), F.col("href")).alias("resolved"))


def attribute_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per label key across the site: pages having it and distinct values."""
    parsed = _usable(parsed_site_details(spark, folder)).where(F.col("has_article"))
    pairs = parsed.select("url", F.explode("attributes").alias("pair")).select("url", "pair.key", "pair.value")
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n_pages"),
                                    F.countDistinct("value").alias("n_values"))


def listings_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """One answer per watchlist request: detail fields, gallery and phone of
    the listing page at exactly that URL, with no card fields."""
    requests = read_table(spark, folder, "watchlist").select("request_id", "url")
    return look_up_urls(requests, read_table(spark, folder, "detail_pages"), read_table(spark, folder, "lookups"))


def look_up_urls(requests: DataFrame, detail_pages: DataFrame, lookups: DataFrame,
                 profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Detail fields, gallery and phone for the ``url`` of every row of any table;
    all rows and columns of ``requests`` stay."""
    spark = requests.sparkSession
    requested = requests.where(F.col("url").isNotNull()).select("url").distinct()
    standing = filter_then_reduce(detail_pages, requested, ["url"], standing_detail_pages)
    out = new_run_folder(spark, "by-url")
    write_table(parse_details(standing, profile), f"{out}/details")
    details = spark.read.parquet(f"{out}/details")
    due = details.where(F.col("yields") & token_due()).select("ajax_data.*").distinct()
    decoded = decoded_lookups(filter_then_reduce(lookups, due, TOKEN_COLUMNS, standing_lookups, null_safe=True))
    return answer_requests(requests, details, decoded)


def answer_requests(requests: DataFrame, details: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join requests to parsed pages (on the URL exactly as given) and to
    decoded lookups (on the token, nulls matching nulls)."""
    found = F.coalesce(F.col("yields"), F.lit(False))
    rec = details.select("url", "yields", *RECORD_COLUMNS)
    joined = requests.join(rec, "url", "left")
    answered = join_phone(joined.withColumn("ajax_data", F.when(found, F.col("ajax_data"))), lookups)
    return answered.select(
        *requests.columns, found.alias("found"),
        *[F.when(found, F.col(c)).alias(c) for c in
          ["listing_code", "full_title", "attributes", "description", "contact_name", "date", "images",
           "ajax_data"]],
        F.col("lookup_phone").alias("phone"),
        "phone_attempted",
    )


def promoted_listings(spark: SparkSession, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The listings behind promoted cards, which the crawl skips: how many such
    cards link to each URL, whether an ordinary card does too, and what the
    listing page says. Every captured index page counts."""
    out = new_run_folder(spark, "promoted")
    standing = standing_captures(read_table(spark, folder, "index_pages"), "start").where("usable")
    write_table(extract_card_links(standing, profile), f"{out}/links")
    n_cards = F.count(F.when(F.col("promoted"), 1))
    urls = spark.read.parquet(f"{out}/links").groupBy("url").agg(
        n_cards.alias("n_cards"), F.max(~F.col("promoted") & F.col("followed")).alias("in_crawl")).where("n_cards > 0")
    write_table(urls, f"{out}/urls")
    return look_up_urls(spark.read.parquet(f"{out}/urls"), read_table(spark, folder, "detail_pages"),
                        read_table(spark, folder, "lookups"), profile)
