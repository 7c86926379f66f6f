"""Jobs that watch the site and the crawler: who advertises, which pages to fetch
next, and whether the extraction still finds its fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cards import card_fields
from ..operators.details import detail_records
from ..operators.enrich import decoded_lookups, join_phone
from ..operators.extract import extract_cards, extract_links
from ..operators.history import parse_bodies
from ..profile import DEFAULT_PROFILE, SiteProfile
from ..session import new_run_folder, write_table
from ..sources.captures import read_table, standing_captures, standing_lookups, usable_lookup, usable_response
from .page_jobs import parsed_site_details

CARD_FIELDS = ["url", "title", "category", "price", "image_url"]
DETAIL_FIELDS = ["listing_code", "full_title", "attributes", "description", "contact_name", "date", "images", "ajax_data"]


def agent_listings(spark: SparkSession, folder: str) -> DataFrame:
    """How many listings across the site share each listing's phone number, to tell
    agents from private sellers. Phones compare by their digits; URLs of one
    listing code are one listing. The phone itself stays out of the result."""
    run = new_run_folder(spark, "agents")
    parsed = parsed_site_details(spark, folder, f"{run}/parsed").where("yields")
    phones = join_phone(parsed.select("url", "listing_code", "ajax_data"), decoded_lookups(standing_lookups(read_table(spark, folder, "lookups"))))
    digits = F.regexp_replace("lookup_phone", "[^0-9]", "")
    known = phones.select("url", "listing_code", digits.alias("phone")).where("phone <> ''")
    known = spark.read.parquet(write_table(known, f"{run}/phones"))
    listing = F.struct("listing_code", F.when(F.col("listing_code").isNull(), F.col("url")).alias("url"))
    counts = known.select("phone", listing.alias("listing")).distinct().groupBy("phone").agg(F.count(F.lit(1)).alias("n_listings"))
    return known.join(counts, "phone").select("url", "listing_code", "n_listings")


def listing_number(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """The digits that end a listing's path on this site, as text; null for other URLs."""
    host = profile.base_url.split("://")[1].replace(".", "[.]")
    found = F.regexp_extract(url, rf"^[a-zA-Z][a-zA-Z0-9+.-]*://(?i:{host})(?::[0-9]*)?/(?:[^?#]*[-/])?([0-9]+)[.]html(?:[?#].*)?$", 1)
    return F.nullif(found, F.lit(""))


def crawl_frontier(spark: SparkSession, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Listings that the site's pages link to but whose pages were never asked for:
    the link found on most pages, on how many, and whether an index page has it."""
    run = new_run_folder(spark, "frontier")
    details = read_table(spark, folder, "detail_pages")
    index = standing_captures(read_table(spark, folder, "index_pages"), "start").where("usable")
    pages = index.select(F.lit(True).alias("on_index"), F.col("start").cast("string").alias("page"), "body").union(
        standing_captures(details, "url").where("usable").select(F.lit(False), "url", "body"))
    keyed = pages.select(F.xxhash64("on_index", "page").alias("page_id"), F.lit(profile.base_url).alias("url"), F.col("body").alias("html"), "on_index")
    links = extract_links(keyed, keep=("on_index",)).select("page_id", "on_index", F.col("resolved").alias("url"), listing_number(F.col("resolved"), profile).alias("listing_no"))
    found = spark.read.parquet(write_table(links.where("listing_no IS NOT NULL").distinct(), f"{run}/links"))
    asked = details.select(listing_number(F.col("url"), profile).alias("listing_no")).where("listing_no IS NOT NULL").distinct()
    new = found.join(asked, "listing_no", "left_anti")
    urls = new.groupBy("listing_no", "url").agg(F.count(F.lit(1)).alias("n"))
    best = urls.groupBy("listing_no").agg(F.min_by("url", F.struct(-F.col("n"), "url")).alias("url"))
    counts = new.select("listing_no", "page_id", "on_index").distinct().groupBy("listing_no").agg(
        F.count(F.lit(1)).alias("n_pages"), F.max("on_index").alias("on_index"))
    return best.join(counts, "listing_no").select("listing_no", "url", "n_pages", "on_index")


def _found(column: str, schema) -> Column:
    kind = schema[column].dataType.typeName()
    filled = F.size(column) > 0 if kind == "array" else F.col(column) != "" if kind == "string" else F.lit(True)
    return F.coalesce(F.col(column).isNotNull() & filled, F.lit(False))


def _long_form(days: DataFrame, source: str, fields: list[str]) -> DataFrame:
    """(day, n_total, one count per field) as a row per field."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("n_found")) for f in fields]))
    return days.select("day", F.lit(source).alias("source"), "n_total", each.alias("f")).select("day", "source", "f.field", "n_total", "f.n_found")


def _distinct_captures(captures: DataFrame, usable: Column) -> DataFrame:
    """Usable captures, rows written twice once: (day, body_key, usable, body)."""
    keys = [c for c in captures.columns if c != "body"]
    once = captures.where(usable).withColumn("body_key", F.md5("body")).groupBy(*keys, "body_key").agg(F.first("body").alias("body"))
    return once.select(F.to_date("fetched_at").alias("day"), "body_key", F.lit(True).alias("usable"), "body")


def extraction_health(spark: SparkSession, folder: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """How often each field was found in the responses captured each day, to notice
    when the site changes its markup. Every usable capture counts; each distinct
    body is parsed once."""
    run = new_run_folder(spark, "health")
    response = usable_response(F.col("status"), F.col("body"))

    def captures(name: str, usable: Column) -> DataFrame:
        return spark.read.parquet(write_table(_distinct_captures(read_table(spark, folder, name), usable), f"{run}/{name}"))

    def per_day(of: DataFrame, bodies: DataFrame, fields: list[str], total: str = "n_total") -> DataFrame:
        counted = of.groupBy("day", "body_key").agg(F.count(F.lit(1)).alias("copies")).join(bodies, "body_key", "left")
        times = lambda c: F.coalesce(F.sum(F.col("copies") * F.col(c).cast("long")), F.lit(0))
        return counted.groupBy("day").agg(times(total).alias("n_total"), *[times(f).alias(f) for f in fields])

    index = captures("index_pages", response)
    bodies = index.groupBy("body_key").agg(F.first("body").alias("body")).withColumn("page_no", F.xxhash64("body_key"))
    cards = card_fields(extract_cards(bodies, profile))
    on_page = cards.groupBy("page_no").agg(F.count(F.lit(1)).alias("n_cards"), *[F.sum(_found(c, cards.schema).cast("long")).alias(c) for c in CARD_FIELDS])
    read = spark.read.parquet(write_table(bodies.select("body_key", "page_no").join(on_page, "page_no", "left").withColumns(
        {"n_pages": F.lit(1), "cards": F.coalesce(F.col("n_cards") > 0, F.lit(False))}), f"{run}/cards"))

    detail = captures("detail_pages", response)
    parsed = parse_bodies(detail, f"{run}/details", profile)
    records = detail_records(parsed.withColumnRenamed("body_key", "url"))
    fields = records.select(F.col("url").alias("body_key"), F.lit(1).alias("n_pages"), *[_found(c, records.schema).alias(c) for c in DETAIL_FIELDS])

    answers = captures("lookups", usable_lookup(F.col("status"), F.col("body"), F.col("content_type")))
    tokens = {c: F.lit(None).cast("string") for c in ("t", "h", "rf", "content_type")}
    answered = decoded_lookups(answers.groupBy("body_key").agg(F.first("body").alias("body")).withColumns(
        {**tokens, "id": F.col("body_key"), "status": F.lit(200), "usable": F.lit(True), "has_body": F.lit(True)}))
    phones = answered.select(F.col("id").alias("body_key"), F.lit(1).alias("n_pages"), _found("phone", answered.schema).alias("phone"))
    return (_long_form(per_day(index, read, ["cards"], "n_pages"), "index", ["cards"])
            .union(_long_form(per_day(index, read, CARD_FIELDS, "n_cards"), "card", CARD_FIELDS))
            .union(_long_form(per_day(detail, fields, DETAIL_FIELDS, "n_pages"), "detail", DETAIL_FIELDS))
            .union(_long_form(per_day(answers, phones, ["phone"], "n_pages"), "lookup", ["phone"])))
