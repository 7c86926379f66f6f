"""What the site's listings say about the market: typed values and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.medians import exact_medians
from ..operators.similar import similar_groups
from ..operators.typed import typed_values
from ..session import new_run_folder, write_table
from .page_jobs import parsed_site_details

GROUP = ["scope", "monthly", "category", "rooms", "city"]


def typed_listings(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Price, area, rooms, floors and date of every listing page as typed columns.

    Written as a table ``typed``; texts that could not be read are set aside in
    the table ``quarantine`` (url, column, text) beside it."""
    run = run or new_run_folder(spark, "typed")
    parsed = parsed_site_details(spark, folder, f"{run}/parsed").where("yields")
    write_table(typed_values(parsed), f"{run}/values")
    values = spark.read.parquet(f"{run}/values")
    write_table(values.select("url", F.inline("unread")), f"{run}/quarantine")
    write_table(values.withColumn("unread", F.transform("unread", lambda u: u["column"])), f"{run}/typed")
    return spark.read.parquet(f"{run}/typed")


def one_per_listing(typed: DataFrame) -> DataFrame:
    """One row of each listing: URLs that share a listing code are one listing, for
    which the smallest URL stands. Rows without a code all stay."""
    coded = typed.where("listing_code IS NOT NULL").groupBy("listing_code").agg(
        F.min_by(F.struct(*typed.columns), "url").alias("row")).select("row.*")
    return coded.unionByName(typed.where("listing_code IS NULL"))


def market_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Median asking prices, and prices per square metre, by kind of offer,
    category and rooms: per city, and over the whole site."""
    return price_report(typed_listings(spark, folder))


def price_report(typed: DataFrame) -> DataFrame:
    """The prices of typed listings in both scopes; see ``market_prices``."""
    listings = one_per_listing(typed.where("price IS NOT NULL")).select(
        "monthly", "category", "rooms", "city", "price", F.when(F.col("area") > 0, F.col("price") / F.col("area")).alias("per_m2"))
    scopes = F.explode(F.array(F.struct(F.lit("city").alias("scope"), "city"),
                               F.struct(F.lit("site").alias("scope"), F.lit(None).cast("string").alias("city"))))
    scoped = listings.select("monthly", "category", "rooms", "price", "per_m2", scopes.alias("s")).select("*", "s.*").drop("s")
    counts = scoped.groupBy(F.struct(*GROUP).alias("group")).agg(F.count(F.lit(1)).alias("n_listings"))
    for value, name in (("price", "median_price"), ("per_m2", "median_per_m2")):
        medians = exact_medians(scoped, GROUP, value, name)
        counts = counts.join(medians.select(F.struct(*GROUP).alias("group"), name), "group", "left")
    return counts.select("group.*", "n_listings", "median_price", "median_per_m2")


def reposted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Property advertised more than once: listing pages whose descriptions are
    nearly the same, directly or through other pages, with their group's smallest
    URL and number of pages. Pages without such a match have no row."""
    parsed = parsed_site_details(spark, folder).where("yields")
    groups = similar_groups(parsed.select("url", "description"), "url", "description")
    sizes = groups.groupBy("group").agg(F.min("url").alias("group_url"), F.count(F.lit(1)).alias("n_pages"))
    return groups.join(sizes, "group").join(parsed.select("url", "listing_code"), "url").select("url", "group_url", "n_pages", "listing_code")
