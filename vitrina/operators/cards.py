"""Card fields: cleaning, ids and the linked-card filter, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import flatten_newlines, listing_id_from_url, strip_text


def card_fields(raw_cards: DataFrame) -> DataFrame:
    """Clean the raw card fields of the index pass.

    title, category and price are stripped of Unicode whitespace ('' when the
    element is absent); category also has each LF replaced by a space.
    listing_id is derived from the resolved url (null without one)."""
    return raw_cards.select(
        "page_no", "card_pos", "href", "url",
        F.when(F.col("url").isNotNull(), listing_id_from_url("url")).alias("listing_id"),
        F.coalesce(strip_text("title_raw"), F.lit("")).alias("title"),
        F.coalesce(flatten_newlines(strip_text("category_raw")), F.lit("")).alias("category"),
        F.coalesce(strip_text("price_raw"), F.lit("")).alias("price"),
        "image_url", "href_malformed", "image_malformed",
    )


def is_linked():
    """A card the crawler can follow: it has an href that resolves, and its
    first image source (if any) is not malformed."""
    return F.col("href").isNotNull() & F.col("url").isNotNull() & ~F.col("image_malformed")


def linked_cards(cards: DataFrame) -> DataFrame:
    return cards.where(is_linked())


def card_reject_reason():
    return (F.when(F.col("href").isNull(), F.lit("card has no link"))
            .when(F.col("href_malformed"), F.lit("link has a malformed host"))
            .when(F.col("image_malformed"), F.lit("image source has a malformed host")))
