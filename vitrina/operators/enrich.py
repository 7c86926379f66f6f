"""Enrichment: card-to-page join, phone join and the field overlay.

The record of a listing is built by setting keys in this order, a later set
replacing the value while the key keeps its first position:

1. card: listing_id, url, title, category, price, image_url;
2. header: listing_code, full_title, when present;
3. labels of the page, in page order (a label named ajax_data is ignored);
4. detail: description, contact_name, date when present, images when the
   page has an article, ajax_data when it has a token;
5. phone, when a lookup was due (even when it gave nothing).

images and image_url are then removed. Each fixed column holds the final
value of the key of its name; the remaining labels stay in ``attributes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.phone import decode_parsed, parse_body
from ..functions.text import media_type
from ..sources.captures import TOKEN_COLUMNS
from .details import token_due

CARD_KEYS = ["listing_id", "url", "title", "category", "price"]
HEADER_KEYS = ["listing_code", "full_title"]
DETAIL_KEYS = ["description", "contact_name", "date"]
MEDIA_KEYS = ["images", "image_url"]
# Columns of a listing that hold the final value of the key of their name.
VALUE_COLUMNS = CARD_KEYS + HEADER_KEYS + DETAIL_KEYS + ["phone"]

LISTING_COLUMNS = [
    "page_no", "card_pos", "listing_id", "url", "title", "category", "price",
    "listing_code", "full_title", "attributes", "description", "contact_name",
    "date", "ajax_data", "phone", "phone_attempted", "field_order",
]


def decoded_lookups(standing: DataFrame) -> DataFrame:
    """Standing lookups with their phone and, when none is returned, why."""
    phone, reason = decode_parsed(F.col("parsed"))
    failure = (F.when(F.col("status").isNull(), F.lit("no response"))
               .when(F.col("status") >= 400, F.concat(F.lit("status "), F.col("status").cast("string")))
               .when(~F.col("has_body"), F.lit("no body"))
               .when(F.col("content_type").isNull(), F.lit("content type is missing"))
               .when(media_type("content_type") != F.lit("application/json"),
                     F.lit("content type is not JSON"))
               .otherwise(reason))
    return standing.withColumn("parsed", parse_body(F.col("body"))).select(
        *TOKEN_COLUMNS, "usable", "status", "content_type",
        F.when(F.col("usable"), phone).alias("phone"),
        failure.alias("failure"),
    )


def join_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Inner many-to-one join of linked cards with yielding page records on
    url: a card without one is lost, repeated cards stay repeated."""
    rec = details.where(F.col("yields")).drop("yields")
    return cards.join(rec.drop("usable", "status", "fetched_at"), "url", "inner")


def join_phone(joined: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the decoded standing lookup on the page token (id exact, t, h and rf
    null-safe). Never adds or drops rows: lookups are unique per token.
    ``phone`` is null when no lookup was due or none was usable.

    Rows without a due lookup, which share the null token, skip the join."""
    lk = lookups.select(*[F.col(c).alias("lk_" + c) for c in TOKEN_COLUMNS],
                        F.col("phone").alias("lookup_phone"))
    marked = joined.withColumn("phone_attempted", F.coalesce(token_due(), F.lit(False)))
    cond = ((F.col("ajax_data.id") == F.col("lk_id"))
            & F.col("ajax_data.t").eqNullSafe(F.col("lk_t"))
            & F.col("ajax_data.h").eqNullSafe(F.col("lk_h"))
            & F.col("ajax_data.rf").eqNullSafe(F.col("lk_rf")))
    due = marked.where("phone_attempted").join(lk, cond, "left").drop(*["lk_" + c for c in TOKEN_COLUMNS])
    return due.unionByName(marked.where("NOT phone_attempted").withColumn("lookup_phone", F.lit(None).cast("string")))


def _label(key: str) -> Column:
    return F.try_element_at(F.map_from_entries(F.col("attributes")), F.lit(key))


def _if(cond: Column, key: str) -> Column:
    return F.when(cond, F.array(F.lit(key))).otherwise(F.array().cast("array<string>"))


def key_order() -> Column:
    """The record's keys in first-set order, media keys removed."""
    labels = F.filter(F.transform(F.coalesce(F.col("attributes"), F.array()), lambda p: p["key"]),
                      lambda k: k != F.lit("ajax_data"))
    keys = F.concat(
        F.array(*[F.lit(k) for k in CARD_KEYS + ["image_url"]]),
        _if(F.col("listing_code").isNotNull(), "listing_code"),
        _if(F.col("full_title").isNotNull(), "full_title"),
        labels,
        _if(F.col("description").isNotNull(), "description"),
        _if(F.col("contact_name").isNotNull(), "contact_name"),
        _if(F.col("date").isNotNull(), "date"),
        _if(F.coalesce(F.col("has_article"), F.lit(False)), "images"),
        _if(F.col("ajax_data").isNotNull(), "ajax_data"),
        _if(F.col("phone_attempted"), "phone"),
    )
    return F.filter(F.array_distinct(keys), lambda k: ~k.isin(*MEDIA_KEYS))


def overlay(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Final listing rows from joined card, page record and phone; ``extra``
    names joined columns to carry along."""
    labels_kept = F.filter(F.coalesce(F.col("attributes"), F.array()),
                           lambda p: ~p["key"].isin("images", "image_url", "ajax_data"))
    final = {}
    for k in CARD_KEYS + HEADER_KEYS:
        final[k] = F.coalesce(_label(k), F.col(k))
    for k in DETAIL_KEYS:
        final[k] = F.coalesce(F.col(k), _label(k))
    final["phone"] = F.when(F.col("phone_attempted"), F.col("lookup_phone")).otherwise(_label("phone"))
    return enriched.select(
        "page_no", "card_pos",
        *[final[k].alias(k) for k in CARD_KEYS + HEADER_KEYS],
        labels_kept.cast("array<struct<key:string,value:string>>").alias("attributes"),
        *[final[k].alias(k) for k in DETAIL_KEYS],
        "ajax_data",
        final["phone"].alias("phone"),
        "phone_attempted",
        key_order().alias("field_order"),
        *extra,
    ).select(*LISTING_COLUMNS, *extra)


def with_values(build) -> Column:
    """``build(values)`` with the row's exported values by key: the column of that name
    for value columns, else the label of that name. The map is built once per row even
    if the result looks many keys up in it."""
    labels = F.filter("attributes", lambda p: ~p["key"].isin(*VALUE_COLUMNS))
    columns = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in VALUE_COLUMNS])
    return F.get(F.transform(F.array(F.map_from_entries(F.concat(labels, columns))), build), F.lit(0))


def value_of(key: Column, labels: Column) -> Column:
    """The exported value of a key of a listing row: the column of that name
    for value columns, else the label of that name."""
    expr = F.try_element_at(labels, key)
    for k in reversed(VALUE_COLUMNS):
        expr = F.when(key == F.lit(k), F.col(k)).otherwise(expr)
    return expr


def overlay_sources(enriched: DataFrame) -> DataFrame:
    """Long form of the overlay: one row per remaining key with the source of
    its final value (card, header, label, detail or phone) and that value."""
    marked = enriched.select(
        "*",
        F.map_keys(F.map_from_entries(F.coalesce(F.col("attributes"), F.array()))).alias("label_keys"),
        *[F.col(d).isNotNull().alias("has_" + d) for d in DETAIL_KEYS],
    )
    extra = ("label_keys",) + tuple("has_" + d for d in DETAIL_KEYS)
    exploded = overlay(marked, extra).select("*", F.posexplode("field_order").alias("key_pos", "key"))
    k = F.col("key")
    source = (F.when(k == "ajax_data", F.lit("detail"))
              .when(k == "phone", F.when(F.col("phone_attempted"), F.lit("phone")).otherwise(F.lit("label"))))
    for d in DETAIL_KEYS:
        source = source.when(k == d, F.when(F.col("has_" + d), F.lit("detail")).otherwise(F.lit("label")))
    source = (source.when(F.array_contains(F.col("label_keys"), k), F.lit("label"))
              .when(k.isin(*CARD_KEYS), F.lit("card"))
              .when(k.isin(*HEADER_KEYS), F.lit("header"))
              .otherwise(F.lit("label")))
    value = F.when(k == "ajax_data", F.lit(None).cast("string")).otherwise(value_of(k, F.map_from_entries("attributes")))
    return exploded.select("page_no", "card_pos", F.col("key_pos").cast("int"), "key",
                           source.alias("source"), value.alias("value"))
