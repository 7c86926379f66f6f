"""Typed values from the texts of listing pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE

# Labels of the site's listing pages, by the column that they fill.
LABELS = {
    "category": "Kateqoriya", "city": "Şəhər", "rooms": "Otaq Sayı", "floor": "Mərtəbə",
    "floors": "Mərtəbə sayı", "area": "Sahə", "price": "Qiymət",
}


def label_value(key: str) -> Column:
    """The value of a page's last label of this name, with or without a colon."""
    found = F.filter("attributes", lambda p: p["key"].isin(key, key + ":"))
    return F.try_element_at(found, F.lit(-1))["value"]


@dataclass(frozen=True)
class Field:
    """A column that is read from text: its accepted form and how to convert it."""

    name: str
    form: str
    convert: object

    def read(self, text: Column) -> Column:
        # Case and white space carry no meaning in these values.
        plain = F.lower(F.translate(text, WHITESPACE, ""))
        return F.when(plain.rlike(self.form), self.convert(plain))


def _area(text: Column) -> Column:
    value = F.replace(F.regexp_replace(text, "m²$", ""), F.lit(","), F.lit(".")).try_cast("double")
    return F.when(value < float("inf"), value)


FIELDS = [
    Field("rooms", "^[0-9]+\\z", lambda t: t.try_cast("int")),
    Field("floor", "^[0-9]+\\z", lambda t: t.try_cast("int")),
    Field("floors", "^[0-9]+\\z", lambda t: t.try_cast("int")),
    Field("area", "^[0-9]+([.,][0-9]+)?m²\\z", _area),
    Field("price", "^[0-9]+azn(/ay)?\\z", lambda t: F.regexp_extract(t, "^[0-9]+", 0).try_cast("bigint")),
    Field("listed_on", "^[0-9]{2}[.][0-9]{2}[.][0-9]{4}\\z", lambda t: F.try_to_timestamp(t, F.lit("dd.MM.yyyy")).cast("date")),
]


def typed_values(records: DataFrame) -> DataFrame:
    """Records of listing pages (url, listing_code, attributes, date) as typed
    columns. ``unread`` lists the columns whose text has another form or is too
    large for its type, with that text; their value is null, like that of a
    missing text."""
    texts = {name: label_value(key) for name, key in LABELS.items()} | {"listed_on": F.col("date")}
    told = records.select("url", "listing_code", *[text.alias("text_" + name) for name, text in texts.items()])
    read = told.select("*", *[field.read(F.col("text_" + field.name)).alias(field.name) for field in FIELDS])
    unread = F.filter(F.array(*[F.struct(F.lit(f.name).alias("column"), F.when(F.col(f.name).isNull(), F.col("text_" + f.name)).alias("text"))
                                for f in FIELDS]), lambda u: u["text"].isNotNull())
    monthly = F.when(F.col("price").isNotNull(), F.contains(F.col("text_price"), F.lit("/")))
    return read.select("url", "listing_code", F.col("text_category").alias("category"), F.col("text_city").alias("city"),
                       "rooms", "floor", "floors", "area", "price", monthly.alias("monthly"), "listed_on", unread.alias("unread"))
