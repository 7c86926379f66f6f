"""The two extraction passes: index pages to cards, listing pages to records.

Each pass is one ``mapInArrow`` over Arrow batches, so every page is parsed
exactly once, in parallel across tasks, and only the page reader itself runs
in Python. Callers select the two input columns first: column pruning and
filters stop at a Python pass, so they must happen before it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions import pages as page_fields
from ..functions.markup import MarkupError
from ..profile import DEFAULT_PROFILE, SiteProfile
from ..session import ensure_workers_can_import

PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
TOKEN = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "t", "h", "rf")])

RAW_CARD_SCHEMA = T.StructType([
    T.StructField("page_no", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("href_malformed", T.BooleanType()),
    T.StructField("title_raw", T.StringType()),
    T.StructField("category_raw", T.StringType()),
    T.StructField("price_raw", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("image_malformed", T.BooleanType()),
])

RAW_DETAIL_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("parse_error", T.BooleanType()),
    T.StructField("listing_code_raw", T.StringType()),
    T.StructField("full_title_raw", T.StringType()),
    T.StructField("has_article", T.BooleanType()),
    T.StructField("attributes", T.ArrayType(PAIR)),
    T.StructField("description_raw", T.StringType()),
    T.StructField("contact_raw", T.StringType()),
    T.StructField("contact_error", T.BooleanType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("images", T.ArrayType(T.StringType())),
    T.StructField("gallery_hrefs", T.ArrayType(T.StringType())),
    T.StructField("gallery_error", T.BooleanType()),
    T.StructField("token", TOKEN),
])

LINK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("resolved", T.StringType()),
])

CARD_LINK_SCHEMA = T.StructType([
    T.StructField("promoted", T.BooleanType()),
    T.StructField("url", T.StringType()),
    T.StructField("followed", T.BooleanType()),
])

HEADER_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("full_title_raw", T.StringType()),
    T.StructField("has_article", T.BooleanType()),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("key_pos", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


# Pages whose records a worker holds before it hands them back.
PAGES_AT_ONCE = 256


def _arrow_pass(df: DataFrame, schema: T.StructType, per_row) -> DataFrame:
    """Apply ``per_row(row_dict) -> list[dict]`` to every row, batch by batch."""
    ensure_workers_can_import(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            # Few pages at a time, so that their fields never fill the worker.
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                out = [r for row in batch.slice(at, PAGES_AT_ONCE).to_pylist() for r in per_row(row)]
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def extract_cards(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, mark_unreadable: bool = False,
                  with_html: bool = False) -> DataFrame:
    """(page_no, body) -> one row per card, raw fields. A page whose markup
    the tokenizer rejects yields no cards, like an empty page; with
    ``mark_unreadable`` it gives one row without a card position. ``with_html``
    adds each card's markup as ``card_html``."""
    schema = T.StructType(RAW_CARD_SCHEMA.fields + ([T.StructField("card_html", T.StringType())] if with_html else []))

    def per_row(row):
        if row["body"] is None:
            return []
        try:
            cards = page_fields.card_records(row["body"], profile, with_html)
        except MarkupError:
            return [{"page_no": row["page_no"]}] if mark_unreadable else []
        for card in cards:
            card["page_no"] = row["page_no"]
        return cards

    return _arrow_pass(pages.select("page_no", "body"), schema, per_row)


def extract_card_links(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """(body) -> the resolved link of every ordinary and promoted card."""

    def per_row(row):
        try:
            return page_fields.card_links(row["body"], profile) if row["body"] is not None else []
        except MarkupError:
            return []

    return _arrow_pass(pages.select("body"), CARD_LINK_SCHEMA, per_row)


def extract_details(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """(url, body, *keep) -> one raw record per page, ``keep`` columns passed
    through. A null body gives a record of nulls; ``parse_error`` marks markup
    the tokenizer rejected."""
    kept_fields = [pages.schema[c] for c in keep]
    schema = T.StructType(RAW_DETAIL_SCHEMA.fields + kept_fields)

    def per_row(row):
        rec = {}
        if row["body"] is not None:
            try:
                rec = page_fields.detail_record(row["body"], profile)
                rec["parse_error"] = False
            except MarkupError:
                rec = {"parse_error": True}
        rec["url"] = row["url"]
        for c in keep:
            rec[c] = row[c]
        return [rec]

    return _arrow_pass(pages.select("url", "body", *keep), schema, per_row)


def extract_links(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(page_id, url, html, *keep) -> every link of every page, resolved against
    ``url``, with the ``keep`` columns of its page."""
    schema = T.StructType(LINK_SCHEMA.fields + [pages.schema[c] for c in keep])

    def per_row(row):
        if row["html"] is None:
            return []
        try:
            links = page_fields.page_links(row["html"], row["url"])
        except MarkupError:
            return []
        page = {c: row[c] for c in ("page_id", *keep)}
        return [link | page for link in links]

    return _arrow_pass(pages.select("page_id", "url", "html", *keep), schema, per_row)


def extract_headers(pages: DataFrame) -> DataFrame:
    """(page_id, html) -> the first h1 and whether there is an article; a page
    without readable markup has neither."""

    def per_row(row):
        rec = {"full_title_raw": None, "has_article": False}
        if row["html"] is not None:
            try:
                rec = page_fields.page_header(row["html"])
            except MarkupError:
                pass
        rec["page_id"] = row["page_id"]
        return [rec]

    return _arrow_pass(pages.select("page_id", "html"), HEADER_SCHEMA, per_row)


def extract_labels(pages: DataFrame) -> DataFrame:
    """(page_id, html) -> the labels of each page's first article."""

    def per_row(row):
        if row["html"] is None:
            return []
        try:
            pairs = page_fields.page_labels(row["html"])
        except MarkupError:
            return []
        return [{"page_id": row["page_id"], "key_pos": i, **p} for i, p in enumerate(pairs)]

    return _arrow_pass(pages.select("page_id", "html"), LABEL_SCHEMA, per_row)
