"""Decoding phone-lookup responses with built-in JSON functions.

A response carries a phone exactly when its body is one JSON object whose
``ok`` member is a JSON number equal to 1 (``1``, ``1.0``) or the literal
``true``; the string ``"1"`` does not count. A repeated key counts with its
last value. ``tel`` is returned as is when it is a string and as JSON text
otherwise; a missing or null ``tel`` gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict parser takes a body for one object exactly when a list of the body
# and a known object has these two items: a body that closes the list itself
# loses the known one. VARIANT tells the number 1 from the string "1"; a member
# read as STRING is a JSON string's own value, or another value's JSON text.
_LIST_SCHEMA = "array<struct<ok: variant, tel: string, list_end: string>>"
_LIST_END = ',{"list_end":"here"}]'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def ok_is_one(ok: Column) -> Column:
    kind = F.schema_of_variant(ok)
    one = ok.isNotNull() & (kind != F.lit("STRING")) & (F.try_variant_get(ok, "$", "double") == F.lit(1.0))
    return F.coalesce(one, F.lit(False))


def decode(body: Column) -> tuple[Column, Column]:
    """(phone, failure reason) of a usable lookup body; the reason is null
    when a phone is returned or ok equals 1 without a tel."""
    return decode_parsed(parse_body(body))


def parse_body(body: Column) -> Column:
    """What :func:`decode_parsed` reads. As a column of its own, it is parsed once a row."""
    return F.from_json(F.concat(F.lit("["), body, F.lit(_LIST_END)), _LIST_SCHEMA, _STRICT)


def decode_parsed(items: Column) -> tuple[Column, Column]:
    """:func:`decode` of a parsed body."""
    is_object = F.coalesce((F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull()
                           & (F.get(items, F.lit(1))["list_end"] == "here"), F.lit(False))
    fields = F.get(items, F.lit(0))
    good = is_object & ok_is_one(fields["ok"])
    phone = F.when(good, fields["tel"])
    reason = (F.when(~is_object, F.lit("body is not a JSON object"))
              .when(~ok_is_one(fields["ok"]), F.lit("ok is not 1")))
    return phone, reason
