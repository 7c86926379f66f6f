"""Column functions for the text fields of listings.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation next to the scans and joins that feed them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters removed at both ends of extracted text: tab, LF, VT, FF, CR,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000 (the Unicode whitespace set, 29 in all).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column | str) -> Column:
    """Remove Unicode whitespace at both ends; inner whitespace is untouched."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def flatten_newlines(col: Column | str) -> Column:
    """Replace each LF by one space (CR stays)."""
    return F.replace(F.col(col) if isinstance(col, str) else col, F.lit("\n"), F.lit(" "))


def listing_id_from_url(url: Column | str) -> Column:
    """The part after the URL's last '-' (the whole URL without one), with
    every '.html' removed. No digit check: ids stay text."""
    url = F.col(url) if isinstance(url, str) else url
    return F.replace(F.substring_index(url, "-", -1), F.lit(".html"), F.lit(""))


def media_type(content_type: Column | str) -> Column:
    """The media type of a Content-Type header: the part before any ';',
    trimmed and lower-cased."""
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    return F.lower(F.btrim(F.substring_index(ct, ";", 1), F.lit(" \t")))
