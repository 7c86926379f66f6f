"""Link resolution.

Links are resolved by standard URL reference resolution (RFC 3986 as the
standard library implements it): ``/p`` replaces the path, ``//host/p`` takes
the base's scheme, dot segments are removed, query and fragment are kept and
an empty link gives the base. A link whose host is malformed (``//[x``) has no
resolution and yields ``None``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# An absolute path of plain names: it has no dot segments, query or fragment to resolve.
_PLAIN_PATH = re.compile(r"(?:/[^\W_][\w.-]*)+")
# The same on a host of its own.
_PLAIN_HOST_PATH = re.compile(r"//[a-zA-Z0-9.-]+(?:/[^\W_][\w.-]*)+")


@lru_cache(maxsize=256)
def _origin(base: str) -> str:
    """What a plain absolute path is appended to."""
    return urljoin(base, "/")[:-1]


@lru_cache(maxsize=256)
def _scheme(base: str) -> str:
    """What a plain path on a host of its own is appended to."""
    return urljoin(base, "//host/path").removesuffix("//host/path")


def resolve(base: str | None, href: str | None) -> str | None:
    if base is None or href is None:
        return None
    try:
        if _PLAIN_PATH.fullmatch(href):
            return _origin(base) + href
        return _scheme(base) + href if _PLAIN_HOST_PATH.fullmatch(href) else urljoin(base, href)
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def _resolve_batch(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([resolve(b, h) for b, h in zip(base, href)], dtype=object)


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """Column version of :func:`resolve`, Arrow-batched. Marked
    non-deterministic so that a filter on its result does not evaluate it a
    second time."""
    base = F.lit(base) if isinstance(base, str) and "://" in base else base
    return _resolve_batch_nd(base, href)


_resolve_batch_nd = _resolve_batch.asNondeterministic()
