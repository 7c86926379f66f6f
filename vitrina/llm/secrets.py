"""Secret scanning: named credential patterns plus high-entropy strings.

Three patterns find credentials by their form. A sliding window then measures
Shannon entropy over the remaining long strings, one character class at a time,
with counts that are updated as the window moves. What the patterns found and
placeholder words are cut out of a string first, and each remaining piece is
judged by itself. Pieces on the allow-list are left alone. All offsets are code
points, ends exclusive.

Null texts count as empty and have no spans. Repeated rows are scanned alike."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import read_table, with_text_columns

#: Order in which kinds are listed when spans start at the same place.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_base64")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes of candidates and the bits per character from which a window of 20 counts as random.
CLASSES = (("entropy_hex", re.compile(r"[0-9a-fA-F]+"), 3.0), ("entropy_base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
SEPARATORS = "-_/=+"
#: Long strings that are no secrets: words, numbers, rules, paths and hyphenated prose, UUIDs.
ALLOWED = (r"[A-Za-z]+", r"[0-9_=+/-]+", r"(?:[A-Za-z]+|[0-9]+)(?:[-_/=+](?:[A-Za-z]+|[0-9]+))*",
           r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: What stands between two separators is no secret if it holds one of these.
PLACEHOLDERS = ("example", "placeholder", "changeme", "xxxx")
#: The sample secret key of the AWS manuals, which has separators within.
SAMPLE = re.compile("wJalrXUtnFEMI[/+]K7MDENG[/+]bPxRfiCYEXAMPLEKEY")
_BETWEEN = re.compile(r"[A-Za-z0-9]+")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_C_LOG_C = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_stretches(text: str, least_bits: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Stretches covered by windows whose entropy is at least ``least_bits``.

    Entropy is log2(w) - sum(c*log2(c))/w over character counts c; moving the
    window by one character changes two counts."""
    counts = Counter(text[:window])
    total = sum(_C_LOG_C[c] for c in counts.values())
    most = (math.log2(window) - least_bits) * window + 1e-9
    found: list[tuple[int, int]] = []
    for start in range(len(text) - window + 1):
        if start:
            gone, come = text[start - 1], text[start + window - 1]
            total += _C_LOG_C[counts[gone] - 1] - _C_LOG_C[counts[gone]]
            counts[gone] -= 1
            total += _C_LOG_C[counts[come] + 1] - _C_LOG_C[counts[come]]
            counts[come] += 1
        if total <= most:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], start + window)
            else:
                found.append((start, start + window))
    return found


def pieces(text: str, start: int, end: int, cuts: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """What the cuts leave of a string: start, end, and the text without the
    separators that join it to a cut. Pieces shorter than a window are left out."""
    out, at = [], start
    for s, e in [*sorted(cuts), (end, end)]:
        if s - at >= WINDOW:
            core = text[at:s]
            core = core.lstrip(SEPARATORS) if at > start else core
            out.append((at, s, core.rstrip(SEPARATORS) if s < end else core))
        at = max(at, e)
    return out


def quiet_patterns(allowed: tuple[str, ...] = ALLOWED, placeholders: tuple[str, ...] = PLACEHOLDERS) -> tuple[re.Pattern, re.Pattern]:
    """Compiled patterns of allowed strings and of placeholder words; empty lists match nothing."""
    return (re.compile("|".join(f"(?:{x})" for x in allowed) or "(?!)"),
            re.compile("|".join(map(re.escape, placeholders)) or "(?!)", re.IGNORECASE))


def find_spans(text: str, allowed: re.Pattern, placeholder: re.Pattern) -> list[tuple[str, int, int]]:
    """All spans of one text, by start and then in the order of ``KINDS``."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    named: list[tuple[int, int]] = []
    for s, e in sorted((s, e) for _, s, e in spans):
        if named and s <= named[-1][1]:
            named[-1] = (named[-1][0], max(e, named[-1][1]))
        else:
            named.append((s, e))
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(named) and named[at][1] <= m.start():
            at += 1
        if allowed.fullmatch(m[0]):
            continue
        cuts, i = [], at
        while i < len(named) and named[i][0] < m.end():
            cuts.append(named[i])
            i += 1
        if placeholder.search(m[0]):
            cuts += [p.span() for p in _BETWEEN.finditer(text, *m.span()) if placeholder.search(p[0])]
            cuts += [p.span() for p in SAMPLE.finditer(text, *m.span())]
        for start, end, core in pieces(text, *m.span(), cuts):
            if core and not allowed.fullmatch(core):
                kind, _, bits = next(c for c in CLASSES if c[1].fullmatch(core))
                spans += [(kind, start + s, start + e) for s, e in random_stretches(text[start:end], bits)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans",
                 allowed: tuple[str, ...] = ALLOWED, placeholders: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Append an array of (kind, start, end) per row; all other columns stay."""

    def start():
        quiet = quiet_patterns(allowed, placeholders)

        def scan(texts: list[str]) -> list[pa.Array]:
            return [pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t, *quiet)] for t in texts],
                             _ARROW_SPANS)]

        return scan

    return with_text_columns(docs, text_col, T.StructType([T.StructField(spans_col, SPANS)]), start)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[REDACTED]") -> DataFrame:
    """Replace every secret by ``mask``; overlapping spans become one mask.

    Rows and columns stay as they are; texts without secrets are unchanged,
    null texts stay null."""

    def start():
        quiet = quiet_patterns()

        def clean(text: str) -> str:
            out, at = [], 0
            for _, s, e in find_spans(text, *quiet):
                if s >= at:
                    out += [text[at:s], mask]
                at = max(at, e)
            return "".join(out) + text[at:] if out else text

        return lambda texts: [pa.array([clean(t) for t in texts], pa.string())]

    names, new = docs.columns, "redacted"
    while new in map(str.lower, names):
        new += "_"
    added = with_text_columns(docs, text_col, T.StructType([T.StructField(new, T.StringType())]), start)
    added = added.toDF(*[f"c{i}" for i in range(len(names) + 1)])
    at = names.index(text_col)
    return added.select(*[(F.when(F.col(f"c{i}").isNotNull(), F.col(f"c{len(names)}")) if i == at else F.col(f"c{i}"))
                          .alias(n) for i, n in enumerate(names)])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern
    spans to compare runs by, and all spans as ``kind:start:end`` text."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("secret_spans", lambda x: x["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        F.size(of("assign")).cast("long").alias("n_assign"),
        F.size(of("access")).cast("long").alias("n_access"),
        F.size(of("hex")).cast("long").alias("n_hex"),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"))
