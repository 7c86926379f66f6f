"""Benchmark decontamination by templates.

Numbers, units and names are replaced by typed placeholders, so that a question
with other values in it keeps its template. Windows of the templates are joined
by hash. Matches along one alignment of a text and a benchmark item are kept if
their slots agree: a value of the item must stand for one and the same value of
the text throughout.

Windows of the plain words in lower case are joined beside them. They find copies
whose names lost their capitals, and items that are mostly numbers, names and
units. A text is contaminated if the matches of either kind cover enough of the
item. An item of fewer than five words is looked for as a whole, by its plain
words only.

Texts are told apart by their content, so copies are compared once and rows
without an id are handled too. Null and empty texts and items match nothing."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import WordIds, read_table, slices, stored, word_hashes
from vitrina.session import ensure_workers_can_import

#: Words of a window, and of the shortest item that is compared by its template.
WINDOW, SHORTEST_TEMPLATE = 8, 5
#: Words of a window that must be literal, so that placeholders alone never match.
LITERAL_SHARE = 0.5
#: Share of an item's windows that a text must hold.
COVERAGE = 0.4
#: Slots of the filter that spares the join windows which no item has.
FILTER_SLOTS = 1 << 22
#: Windows of templates and of plain words, in all lengths.
BOTH_KINDS = [(plain, length) for plain in (False, True)
              for length in range(1 if plain else SHORTEST_TEMPLATE, WINDOW + 1)]

NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/%]*(?:st|nd|rd|th)?%?|zero|one|two|three|four|five|six|seven|eight|nine|ten|"
                    r"eleven|twelve|twenty|thirty|forty|fifty|hundred|thousand|million|billion")
UNITS = frozenset("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce "
                  "ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute "
                  "minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros "
                  "percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres".split())
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”‘’«»„…–—¿¡"
_STOPS = frozenset(".!?:")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LITERAL, _NUMBER, _UNIT, _NAME = range(4)


def _kind(word: str) -> int:
    lower = word.lower()
    return _NUMBER if NUMBER.fullmatch(lower) else _UNIT if lower in UNITS else _LITERAL


class Template:
    """The words of a text as literals and typed placeholders.

    A capitalised word counts as a name unless it starts a sentence; words all
    in capitals do not, so that texts in capitals still match."""

    def __init__(self, texts: list[str]) -> None:
        ids = WordIds()
        parts = [ids.of(t.split()) for t in texts]
        raw = list(ids)
        self.forms = [w.strip(_EDGES) for w in raw]
        kinds = np.fromiter(map(_kind, self.forms), np.int64, len(raw))
        capital = np.fromiter((f[:1].isupper() and not f.isupper() for f in self.forms), bool, len(raw))
        ends = np.fromiter((not _STOPS.isdisjoint(w[len(w.rstrip(_EDGES)):]) for w in raw), bool, len(raw))
        hashes = word_hashes([f.lower() for f in self.forms])
        words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        starts = np.ones(len(words), bool)
        starts[1:] = ends[words[:-1]] | (text[1:] != text[:-1])
        there = np.fromiter(map(bool, self.forms), bool, len(raw))[words]
        self.words, self.text = words[there], text[there]
        kind = kinds[self.words]
        self.kinds = np.where((kind == _LITERAL) & capital[self.words] & ~starts[there], _NAME, kind)
        self.plain = hashes[self.words]
        self.hashes = np.where(self.kinds == _LITERAL, self.plain, self.kinds.astype(np.uint64))
        self.first = np.searchsorted(self.text, np.arange(len(parts) + 1))

    def windows(self, length: int, plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window within a text: of its plain words, or of
        the template where that has enough literal words."""
        n = len(self.words) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = self.plain if plain else self.hashes
        code, literal = np.full(n, length + plain * WINDOW, np.uint64), np.zeros(n, np.int64)
        for i in range(length):
            code = (code ^ hashes[i:i + n]) * _FACTOR
            code ^= code >> np.uint64(32)
            if not plain:
                literal += self.kinds[i:i + n] == _LITERAL
        at = np.flatnonzero((self.text[:n] == self.text[length - 1:]) & (plain | (literal >= LITERAL_SHARE * length)))
        return at, code[at]

    def slots(self, at: int, length: int) -> list[str]:
        return [self.forms[w].lower() for w, k in zip(self.words[at:at + length], self.kinds[at:at + length]) if k != _LITERAL]


def _first_places(text: np.ndarray, at: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((at, code, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (code[order][1:] != code[order][:-1])
    return at[order][new], code[order][new]


def window_rows(df: DataFrame, key_col: str, text_col: str, wanted: list[tuple[bool, int]] | None = None,
                known: np.ndarray | None = None) -> DataFrame:
    """One row per window: key, whether of plain words, length, hash, position,
    windows of the kind in the text, slot values (none for plain words).

    ``wanted`` lists kinds and lengths. Without it, both kinds are taken and a
    text shorter than a window is one window itself. ``known`` is a table of hash
    remainders to keep."""
    ensure_workers_can_import(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                template = Template([x or "" for x in part.column(1).to_pylist()])
                sizes = np.diff(template.first)
                for plain, length in BOTH_KINDS if wanted is None else wanted:
                    at, code = template.windows(length, plain)
                    if wanted is None:
                        keep = (np.minimum(sizes, WINDOW) == length)[template.text[at]]
                        at, code = at[keep], code[keep]
                    total = np.bincount(template.text[at], minlength=len(sizes))
                    if shared.value is not None:
                        keep = shared.value[(code % np.uint64(FILTER_SLOTS)).astype(np.int64)]
                        at, code = at[keep], code[keep]
                    if wanted is not None and plain and length < WINDOW:
                        # Such a window is a whole item, so its first place in a text tells all.
                        at, code = _first_places(template.text[at], at, code)
                    text = template.text[at]
                    yield pa.RecordBatch.from_arrays([
                        part.column(0).take(pa.array(text)), pa.array(np.full(len(at), plain)),
                        pa.array(np.full(len(at), length)), pa.array(code.view(np.int64)),
                        pa.array(at - template.first[text]), pa.array(total[text]),
                        pa.array([[] if plain else template.slots(a, length) for a in at], pa.list_(pa.string()))],
                        names=["key", "plain", "length", "code", "at", "total", "slots"])

    kind = df.schema[key_col].dataType.simpleString()
    return df.select(key_col, text_col).mapInArrow(
        run, f"key {kind}, plain boolean, length long, code long, at long, total long, slots array<string>")


def telling_windows(items: DataFrame, coverage: float) -> DataFrame:
    """The rarest windows of each item, just so many that a text with ``coverage`` of
    the item's windows must hold one of them.

    A phrase that many items share is thus rarely used to look for any of them."""
    item = Window.partitionBy("key", "plain")
    needed = F.greatest(F.lit(1), F.ceil(F.min("total").over(item) * coverage - 1e-6))
    sharing = items.groupBy("plain", "code").agg(F.count("*").alias("sharing"))
    return (items.join(sharing, ["plain", "code"])
            .withColumn("rank", F.row_number().over(item.orderBy("sharing", "code", "at")))
            .withColumn("last", F.count("*").over(item) - needed + 1)
            .where("rank <= last").select(F.col("key").alias("item"), "plain", "code"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", coverage: float = COVERAGE, shortest: int = 1) -> DataFrame:
    """Pairs of a text (as ``text_key``, its xxhash64) and an item that it holds.

    ``coverage`` is the matched share of the item's windows, of templates or of
    plain words, whichever is larger; ``verbatim`` tells whether all matched slots
    have the item's own values. Items of fewer than ``shortest`` words are left out."""
    items = stored(window_rows(benchmark, item_col, item_text_col).where(F.col("length") >= shortest), "benchmark-windows")
    known = np.zeros(FILTER_SLOTS, bool)
    slots = items.select(F.expr(f"cast(pmod(code, {FILTER_SLOTS}) as int)").alias("slot")).distinct().toArrow()
    known[slots.column("slot").to_numpy()] = True
    wanted = [tuple(r) for r in items.select("plain", "length").distinct().collect()]
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = stored(window_rows(texts, "text_key", "text", wanted, known).drop("total", "length")
                   .dropDuplicates(["key", "code", "at"]), "text-windows")
    pairs = found.join(telling_windows(items, coverage), ["plain", "code"]).select("key", F.col("item").alias("chosen")).distinct()
    item = items.select(F.col("key").alias("item"), "plain", "code", F.col("at").alias("item_at"),
                        F.col("total").alias("item_windows"), F.col("slots").alias("item_slots"))
    matched = (pairs.join(item, F.col("chosen").eqNullSafe(F.col("item"))).join(found, ["key", "plain", "code"])
               .withColumn("pairs", F.arrays_zip("item_slots", "slots")))
    value = lambda name: lambda p: p[name]
    aligned = (matched.groupBy("key", "item", "plain", "item_windows", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"), F.collect_set("item_at").alias("places"))
               .where(F.size(F.array_distinct(F.transform("pairs", value("item_slots")))) == F.size("pairs")))
    covered = lambda plain: (F.size(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("plain") == plain, F.col("places"))))))
                             / F.max(F.when(F.col("plain") == plain, F.col("item_windows"))))
    return (aligned.groupBy(F.col("key").alias("text_key"), F.col("item").alias(item_col))
            .agg(F.greatest(covered(False), covered(True)).alias("coverage"),
                 F.min(F.forall("pairs", lambda p: p["item_slots"] == p["slots"])).alias("verbatim"))
            .where(F.col("coverage") >= coverage))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", shortest: int = 1) -> DataFrame:
    """The rows whose text holds no benchmark item of at least ``shortest`` words;
    columns stay as they are."""
    found = stored(find_contamination(docs, benchmark, text_col, shortest=shortest).select("text_key").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs[text_col]) == found["text_key"], "left_anti")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(found, "text_key").select("doc_id", "item_id", "coverage", "verbatim")
