"""Near-duplicate documents by HyperMinHash and exact confirmation.

A document is its set of distinct five-word shingles (of all its words, if
fewer). Documents of equal sets are one class. A class is sketched into 256
registers; each holds the number of leading zeros and ten further bits of the
smallest hash that falls into it. Bands of registers bring together classes that
may be alike. They are as wide as they can be while two sets of just the wanted
similarity miss each other in all bands less than once in a hundred million times.

Within these candidates, links are found without listing the pairs of a group.
A set that links to another lacks only a small share of its shingles there (15%
at a similarity of 0.85), so it must share one of its rarest shingles with it, and
a set whose own shingles make up more than that links to none. Around each shared rare shingle, all sets are
compared with the one whose shingles are the most common, usually the text that
the others were copied from. Only sets that this leaves apart are compared with
the others around the shingle. The registers' estimate of the similarity,
corrected for chance collisions, comes before each comparison of full sets.

Null, empty and blank texts have no shingles and are linked with nothing. Rows
are told apart by id and text, so ids may repeat or be missing. Of each group the
row with the smallest id is kept, one without an id only if no row has one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import WordIds, read_table, slices, stored, word_hashes, words
from vitrina.llm.components import connected_components
from vitrina.session import ensure_workers_can_import

SHINGLE = 5
#: Links need 100 * intersection >= percent * union; this is the percentage unless the caller gives one.
PERCENT = 85
REGISTERS = 256
#: How often a pair of just the wanted similarity may share no band.
MISSED = 1e-8
MANTISSA_BITS = 10
#: Chance that registers of unrelated sets agree: the same number of zeros and the same further bits.
COLLISION = 0.36 / (1 << MANTISSA_BITS)

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_SEEDS = np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> _SHIFT)) * _MIX
    codes = (codes ^ (codes >> np.uint64(29))) * _MIX
    return codes ^ (codes >> _SHIFT)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles."""
    ids = WordIds()
    parts = [ids.of(words(t)) for t in texts]
    hashes = word_hashes(ids)
    out = []
    for part in parts:
        own, length = hashes[part], min(SHINGLE, len(part))
        codes = np.full(len(part) - length + 1 if length else 0, length, np.uint64)
        for i in range(length):
            codes = _mixed(codes ^ own[i:i + len(codes)])
        out.append(np.unique(codes))
    return out


def registers(codes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set of hashes, given in order.

    The first eight bits choose the register, so its smallest hash is the first
    one in order. Registers that no hash falls into take the smallest of all
    hashes under a hash function of their own; one bit marks them, so that
    equal registers always mean the same shingle, but for chance."""
    out = np.zeros(REGISTERS, np.uint64)
    if not len(codes):
        return out.astype(np.uint16)
    bucket = (codes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    filled = bucket[first]
    out[filled] = codes[first] << np.uint64(8)
    empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
    for some in np.array_split(empty, max(1, len(empty) * len(codes) >> 20)):
        if len(some):
            out[some] = _mixed(codes[None, :] ^ _SEEDS[some, None]).min(1)
    zeros = np.minimum(63 - np.log2(np.maximum(out, np.uint64(1)).astype(np.float64)).astype(np.int64), 31)
    further = (out << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    packed = (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS)) | further
    packed[empty] |= np.uint64(1 << 15)
    return packed.astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity by the share of equal registers, less what chance makes equal."""
    return ((a == b).mean() - COLLISION) / (1 - COLLISION)


def least_estimate(percent: int) -> float:
    """Six standard deviations of the estimate below the wanted similarity."""
    wanted = percent / 100
    return wanted - 6 * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def band_width(percent: int) -> int:
    """Registers per band: the most that keep to ``MISSED``, at least one."""
    missed = lambda width: (1 - (percent / 100) ** width) ** (REGISTERS // width)
    return max((w for w in range(1, REGISTERS + 1) if missed(w) <= MISSED), default=1)


def _band_keys(sketch: bytes, width: int) -> list[int]:
    step = 2 * width
    return [xxhash.xxh3_64_intdigest(sketch[i * step:(i + 1) * step], seed=i) - (1 << 63) for i in range(REGISTERS // width)]


def _sketch(docs: DataFrame, text_col: str, with_set: bool) -> DataFrame:
    """Per row: columns other than the text, set size, class, and registers or the set."""
    ensure_workers_can_import(docs.sparkSession)
    others = [c for c in docs.columns if c != text_col]
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(others)):
                sets = shingle_sets([x or "" for x in part.column(len(others)).to_pylist()])
                data = [s.tobytes() if with_set else registers(s).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(map(len, sets), pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(data, pa.binary())],
                    names=[*others, "n", "class", "data"])

    return docs.select(*others, text_col).mapInArrow(run, f"{kinds}, n long, class binary, data binary")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are alike enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("registers").alias(f"r{name}"), F.col("codes").alias(f"c{name}"))
    least = least_estimate(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for ra, rb, ca, cb in zip(*(batch.column(n) for n in ("ra", "rb", "ca", "cb"))):
                near = estimate(*(np.frombuffer(x.as_buffer(), np.uint16) for x in (ra, rb))) >= least
                if near:
                    one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (ca, cb))
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    near = 100 * both >= percent * (len(one) + len(two) - both)
                keep.append(near)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    whole = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ra", "rb", "ca", "cb")
    return stored(whole.mapInArrow(run, "a long, b long"), "links")


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Classes that share a band with another one, numbered: node, class, n, registers, and one row's id and text key."""
    classes = stored(rows.where("n > 0").groupBy("class").agg(
        F.min(F.struct("id", "text_key", "n", "data")).alias("row")).select("class", "row.*"), "classes")
    width = band_width(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_band_keys(x.as_py(), width) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), REGISTERS // width))),
                                              pa.array([k for own in keys for k in own], pa.int64())], names=["class", "band"])

    bands = classes.select("class", "data").mapInArrow(run, "class binary, band long")
    shared = bands.groupBy("band").agg(F.count("*").alias("m")).where("m > 1")
    found = bands.join(shared, "band").select("class").distinct()
    return stored(classes.join(found, "class").withColumn("node", F.monotonically_increasing_id()), "candidates")


def find_links(docs: DataFrame, rows: DataFrame, text_col: str, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Candidate classes, and links (a, b) between their nodes that connect all similar classes."""
    nodes = _candidates(rows, percent)
    texts = docs.select(F.col(text_col).alias("text"), F.col("id").alias("own_id"), F.xxhash64(text_col).alias("own_key"))
    wanted = nodes.select("id", "text_key")
    texts = texts.join(wanted, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left_semi")
    sets = _sketch(texts.select("own_key", "text"), "text", True)
    sets = stored(sets.select("class", F.col("data").alias("codes")).dropDuplicates(["class"])
                  .join(nodes.select("class", "node", "n", F.col("data").alias("registers")), "class").drop("class"), "sets")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(2)]
            at = pa.array(np.repeat(np.arange(len(codes)), [len(c) for c in codes]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(np.concatenate(codes))],
                                             names=["node", "n", "code"])

    each = sets.select("node", "n", "codes").mapInArrow(spread, "node long, n long, code long")
    often = each.groupBy("code").agg(F.count("*").alias("sets")).where("sets > 1")
    common = stored(each.join(often, "code"), "shared-shingles")
    # own: shingles that no other candidate has. Up to `spare` of a set's shingles may be missing in a similar one.
    spare = F.floor(F.col("n") * (100 - percent) / 100)
    able = (common.groupBy("node", "n").agg(F.count("*").alias("m"), (F.sum("sets") / F.max("n")).alias("spread"))
            .withColumn("own", F.col("n") - F.col("m")).where(F.col("own") <= spare).drop("m", "n"))
    rarest = Window.partitionBy("node").orderBy("sets", "code")
    around = stored(common.join(able, "node").withColumn("place", F.row_number().over(rarest))
                    .withColumn("place", F.col("place") + F.col("own")).where(F.col("place") <= spare + 1)
                    .select("code", "node", "n", "place", "spread"), "rare-shingles")
    centre = around.groupBy("code").agg(F.max(F.struct("spread", "node", "n")).alias("c"), F.count("*").alias("m")).where("m > 1")
    centre = stored(centre.select("code", F.col("c.node").alias("centre"), F.col("c.n").alias("centre_n")), "centres")
    sized = lambda a, b: (100 * F.least(a, b) >= percent * F.greatest(a, b))
    stars = (around.join(centre, "code").where((F.col("node") != F.col("centre")) & sized(F.col("n"), F.col("centre_n")))
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    links = _confirm(stars, sets, percent)
    roots = connected_components(links)
    middle = centre.join(roots.withColumnRenamed("node", "centre"), "centre", "left").select(
        "code", F.coalesce("root", "centre").alias("centre_root"))
    placed = stored(around.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(middle, "code")
                    .select("code", "node", "n", "place", "root", (F.col("root") != F.col("centre_root")).alias("apart")), "placed")
    # If this is the first shingle in order that two sets share, they share no more than what either has from here on.
    most = F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2")) + 1
    other = placed.select("code", *[F.col(c).alias(f"{c}2") for c in ("node", "n", "place", "root", "apart")])
    rest = (placed.where("apart").join(other, "code")
            .where((F.col("root") != F.col("root2")) & (~F.col("apart2") | (F.col("node") < F.col("node2")))
                   & (100 * most >= percent * (F.col("n") + F.col("n2") - most)))
            .select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")))
    rest = rest.distinct()
    return nodes, links.unionByName(_confirm(rest, sets, percent))


def _grouped(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Per row: id, text_key, n, component_id, and whether id and text are those that its group keeps."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(_sketch(docs.withColumn("text_key", F.xxhash64("text")).select("id", "text_key", "text"), "text", False), "sketches")
    nodes, links = find_links(docs, rows, "text", percent)
    roots = connected_components(links)
    member = nodes.join(roots, "node").select("class", "root")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key"))
    classes = rows.where("n > 0").groupBy("class").agg(first.alias("least")).join(member, "class", "left")
    groups = classes.where("root IS NOT NULL").groupBy("root").agg(F.min("least").alias("group_least"))
    classes = stored(classes.join(groups, "root", "left").select("class", F.coalesce("group_least", "least").alias("least")), "groups")
    out = rows.where("n > 0").select("id", "text_key", "n", "class").join(classes, "class").select(
        "id", "text_key", "n", F.col("least.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("least.id")) & (F.col("text_key") == F.col("least.text_key"))).alias("kept"))
    return out.unionByName(rows.where("n = 0").select("id", "text_key", "n", F.col("id").alias("component_id"), F.lit(True).alias("kept")))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = PERCENT) -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``.

    Texts are linked from a similarity of ``percent`` / 100. Rows of the same id
    and text are marked alike."""
    return _grouped(docs, id_col, text_col, percent).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """One row of each group stays, that with the smallest id; columns stay as they are.

    Rows without shingles stay. Of rows that share the kept id and text, one stays."""
    grouped = stored(_grouped(docs, id_col, text_col, percent).where("n > 0"), "near-duplicates")
    keys = [F.col("id").alias("near_duplicate_id"), F.col("text_key").alias("near_duplicate_text")]
    same = lambda rows, found: (rows[id_col].eqNullSafe(found["near_duplicate_id"])
                                & (F.xxhash64(rows[text_col]) == found["near_duplicate_text"]))
    extra = grouped.where("NOT kept").select(*keys).distinct()
    kept = docs.join(extra, same(docs, extra), "left_anti")
    repeated = stored(grouped.where("kept").groupBy(*keys).count().where("count > 1").drop("count"), "repeated-rows")
    single = kept.join(repeated, same(kept, repeated), "left_anti")
    return single.unionByName(kept.join(repeated, same(kept, repeated), "left_semi").dropDuplicates([id_col, text_col]))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it to keep."""
    return group_near_duplicates(read_table(spark, folder, "documents"), percent=85)
