"""Sharding by extendible hashing.

A directory maps hash prefixes to shards. All rows start in one shard; a shard
over its byte limit is split on the next bit of the hash, the others are left
as they are, until every shard fits. Rows of one key stay together, so a key
that is larger than the limit by itself gets a shard of its own. Adding rows
later splits single shards and moves nothing else.

Null texts count 0 bytes. Rows without a key are hashed by their text."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import read_table, stored

SHARD_BYTES = 64 << 20
HASH_BITS = 62
#: Bits beyond an even split that one pass over the sizes looks ahead.
AHEAD = 4


def _prefix(hash_col: str, depth) -> F.Column:
    """The first ``depth`` of HASH_BITS bits."""
    return F.expr(f"shiftright({hash_col}, {HASH_BITS} - {depth})")


def _hash(key_col: str, text_col: str) -> F.Column:
    own = F.when(F.col(key_col).isNull(), F.xxhash64(text_col, F.lit(1))).otherwise(F.xxhash64(key_col))
    return own.bitwiseAND((1 << HASH_BITS) - 1)


def _bits() -> F.Column:
    """A shard's hash prefix as text."""
    return F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))


def _placed(docs: DataFrame, key_col: str, text_col: str, limit: int) -> DataFrame:
    """Key, bytes, hash and shard (depth, prefix, shard_bytes) of every row.

    Each pass sums bytes by a prefix some bits longer than an even split would
    need, adds the sums up to all shorter prefixes, and takes for each row the
    shortest that fits. Only rows of prefixes that are still too large go on
    to a further pass."""
    rows = stored(docs.select(
        F.col(key_col).alias("key"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
        _hash(key_col, text_col).alias("hash")), "shard-sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth, parts = 0, []
    while True:
        deep = min(HASH_BITS, depth + max(1, ceil(log2(max(1, total / limit)))) + AHEAD)
        cells = rows.groupBy(_prefix("hash", deep).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deep))))
                  .withColumn("prefix", F.expr(f"shiftright(cell, {deep} - depth)")))
        fits = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
        fits = fits.where((F.col("shard_bytes") <= limit) | (F.col("depth") == HASH_BITS))
        chosen = (levels.join(fits, ["depth", "prefix"]).groupBy("cell")
                  .agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard")))
        placed = rows.withColumn("cell", _prefix("hash", deep)).join(chosen, "cell", "left").drop("cell")
        placed = stored(placed, "shard-pass")
        parts.append(placed.where("shard IS NOT NULL"))
        rows = placed.where("shard IS NULL").drop("shard")
        total = rows.agg(F.sum("bytes")).first()[0]
        if total is None:
            break
        depth = deep
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("key", "bytes", "hash", "shard.depth", "shard.prefix", "shard.shard_bytes")


def _with_shard(docs: DataFrame, key_col: str, text_col: str, limit: int) -> tuple[DataFrame, str]:
    """The rows with their shard as a struct in a column of the returned, unused name.

    Rows of one hash share a shard, so the hash leads each row to it, with or without a key."""
    name = "shard"
    while name in map(str.lower, docs.columns):
        name += "_"
    shards = _placed(docs, key_col, text_col, limit).select(
        F.col("hash").alias(f"{name}_hash"), F.struct("depth", "prefix", "shard_bytes", _bits().alias("bits")).alias(name)).distinct()
    joined = docs.join(shards, _hash(key_col, text_col) == shards[f"{name}_hash"])
    return joined.select(*[docs[c] for c in docs.columns], shards[name]), name


def assign_shards(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                  limit: int = SHARD_BYTES) -> DataFrame:
    """Append ``bytes`` and the shard (``depth``, ``prefix``, ``shard_bytes``) to every row.

    Existing columns of these names are replaced."""
    rows, name = _with_shard(docs, key_col, text_col, limit)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    new = {"bytes": size, **{c: F.col(name)[c] for c in ("depth", "prefix", "shard_bytes")}}
    return rows.select(*[c for c in docs.columns if c.lower() not in new], *[value.alias(c) for c, value in new.items()])


def write_shards(docs: DataFrame, path: str, key_col: str = "doc_id", text_col: str = "text",
                 limit: int = SHARD_BYTES) -> None:
    """Write all rows and columns as Parquet into a new folder, one subfolder per shard.

    Subfolders are named by the bits of the hash prefix after a "b", which keeps
    them text when they are read back."""
    rows, name = _with_shard(docs, key_col, text_col, limit)
    rows = rows.withColumn(name, F.concat(F.lit("b"), F.col(name)["bits"]))
    rows.hint("rebalance", name).write.partitionBy(name).parquet(path)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, in shards of at most 64 MiB of text: the bits of
    its hash prefix as text, and the bytes of the document and of the shard."""
    placed = _placed(read_table(spark, folder, "documents"), "doc_id", "text", SHARD_BYTES)
    return placed.select(F.col("key").alias("doc_id"), _bits().alias("shard"), F.col("bytes").alias("doc_bytes"), "shard_bytes")
