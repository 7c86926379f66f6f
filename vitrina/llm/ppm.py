"""Language-model scores by prediction by partial matching (PPM).

The model predicts a text byte by byte, with A-Z in lower case and runs of
white space as one space. Its trie holds the contexts of up to five bytes, with
how often each byte followed in the training texts. A byte that a context has
not seen costs an escape to the next shorter context; bytes that the longer one
has seen are excluded there. The chance of an escape is that of method C:
distinct successors against all.

All contexts of the corpus take part, whatever its size. Texts are read in
blocks, and each block's distinct words and contexts are counted. The counts
are summed over the corpus, and each block gets back what its own texts need,
so no task or driver holds the whole model. A word-frequency model is scored
along with it, as a baseline.

Null and empty texts consist of their end alone. Rows without an id train the
model."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import WordIds, read_table, slices, stored, word_hashes, words
from vitrina.session import ensure_workers_can_import

ORDER = 5
BLOCK_BYTES, CHUNK_BYTES = 32 << 20, 2 << 20
#: The byte that ends a text; words hold no white space.
_END = 10
_SIGN = np.uint64(1 << 63)


def _text_bytes(text: str | None) -> bytes:
    return b" " + b" ".join([*words(text or ""), b"\n"])


def grams(texts: bytes) -> np.ndarray:
    """Each byte below the bytes before it in its text, packed into one integer.

    The space that starts a text is known and not predicted."""
    raw = np.maximum(np.frombuffer(texts, np.uint8), 1).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(raw == _END)[:-1] + 1])
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    codes = raw.copy()
    for i in range(1, ORDER + 1):
        codes[i:] |= np.where(place[i:] >= i, raw[:-i] << (8 * i), 0)
    return codes[place > 0]


def _word_keys(distinct: list[bytes]) -> np.ndarray:
    """Word hashes as negative numbers; packed contexts are positive ones."""
    return (word_hashes(distinct) | _SIGN).view(np.int64)


def _merged(keys: np.ndarray, n: np.ndarray, more: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of sorted keys with further ones added."""
    at = np.searchsorted(keys, more)
    old = at < len(keys)
    old[old] = keys[at[old]] == more[old]
    n[at[old]] += times[old]
    return np.insert(keys, at[~old], more[~old]), np.insert(n, at[~old], times[~old])


def _count(chunks: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words and grams of (training, other) texts, with their training counts."""
    known, counts = WordIds(), []
    codes, n = np.zeros(0, np.int64), np.zeros(0, np.int32)
    for pair in chunks:
        for learn, texts in zip((1, 0), pair):
            if texts:
                counts.append((known.of(texts.split(b" ")[1:]), learn))
                more, times = np.unique(grams(texts), return_counts=True)
                codes, n = _merged(codes, n, more, (times * learn).astype(np.int32))
    total = np.zeros(len(known), np.int64)
    for ids, learn in counts:
        if learn:
            total += np.bincount(ids, minlength=len(known))
    return np.concatenate([_word_keys(known), codes]), np.concatenate([total, n.astype(np.int64)])


def read_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of (id, training, text): rows of texts, and rows of keys with counts.

    Written once, so that block numbers are final."""
    ensure_workers_can_import(docs.sparkSession)
    schema = pa.schema([("block", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("ids", pa.list_(pa.int64())),
                        ("training", pa.list_(pa.bool_())), ("texts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 2, BLOCK_BYTES):
                chunks = []
                for chunk in slices(part, 2, CHUNK_BYTES):
                    training = chunk.column(1).to_pylist()
                    texts = [_text_bytes(t) for t in chunk.column(2).to_pylist()]
                    chunks.append(tuple(b"".join([t for t, x in zip(texts, training) if x == learn]) for learn in (True, False)))
                    yield pa.RecordBatch.from_pylist([{"block": block, "ids": chunk.column(0).to_pylist(), "training": training,
                                                       "texts": zlib.compress(b"".join(texts))}], schema=schema)
                keys, n = _count(chunks)
                nothing = [pa.nulls(len(keys), schema.field(i).type) for i in (3, 4, 5)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(keys), pa.array(n), *nothing], schema=schema)
                block += 1

    return stored(docs.select("id", "training", "text").mapInArrow(
        run, "block long, key long, n long, ids array<long>, training array<boolean>, texts binary"), "text-blocks")


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    once, place = np.unique(keys, return_inverse=True)
    return once, np.bincount(place, n, len(once))


def _look(table: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Values by sorted keys; 0 for keys that are not there."""
    if not len(table):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], 0)


def predict(codes: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray) -> np.ndarray:
    """log10 probability of each gram.

    ``codes`` hold all grams whose contexts end alike, with their training
    counts; ``short`` holds the counts of all pairs of bytes."""
    logs, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
    above: tuple | None = None
    for order in range(ORDER, -1, -1):
        mask = (1 << 8 * (order + 1)) - 1
        if order > 1:
            deep = (codes >> (8 * order)) > 0
            pairs, seen = _sums(codes[deep & (counts > 0)] & mask, counts[deep & (counts > 0)])
        else:
            deep = np.ones(len(codes), bool)
            pairs, seen = _sums(short & mask, short_counts)
        contexts, total = _sums(pairs >> 8, seen)
        kinds = _sums(pairs >> 8, np.ones(len(pairs)))[1]
        own = (codes & mask) >> 8
        n, u = _look(contexts, total, own), _look(contexts, kinds, own)
        if above is not None:
            # What the longer context has seen is excluded here.
            longer, longer_order = above
            longer_mask = (1 << 8 * (longer_order + 1)) - 1
            owner, shadow = _sums(longer >> 8, _look(pairs, seen, longer & mask))
            number = _sums(longer >> 8, np.ones(len(longer)))[1]
            whole = (codes & longer_mask) >> 8
            reach = (codes >> (8 * longer_order)) > 0 if longer_order else deep
            n = n - np.where(reach, _look(owner, shadow, whole), 0)
            u = u - np.where(reach, _look(owner, number, whole), 0)
        count = _look(pairs, seen, codes & mask)
        here = open_ & deep & (u > 0)
        hit = here & (count > 0)
        logs[hit] += np.log10(count[hit] / (n[hit] + u[hit]))
        miss = here & (count == 0)
        logs[miss] += np.log10(u[miss] / (n[miss] + u[miss]))
        open_ &= ~hit
        above = (pairs, order)
    logs[open_] -= np.log10(max(1, 256 - len(above[0])))
    return logs


def score_texts(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows for which ``training`` holds and score all rows.

    Returns the id, ``training``, ``n_tokens`` (words and the end), ``n_known``
    (those that the training texts have), ``train_tokens``, ``word_score`` of
    the word-frequency model and ``score`` of the PPM model, both log10."""
    spark = docs.sparkSession
    blocks = read_blocks(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(training, F.lit(True)).alias("training"),
                                     F.col(text_col).alias("text")))
    items = blocks.where("key IS NOT NULL").select("block", "key", "n")
    totals = stored(items.groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts")
    known = totals.where("key < 0 AND n > 0").agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = known[0] or 0, known[1]
    # At most 65,536 pairs of bytes.
    pairs = (totals.where("key > 0 AND n > 0").groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair"))
             .agg(F.sum("n").alias("n")).orderBy("pair").toArrow())
    short = spark.sparkContext.broadcast((pairs.column("pair").to_numpy(), pairs.column("n").to_numpy().astype(np.float64)))

    def learn(group):
        codes, counts = group.column("key").to_numpy(), group.column("n").to_numpy().astype(np.float64)
        return pa.table({"key": codes, "value": predict(codes, counts, *short.value).astype(np.float32)})

    trie = (totals.where("key > 0").groupBy(F.expr("shiftright(key, 8) & 65535").alias("ending"))
            .applyInArrow(learn, "key long, value float"))
    base = F.log10((F.col("n") + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    # Words that the training texts lack have a value above 0, which no logarithm of a probability has.
    frequency = totals.where("key < 0").select("key", F.when(F.col("n") > 0, base).otherwise(1.0).alias("value"))
    unknown = float(np.log10(0.5 / (tokens + 0.5 * (distinct + 1))))
    values = frequency.unionByName(trie.withColumn("value", F.col("value").cast("double")))
    needed = items.select("block", "key").join(values, "key")
    texts = blocks.where("texts IS NOT NULL").select(F.col("block").alias("texts_of"), "ids", "training", "texts")

    def score(model, chunks):
        place, values = pd.Index(model.column("key").to_numpy()), model.column("value").to_numpy()
        out = []
        for chunk in chunks.to_pylist():
            raw = zlib.decompress(chunk["texts"])
            ids = WordIds()
            tokens_ = ids.of(raw.split(b" ")[1:])
            ends = np.flatnonzero(tokens_ == ids[b"\n"])
            starts = np.concatenate([[0], ends[:-1] + 1])
            word = values[place.get_indexer(_word_keys(ids))][tokens_]
            codes = grams(raw)
            logs = values[place.get_indexer(codes)]
            first = np.concatenate([[0], np.flatnonzero((codes & 255) == _END)[:-1] + 1])
            out.append(pa.table({
                "id": pa.array(chunk["ids"], pa.int64()), "training": pa.array(chunk["training"], pa.bool_()),
                "n_tokens": ends - starts + 1, "n_known": np.add.reduceat((word <= 0).astype(np.int64), starts),
                "word_score": np.add.reduceat(np.where(word <= 0, word, unknown), starts), "score": np.add.reduceat(logs, first)}))
        return pa.concat_tables(out)

    scored = needed.groupBy("block").cogroup(texts.groupBy("texts_of")).applyInArrow(
        score, "id long, training boolean, n_tokens long, n_known long, word_score double, score double")
    return scored.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(tokens).cast("long"))


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; a fifth of them is held out of the training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("word_score").alias("base_score"), "score")
