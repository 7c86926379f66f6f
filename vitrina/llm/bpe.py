"""Byte-pair encoding and decoding over a memory-mapped word automaton.

The corpus' frequent words are encoded once and compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and each edge carries how many
words come before it, so that a path adds up to the word's number and with it
to its token ids. Tasks map the file into memory and look words up in it; every
other word is merged by the vocabulary's ranks, so ids never depend on what the
automaton holds.

Null texts count as empty and have no ids."""

from __future__ import annotations

import hashlib
import json
import mmap
import os
import re
import struct
import tempfile
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import kept_in_worker, read_table, slices, stored, with_text_columns
from vitrina.session import ensure_workers_can_import

#: Words that the automaton holds at most; the others are merged when met.
LEXICON_WORDS = 1 << 18
#: Chunks whose ids a Python worker remembers before it starts over, some 300 MB.
REMEMBERED = 800_000
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 400_000

#: Unicode white space, which separates chunks.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")


class Vocabulary:
    """Ids, merge ranks and special tokens of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Printable Latin-1 stands for itself, the other bytes for U+0100 onwards.
        plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        rest = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        raw = lambda token: bytes(map(byte.__getitem__, token))
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): r for r, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        parts, never = [piece[i:i + 1] for i in range(len(piece))], 1 << 30
        if len(parts) > 200:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            joined = parts[i] + parts[i + 1]
            parts[i:i + 2] = [joined]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], joined), never)
            if i < len(ranks):
                ranks[i] = rank((joined, parts[i + 1]), never)
        return [self.ids[p] for p in parts]

    def _merge_long(self, parts: list[bytes]) -> list[int]:
        """The same merges for very long pieces, with a heap of neighbours."""
        from heapq import heapify, heappop, heappush

        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = [(r, i, p) for i, p in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(p)) is not None]
        heapify(heap)
        alive = [True] * len(parts)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if not alive[i] or j < 0 or (parts[i], parts[j]) != pair:
                continue
            parts[i], alive[j], after[i] = parts[i] + parts[j], False, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := self.ranks.get((parts[a], parts[b]))) is not None:
                    heappush(heap, (r, a, (parts[a], parts[b])))
        return [self.ids[p] for p, there in zip(parts, alive) if there]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Serialise words and their ids as a minimal acyclic transducer.

    Words are added in sorted order. When a word leaves the previous one's
    path, the states left behind are final and are replaced by an equal state
    if there is one. Layout: counts; per state the first edge and whether a
    word ends there; per edge its label, target and number of earlier words;
    per word the first id; ids."""
    known: dict[tuple, int] = {}
    states: list[tuple] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    path: list[list] = [[False, []]]
    previous = b""
    ordered = sorted(entries)

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], settle(node)))

    for word in ordered:
        shared = len(os.path.commonprefix([word, previous]))
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        previous = word
    close(0)
    root = settle(path[0])
    below: list[int] = []
    for final, edges in states:
        below.append(final + sum(below[target] for _, target in edges))
    first, ends, labels, targets, skips = [0], [], [], [], []
    for final, edges in states:
        ahead = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skips.append(ahead)
            ahead += below[target]
        ends.append(int(final))
        first.append(len(labels))
    starts, ids = [0], []
    for word in ordered:
        ids += entries[word]
        starts.append(len(ids))
    parts = [first, ends, labels, targets, skips, starts, ids]
    return b"".join(struct.pack(f"<{len(p)}i", *p) for p in ([root, *map(len, parts)], *parts))


class Lexicon:
    """Looks words up in a compiled file that is mapped into memory."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            self._map = memoryview(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)).cast("i")
        at, parts = 8, []
        for size in self._map[1:8]:
            parts.append(self._map[at:at + size])
            at += size
        self._root = self._map[0]
        self._first, self._ends, self._labels, self._targets, self._skips, self._starts, self._ids = parts

    def get(self, word: bytes) -> list[int] | None:
        state, number = self._root, 0
        for byte in word:
            high = self._first[state + 1]
            edge = bisect_left(self._labels, byte, self._first[state], high)
            if edge == high or self._labels[edge] != byte:
                return None
            number += self._skips[edge]
            state = self._targets[edge]
        return self._ids[self._starts[number]:self._starts[number + 1]].tolist() if self._ends[state] else None


class Encoder:
    """Encodes texts chunk by chunk, remembering recent chunks.

    A chunk is a run of white space or a word with the space before it; no
    token crosses its ends. What is kept of a chunk is its ids as decimals and
    the bytes that they decode to: plain values, which Python's garbage collector
    need not visit."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._seen: dict[str, tuple[str, bytes]] = {}
        self._special = {t: self._encoded([i]) for t, i in vocabulary.special.items()}
        listed = "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self._split = re.compile(f"({listed})") if listed else None

    def _encoded(self, ids: list[int]) -> tuple[str, bytes]:
        return ",".join(map(str, ids)), b"".join(map(self.vocabulary.tokens.__getitem__, ids))

    def piece(self, piece: bytes) -> list[int]:
        ids = self.lexicon.get(piece) if self.lexicon else None
        return self.vocabulary.merge(piece) if ids is None else ids

    def _chunk(self, chunk: str) -> tuple[str, bytes]:
        out = self._encoded([i for p in PIECE.findall(chunk) for i in self.piece(p.encode("utf-8"))])
        if len(self._seen) >= REMEMBERED:
            self._seen.clear()
        self._seen[chunk] = out
        return out

    def chunks(self, text: str) -> list[tuple[str, bytes]]:
        seen, out = self._seen, []
        for part in self._split.split(text) if self._split and self._split.search(text) else [text]:
            if part in self._special:
                out.append(self._special[part])
            else:
                out += [seen[c] if c in seen else self._chunk(c) for c in CHUNK.findall(part)]
        return out

    def encode(self, text: str) -> list[int]:
        return [int(i) for ids, _ in self.chunks(text) for i in ids.split(",")]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text_col: str, limit: int) -> list[str]:
    """The corpus' most frequent words, counted over all texts, at most ``limit``.

    Of words that are equally frequent, all are taken or none."""
    ensure_workers_can_import(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        counted = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                                     names=["word", "n"])
        for batch in batches:
            for part in slices(batch, 0):
                counts.update(chain.from_iterable((x or "").split() for x in part.column(0).to_pylist()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    counted = docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted.where((F.length("word") <= 64) & (F.col("n") > 1)), "word-counts")
    least, taken = None, 0
    for n, size in counted.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        taken += size
        if taken > limit:
            break
        least = n
    return [] if least is None else counted.where(F.col("n") >= least).select("word").toArrow().column(0).to_pylist()


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words and send the file to every executor; returns its name.

    The file is bounded by ``limit`` words of at most 64 characters."""
    entries: dict[bytes, list[int]] = {}
    for word in frequent_words(docs, text_col, limit):
        for piece in PIECE.findall(" " + word):
            raw = piece.encode("utf-8")
            if raw not in entries:
                entries[raw] = vocabulary.merge(raw)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="vitrina-lexicon-"), name)
    with open(path, "wb") as f:
        f.write(compile_lexicon(entries))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, keep_ids: bool = True,
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Append ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, on request, ``token_ids``.

    ``tokenizer`` is a byte-level tokenizer file that the caller can read; by
    default the one in the folder that TOKENIZER_DIR names."""
    vocabulary = Vocabulary(tokenizer_path(tokenizer))
    name = build_lexicon(docs, vocabulary, text_col, lexicon_words)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    fields += [T.StructField("token_ids", T.ArrayType(T.IntegerType()))] if keep_ids else []

    def start():
        # The worker's encoder, with the chunks that its earlier tasks met.
        encoder = kept_in_worker(name, lambda: Encoder(shared.value, Lexicon(SparkFiles.get(name))))

        def run(texts: list[str]) -> list[pa.Array]:
            n, ids_sha, text_sha, kept = [], [], [], []
            for text in texts:
                chunks = encoder.chunks(text)
                ids = ",".join([c[0] for c in chunks])
                n.append(ids.count(",") + 1 if ids else 0)
                ids_sha.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded = b"".join([c[1] for c in chunks]).decode("utf-8", "replace")
                text_sha.append(hashlib.sha256(decoded.encode("utf-8")).hexdigest())
                if keep_ids:
                    kept.append(pa.array(np.fromstring(ids, np.int32, sep=",") if ids else [], pa.int32()))
            out = [pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            return out + ([_lists(kept)] if keep_ids else [])

        return run

    return with_text_columns(docs, text_col, T.StructType(fields), start, keeps=name)


def _lists(arrays: list[pa.Array]) -> pa.Array:
    offsets = [0]
    for a in arrays:
        offsets.append(offsets[-1] + len(a))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(arrays))


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, keep_ids=False).drop("text")
