"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, words are not. Word labels come from the documents: in
a toxic document, a word is taken as toxic if its form, or a beginning or end
of it, is found almost only in toxic documents; how rarely it may occur in clean
ones is settled by words of one half of the documents that are tried on the other
half. A two-state field is trained on these words; its weights are on hashed
forms, beginnings and ends, so that it also knows words that it has not seen.
Forward-backward passes give each word's marginal probability of being toxic; a
document's score is a logistic function of their sum, their maximum and their
share.

Words end at white space and ASCII punctuation. A longer run, such as a sentence
in a script without spaces, is read as overlapping pieces that start at each of
its characters, so that a term is found wherever it stands.

Null and empty texts have no words; their score is the function's value at zero.
Repeated rows get equal scores; existing columns of a result's name are replaced."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.chains import Layout, fit, marginals
from vitrina.llm.common import WordIds, read_table, with_text_columns

#: Labelled documents that the model is fitted on at most, of each class.
SAMPLE_TOXIC, SAMPLE_CLEAN = 2_500, 5_000
#: Documents with more text than this stay out of the sample (they are still scored).
SAMPLE_TEXT_BYTES = 20_000
#: Score from which a document counts as toxic.
REJECT_FROM = 0.3

BUCKET_BITS = 20
LENGTHS = (4, 5, 6, 7, 8, 10)
#: Bytes of a word at most, and of the pieces of a longer one.
FORM, PIECE = 24, 12
#: Words of a document that the field is fitted on at once.
FITTED_WORDS = 128
#: Purity that a feature of toxic words may need; the best one is found in training.
PURITIES = (0.998, 0.995, 0.99, 0.97, 0.95)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Lower case, and spaces for everything in ASCII but letters and digits.
_WORD = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def features(forms: list[bytes]) -> np.ndarray:
    """Hash buckets of each form: itself, its beginnings and its ends; -1 where
    the form is too short to have one."""
    size = np.fromiter(map(len, forms), np.int64, len(forms))
    columns = []
    for side, texts in enumerate((forms, [f[::-1] for f in forms])):
        raw = np.array(texts, f"S{FORM}").view(np.uint8).reshape(len(forms), FORM)
        code = np.full(len(forms), side + 1, np.uint64)
        for at in range(FORM if side == 0 else max(n for n in LENGTHS if n <= 6)):
            code = (code ^ (raw[:, at].astype(np.uint64) + np.uint64(1))) * _MIX
            code ^= code >> np.uint64(29)
            if at + 1 in LENGTHS:
                bucket = (code * _MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
                columns.append(np.where(size > at + 1, bucket, np.int32(-1)))
        if side == 0:
            columns.append(((code + np.uint64(7)) * _MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.stack(columns, 1)


def pieces(word: bytes) -> list[bytes]:
    """A long run as pieces that start at each of its characters."""
    starts = [i for i, b in enumerate(word) if b & 0xC0 != 0x80]
    return [word[i:i + PIECE] for i in starts]


class Chains(Layout):
    """The words of many texts, as numbers of their forms."""

    def __init__(self, texts: list[str]) -> None:
        ids = WordIds()
        tokens = [ids.of(t.encode("utf-8").translate(_PLAIN).split()).astype(np.int32) for t in texts]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.words = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
        del tokens
        cut = {i: ids.of(pieces(word)) for i, word in enumerate(list(ids)) if len(word) > FORM}
        if cut:
            parts = np.ones(len(ids), np.int64)
            parts[list(cut)] = [len(p) for p in cut.values()]
            first = np.concatenate([[0], np.cumsum(parts)])
            known = np.repeat(np.arange(len(ids)), parts)
            for i, numbers in cut.items():
                known[first[i]:first[i + 1]] = numbers
            grown = parts[self.words]
            within = np.arange(grown.sum()) - np.repeat(np.cumsum(grown) - grown, grown)
            lengths = np.bincount(np.repeat(np.arange(len(lengths)), lengths), grown, len(lengths)).astype(np.int64)
            self.words = known[np.repeat(first[self.words], grown) + within].astype(np.int32)
        self.forms = [w[:FORM] for w in ids]
        super().__init__(lengths)


@dataclass(frozen=True)
class Tagger:
    """Weights of features and transitions, and of the document score."""

    weights: np.ndarray
    bias: float
    change: np.ndarray
    document: np.ndarray

    def word_scores(self, chains: Chains) -> np.ndarray:
        if not chains.forms:
            return np.zeros(0)
        found = features(chains.forms)
        return (np.where(found >= 0, self.weights[found], 0).sum(1, dtype=np.float64) + self.bias)[chains.words]

    def tag(self, texts: list[str]) -> tuple[Chains, np.ndarray, np.ndarray]:
        """The chains, each word's probability, and each text's score."""
        chains = Chains(texts)
        shares, _ = marginals(chains, self.word_scores(chains), self.change)
        z = np.clip(evidence(chains, shares) @ self.document, -40, 40)
        return chains, shares, 1 / (1 + np.exp(-z))


def evidence(chains: Chains, shares: np.ndarray) -> np.ndarray:
    """Per text: 1, log of the expected number of toxic words, the highest
    probability, and the square root of the expected share."""
    document, n = chains.sequence_of(), len(chains.lengths)
    total = np.bincount(document, shares, n)
    highest = np.zeros(n)
    np.maximum.at(highest, document, shares)
    return np.stack([np.ones(n), np.log1p(total), highest, np.sqrt(total / np.maximum(chains.lengths, 1))], 1)


def _telling(found: np.ndarray, seen: np.ndarray, sizes: np.ndarray, purity: float) -> np.ndarray:
    """Which forms have a feature that is found almost only in toxic documents.

    ``seen`` counts the clean and the toxic documents that have each feature, out
    of ``sizes``; classes are weighted alike."""
    rate = (seen[1] + 0.1) / max(1, sizes[1])
    pure = rate / (rate + (seen[0] + 0.5) / max(1, sizes[0])) > purity
    # Fewer documents than this can share one of many features by chance.
    least = min(6, max(3, 0.15 * sizes[1]))
    return np.append(pure & (seen[1] >= least), False)[found].any(1)


def label_words(chains: Chains, found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Word labels from document labels, one per word of the chains."""
    pairs = np.unique(chains.sequence_of() * len(chains.forms) + chains.words)
    document, word = (pairs // len(chains.forms)).astype(np.int32), (pairs % len(chains.forms)).astype(np.int32)
    del pairs
    size = 1 << BUCKET_BITS
    part = np.arange(len(toxic)) % 2 * 2 + toxic  # half and label of each document
    seen = np.zeros((4, size), np.float32)
    for column in found.T:
        bucket = column[word]
        there = bucket >= 0
        once = np.sort(document[there].astype(np.int64) * size + bucket[there])
        once = once[np.append(True, once[1:] != once[:-1])] if len(once) else once
        seen += np.bincount(part[once // size] * size + once % size, minlength=4 * size).reshape(4, size)
    sizes = np.bincount(part, minlength=4)
    # What one half of the documents tells is tried on the other half.
    right = np.zeros(len(PURITIES))
    for half in (0, 1):
        other = np.arange(len(toxic)) % 2 != half
        tried = other[document]
        for i, purity in enumerate(PURITIES):
            telling = _telling(found, seen[2 * half:2 * half + 2], sizes[2 * half:2 * half + 2], purity)
            flagged = np.bincount(document[tried], telling[word[tried]], len(toxic)) > 0
            right[i] += sum((flagged == label)[other & (toxic == label)].sum() / max(1, (other & (toxic == label)).sum()) for label in (0, 1))
    telling = _telling(found, seen[:2] + seen[2:], sizes[:2] + sizes[2:], PURITIES[int(right.argmax())])
    return (telling[chains.words] & (toxic[chains.sequence_of()] == 1)).astype(np.float32)


def train(texts: list[str], toxic: np.ndarray, importance: np.ndarray, steps: int = 20) -> Tagger:
    """Fit the field by its likelihood's gradient, then the document score.

    ``texts`` is emptied once the words are known."""
    chains = Chains(texts)
    texts.clear()
    size = 1 << BUCKET_BITS
    if not chains.forms or toxic.min() == toxic.max():
        share = float(np.average(toxic, weights=importance)) if len(toxic) else 0.0
        prior = np.log((share + 1e-3) / (1 - share + 1e-3))
        return Tagger(np.zeros(size, np.float32), -8.0, np.zeros((2, 2)), np.array([prior, 0, 0, 0]))
    found = features(chains.forms)
    labels = label_words(chains, found, toxic)
    rows = np.nonzero(found >= 0)[0].astype(np.int32)
    # Long documents are fitted in pieces, which lose one step in so many.
    short = Layout(np.concatenate([[FITTED_WORDS] * (n // FITTED_WORDS) + [n % FITTED_WORDS] for n in chains.lengths.tolist()]).astype(np.int64))
    weights, bias, change = fit(short, chains.words, rows, found[found >= 0], size, labels, steps, rate=0.3, bias=-4.0, damping=3)
    tagger = Tagger(weights, bias, change, np.zeros(4))
    known = evidence(chains, marginals(chains, tagger.word_scores(chains), change)[0])
    document = np.zeros(known.shape[1])
    penalty = np.diag([0, 1e-1, 1e-1, 1e-1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(known @ document, -40, 40)))
        slope = known.T @ (importance * (toxic - p)) - penalty @ document
        curve = (known * (importance * p * (1 - p))[:, None]).T @ known + penalty + 1e-6 * np.eye(len(document))
        document = document + np.linalg.solve(curve, slope)
    return Tagger(weights, bias, change, document)


def fit_tagger(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "toxic") -> Tagger:
    """Fit on a bounded sample of labelled documents, chosen by a hash of the id.

    Repeated ids and null labels stay out of the sample."""
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col)
             .agg(F.min(label_col).alias("toxic"), F.max(label_col).alias("most")).where("toxic = most"))
    each = known.groupBy("toxic").count().collect()
    sizes = {r["toxic"]: r["count"] for r in each}
    order = F.xxhash64(id_col, F.lit(17))
    # Twice the wanted number, for ids without a text and texts that are too long.
    take = lambda label, n: known.where(F.col("toxic") == label).orderBy(order, id_col).limit(2 * n).select(id_col, "toxic")
    wanted = take(1, SAMPLE_TOXIC).unionByName(take(0, SAMPLE_CLEAN))
    texts = (docs.select(F.col(id_col), F.col(text_col).alias("sample_text")).join(F.broadcast(wanted), id_col)
             .where(F.octet_length("sample_text") <= SAMPLE_TEXT_BYTES))
    sample, toxic = [], []
    for label, n in ((1, SAMPLE_TOXIC), (0, SAMPLE_CLEAN)):
        part = texts.where(F.col("toxic") == label).orderBy(order, id_col, "sample_text").limit(n).select("sample_text").toArrow()
        sample += part.column(0).to_pylist()
        toxic += [label] * part.num_rows
        del part
    toxic = np.array(toxic, np.int64)
    there = np.bincount(toxic, minlength=2)
    importance = np.array([sizes.get(t, 0) / there[t] for t in toxic])
    return train(sample, toxic, importance / importance.mean() if len(toxic) else importance)


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def score_toxicity(docs: DataFrame, tagger: Tagger, text_col: str = "text", score_col: str = "toxicity",
                   spans_col: str | None = None) -> DataFrame:
    """Append each text's score and, on request, its toxic spans as places in the
    text (code points, end exclusive). All rows and columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    fields = [T.StructField(score_col, T.DoubleType())]
    fields += [T.StructField(spans_col, T.ArrayType(SPAN))] if spans_col else []

    def start():
        def run(texts: list[str]) -> list[pa.Array]:
            chains, shares, scores = shared.value.tag(texts)
            out = [pa.array(scores, pa.float64())]
            if spans_col:
                out.append(pa.array([toxic_spans(t, shares[a:b]) for t, a, b in zip(texts, chains.starts, chains.starts[1:])],
                                    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
            return out

        return run

    return with_text_columns(docs, text_col, T.StructType(fields), start)


def places(text: str) -> list[tuple[int, int]]:
    """Start and end of every word that ``Chains`` reads."""
    out = []
    for word in _WORD.finditer(text):
        if len(word[0]) <= FORM and len(word[0].encode("utf-8")) <= FORM:
            out.append(word.span())
        else:
            held = [len(p.decode("utf-8", "ignore")) for p in pieces(word[0].encode("utf-8"))]
            out += [(word.start() + i, word.start() + i + n) for i, n in enumerate(held)]
    return out


def toxic_spans(text: str, shares: np.ndarray) -> list[dict]:
    """Runs of words that are more likely toxic than not."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], shares > 0.5, [0]]).astype(np.int8))).tolist()
    where = places(text) if edges else []
    return [{"start": where[a][0], "end": where[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that has seen three quarters of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tagger = fit_tagger(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, tagger, spans_col="toxic_spans").drop("text")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"), "toxic_spans")
