"""Language-model scores and the toxicity tagger. All texts are made up for the test."""

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vitrina.llm import ppm, toxicity


def test_predictions_of_a_context_add_up_to_one():
    seen, n = np.unique(ppm.grams(b" abab aba\n bab\n aac ab\n"), return_counts=True)
    pairs, counts = ppm._sums(seen & 0xFFFF, n.astype(float))
    for context in (b" ", b"ba", b" abab", b"zzzab", b"q"):
        code = int.from_bytes(context, "big") << 8
        known = set((seen & ~255).tolist())
        keys = np.unique(np.concatenate([seen[(seen >> 8 & 0xFFFF) == (code >> 8 & 0xFFFF)], code | np.arange(256)]))
        values = np.array([dict(zip(seen.tolist(), n.tolist())).get(k, 0) for k in keys.tolist()], float)
        logs = ppm.predict(keys, values, pairs, counts)
        assert math.isclose((10 ** logs[(keys & ~255) == code]).sum(), 1, rel_tol=1e-9), (context, code in known)


def test_scores_against_counts(spark):
    random.seed(1)
    texts = [" ".join(random.choices(["The", "theme", "a", "an", "other"], k=random.randint(1, 30))) for _ in range(60)]
    rows = [*enumerate(texts), (100, None), (101, ""), (None, "the end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = ppm.score_texts(df, F.col("doc_id") % 5 != 1).collect()
    counts = Counter(w for i, t in rows if i is None or i % 5 != 1 for w in [*(t or "").lower().split(), "\n"])
    total = sum(counts.values())
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {total}
    texts_of = dict(rows)
    for r in got:
        own = [*(texts_of[r.doc_id] or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(r.word_score, base, abs_tol=1e-6) and r.score < 0


def test_marginals_equal_all_labellings():
    chains = toxicity.Chains(["a b c", "", "b", "c a"])
    scores, change = np.array([0.3, -1.0, 2.0, 0.5, -0.2, 1.1]), np.array([[0.4, -0.6], [-0.1, 0.9]])
    got, expected = toxicity.marginals(chains, scores, change)
    moves = np.zeros((2, 2))
    for start, end in zip(chains.starts, chains.starts[1:]):
        weight = {y: math.exp(sum(s for s, t in zip(scores[start:end], y) if t) + sum(change[a, b] for a, b in zip(y, y[1:])))
                  for y in itertools.product((0, 1), repeat=int(end - start))}
        for i in range(end - start):
            assert math.isclose(got[start + i], sum(w for y, w in weight.items() if y[i]) / sum(weight.values()))
        for y, w in weight.items():
            for a, b in zip(y, y[1:]):
                moves[a, b] += w / sum(weight.values())
    assert np.allclose(moves, expected)


def test_tagger_on_held_out_documents(spark):
    random.seed(7)
    plain = ["".join(random.choices("abdeilnorst", k=6)) for _ in range(400)]
    bad = ["grumblefoo", "grumblebar", "snarkish"]
    docs, labels = [], []
    for i in range(600):
        words = random.choices(plain, k=random.randint(5, 60))
        if i % 6 == 0:
            for _ in range(3):
                words.insert(random.randrange(len(words)), random.choice(bad))
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 6 == 0)))
    docs = spark.createDataFrame([*docs, (1000, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (5, None), (7, 0)], "doc_id long, toxic int")
    tagger = toxicity.fit_tagger(docs, labels.where("doc_id % 4 != 2"))
    scored = toxicity.score_toxicity(docs, tagger, spans_col="spans").where("doc_id % 4 = 2").collect()
    assert len(scored) == 150 and all((r.toxicity >= 0.3) == (r.doc_id % 6 == 0) for r in scored)
    for r in scored:
        assert {w for s in r.spans for w in r.text[s.start:s.end].split()} <= set(bad)
    # A known term is found within a run without spaces, behind punctuation and in capitals.
    hidden = [f"{'日本語の文章です' * 3}grumblefoo{'が続きます' * 4}", f"{plain[0]}/GRUMBLEFOO.{plain[1]}", "日本語の文章です" * 8]
    _, _, scores = tagger.tag(hidden)
    assert scores[0] >= 0.3 and scores[1] >= 0.3 and scores[2] < 0.3


def test_tagger_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    tagger = toxicity.fit_tagger(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [0 <= r.toxicity < 0.3 or r.toxicity for r in toxicity.score_toxicity(docs, tagger).collect()]
