"""Near-duplicates, exact top-k and benchmark leaks against brute force on small rows."""

import random

import numpy as np

import corpus_pipeline
from vitrina.llm import components, decontaminate, neardup, topk


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(spark):
    random.seed(2)
    origin = [f"w{i}" for i in range(120)]
    texts = [None, "", " ", "a b", "a b", "b a", " ".join(origin)]
    for _ in range(150):
        words = list(origin)
        for _ in range(random.randint(0, 5)):
            words[random.randrange(len(words))] = f"x{random.random()}"
        texts.append(" ".join(words))
    rows = [*enumerate(texts, 1), (1, None), (7, texts[6])]
    got = neardup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: shingles(t) for i, t in enumerate(texts, 1)}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f", 5), (2, "a b c d e f", 6), (1, "a b c d e f", 5), (3, None, 7), (4, "", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    assert sorted(map(tuple, neardup.drop_near_duplicates(df).collect())) == [(1, "a b c d e f", 5), (3, None, 7), (4, "", 8)]


def test_rows_with_repeated_or_missing_ids_go_by_their_text(spark):
    x, y, z, odd = "a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x"
    rows = [(3, x), (5, x), (5, y), (1, z), (1, odd), (None, y), (None, "only without id"), (None, "only without id"),
            (None, "another without id"), (None, None), (None, None), (7, " "), (7, " ")]
    left = neardup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(3, x), (5, y), (1, z), (1, odd), (None, "only without id"), (None, "another without id"), *rows[-4:]]
    assert sorted(map(tuple, left), key=repr) == sorted(want, key=repr)


def test_corpora_lose_copies_from_a_similarity_of_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    # One changed word in the middle replaces five of 100 shingles: 95 / 105, two 90 / 110 = 0.82, three 85 / 115.
    changed = lambda *at: " ".join("x" if i in at else w for i, w in enumerate(words))
    df = spark.createDataFrame([(1, changed()), (2, changed(20, 50))], "doc_id long, text string")
    far = spark.createDataFrame([(1, changed()), (2, changed(20, 50, 80))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, df, "").collect()] == [1]
    assert corpus_pipeline.drop_near_duplicates(spark, far, "").count() == 2
    assert neardup.drop_near_duplicates(df, percent=85).count() == 2
    assert [neardup.band_width(p) for p in (85, 80)] == [6, 5]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    assert components.connected_components(links.limit(0)).count() == 0


def test_top_k_equals_full_scan(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [1.0] * 5 + [None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [9.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in topk.search(df, df.where("vec_id % 50 = 0"), 5).collect()}
    whole = np.floor(256 * vectors).astype(np.int64)
    want = {}
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, k): (int(i), int(scores[i])) for k, i in enumerate(order, 1)}
    assert got == want


def test_templates_catch_changed_values_and_leave_others_alone(spark):
    # Made-up benchmark questions.
    items = [(1, "If Anna buys 12 apples for 3 dollars each and then Anna sells 12 of them again, how much is left over"),
             (2, "too short"), (3, None)]
    docs = [(1, "Before. " + items[0][1] + " after"),
            (2, "If Boris buys 17 apples for 5 dollars each and then Boris sells 17 of them again, how much is left over"),
            (3, "If Boris buys 17 apples for 5 dollars each and then Clara sells 99 of them again, how much is left over"),
            (4, "something else that is too short to matter at all"), (5, None), (6, ""), (None, items[0][1])]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    kept = {r.doc_id for r in decontaminate.drop_contaminated(docs, bench, shortest=5).collect()}
    assert kept == {3, 4, 5, 6}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {3, 5, 6}
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 7


def test_plain_copies_are_found_in_any_case_and_without_literal_words(spark):
    # Made-up benchmark questions.
    items = [(1, "If Anna buys 12 apples for 3 dollars each and then Anna sells 12 of them again, how much is left over"),
             (2, "Calculate 15 + 27 + 8 + 41 + 6")]
    docs = [(1, "before. " + items[0][1].lower()), (2, items[0][1].upper()), (3, "So: calculate 15 + 27 + 8 + 41 + 6 now"),
            (4, "Calculate 16 + 27 + 8 + 41 + 6"), (5, items[0][1].replace("Anna", "Boris"))]
    found = decontaminate.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    keys = {r.text_key: r.doc_id for r in spark.createDataFrame(docs, "doc_id long, text string")
            .selectExpr("doc_id", "xxhash64(text) text_key").collect()}
    got = {(keys[r.text_key], r.item_id): (r.coverage, r.verbatim) for r in found.collect()}
    assert got == {(1, 1): (1.0, True), (2, 1): (1.0, True), (3, 2): (1.0, True), (5, 1): (1.0, False)}


def held_share(text, item):
    """Share of an item's windows in a text, by comparing all places. Digits are numbers, capitalised words names."""
    best, n = 0, min(8, len(item))
    for plain in (True, False) if n >= 5 else (True,):
        form = lambda words: [w.lower() if plain or w.islower() else "#" if w.isdigit() else "@" for w in words]
        literal = lambda window: plain or 2 * sum(w.islower() for w in window) >= n
        windows = lambda words: {i: w for i in range(len(words) - n + 1) if literal(w := form(words)[i:i + n])}
        wanted, there, places = windows(item), windows(text), set()
        for shift in range(-len(item), len(text)):
            at = [i for i, w in wanted.items() if there.get(i + shift) == w]
            slots = {(item[j], text[j + shift]) for i in at for j in range(i, i + n) if form(item)[j] in ("#", "@")}
            if len({a for a, _ in slots}) == len(slots):
                places.update(at)
        best = max(best, len(places) / len(wanted) if wanted else 0)
    return best


def test_contamination_equals_comparing_every_text_with_every_item(spark):
    # Made-up words; every longer item starts with the same phrase.
    random.seed(8)
    plain = ["ba", "ce", "di", "fo", "gu", "hab", "kel", "lim", "nop", "rus"]
    fillers = ["Anna", "Boris", "Clara", "12", "17", "40"]
    phrase = "which of these is the right answer to".split()
    some = lambda n: [random.choice(plain if random.random() < 0.7 else fillers) for _ in range(n)]
    items = [["ba"] + some(n) for n in (0, 1, 2, 3, 4, 5, 6, 7)] + [phrase + some(random.randint(0, 14)) for _ in range(25)]
    swap = dict(zip(fillers, ["Boris", "Clara", "Dora", "17", "99", "3"]))
    texts = [phrase, ["ce"] * 30, *items]
    for item in items * 3:
        kept = [swap[w] if w in swap and random.random() < 0.9 else w for w in item]
        start = random.choice([0, 0, len(item) // 3, len(item) // 2])
        texts.append(["so"] + some(3) + kept[start:] + some(4))
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i or None, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    keys = docs.selectExpr("doc_id", "xxhash64(text) text_key")
    got = {(r.doc_id, r.item_id): round(r.coverage, 9)
           for r in decontaminate.find_contamination(docs, bench).join(keys, "text_key").collect()}
    shares = {(d, i or None): held_share(t, item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    assert got == {pair: round(share, 9) for pair, share in shares.items() if share >= decontaminate.COVERAGE}
    assert len({i for _, i in got}) == len(items)
