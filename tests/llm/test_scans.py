"""Secrets, licences and BPE over small rows. All credentials and corrupted texts are made up for the test."""

import hashlib
import os
import random

from tokenizers import Tokenizer

from vitrina.llm import bpe, licences, secrets

ODD = [(1, None), (2, ""), (2, ""), (None, "plain words"), (3, " \n\t ")]
SCHEMA = "doc_id long, text string"


def test_secret_spans_and_allow_list(spark):
    token = "q7Zp0RtX2mVb9LcKd4Ws"
    texts = ['my "password" : "abc" secret=token=abcdefgh', "AKIA" + "A1" * 6 + " AKIAB", "x" + "0123456789abcdef" * 2,
             f"key {token} end", "internationalizationwise 12345678901234567890123 a-very-long-hyphenated-word-here"]
    df = spark.createDataFrame([*enumerate(texts, 10), *ODD], SCHEMA)
    got = {(r.doc_id, r.text): [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secrets.scan_secrets(df).collect()}
    assert got[10, texts[0]] == [("assign", 22, 43)]
    assert got[11, texts[1]] == [("access", 0, 16)]
    assert got[12, texts[2]] == [("hex", 1, 33)]
    assert got[13, texts[3]] == [("entropy_base64", 4, 4 + len(token))]
    assert got[14, texts[4]] == [] and got[1, None] == []


def test_secrets_beside_other_secrets_and_placeholders_are_found(spark):
    token, digits, access = "q7Zp0RtX2mVb9LcKd4Ws", "0123456789abcdef" * 2, "AKIA" + "A1" * 6
    texts = [f"{digits}-{token}", f"{access}/{token}", f"{token}_{digits}_{token}", f"keys/example/{token}",
             f"{digits}/a-very-long-hyphenated-word-here", "key=wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", f"example{token}"]
    df = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(df).collect()}
    assert [clean[i] for i in range(4)] == ["[REDACTED]" * 2, "[REDACTED]" * 2, "[REDACTED]" * 3, "keys/example[REDACTED]"]
    assert clean[4] == "[REDACTED]/a-very-long-hyphenated-word-here" and [clean[5], clean[6]] == texts[5:]


def test_redaction_keeps_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "token=abcdefgh1 é", "x"), (2, None, "y")], "doc_id long, text string, redacted string")
    assert sorted(map(tuple, secrets.redact_secrets(df).collect())) == [(1, "[REDACTED] é", "x"), (2, None, "y")]


def test_licences_equal_a_search_of_all_blocks(spark):
    random.seed(3)
    notice = licences.scan_words(licences.NOTICES[1][1])
    docs = ["Released UNDER the MIT License. CC BY-NC 4.0", "Licensed under the Apache License, Version 2.0"]
    for _ in range(60):
        words = [random.choice(notice + ["of", "or", "it"]) for _ in range(random.randint(0, 25))]
        docs.append(" ".join(words))
    df = spark.createDataFrame([*enumerate(docs, 10), *ODD], SCHEMA)
    unmarked = [n[:2] for n in licences.NOTICES]
    got = {r.doc_id: r for r in licences.scan_licences(df, notices=unmarked).collect() if (r.doc_id or 0) >= 10}
    assert got[10].phrase_labels == ["cc-by-nc", "mit"] and (got[10].first_word, got[10].last_word) == (1, 5)
    plan = licences.prepare_notices(unmarked[1:2], {}, licences.THRESHOLD)[0]
    for i, text in enumerate(docs, 10):
        words = licences.scan_words(text)
        best = max(len(set(words[a:a + plan.width]) & set(plan.ordered)) for a in range(max(1, len(words))))
        assert ("apache-2" in got[i].labels) == (best >= plan.needed or "apache-2" in got[i].phrase_labels), text


def test_marked_notices_equal_a_search_of_all_blocks(spark):
    random.seed(4)
    notice = ("it", "Licensed under the Apache License, Version 2.0", "License, Version")
    plan = licences.prepare_notices([notice], {}, licences.THRESHOLD)[0]
    docs = [" ".join(random.choice([*plan.ordered, "of", "or", "license version"]) for _ in range(random.randint(0, 40)))
            for _ in range(300)]
    df = spark.createDataFrame([*enumerate(docs)], SCHEMA)
    got = {r.doc_id: r.containment for r in licences.scan_licences(df, phrases={}, notices=[notice]).collect()}
    want = {}
    for i, text in enumerate(docs):
        words = text.split()
        blocks = [words[a:a + plan.width] for a in range(max(1, len(words)))]
        best = max((len(set(b) & set(plan.ordered)) for b in blocks if "license version" in " ".join(b)), default=0)
        want[i] = best / len(plan.ordered) if best >= plan.needed else 0.0
    assert got == want and 0 < sum(map(bool, want.values())) < len(docs)


def test_related_licences_are_told_apart(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons {} License."
    texts = {cc.format("Attribution 4.0 International"): ["cc-by"],
             cc.format("Attribution-ShareAlike 4.0 International"): ["cc-by-sa"],
             cc.format("Attribution-NonCommercial 3.0 Unported"): ["cc-by-nc"],
             cc.format("Attribution-NonCommercial-ShareAlike 4.0 International"): ["cc-by-nc-sa"],
             "Licensed under the Mozilla Public License, Version 2.0": ["mpl-2"],
             "Licensed under the Apache License, Version 2.0": ["apache-2"],
             "licensed under the GNU General Public License, version 2": ["gpl-2"],
             "licensed under the GNU Lesser General Public License, version 3": ["lgpl-3"],
             header.format("General Public License", 3): ["gpl", "gpl-3"],
             header.format("Lesser General Public License", 2.1): ["lgpl-2.1"],
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["isc"],
             "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
             "this work.": ["cc0"]}
    df = spark.createDataFrame([*enumerate(texts)], SCHEMA)
    assert {r.text: r.labels for r in licences.scan_licences(df).collect()} == texts
    for _, text, mark in licences.NOTICES:
        assert " ".join(licences.scan_words(mark)) in " ".join(licences.scan_words(text))


def test_bpe_equals_the_tokenizers_library(spark):
    path = bpe.tokenizer_path()
    theirs = Tokenizer.from_file(path)
    random.seed(5)
    parts = [" ", "  ", "\n", "\x85", "　", "'s", "é", "中", "😀", "1²", "the", " of", "___", "<|endoftext|>", "\x00"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(200)] + ["abcab" * 300, "the the of"]
    rows = bpe.encode_texts(spark.createDataFrame([*enumerate(texts, 10), *ODD], SCHEMA), lexicon_words=5).collect()
    assert len(rows) == len(texts) + len(ODD)
    for r in rows:
        ids = theirs.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(theirs.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_lexicon_holds_exactly_its_words(scratch):
    random.seed(1)
    words = {bytes(random.choices(b"abc", k=random.randint(1, 7))): [i, i + 1] for i in range(300)}
    path = os.path.join(scratch, "lexicon")
    with open(path, "wb") as f:
        f.write(bpe.compile_lexicon(words))
    lexicon = bpe.Lexicon(path)
    for _ in range(2000):
        word = bytes(random.choices(b"abcd", k=random.randint(0, 8)))
        assert lexicon.get(word) == words.get(word)
