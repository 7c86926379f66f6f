"""Licence scanning by phrases and by an exact set-similarity join.

A licence applies where one of its phrases stands word for word, or where a
stretch of text holds enough of a notice's distinct words and, word for word, the
part of the notice that tells the licence from its relatives. The second rule is a
containment join between text blocks and notices. Words are ordered by how
rare they are in the whole corpus; a block can only reach the threshold if it
holds one of a notice's few rarest words (prefix filter), has enough words
(length filter) and has enough of the notice left after the rarest word that
it holds (positional filter). No block that meets the threshold is missed.

Null and empty texts have no words, no labels and score 0."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.common import read_table, slices, with_text_columns
from vitrina.session import ensure_workers_can_import

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

#: Phrases that name a licence by themselves, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License",
        "agpl": "GNU Affero General Public License"}
_GNU_VERSIONS = (("gpl-2", "gpl", "2", "June 1991"), ("gpl-3", "gpl", "3", "29 June 2007"),
                 ("lgpl-2.1", "lgpl", "2.1", "February 1999"), ("lgpl-3", "lgpl", "3", "29 June 2007"),
                 ("agpl-3", "agpl", "3", "19 November 2007"))
_CREATIVE_COMMONS = {
    "cc-by": ("Attribution",), "cc-by-sa": ("Attribution-ShareAlike", "Attribution-Share Alike"),
    "cc-by-nd": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"),
    "cc-by-nc": ("Attribution-NonCommercial", "Attribution-Non-Commercial"),
    "cc-by-nc-sa": ("Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"),
    "cc-by-nc-nd": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs")}

#: Notices as they stand at the head or foot of licensed texts, and openings of the licences themselves: label,
#: text, and the words of it that tell the licence from others. These must follow each other in the block.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     "obtaining a copy of this"),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2"),
    ("apache-2", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
     "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", "Apache License Version 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     "source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
     "copyright notice and this permission notice appear in all copies"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "Mozilla Public License, v. 2"),
    ("mpl-2", "Licensed under the Mozilla Public License, Version 2.0", "Mozilla Public License, Version 2"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
     "to this work", "waived all copyright and related or neighboring rights"),
    ("cc0", "licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication", "CC0 1.0 Universal"),
    ("gpl", f"you can redistribute it and/or modify it under the terms of the {_GNU['gpl']}", _GNU["gpl"]),
    *((label, text, mark) for label, family, version, date in _GNU_VERSIONS for name in [_GNU[family]] for text, mark in (
        (f"licensed under the {name}, version {version}", f"{name}, version {version}"),
        (f"licensed under the {name} v{version}", f"{name} v{version}"),
        (f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the "
         "License, or (at your option) any later version",
         f"{name} as published by the Free Software Foundation, either version {version}"),
        (f"{name} Version {version}, {date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy "
         "and distribute verbatim copies of this license document, but changing it is not allowed",
         f"{name} Version {version}, {date}"))),
    *((label, f"{start} Creative Commons {name} {end}", f"{name} {mark}")
      for label, names in _CREATIVE_COMMONS.items() for name in names for start, end, mark in (
          ("licensed under a", "4.0 International License", "4.0"), ("licensed under a", "3.0 Unported License", "3.0"),
          ("licensed under a", "2.5 Generic License", "2.5"), ("licensed under a", "2.0 Generic License", "2.0"),
          ("licensed under a", "License", "License"), ("under the terms of the", "License", "License"))),
)

#: Share of a notice's distinct words that a block must hold.
THRESHOLD = 0.8


def scan_words(text: str) -> list[str]:
    """Words of a text with A-Z in lower case: letters, digits and all beyond ASCII."""
    return WORD.findall(text.encode("utf-8").lower().decode("utf-8"))


@dataclass(frozen=True)
class Notice:
    """Distinct words from rare to frequent; a block is ``width`` words long and
    must hold the words of ``mark`` in a row, if there are any."""

    label: str
    ordered: tuple[str, ...]
    needed: int
    width: int
    mark: tuple[str, ...]


def prepare_notices(notices, frequency: dict[str, int], threshold: float) -> list[Notice]:
    out = []
    for label, text, *mark in notices:
        listed = scan_words(text)
        ordered = tuple(sorted(set(listed), key=lambda w: (frequency.get(w, 0), w)))
        if ordered:
            out.append(Notice(label, ordered, ceil(threshold * len(ordered) - 1e-9), ceil(1.5 * len(listed)),
                              tuple(scan_words(" ".join(mark)))))
    return out


def best_containment(words: list[str], places: dict[str, list[int]], notice: Notice) -> float:
    """Largest share of the notice's words in any block of ``notice.width``
    words, or 0 where no block reaches the threshold."""
    size, best = len(notice.ordered), 0
    if len(words) < notice.needed:
        return 0.0
    ranks = {w: r for r, w in enumerate(notice.ordered)}
    phrase = " ".join(notice.mark)
    marks = [at for at, _ in phrase_places(words, {phrase: notice.label})] if phrase else []
    if phrase and not marks:
        return 0.0
    for rank, word in enumerate(notice.ordered[:size - notice.needed + 1]):
        for at in places.get(word, ()):
            low, high = max(0, at - notice.width + 1), min(len(words), at + notice.width)
            near = [(i, ranks[words[i]]) for i in range(low, high) if ranks.get(words[i], -1) >= rank]
            if min(size - rank, len(near)) < max(notice.needed, best + 1):
                continue
            held: Counter = Counter()
            first = 0
            for i, r in near:
                held[r] += 1
                while near[first][0] <= i - notice.width:
                    held[near[first][1]] -= 1
                    if not held[near[first][1]]:
                        del held[near[first][1]]
                    first += 1
                if len(held) > best:
                    last = bisect_right(marks, i + 1 - len(notice.mark)) - 1
                    if not phrase or last >= 0 and marks[last] > i - notice.width:
                        best = len(held)
    return best / size if best >= notice.needed else 0.0


def phrase_places(words: list[str], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Word number and label of every place where a phrase's words follow each other."""
    joined, out = f" {' '.join(words)} ", []
    for phrase, label in phrases.items():
        number = counted = 0
        at = joined.find(f" {phrase} ")
        while at >= 0:
            number, counted = number + joined.count(" ", counted, at), at
            out.append((number, label))
            at = joined.find(f" {phrase} ", at + 1)
    return out


def notice_word_counts(docs: DataFrame, text_col: str, notices) -> dict[str, int]:
    """How often each notice word occurs in the corpus; as many entries as the notices have words."""
    wanted = frozenset(w for _, text, *_ in notices for w in scan_words(text))
    ensure_workers_can_import(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0).to_pylist():
                    counts.update(filter(wanted.__contains__, scan_words(text or "")))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counted.collect()}


LICENCE_FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_phrases", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("phrase_labels", T.ArrayType(T.StringType())), T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("containment", T.DoubleType())])


def scan_licences(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES, notices=NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Append the licence columns (``LICENCE_FIELDS``) to every row.

    The notices are the caller's fixed list and travel with the tasks. Each is a
    label, a text and, where a block must hold one, a part of the text."""
    prepared = prepare_notices(notices, notice_word_counts(docs, text_col, notices), threshold)

    def start():
        rare = {w for n in prepared for w in n.ordered[:len(n.ordered) - n.needed + 1]}

        def one(text: str) -> tuple:
            words = scan_words(text)
            found = phrase_places(words, phrases)
            scores = {label: 1.0 for _, label in found}
            if not rare.isdisjoint(words):
                present, places = set(words), {}
                for i, w in enumerate(words):
                    if w in rare:
                        places.setdefault(w, []).append(i)
                for notice in prepared:
                    if present.issuperset(notice.mark) and (share := best_containment(words, places, notice)):
                        scores[notice.label] = max(share, scores.get(notice.label, 0.0))
            at = [i for i, _ in found]
            return (len(words), len(found), min(at, default=None), max(at, default=None),
                    sorted({label for _, label in found}), sorted(scores), max(scores.values(), default=0.0))

        kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
        return lambda texts: [pa.array(col, kind) for col, kind in zip(zip(*map(one, texts)), kinds)]

    return with_text_columns(docs, text_col, LICENCE_FIELDS, start)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: phrase places, and the labels of phrases and notices."""
    found = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), F.col("containment").alias("score"))
