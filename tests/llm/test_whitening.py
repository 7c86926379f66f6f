"""Whitening against a plain eigendecomposition. The vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, note string"


def test_components_equal_a_plain_computation(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(0, 0.2, (40, 5)).astype(np.float32)
    vectors = [base[i].tolist() for i in [*range(40), *[7] * 60, 3]]
    odd = [(900, None, "x", None), (901, [0.1, None, 0.2, 0.3, 0.4], "x", None), (902, [math.nan] * 5, "x", None),
           (903, [math.inf] + [0.0] * 4, "x", None), (904, [], "x", None), (None, vectors[0], "x", "no id")]
    rows = [(i, v, "x", "n") for i, v in enumerate(vectors)] + odd
    for by_count in (True, False):
        got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=3, by_count=by_count).collect()
        assert len(got) == len(vectors) + 1 and {r.note for r in got} == {"n", "no id"}
        points = np.floor(1024 * np.array(vectors + [vectors[0]], float)).astype(int) + 100_000
        fit = points if by_count else np.unique(points, axis=0)
        n, centred = len(fit), fit - fit.mean(0)
        values, axes = np.linalg.eigh(centred.T @ centred / n)
        ids = {r.vec_id: r for r in got}
        mine = np.array([ids[i].whitened for i in range(len(vectors))])
        plain = ((points - fit.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))[:-1]
        assert np.allclose(mine * np.sign((mine * plain).sum(0)), plain, atol=1e-8)
        assert [int(ids[i].deviation) for i in range(len(vectors))] == ((n * points - fit.sum(0)) ** 2).sum(1)[:-1].tolist()
        assert got[0].fit_size == n and got[0].identity_error < 1e-9
        assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())


def test_flat_directions_and_huge_entries(spark):
    line = spark.createDataFrame([(i, [float(i), 1e30, 0.5], "", "") for i in range(4)], SCHEMA)
    got = whitening.whiten(line, components=3).collect()
    assert len(got) == 4 and all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in got)
    same = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5], "", "")] * 3, SCHEMA)).collect()
    assert [r.whitened for r in same] == [[None, None]] * 3 and {int(r.deviation) for r in same} == {0}


def test_empty_table_and_mixed_lengths(spark, scratch):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [0.5], "", ""), (2, [0.5, 1.0], "", "")], SCHEMA))
    spark.createDataFrame([(i, [float(i % 3), float(i % 2)], "", "") for i in range(6)], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    report = whitening.whitening_report(spark, scratch)
    assert report.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert report.groupBy("component").agg(F.count("vec_id")).orderBy("component").collect() == [(1, 6), (2, 6)]
