"""WARC archives and shards over small rows."""

import random

from vitrina.llm import sharding, warc


def test_archives_give_back_every_payload(spark, scratch):
    random.seed(1)
    long = "".join(random.choices("aé\r\n<", k=5000)) + "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/é", "x"), (2, None, "x"), (2, None, "x"), (3, "u\nv", None), (4, "u", ""), (None, "u", "only"), (5, "u", long)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(df, scratch + "/warc", segment_bytes=700)
    got = warc.read_archives(spark, scratch + "/warc").collect()
    assert sorted(r.payload.decode() for r in got if r.record_type == "response") == sorted(["x", "", "only", long])
    revisits = [r for r in got if r.record_type == "revisit"]
    stored = {r.record_id for r in got if r.record_type == "response"}
    assert len(revisits) == 3 and {r.refers_to_id for r in revisits} <= stored and len(got) == len(rows)


def test_damaged_segments_are_no_payload():
    parts = [{"segment_number": i, "total_length": 6 if i == 3 else None, "block": b"ab"} for i in (3, 1, 2)]
    assert warc.join_segments(parts) == b"ababab"
    assert warc.join_segments(parts[:2]) is None and warc.join_segments(parts[1:]) is None


def test_only_large_shards_are_split(spark):
    random.seed(1)
    rows = [(i, "x" * random.randint(0, 200)) for i in range(500)] + [(None, None), (7, "y" * 50), (900, "z" * 5000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(df, limit=1000).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[r.depth, r.prefix] = sizes.get((r.depth, r.prefix), 0) + r.bytes
    assert all(sizes[r.depth, r.prefix] == r.shard_bytes for r in got)
    over = {k for k, v in sizes.items() if v > 1000}
    assert over == {(r.depth, r.prefix) for r in got if r.doc_id == 900}
    # A shard's parent did not fit, and no shard lies within another.
    for depth, prefix in sizes:
        inside = lambda d, p: d >= depth - 1 and p >> (d - depth + 1) == prefix >> 1
        assert depth == 0 or sum(v for (d, p), v in sizes.items() if inside(d, p)) > 1000
    assert sharding.assign_shards(df.limit(0)).count() == 0


def test_shards_hold_all_rows_and_columns(spark, scratch):
    rows = [(i, "x" * 40, i % 3) for i in range(100)] + [(None, "a", 1), (None, "b", 2), (None, None, 3), (7, "again", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    sharding.write_shards(df, scratch + "/shards", limit=1000)
    got = spark.read.parquet(scratch + "/shards")
    assert sorted(map(repr, (tuple(r)[:3] for r in got.collect()))) == sorted(map(repr, rows))
    sizes = got.groupBy("shard_").agg({"text": "count"}).collect()
    assert len(sizes) > 3 and all(r.shard_.startswith("b") for r in sizes)
    placed = sharding.assign_shards(df, limit=1000)
    assert placed.columns == [*df.columns, "bytes", "depth", "prefix", "shard_bytes"] and placed.count() == len(rows)
