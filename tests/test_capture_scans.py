"""Standing captures: against DuckDB SQL on the shared tables, and against a
brute-force rule on generated ties."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrina.plans import page_jobs
from vitrina.sources.captures import SCHEMAS, reference_sql, standing_detail_pages
from vitrina.functions.phone import decode


def duck(data_dir: str, scale: str, sql: str):
    con = duckdb.connect()
    for name in ("index_pages", "detail_pages", "lookups"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{scale}/{name}.parquet'")
    return con.execute(sql).fetchall()


def as_set(rows):
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_scans_match_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    import os
    if not os.path.exists(folder):
        pytest.skip("no such table folder")
    for query, sql in ((page_jobs.scan_index_pages, "standing_index_pages"),
                       (page_jobs.scan_detail_pages, "standing_detail_pages"),
                       (page_jobs.scan_lookups, "standing_lookups")):
        ours = as_set(query(spark, folder).collect())
        theirs = as_set(duck(data_dir, scale, reference_sql(sql)))
        assert ours == theirs, sql


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_page_plan_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ours = page_jobs.page_plan(spark, folder)
    assert ours.columns == ["page_no", "start", "url", "n_captures"]
    got = as_set(ours.collect())
    assert got == as_set(duck(data_dir, scale, page_jobs.PAGE_PLAN_SQL))
    # every captured offset on the stride is planned and counted once
    on_stride = duck(data_dir, scale, "SELECT count(*) FROM index_pages WHERE start % 4 = 0")[0][0]
    assert sum(r[3] for r in got) == on_stride


def brute_force(rows):
    """Pick the standing capture per url by sorting in Python."""
    best = {}
    for url, status, body, fetched in rows:
        usable = status is not None and status < 400 and body is not None
        key = (fetched, usable, body is not None, body or "", status is not None, status or 0)
        if url not in best or key > best[url][0]:
            best[url] = (key, (url, status, fetched, usable, body if usable else None))
    return {v[1] for v in best.values()}


def test_standing_rule_on_generated_ties(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 5, 4)
    rows = []
    for i in range(600):
        url = f"u{rnd.randrange(40)}"
        status = rnd.choice([None, 200, 200, 404, 500, 302])
        body = rnd.choice([None, "a", "b", "<p>c</p>", ""])
        fetched = t0 + dt.timedelta(seconds=rnd.randrange(4))
        rows.append((url, status, body, fetched))
    rows += rows[:50]  # rows written twice
    df = spark.createDataFrame(rows, SCHEMAS["detail_pages"])
    got = {tuple(r) for r in standing_detail_pages(df).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("body,phone,ok", [
    ('{"ok":1,"tel":"0001"}', "0001", True),
    ('{"ok":1.0,"tel":"0001"}', "0001", True),
    ('{"tel":" 0001 ","ok":true}', " 0001 ", True),
    ('{"ok":"1","tel":"0001"}', None, False),
    ('{"ok":0,"tel":"0001"}', None, False),
    ('{"ok":false,"tel":"0001"}', None, False),
    ('{"ok":null,"tel":"0001"}', None, False),
    ('{"tel":"0001"}', None, False),
    ('[{"ok":1,"tel":"0001"}]', None, False),
    ("<html>nope</html>", None, False),
    ('{"ok":0,"ok":1,"tel":"5"}', "5", True),
    ('{"ok":1,"tel":5}', "5", True),
    ('{"ok":1,"tel":null}', None, True),
    ('{"ok":1}', None, True),
    ('{"ok":1,"tel":{"a":[1,2]}}', '{"a":[1,2]}', True),
])
def test_decode_phone(spark, body, phone, ok):
    p, reason = decode(F.col("b"))
    got = spark.createDataFrame([(body,)], "b string").select(p.alias("p"), reason.alias("r")).first()
    assert got.p == phone
    assert (got.r is None) == ok


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_capture_coverage_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ours = page_jobs.capture_coverage(spark, folder)
    assert ours.columns == ["capture_table", "key", "n_captures", "standing_fetched_at", "last_usable_at",
                            "regressed"]
    got = ours.collect()
    assert as_set(got) == as_set(duck(data_dir, scale, page_jobs.CAPTURE_COVERAGE_SQL))
    assert len(got) == len(as_set(got))


def test_capture_coverage_by_hand(spark, tmp_path):
    t = [dt.datetime(2026, 5, 4, 10, m) for m in range(4)]
    folder = str(tmp_path)
    index = [(0, 200, "<p>", t[0]), (0, 500, "x", t[1]),       # regressed
             (4, 200, "<p>", t[1]), (4, 404, "x", t[1]),       # tie: the usable one stands
             (8, None, None, t[2]), (8, 200, None, t[3]),      # never usable
             (12, 200, "<p>", t[3])]                           # fine
    detail = [("u1", 200, "b", t[0]), ("u1", 200, "b", t[0])]  # repeated row, fine
    lookups = [("1", None, "h", "", 200, "text/html", "{}", t[0]),
               ("1", "", "h", "", 200, "Application/JSON; charset=utf-8", "{}", t[0])]
    for name, rows in (("index_pages", index), ("detail_pages", detail), ("lookups", lookups)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    got = {(r.capture_table, r.key): r for r in page_jobs.capture_coverage(spark, folder).collect()}
    assert set(got) == {("index_pages", "0"), ("index_pages", "8"),
                        ("lookups", '{"id":"1","t":null,"h":"h","rf":""}')}
    assert got[("index_pages", "0")].regressed and got[("index_pages", "0")].last_usable_at == t[0]
    assert got[("index_pages", "8")].n_captures == 2 and not got[("index_pages", "8")].regressed
    assert got[("index_pages", "8")].standing_fetched_at == t[3]


def test_capture_coverage_never_shuffles_bodies(spark, data_dir):
    df = page_jobs.capture_coverage(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "body" not in line
