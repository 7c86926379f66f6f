"""Dated versions, lookups in time and capture sessions against plain loops.
All pages and requests are made up for the tests."""

import datetime as dt
import random

from handmade import BASE, at, detail, write_tables
from vitrina.operators.history import valid_at
from vitrina.plans import history_jobs


def versions_by_hand(captures):
    """captures: url -> [(time, content or 'gone')], one per time."""
    out = {}
    for url, seen in captures.items():
        last = object()
        for time, content in sorted(seen):
            if content != last:
                out.setdefault(url, []).append((time, content))
            last = content
    return out


def test_versions_and_answers_equal_a_plain_search(spark, scratch):
    pick = random.Random(3)
    rows, seen, url_of = [], {}, [BASE + "/hot"] * 6 + [f"{BASE}/u{i}" for i in range(8)]
    for i in range(400):
        url, time = pick.choice(url_of), at(pick.randrange(3000))
        if time in dict(seen.get(url, [])) or (url, time) in {(r[0], r[3]) for r in rows}:
            continue
        content = pick.choice(["1", "1", "2", "gone", None])
        if content is None:
            rows.append((url, pick.choice([503, None, 200]), None, time))
            continue
        seen.setdefault(url, []).append((time, content))
        body = None if content == "gone" else detail(content, [], contact=pick.choice([" A ", " A"]))
        rows += [(url, 404 if content == "gone" else 200, body, time)] * pick.choice([1, 1, 2])
    rows.append((BASE + "/hot", 503, None, rows[0][3]))
    asks = [(i, pick.choice([*url_of, None, "", BASE + "/never"]), at(pick.randrange(-50, 3100)), "web") for i in range(300)]
    folder = write_tables(spark, scratch, [], rows, [], asks)
    want = versions_by_hand(seen)
    got = {}
    for r in history_jobs.listing_history(spark, folder).orderBy("url", "version_no").collect():
        mine = got.setdefault(r.url, [])
        assert r.version_no == len(mine) + 1 and r.removed == (r.listing_code is None)
        assert not mine or ends == r.valid_from
        assert r.attributes == (None if r.removed else [])
        ends = r.valid_to
        mine.append((r.valid_from, "gone" if r.removed else r.listing_code.split()[-1]))
    assert got == want
    for r in history_jobs.watchlist_as_of(spark, folder).collect():
        begun = [v for v in want.get(r.url, []) if v[0] <= r.requested_at]
        assert r.version_no == (len(begun) or None) and r.valid_from == (begun[-1][0] if begun else None)
        assert r.valid_to is None or r.valid_to > r.requested_at


def test_no_requests_or_versions(spark):
    asks = spark.createDataFrame([(1, None, at(1))], "id int, url string, at timestamp_ntz")
    versions = spark.createDataFrame([], "url string, version_no int, valid_from timestamp_ntz")
    assert valid_at(asks, versions, "url", "at").collect() == [(1, None, at(1), None)]
    assert valid_at(asks.limit(0), versions, "url", "at").collect() == []
