"""Phone decoding against hand-written bodies, made up for the test."""

import contextlib
import io

from pyspark.sql import functions as F

from vitrina.functions.phone import decode
from vitrina.operators.enrich import decoded_lookups

CASES = [
    ('{"ok":1,"tel":"050 1"}', "050 1"), ('{"tel":"07","ok":1.0}', "07"), ('{"ok":true,"tel":"07"}', "07"),
    ('{"ok":1,"tel":5.0}', "5.0"), ('{"ok":0,"ok":1,"tel":"1","tel":"2"}', "2"), ('{"ok":1}', None),
    ('{"ok":1,"tel":null}', None), ('{"ok":"1","tel":"5"}', None), ('{"ok":0,"tel":"5"}', None),
    ("{'ok':1,'tel':'5'}", None), ('{"ok":1,"tel":"5"} more', None), ('{"ok":1,"tel":"5"},{"ok":1,"tel":"6"}', None),
    ('[{"ok":1,"tel":"5"}]', None), ('{"ok":1,"tel":"5"}] x', None),
    ('{"ok":1,"tel":NaN}', None), ('{"ok":1,"tel":"5"},', None), ('{"ok":1,"tel":{"a":[1]}}', '{"a":[1]}'), ("<html>", None), ("", None), ("null", None), ("1", None), (None, None),
]


def test_decode(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(CASES)], "i int, body string")
    got = [r.phone for r in df.select("i", decode(F.col("body"))[0].alias("phone")).orderBy("i").collect()]
    assert got == [want for _, want in CASES]


def test_a_lookup_body_is_parsed_once(spark):
    lookups = spark.createDataFrame(
        [("1", "t", "h", "r", True, 200, "application/json", '{"ok":1,"tel":"5"}', True)],
        "id string, t string, h string, rf string, usable boolean, status int, content_type string, body string, has_body boolean")
    decoded = decoded_lookups(lookups)
    assert [(r.phone, r.failure) for r in decoded.collect()] == [("5", None)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        decoded.explain()
    assert plan.getvalue().count("from_json") == 1
