"""Column discovery, the wide table and the sinks, on made-up listings with
awkward values (quotes, commas, CR and LF, letters such as ə and ş, leading
zeros), checked by exact round trips."""

import csv
import glob
import io
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.operators.enrich import LISTING_COLUMNS, with_values
from vitrina.operators.ordering import number_rows
from vitrina.plans import export

PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
TOKEN = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "t", "h", "rf")])
SCHEMA = T.StructType([
    T.StructField("page_no", T.LongType()), T.StructField("card_pos", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in
      ("listing_id", "url", "title", "category", "price", "listing_code", "full_title")],
    T.StructField("attributes", T.ArrayType(PAIR)),
    *[T.StructField(c, T.StringType()) for c in ("description", "contact_name", "date")],
    T.StructField("ajax_data", TOKEN), T.StructField("phone", T.StringType()),
    T.StructField("phone_attempted", T.BooleanType()), T.StructField("field_order", T.ArrayType(T.StringType())),
])
BASE_KEYS = ["listing_id", "url", "title", "category", "price"]


def listing(page, pos, title, attrs, phone=None, attempted=False, token=None, extra_keys=()):
    keys = BASE_KEYS + [k for k, _ in attrs] + list(extra_keys)
    if token is not None:
        keys.append("ajax_data")
    if attempted:
        keys.append("phone")
    return (page, pos, f"{page}{pos}", f"https://listings.example/x-{page}{pos}.html", title, "Cat", "",
            None, None, [{"key": k, "value": v} for k, v in attrs], None, None, None, token, phone, attempted, keys)


@pytest.fixture(scope="module")
def listings(spark):
    rows = [
        listing(0, 0, 'say "hi", ok', [("z", "1"), ("b", "ə\r\nş")], phone="0001", attempted=True,
                token={"id": "1", "t": None, "h": "h", "rf": ""}),
        listing(0, 2, " lead\ttrail ", [("a", ""), ("z", "2")], attempted=True,
                token={"id": "2", "t": "product", "h": None, "rf": None}),
        listing(1, 0, "0042", [("Sahə:", "55 m²"), ("sahə:", "x,y")]),
        listing(3, 1, "", [("", "empty key")]),
    ]
    return spark.createDataFrame(rows, SCHEMA).select(*LISTING_COLUMNS)


def test_discover_columns_first_seen_order(listings, scratch):
    got = [(r.col_pos, r.key) for r in export.discover_columns(listings, scratch + "/c").orderBy("col_pos").collect()]
    assert [k for _, k in got] == BASE_KEYS + ["z", "b", "phone", "a", "Sahə:", "sahə:", ""]
    assert [p for p, _ in got] == list(range(len(got)))


def test_pivot_wide_cells(listings, scratch):
    cols = export.discover_columns(listings, scratch + "/c")
    wide = {(r.page_no, r.card_pos): r.cells for r in export.pivot_wide(listings, cols).collect()}
    keys = [r.key for r in cols.orderBy("col_pos").collect()]
    assert all(len(c) == len(keys) for c in wide.values())
    first = dict(zip(keys, wide[(0, 0)]))
    assert first["z"] == "1" and first["b"] == "ə\r\nş" and first["phone"] == "0001" and first["a"] is None
    second = dict(zip(keys, wide[(0, 2)]))
    assert second["phone"] is None and second["a"] == ""


def test_json_lines_round_trip(spark, listings, scratch):
    out = export.write_json_lines(listings, scratch + "/json")
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert "ə" in text and "\\u" not in text
    records = [json.loads(line) for line in text.splitlines()]
    assert [r["listing_id"] for r in records] == ["00", "02", "10", "31"]
    assert list(records[0]) == BASE_KEYS + ["z", "b", "ajax_data", "phone"]
    assert records[0]["ajax_data"] == {"id": "1", "t": None, "h": "h", "rf": ""}
    assert list(records[0]["ajax_data"]) == ["id", "t", "h", "rf"]
    assert records[1]["phone"] is None and "phone" in records[1]
    assert records[0]["title"] == 'say "hi", ok' and records[0]["b"] == "ə\r\nş"
    back = export.read_json_lines(spark, out, scratch + "/jl").orderBy("line_no").collect()
    assert [json.loads(r.record) for r in back] == records
    assert [r.line_no for r in back] == [0, 1, 2, 3]


def test_csv_round_trip(spark, listings, scratch):
    cols = export.discover_columns(listings, scratch + "/c")
    wide = export.pivot_wide(listings, cols)
    out = scratch + "/csv"
    assert export.write_csv(wide.repartition(3), cols, out)
    parts = [f for f in sorted(os.listdir(out)) if f.startswith("part-")]
    keys = [r.key for r in cols.orderBy("col_pos").collect()]
    records = []
    for name in parts:
        with open(os.path.join(out, name), encoding="utf-8", newline="") as f:
            file_rows = list(csv.reader(f))
        assert file_rows[0] == keys
        records += file_rows[1:]
    expected = [[c if c is not None else "" for c in r.cells] for r in wide.orderBy("page_no", "card_pos").collect()]
    assert records == expected
    raw = "".join(open(os.path.join(out, n), encoding="utf-8", newline="").read() for n in parts)
    assert '"say ""hi"", ok"' in raw and '"ə\r\nş"' in raw and " lead\ttrail ," in raw
    back = export.read_csv_records(spark, out, scratch + "/cr", len(keys)).orderBy("row_no").collect()
    assert back[0].cells == keys and [r.cells for r in back[1:]] == expected


def test_csv_writes_nothing_for_no_listings(spark, listings, scratch):
    empty = listings.limit(0)
    cols = export.discover_columns(empty, scratch + "/c")
    assert cols.count() == 0
    assert not export.write_csv(export.pivot_wide(empty, cols), cols, scratch + "/csv")
    assert not os.path.exists(scratch + "/csv")


def test_number_rows_is_consecutive_under_skew(spark, scratch):
    rows = [(0, i) for i in range(300)] + [(k, 0) for k in range(1, 60)]
    df = spark.createDataFrame(rows, "page_no long, card_pos int").repartition(7)
    got = number_rows(df, ["page_no", "card_pos"], "row_no", scratch + "/n").orderBy("row_no").collect()
    assert [r.row_no for r in got] == list(range(len(rows)))
    assert [(r.page_no, r.card_pos) for r in got] == sorted(rows)


def test_line_separators_of_other_alphabets_survive_json(spark):
    # Made-up values that hold characters which regular expressions take for line ends.
    values = ["a\u0085b", "a b", "a b", "a\nb", '"', None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    texts = [r.j for r in df.select(export.json_string(df["v"]).alias("j")).collect()]
    assert [json.loads(t) for t in texts] == values


def test_more_columns_than_the_reader_expects_by_default(spark, scratch):
    n = 21_000
    columns = spark.range(n).selectExpr("cast(id as int) AS col_pos", "concat('label ', id) AS key")
    wide = spark.range(2).selectExpr("id AS page_no", "0 AS card_pos", f"transform(sequence(1, {n}), i -> cast(i as string)) AS cells")
    assert export.write_csv(wide, columns, scratch + "/csv")
    back = spark.read.options(header=False, maxColumns=n).csv(scratch + "/csv")
    assert len(back.columns) == n
    assert "label 20999" in open(sorted(glob.glob(scratch + "/csv/part-*"))[0], encoding="utf-8").readline()


def test_an_export_without_listings_replaces_an_earlier_csv(spark, listings, scratch):
    cols = export.discover_columns(listings, scratch + "/c")
    wide = export.pivot_wide(listings, cols)
    assert export.write_csv(wide, cols, scratch + "/csv")
    assert not export.write_csv(wide.limit(0), cols, scratch + "/csv")
    assert spark.read.text(scratch + "/csv").count() == 0


def test_a_record_has_one_map_of_values_in_which_columns_win_over_labels(spark):
    rows = spark.createDataFrame([listing(0, 0, "Flat", [("title", "label"), ("Area", "61"), ("phone", "label")])], SCHEMA)
    keys = F.array(*[F.lit(k) for k in ("title", "Area", "phone", "absent")])
    found = rows.select(with_values(lambda values: F.transform(keys, lambda k: F.try_element_at(values, k))).alias("found"))
    assert found.first().found == ["Flat", "61", None, None]
