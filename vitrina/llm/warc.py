"""WARC archives of captured pages: writing, and reading with segment reassembly.

Pages with equal payloads are archived once: the page with the largest id is
the response, the others are revisits that refer to it. A response is an HTTP
message with chunked transfer framing; one that is longer than a segment goes
on in continuation records. Reading groups those by their origin, puts them in
order, checks the total length and takes the framing off again.

Null payloads are archived as empty ones. A null page id counts as the
smallest. Rows that are alike in every column are archived as one response and
revisits. A payload that cannot be put together is returned as null."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import read_table, stored
from vitrina.session import ensure_workers_can_import, new_run_folder

END = "\r\n\r\n"
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
#: With the segment length, this bounds a file before compression to 128 MB.
RECORDS_PER_FILE = 2_000

_KEY = ["page_id", "url", "sha1"]
RECORD = ("record_id string, record_type string, target_uri string, refers_to_id string, segment_number int, "
          "total_length long, block binary")
PAYLOAD = ("record_id string, record_type string, target_uri string, refers_to_id string, payload_bytes long, "
           "payload_digest string, payload binary")


def frame_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unframe_chunks(body: bytes) -> bytes:
    """Payload of a chunked HTTP body; raises ValueError if it is cut short."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk is cut short")
        out.append(body[line + 2:at])
        at += 2


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(row: dict, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    common = {"WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~")}
    if row["refers_to_id"] is not None:
        yield _record(common | {"WARC-Type": "revisit", "WARC-Payload-Digest": digest,
                                "WARC-Refers-To": f"<{row['refers_to_id']}>",
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + frame_chunks((row["html"] or "").encode("utf-8"))
    common |= {"Content-Type": "application/http; msgtype=response"}
    if len(block) <= segment_bytes:
        yield _record(common | {"WARC-Type": "response", "WARC-Payload-Digest": digest}, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, at in enumerate(starts, 1):
        fields = common | {"WARC-Segment-Number": number}
        if number == 1:
            fields |= {"WARC-Type": "response", "WARC-Payload-Digest": digest}
        else:
            fields |= {"WARC-Type": "continuation", "WARC-Record-ID": f"<{row['record_id']}:{number}>",
                       "WARC-Segment-Origin-ID": f"<{row['record_id']}>"}
        if number == len(starts):
            fields |= {"WARC-Segment-Total-Length": len(block)}
        yield _record(fields, block[at:at + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) as gzipped WARC files under ``path``."""
    ensure_workers_can_import(pages.sparkSession)
    pages = pages.select("page_id", "url", "html").withColumn("sha1", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    rows = pages.groupBy(*_KEY).agg(F.count("*").alias("copies"))
    name = lambda key, copy: F.concat_ws(":", F.lit("urn:page"), F.coalesce(key["page_id"].cast("string"), F.lit("")),
                                         F.col("sha1"), F.hex(F.xxhash64(key["url"])), copy.cast("string"))
    # Copies of a payload meet before the shuffle; one of them goes on, with the row that it stands for.
    chosen = pages.groupBy("sha1").agg(F.max(F.struct(*_KEY[:2])).alias("kept"), F.first("html").alias("html"))
    same = lambda a, b: a["page_id"].eqNullSafe(b["page_id"]) & a["url"].eqNullSafe(b["url"])
    responses = chosen.select("sha1", F.col("kept.page_id").alias("page_id"), F.col("kept.url").alias("url"),
                              name(F.col("kept"), F.lit(1)).alias("record_id"), F.lit(None).cast("string").alias("refers_to_id"), "html")
    revisits = (rows.join(chosen.drop("html"), "sha1")
                .withColumn("first", F.when(same(F.col("kept"), {k: F.col(k) for k in _KEY}), 2).otherwise(1))
                .where("copies >= first").withColumn("copy", F.explode(F.sequence(F.col("first"), F.col("copies").cast("int"))))
                .select("sha1", "page_id", "url", name({k: F.col(k) for k in _KEY}, F.col("copy")).alias("record_id"),
                        name(F.col("kept"), F.lit(1)).alias("refers_to_id"), F.lit(None).cast("string").alias("html")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = [r for row in batch.slice(at, 256).to_pylist() for r in page_records(row, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    records = responses.unionByName(revisits).mapInArrow(run, "record binary")
    (records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of every record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not at the start of a WARC record")
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode("utf-8").partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _open_http(block: bytes | None) -> bytes | None:
    """Payload of an HTTP response; null if the message is damaged."""
    if block is None:
        return None
    head, mark, body = block.partition(b"\r\n\r\n")
    try:
        if not mark:
            raise ValueError("no end of the HTTP head")
        return unframe_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body
    except ValueError:
        return None


def _payload_columns(blocks: list[bytes | None], types: list[str]) -> list[pa.Array]:
    payloads = [_open_http(b) if t != "revisit" else None for b, t in zip(blocks, types)]
    digests = [None if p is None else base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
    return [pa.array([None if p is None else len(p) for p in payloads], pa.int64()), pa.array(digests, pa.string()),
            pa.array(payloads, pa.binary())]


def join_segments(segments: list[dict]) -> bytes | None:
    """The block that the segments make up; null unless all are there and the length is right."""
    ordered = sorted({s["segment_number"]: s for s in segments}.items())
    block = b"".join(s["block"] for _, s in ordered)
    whole = [n for n, _ in ordered] == list(range(1, len(ordered) + 1)) and ordered[-1][1]["total_length"] == len(block)
    return block if whole else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit of the archives under ``path``, with whole payloads.

    Only records in several segments are shuffled, by their origin."""
    ensure_workers_can_import(spark)
    bare = lambda x: x.strip("<>") if x else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_buffer()
                stream = io.BufferedReader(pa.BufferReader(raw))
                stream = gzip.open(stream) if raw[:2].to_pybytes() == b"\x1f\x8b" else stream
                rows: list[dict] = []
                held = 0
                for f, block in parse_records(stream):
                    total = f.get("warc-segment-total-length")
                    rows.append({
                        "record_id": bare(f.get("warc-segment-origin-id") or f["warc-record-id"]),
                        "record_type": f["warc-type"], "target_uri": f.get("warc-target-uri"),
                        "refers_to_id": bare(f.get("warc-refers-to")),
                        "segment_number": int(f["warc-segment-number"]) if "warc-segment-number" in f else None,
                        "total_length": int(total) if total else None, "block": block})
                    held += len(block)
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = _payload_columns(batch.column("block").to_pylist(), batch.column("record_type").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *new], names=[*batch.schema.names[:4], *_PAYLOAD_NAMES])

    def reassemble(segments):
        rows = segments.to_pylist()
        first = min(rows, key=lambda r: r["segment_number"])
        new = _payload_columns([join_segments(rows)], [first["record_type"]])
        return pa.Table.from_arrays([*[pa.array([first[n]], pa.string()) for n in segments.schema.names[:4]], *new],
                                    names=[*segments.schema.names[:4], *_PAYLOAD_NAMES])

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(parse, RECORD)
    whole = records.where("segment_number IS NULL").mapInArrow(unpack, PAYLOAD)
    split = records.where("segment_number IS NOT NULL").groupBy("record_id").applyInArrow(reassemble, PAYLOAD)
    return whole.unionByName(split)


_PAYLOAD_NAMES = ["payload_bytes", "payload_digest", "payload"]
_ARROW_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                           ("refers_to_id", pa.string()), ("segment_number", pa.int32()), ("total_length", pa.int64()),
                           ("block", pa.binary())])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW_RECORD)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list each page's payload
    and whether it is stored itself or refers to another page's copy."""
    path = new_run_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    read = stored(read_archives(spark, path).drop("payload"), "warc-records")
    page = lambda c: F.split(c, ":")[2].try_cast("long")
    whole = read.where("record_type = 'response'")
    target = whole.select(F.col("record_id").alias("refers_to_id"), F.col("payload_bytes").alias("bytes"),
                           F.col("payload_digest").alias("digest"))
    revisits = read.where("record_type = 'revisit'").join(target, "refers_to_id")
    return whole.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                         F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select(page("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"),
                        F.col("digest").alias("payload_digest"), "record_type", page("refers_to_id").alias("refers_to")))
