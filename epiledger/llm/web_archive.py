"""Web archives (WARC) in which every payload is stored once.

Each page's payload digest finds the smallest page with the same payload, and
the others become revisit records that refer to it.  A page without an id gets
a random record id and is read back without one.  Spark's text writer puts the records into archives, so any store Spark
writes to will do and lost tasks are repeated safely.  Reading goes by the
lengths in the headers; a revisit gets its payload's size from the response
it refers to.
"""

from __future__ import annotations

import gzip
import hashlib
import io

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.llm.storage import table
from epiledger.session import new_run_folder

#: Payloads below this size are always stored in full.
LEAST_BYTES = 100
#: Records per archive; a reader holds one compressed archive in memory.
RECORDS = 2000
#: Payload bytes that a reader hands on at once.
READ_BYTES = 16 << 20
LINE = "\r\n"
HTTP = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with the columns digest and refers_to, which is null for a response."""
    known = pages.withColumn("digest", F.sha2("html", 256))
    first = (known.where(F.octet_length("html") >= LEAST_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return known.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, target: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) as gzipped archives to the new folder ``target``.

    A null html is an empty payload.  Page ids may be null or repeat.  ``date`` is
    the capture time put into the headers.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    urls = F.regexp_replace("url", r"[\s\x00-\x1f]+", "%20")
    record = lambda page: F.coalesce(F.concat(F.lit("<urn:page:"), page, F.lit(">")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    headers = F.concat_ws(
        LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record(F.col("page_id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), urls), F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: "), record(F.col("refers_to")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    (resolve_revisits(pages).select(F.concat(headers, F.lit(LINE * 2), block))
     .write.option("lineSep", LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS)
     .text(target))


def records_of(archive):
    """(headers, payload) of each record of an unpacked archive, read as a stream."""
    while archive.readline():
        named = dict(line.decode().rstrip(LINE).split(": ", 1) for line in iter(archive.readline, LINE.encode()))
        block = archive.read(int(named["Content-Length"]))
        archive.read(len(LINE * 2))
        yield named, block.partition(LINE.encode() * 2)[2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, digest, payload) per record; a revisit's payload is null."""
    fields = "page_id long, url string, record_type string, refers_to long, digest string, payload binary"

    def page(record: str | None) -> int | None:
        return int(record[10:-1]) if (record or "").startswith("<urn:page:") else None

    def row(named: dict, payload: bytes) -> dict:
        kind, digest = named["WARC-Type"], named["WARC-Payload-Digest"].removeprefix("sha256:")
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {named['WARC-Record-ID']}")
        return {"page_id": page(named["WARC-Record-ID"]), "url": named["WARC-Target-URI"], "record_type": kind,
                "refers_to": page(named.get("WARC-Refers-To")), "digest": digest, "payload": payload if kind == "response" else None}

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("digest", pa.string()), ("payload", pa.binary())])

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for named, payload in records_of(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append(row(named, payload))
                    held += len(payload)
                    if held >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, fields)


def archived_pages(spark, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return each record with its full payload's size."""
    target = new_run_folder(spark, "archives")
    write_archives(table(spark, base_dir, "pages"), target)
    rows = read_archives(spark, target).select(
        "page_id", F.octet_length("payload").cast("long").alias("own"), "digest", "record_type", "refers_to")
    full = (rows.where("record_type = 'response'").groupBy("digest").agg(F.max("own").alias("full")))
    return rows.join(full, "digest", "left").select(
        "page_id", F.coalesce("own", "full").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")
