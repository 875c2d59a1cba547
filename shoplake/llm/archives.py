"""Web archives (WARC) that store every payload once.

Headers of all captures are shuffled by payload digest.  The first capture of a payload becomes
a response record, later ones become revisit records that name it and hold no payload.  Reading
goes the other way: revisit records are joined to their responses by digest.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import new_folder, run_timestamp

#: Payloads of fewer bytes are always stored: a revisit record would not be smaller.
LEAST_BYTES = 100
#: Bytes of one archive file, on average.
FILE_BYTES = 64_000_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, target_uri string, page_id long, payload_bytes long, "
          "payload_digest string, refers_to_id string")


def _record_id(archive: str, page_id: Column, url: Column, digest: Column) -> Column:
    """A UUID that is the same whenever a lost task writes its records again."""
    name = F.concat_ws("\n", F.lit(archive), F.coalesce(page_id.cast("string"), F.lit("")), F.coalesce(url, F.lit("")), digest)
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(name), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _address(url: Column) -> Column:
    """An address as a header value: blanks and line ends are percent-encoded."""
    for blank in "\t\n\r ":
        url = F.replace(url, F.lit(blank), F.lit(f"%{ord(blank):02X}"))
    return url


def _fields(*pairs: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is NULL has none."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in pairs])


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, date=None, least: int = LEAST_BYTES) -> None:
    """Write one record per row of `pages` (page_id, url, html) as archive files in a new `folder`.

    Of rows with equal payloads of at least `least` bytes, the one with the smallest page_id is
    the response and the others revisit it; shorter payloads are all responses.  A null html is
    an empty payload, a null page_id ranks last and a null url gives a record without an address.
    Rows that repeat page_id, url and html are written as often as they occur, all in the same
    way.  Other columns are ignored.  No rows give an archive without records.
    """
    archive = uuid.uuid4().hex
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    headers = new_folder(spark, "archive-headers")
    pages.select("page_id", "url", "digest", F.octet_length("html").cast("long").alias("bytes")).write.parquet(headers)
    headers = spark.read.parquet(headers)

    order = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "url")
    first = (headers.where(F.col("bytes") >= least).groupBy("digest")
             .agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first != last"))
    # Only headers meet here.  Where this table is large Spark shuffles the pages, else it copies the table.
    revisits = new_folder(spark, "archive-revisits")
    later = headers.join(first.drop("last"), "digest").where(order != F.col("first"))
    later.select("digest", F.coalesce("page_id", F.lit(0)).alias("id"), F.col("page_id").isNull().alias("none"),
                 F.coalesce("url", F.lit("")).alias("at"), "first").distinct().write.parquet(revisits)
    key = {"id": F.coalesce("page_id", F.lit(0)), "none": F.col("page_id").isNull(), "at": F.coalesce("url", F.lit(""))}
    records = pages.withColumns(key).join(spark.read.parquet(revisits), ["digest", "id", "none", "at"], "left")

    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    body = F.when(revisit, "").otherwise(F.col("html"))
    head = _fields(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(archive, F.col("page_id"), F.col("url"), F.col("digest"))),
        ("WARC-Date", F.lit(run_timestamp(date).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        ("WARC-Target-URI", _address(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _record_id(archive, F.col("first.page_id"), F.col("first.url"), F.col("digest")))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, _address(F.col("first.url")))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("X-Page-ID", F.col("page_id").cast("string")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")))
    text = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), http, body)
    mean = headers.agg(F.avg("bytes")).first()[0] or 0
    # Two line ends close a record, so each file that Spark writes is a valid archive.
    (records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 500)))).text(folder))


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record of one file, compressed or not."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no archive record starts with {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode("latin-1").strip().lower()] = value.strip().decode("utf-8", "replace")
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of all archive files in `folder`, without their blocks.

    Size and digest of a response are taken from its payload as stored.  A revisit record has
    the digest that it states and no size; `with_originals` adds it.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in archive_records(content.as_py()):
                    kind, page_id = fields.get("warc-type"), fields.get("x-page-id")
                    size, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha256:")
                    if kind == "response":
                        start = block.find(b"\r\n\r\n") + 4 if "http" in fields.get("content-type", "") else 0
                        size, digest = len(block) - start, hashlib.sha256(memoryview(block)[start:]).hexdigest()
                    elif kind != "revisit":
                        continue
                    rows.append((fields.get("warc-record-id"), kind, fields.get("warc-target-uri"),
                                 int(page_id) if page_id else None, size, digest, fields.get("warc-refers-to")))
                columns = zip(*rows) if rows else [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if n in ("page_id", "payload_bytes") else pa.string()) for n, c in zip(names, columns)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def with_originals(records: DataFrame) -> DataFrame:
    """`records` with payload_bytes of revisits filled in, and refers_to, the page_id of their response.

    A revisit whose response is in none of the archives keeps NULL in both.
    """
    keys = [F.col("payload_digest"), F.col("record_id").alias("refers_to_id")]
    originals = (records.where("record_type = 'response'").groupBy(*keys)
                 .agg(F.first("page_id").alias("refers_to"), F.first("payload_bytes").alias("original_bytes")))
    revisits = records.where("record_type = 'revisit'").join(originals, ["payload_digest", "refers_to_id"], "left")
    names = [c for c in records.columns if c != "payload_bytes"]
    responses = records.where("record_type = 'response'").select(*names, "payload_bytes", F.lit(None).cast("long").alias("refers_to"))
    return responses.union(revisits.select(*names, F.col("original_bytes").alias("payload_bytes"), "refers_to"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written as archives and read back: size, digest and kind of every record."""
    folder = new_folder(spark, "archives")
    write_archives(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    # Two joins read the records; parsed headers are small, so they are stored once.
    parsed = new_folder(spark, "archive-records")
    read_archives(spark, folder).write.parquet(parsed)
    return with_originals(spark.read.parquet(parsed)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
