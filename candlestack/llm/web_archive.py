"""Write crawled pages as deduplicated WARC archives, and read them back.

Only headers (ids, payload digests, sizes) are shuffled by digest to find
repeated payloads. The newest page of each keeps its payload as a response;
the others become revisit records that refer to it. Archives are written by
Spark's text writer: a record ends in two line breaks, which is the writer's
line separator, so any storage that Spark can write to will do.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestack.llm.tables import join_groups, new_folder, numbered, read_table, stored

#: Payloads below this size are always stored: a revisit record would save nothing.
SMALLEST_REVISIT = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Header of the record of every page in a ``numbered`` table: SHA-1 and size of its payload,
    and the page that holds the payload if it is another one (``original``, ``original_row``)."""
    body = F.coalesce("html", F.lit(""))
    headers = stored(pages.select("_row", "page_id", F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).cast("bigint").alias("size")))
    last = F.max(F.struct("page_id", "_row")).alias("last")
    repeated = headers.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest").agg(last, F.count("*").alias("copies")).where("copies > 1")
    headers = join_groups(headers, repeated, "digest", "copies", max(1, headers.count()))
    original = F.when(F.col("last._row") != F.col("_row"), F.col("last"))
    return headers.select("_row", "digest", "size", original["page_id"].alias("original"), original["_row"].alias("original_row"))


def _lines(*lines) -> Column:
    """Header lines; a line with a null value is left out. An empty line ends them."""
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per page (page_id, url, html) as gzip-compressed WARC
    files into a new folder. A null page is an empty payload; repeated and
    null ids are kept apart by row number."""
    revisit = F.col("original_row").isNotNull()
    pages = numbered(pages.select("page_id", "url", "html"))
    records = pages.join(resolve_revisits(pages), "_row")
    body = F.coalesce("html", F.lit(""))
    http = _lines(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"), F.format_string("Content-Length: %d", "size"))
    block = F.concat(http, F.when(revisit, "").otherwise(body))

    def record_id(page: str, row: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col(row).cast("string"), F.lit(">"))

    header = _lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("page_id", "_row")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id("original", "original_row"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    records.select(F.concat(header, block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _fields(source: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty line, by lower-case name."""
    fields = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields


def _records(archive: bytes) -> Iterator[tuple]:
    source = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)))

    def page(record_id: str | None) -> int | None:
        number = record_id.split(":")[2] if record_id else ""
        return int(number) if number else None

    while line := source.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        warc = _fields(source)
        block = io.BytesIO(source.read(int(warc["content-length"])))
        block.readline()
        http, payload = _fields(block), block.read()
        digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {warc['warc-record-id']}")
        yield page(warc["warc-record-id"]), warc.get("warc-target-uri"), kind, int(http["content-length"]), digest, page(warc.get("warc-refers-to")), payload if kind == "response" else None
        source.read(4)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in a folder; payloads are checked
    against their digests. Revisits have no payload of their own."""
    names = [f.split()[0] for f in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for row in _records(archive.as_py()):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(rows[-1][-1] or b"") + 200
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(parse, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in freshly written archives states it."""
    folder = new_folder(spark)
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
