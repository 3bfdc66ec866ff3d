import gzip
import hashlib

from candlestack.llm import web_archive as wa
from candlestack.llm.tables import new_folder

LONG = "<p>é line\r\n\r\nWARC/1.1\r\n</p>" * 60
PAGES = [(1, "http://a/x y", LONG), (9, "http://b", LONG), (4, None, LONG), (2, "http://c", "short"), (3, "http://c", "short"), (5, "u", None), (6, "u", ""),
         (7, "u", "x" * 2_000_000), (8, "u", "y" * 1000), (8, "u", "y" * 1000), (None, "u", "z")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id bigint, url string, html string, size int").repartition(2)
    pages = pages.sort("page_id", "url")
    folder = new_folder(spark)
    wa.write_archives(pages, folder)
    rows = wa.read_archives(spark, folder).collect()
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        expected.append((page_id or 0, len(data), hashlib.sha1(data).hexdigest()))
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in rows) == sorted(expected)
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(1, 9), (4, 9), (8, 8)}
    texts = {p[0]: p[2] or "" for p in PAGES}
    assert all(r.payload.decode() == texts[r.page_id] for r in rows if r.record_type == "response")


def test_archives_are_plain_gzip(spark):
    folder = new_folder(spark)
    wa.write_archives(spark.createDataFrame([(1, "http://a", "text")], "page_id bigint, url string, html string"), folder)
    files = spark.read.format("binaryFile").load(f"{folder}/part-*").collect()
    data = b"".join(gzip.decompress(bytes(f.content)) for f in files)
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and data.endswith(b"\r\n\r\ntext\r\n\r\n")


def test_no_pages(spark):
    folder = new_folder(spark)
    wa.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert wa.read_archives(spark, folder).count() == 0


def test_stored_pages(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows = wa.archived_pages(spark, small_dir).collect()
    assert sorted((r.page_id, r.payload_bytes) for r in rows) == sorted((p.page_id, len((p.html or "").encode())) for p in pages.collect())
