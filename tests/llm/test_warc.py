from hashlib import sha256

import pytest
import zstandard

from haulspec.llm import warc
from haulspec.llm.queries import page_archive_records
from haulspec.sources.tables import table_path

DATE = "2026-01-01T00:00:00Z"


def test_pages_survive_the_round_trip(spark, tmp_path):
    shared = "<html>" + "shared é " * 40
    # Pages made up for the test: copies, short copies, null and empty ones, odd addresses, a long one.
    rows = [(i, f"http://a.example/{i}", f"<p>page {i}</p>" * (i % 50 + 1)) for i in range(10, 400)]
    rows += [(5, "u", shared), (3, None, shared), (4, "x\r\nWARC-Type: fake", shared), (6, "u", "short"),
             (7, "u", "short"), (8, None, None), (9, "", ""), (2, "u", "long\r\n\r\n" * 300_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "*", "1 AS digest", "2 AS refers_to"
    ).write.parquet(table_path(str(tmp_path), "pages"))
    found = {r.page_id: r for r in page_archive_records(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    first = {}
    for page_id, _, html in sorted(rows, key=lambda r: r[0]):
        body = (html or "").encode()
        refers = first.setdefault(body, page_id) if len(body) >= 100 else page_id
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if refers == page_id else ("revisit", refers))


def test_pages_without_id_are_archived(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "<p>one</p>"), (None, "u", "<p>two</p>")], "page_id long, url string, html string")
    pages.write.parquet(table_path(str(tmp_path), "pages"))
    found = page_archive_records(spark, str(tmp_path)).collect()
    assert [(r.page_id, r.payload_bytes) for r in found] == [(None, 10)] * 2


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(pages, DATE)
    assert archives.count() == 0
    assert warc.read_archives(archives).count() == 0


def test_faulty_archives_are_refused():
    good = warc.record(1, "u", b"payload", None, DATE)
    frame = zstandard.ZstdCompressor().compress(good)
    assert [warc.parse(f)[1] for f in warc.read_frames(memoryview(frame * 2))] == [b"payload"] * 2
    for bad in (frame[:-3], b"junk" + frame, frame + b"\0\0\0\0\0"):
        with pytest.raises(warc.BadArchive):
            list(warc.read_frames(memoryview(bad)))
    for bad in (good[:-1], good.replace(b"payload", b"Payload"), good.replace(b"WARC/1.1", b"HTTP/1.1"),
                good.replace(b"WARC-Date", b"X-Date"), good.replace(b"Length: 7", b"Length: 8")):
        with pytest.raises(warc.BadArchive):
            warc.parse(bad)
