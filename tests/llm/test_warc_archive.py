"""Pages written to WARC archives and read back, whole and in part."""

from __future__ import annotations

import gzip
from hashlib import sha1
from pathlib import Path

import pytest
from conftest import prose

from trackside.llm import warc_archive

SCHEMA = "page_id long, url string, html string, digest string, refers_to long"


@pytest.fixture
def pages(spark):
    shared, short = "<p>é " + prose(1, 400), "<p>short"
    rows = [(i, f"http://a.example/{i} ä\r\nx", shared if i % 3 == 0 else prose(i, 30 * i)) for i in range(40)]
    rows += [(50, None, short), (51, "", short), (52, "u", None), (53, "u", ""), (39, "again", shared), (None, "u", shared)]
    rows += [(None, "u", prose(99, 300)), (None, "u", prose(99, 300))]
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def test_pages_come_back(pages, tmp_path):
    index = warc_archive.write_archives(pages, f"file://{tmp_path}/a")
    got = warc_archive.read_archives(index, f"file://{tmp_path}/a").collect()
    rows = [(row.page_id, row.html or "") for row in pages.collect()]
    expected = []
    for page_id, html in rows:
        payload = html.encode()
        same = [other for other, text in rows if text == html and other is not None]
        first = max(same) if len(payload) >= 1000 and same else page_id
        revisit = first != page_id
        expected.append((str(page_id), "revisit" if revisit else "response", str(first if revisit else None), len(payload), sha1(payload).hexdigest(), None if revisit else payload))
    key = lambda row: tuple(map(str, row))
    found = [(str(r.page_id), r.record_type, str(r.refers_to), r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert warc_archive.write_archives(pages.limit(0), f"file://{tmp_path}/b").count() == 0


def test_selected_records_are_read_in_few_ranges(pages, tmp_path):
    folder = f"file://{tmp_path}/a"
    index = warc_archive.write_archives(pages.coalesce(1), folder)
    assert warc_archive._reads(index).count() == 1
    chosen = index.filter("url like '%/7 %' or url like '%/8 %'")
    assert {row.page_id for row in warc_archive.read_archives(chosen, folder).collect()} == {"7", "8"}
    (archive,) = Path(tmp_path, "a").glob("*.warc.gz")
    text = gzip.decompress(archive.read_bytes())  # the whole archive is one valid file as well
    assert text.count(b"WARC/1.1\r\n") == pages.count()


def test_damaged_payloads_are_noticed():
    record = warc_archive.pack_record("1", "u", b"abc", sha1(b"abd").hexdigest(), "2025-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        warc_archive.unpack_record(record)
