import base64
import hashlib
import uuid

import pytest
import zstandard

from tidewater.llm import warc
from tidewater.session import checkpoint_root


@pytest.fixture
def archive(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 4000)
    # Pages made up for the test.
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 40} é🙂 {hashlib.md5(str(i % 40).encode()).hexdigest() * 9}</p>", i) for i in range(120)]
    rows += [(200, None, None, 0), (201, "http://b.example/ \r\nX: y", "", 0), (202, "u", "\r\n\r\nWARC/1.1\r\n", 0), (None, "n", "no id", 0), (203, "big", "long " * 9000, 0)]
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, refers_to long"), folder)
    return rows, folder


def test_round_trip(spark, archive):
    rows, folder = archive
    got = {row.page_id: row for row in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    keepers = {}
    for page_id, _, html, _ in rows:
        if page_id is not None:
            keepers[html or ""] = max(page_id, keepers.get(html or "", -1))
    for page_id, _, html, _ in rows:
        row, payload = got[page_id], (html or "").encode()
        assert row.payload_bytes == len(payload) and row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id is None or keepers[html or ""] == page_id:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", keepers[html or ""], None)


def test_single_pages_and_plain_decompression(spark, archive):
    _, folder = archive
    assert sorted(row.page_id for row in warc.read_archives(spark, folder, [7, 203, 999]).collect()) == [7, 203]
    files = spark.read.format("binaryFile").load(folder).collect()
    assert len(files) > 1
    text = b"".join(zstandard.ZstdDecompressor().stream_reader(bytes(file.content), read_across_frames=True).read() for file in files)
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == 125


def test_one_id_with_two_payloads(spark):
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame([(1, "u", "shared"), (1, "u", "own"), (2, "v", "shared")], "page_id long, url string, html string"), folder)
    got = {(row.page_id, row.refers_to, row.payload and bytes(row.payload)) for row in warc.read_archives(spark, folder).collect()}
    assert got == {(1, 2, None), (1, None, b"own"), (2, None, b"shared")}


def test_damage_is_noticed():
    one = warc.record(1, "u", b"payload", None, "1970-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parse_record(one.replace(b"payload", b"pay1oad"))


def test_empty_table(spark):
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0
