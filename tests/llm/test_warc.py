"""WARC archives: exact round trips of pages made up for the tests, and archives from elsewhere."""

import base64
import glob
import gzip
import hashlib

import pytest

from quarry.llm import warc

PAGES = "page_id bigint, url string, html string"
ODD = ["", None, "<p>é</p>", "a\r\n\r\nb", "\r\n", "x\r\n", "x\r", "\r\n\r\n", "\r\n\r\r\n\r\n\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "y" * 300_000, "\r\n\r\n" * 500, "z\x00\x1f"]


def expected(rows):
    newest = {}
    for i, _, html in rows:
        newest[html or ""] = max(newest.get(html or "", -1), -1 if i is None else i)
    out = []
    for i, _, html in rows:
        data, first = (html or "").encode(), newest[html or ""]
        again = first >= 0 and first != i
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


def test_pages_come_back_whole(spark, tmp_path):
    rows = [(i, f"http://site/{i}?a b\r\nc", html) for i, html in enumerate(ODD * 3)] + [(100 + i, None, "the same page") for i in range(200)] + [(None, "", "no id"), (None, "", "x\r")]
    spark.createDataFrame(rows, PAGES).repartition(5).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(map(tuple, warc.run_warc(spark, str(tmp_path)).collect()), key=str) == expected(rows)

    html = {f"urn:page:{'' if i is None else i}": (h or "").encode() for i, _, h in rows[:-2]}
    found = warc.archive_pages(spark.createDataFrame(rows[:-2], PAGES).selectExpr("*", "1 as first", "2 as digest"), f"{tmp_path}/out").collect()
    payloads = {r.record_id: r.payload for r in found}
    assert all((payloads[r.refers_to] if r.refers_to else r.payload) == html[r.record_id] for r in found) and len(found) == len(html)
    assert {r.target for r in found} == {"", *(f"http://site/{i}?a%20b%0D%0Ac" for i in range(len(ODD) * 3))}


def test_every_record_is_a_member_of_its_own(spark, tmp_path):
    spark.createDataFrame([(i, "u", f"page {i // 2}") for i in range(20)], PAGES).coalesce(2).createOrReplaceTempView("made_up_pages")
    warc.write_streams(spark.table("made_up_pages"), f"{tmp_path}/in", "2020-01-02T03:04:05Z")
    whole = b"".join(gzip.open(p).read() for p in sorted(glob.glob(f"{tmp_path}/in/*.gz")))
    index = warc.normalise(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    members = []
    for r in index.orderBy("archive", "offset").collect():
        with open(f"{tmp_path}/out/{r.archive}", "rb") as archive:
            archive.seek(r.offset)
            members.append(gzip.decompress(archive.read(r.length)))
        assert f"<{r.record_id}>".encode() in members[-1] and members[-1].startswith(b"WARC/1.1\r\n")
    assert len(members) == 20 and sorted(b"".join(members)) == sorted(whole)
    one = index.where("record_id = 'urn:page:7'")
    assert [r.payload for r in warc.read_records(one, f"{tmp_path}/out").collect()] == [b"page 3"]


def test_other_archives_and_bytes_that_are_no_text(spark, tmp_path):
    # Made up as another tool might write it: an info record first, a binary payload, two gzip members.
    record = lambda kind, block: b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (kind, len(block), block)
    image = bytes(range(256)) * 9
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip.compress(record(b"warcinfo", b"software: x")) + gzip.compress(record(b"response", b"HTTP/1.1 200 OK\r\n\r\n" + image)))
    found = warc.read_records(warc.normalise(spark, f"{tmp_path}/in", f"{tmp_path}/out"), f"{tmp_path}/out").collect()
    assert {r.record_type: r.payload for r in found} == {"warcinfo": b"software: x", "response": image}
    with pytest.raises(ValueError):
        list(warc.split_records([record(b"response", b"cut short")[:-9]]))


def test_no_pages_give_no_records(spark, tmp_path):
    assert warc.archive_pages(spark.createDataFrame([], PAGES), f"{tmp_path}/none").collect() == []
