"""WARC files: what is written comes back, and damage costs only the records it hits."""

import base64
import gzip
import hashlib
import os

from vitalwatch.llm import warc


def record(body: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    return f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


BODIES = [b"one", b"", b"quotes WARC/1.0\r\nWARC-Type: resource\r\n\r\n inside", b"four" * 1000]


def payloads(data: bytes) -> list[bytes]:
    return [row[4] for row in warc.records(data) if row[2] != "gap"]


def test_whole_files_have_no_gaps():
    for data in (b"".join(map(record, BODIES)), b"".join(gzip.compress(record(x)) for x in BODIES), gzip.compress(b"".join(map(record, BODIES)))):
        assert payloads(data) == BODIES
        assert all(row[2] != "gap" for row in warc.records(data))


def test_reading_goes_on_after_deliberately_damaged_bytes():
    parts = [record(x) for x in BODIES]
    parts[0] = parts[0].replace(b"one", b"0ne")  # made up for the test: the digest no longer fits
    data = b"junk" + b"".join(parts)
    assert payloads(data) == BODIES[1:]
    assert [(row[0], row[1]) for row in warc.records(data) if row[2] == "gap"] == [(0, 4 + len(parts[0]))]
    members = [gzip.compress(record(x)) for x in BODIES]
    broken = members[0] + members[1][:-12] + members[2] + members[3]
    assert BODIES[0] in payloads(broken) and payloads(broken)[-2:] == BODIES[2:]
    assert sum(row[2] == "gap" for row in warc.records(broken)) == 1
    assert list(warc.records(b"")) == []


def test_pages_come_back_with_repeats_stored_once(spark, scratch_dir):
    html = ["a", "é\r\n\r\nWARC/1.1\r\n", "a", None, "", "a"]
    pages = spark.createDataFrame([(i, "http://x.org/ \n" if i % 2 else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "warc")
    warc.write(pages, path)
    rows = {row.headers["warc-record-id"]: row for row in warc.read(spark, path).collect()}
    assert len(rows) == 6 and {r.type for r in rows.values()} == {"response", "revisit"}
    assert rows["<urn:page:1>"].payload.decode() == html[1]
    assert rows["<urn:page:5>"].payload == b"a"
    assert rows["<urn:page:0>"].headers["warc-refers-to"] == rows["<urn:page:2>"].headers["warc-refers-to"] == "<urn:page:5>"
    assert rows["<urn:page:3>"].headers["warc-refers-to"] == "<urn:page:4>"


def test_damage_in_a_written_file_costs_one_record(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "http://x.org/", f"{i} " * 500) for i in range(40)], "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "damaged")
    warc.write(pages.coalesce(1), path)
    for name in os.listdir(path):
        if name.startswith("part-"):
            with open(os.path.join(path, name), "rb") as file:
                data = file.read()
            whole = list(warc.records(data))
            assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(whole)
            offset, length = whole[len(whole) // 2][:2]
            # Deliberately damaged for the test.
            broken = data[: offset + length // 2] + b"\xff" * 8 + data[offset + length // 2 + 8 :]
            assert [r for r in warc.records(broken) if r[2] != "gap"] == [r for r in whole if r[0] != offset]


def test_a_damaged_member_gives_the_records_before_the_damage():
    bodies = [os.urandom(3000).hex().encode() for _ in range(8)]
    data = gzip.compress(b"".join(map(record, bodies)))
    # Deliberately damaged for the test.
    assert payloads(data[:-8] + b"\0" * 8) == bodies


def test_members_of_any_size_end_with_the_separator():
    for text in ("", "é", "a" * (1 << 24)):
        assert gzip.decompress(warc.member(text.encode()) + b"\0").decode() == text
