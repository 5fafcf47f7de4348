"""Web archives (WARC): writing pages with repeated payloads stored once, and reading damaged files.

The reader checks every record.  Where one is broken it looks for the next record that is whole, goes on
from there, and reports the bytes in between as a gap instead of losing the rest of the file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records in one file: readers take a file at a time.
FILE_RECORDS = 4000
END = "\r\n\r\n"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
GZIP = b"\x1f\x8b\x08"
#: A gzip member without content.  Like every member of under 16 MB it ends with a zero byte.
EMPTY = gzip.compress(b"", mtime=0)
RECORD = "path string, offset long, length long, type string, headers map<string,string>, payload binary"


def payload_digest(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    hexed = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def member(record: bytes) -> bytes:
    """The record as a gzip member, without the zero byte at its end."""
    packed = gzip.compress(record, 6, mtime=0)
    return (packed if packed.endswith(b"\0") else packed + EMPTY)[:-1]


def write(pages: DataFrame, path: str) -> None:
    """Write ``pages (page_id, url, html)`` as WARC files to the new folder ``path``, each record a gzip member of its own.

    Of pages with equal payloads, those with the largest page_id hold it (``response``); the others only
    refer to that page (``revisit``).  A null html is an empty payload; a null page_id counts as the
    smallest and is written as an empty id.  Every row becomes a record, repeated rows too.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), payload_digest(payload).alias("digest"))
    last = pages.groupBy(F.col("digest").alias("d")).agg(F.max("page_id").alias("last"))
    pages = pages.join(last, F.col("digest") == F.col("d"))
    whole = F.col("page_id").eqNullSafe(F.col("last"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    block = F.when(whole, F.concat(http, F.col("payload"))).otherwise("")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"\r\n{key}: "), value)
    record = F.concat(
        F.when(whole, "WARC/1.1\r\nWARC-Type: response").otherwise("WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        header("WARC-Record-ID", name(F.col("page_id"))),
        F.when(whole, "").otherwise(header("WARC-Refers-To", name(F.col("last")))),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")), F.lit("")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
        block,
        F.lit(END),
    )

    @F.pandas_udf("binary")
    def members(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([member(x) for x in batch], dtype=object)

    # Text files take any bytes, but want a separator: it is the zero byte that each member ends with.
    pages.select(members(record.cast("binary")).cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).option("compression", "none").text(path)


def record_at(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | None:
    """The end, headers and payload of the whole record that starts at ``at``, or None."""
    version = VERSION.match(data, at)
    split = data.find(b"\r\n\r\n", at) if version else -1
    if split < 0:
        return None
    headers = {}
    for line in data[version.end() : split].split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if not colon:
            return None
        headers[key.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return None
    start, end = split + 4, split + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    payload = data[start:end]
    if headers.get("warc-type") == "response" and payload.startswith(b"HTTP/"):
        payload = payload.partition(b"\r\n\r\n")[2]
    said = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers.get("warc-type") != "revisit" and said and said != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        return None
    return end + 4, headers, payload


Row = tuple[int, int, str, dict[str, str], bytes | None]


def plain_records(data: bytes) -> Iterator[Row]:
    at, broken = 0, None
    while at < len(data):
        if found := record_at(data, at):
            if broken is not None:
                yield broken, at - broken, "gap", {}, None
                broken = None
            end, headers, payload = found
            yield at, end - at, headers.get("warc-type", ""), headers, payload
            at = end
        else:
            broken = at if broken is None else broken
            after = VERSION.search(data, at + 1)
            at = after.start() if after else len(data)
    if broken is not None:
        yield broken, len(data) - broken, "gap", {}, None


def unpacked(data: bytes, at: int) -> tuple[bytes, int | None]:
    """What can be unpacked of the gzip member that starts at ``at``, and its end, or None if it is broken."""
    member, plain, step = zlib.decompressobj(31), [], 65536
    while at < len(data) and not member.eof:
        before = member.copy() if step > 1 else None
        try:
            plain.append(member.decompress(data[at : at + step]))
            at += step
        except zlib.error:
            if before is None:
                break
            member, step = before, 1  # byte by byte up to the damage
    return b"".join(plain), min(at, len(data)) - len(member.unused_data) if member.eof else None


def records(data: bytes) -> Iterator[Row]:
    """``(offset, length, type, headers, payload)`` of each record; type ``gap`` for bytes that are none.

    A gzipped file is read member by member, each with one record or many; what can still be unpacked of a
    broken member is read too.  Offset and length are then those of the member in the compressed file.
    """
    if not data.startswith(GZIP) and (VERSION.match(data) or GZIP not in data):
        yield from plain_records(data)
        return
    at = 0
    while at < len(data):
        plain, end = unpacked(data, at)
        whole = end is not None
        if not whole:
            end = data.find(GZIP, at + 1)
            end = end if end >= 0 else len(data)
        found = list(plain_records(plain))
        yield from ((at, end - at, *record[2:]) for record in found)
        if not whole and not (found and found[-1][2] == "gap"):
            yield at, end - at, "gap", {}, None
        at = end


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, plain or gzipped, and a ``gap`` row for each damaged stretch.

    ``(path, offset, length, type, headers, payload)``: header names are in lower case; the payload is what
    follows the HTTP header.  A record counts as damaged if its version line, headers, length, end or
    payload digest are wrong.  An empty file has no rows.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for record in records(bytes(data)):
                    rows.append((name, *record))
                    size += len(record[-1] or b"")
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=["path", "offset", "length", "type", "headers", "payload"])
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=["path", "offset", "length", "type", "headers", "payload"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInPandas(parse, RECORD)
