"""Writes pages as WARC archives and reads archives back, damaged ones too.

The writer makes one gzip member per record and one record per page. Pages
whose payload an earlier page already has become revisit records. The reader
checks every record's length and digest; after a failed check it looks for the
next gzip member or version line that starts a record, goes on from there and
reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipreg.llm.shared import saved, shared_folder, small_side

RECORD_URN = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
#: A gzip member ends in its size, so below this its last byte is zero.
_MEMBER_BYTES = 1 << 24


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    kind = "response" if first is None else "revisit"
    block = HTTP_HEAD + (payload if first is None else b"")
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{RECORD_URN}{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""), "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": str(len(payload)), "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_URN}{first}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(record: bytes) -> Iterator[bytes]:
    """The record as gzip members without their last byte, which is zero; only a record of 16 MB needs several."""
    for at in range(0, len(record), _MEMBER_BYTES - 1):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        yield (packer.compress(record[at: at + _MEMBER_BYTES - 1]) + packer.flush())[:-1]


def write_archives(pages: DataFrame, folder: str, date: str = "2026-12-31T00:00:00Z", least_bytes: int = 0) -> None:
    """Writes ``page_id``, ``url`` and ``html`` as .warc.gz content below ``folder``, which must not exist.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the smallest
    page_id is a response and the others are revisits to it. A null html is an
    empty payload. Rows that repeat a page_id are records of the same kind.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    known = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("sha"))
    repeated = saved(
        known.groupBy("sha").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last").select("sha", "first")
    )
    # Only the later pages of a group get a value here; both sides of the join are ids and digests.
    later = known.join(repeated, "sha").where("page_id > first").select("page_id", "first").distinct()
    rows = pages.join(small_side(saved(later)), "page_id", "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for page_id, url, data, first in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "first"))):
                data = data.as_py()
                for member in _members(_record(page_id.as_py(), url.as_py(), data, _digest(data), first.as_py(), date)):
                    out.append(member)
                    size += len(member)
                if size > 4_000_000:
                    yield pa.record_batch({"member": pa.array(out, pa.binary())})
                    out, size = [], 0
            yield pa.record_batch({"member": pa.array(out, pa.binary())})

    # Spark's text writer puts bytes as they are; its separator supplies each member's last byte.
    rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _parse(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, sep, v in (x.partition(":") for x in lines) if sep}


def _check(data: bytes, at: int) -> tuple[int, dict, bytes] | str:
    """The end, fields and payload of the record at a place in plain bytes, or what is wrong with it."""
    if not _VERSION.match(data, at):
        return "no version line"
    split = data.find(b"\r\n\r\n", at)
    fields = _parse(data[at:split]) if split > 0 else {}
    if not fields.get("content-length", "").isdigit() or "warc-type" not in fields:
        return "incomplete header"
    start = split + 4
    end = start + int(fields["content-length"])
    if data[end: end + 4] != b"\r\n\r\n":
        return "wrong length"
    block = data[start:end]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response" and digest and digest != _digest(payload):
        return "wrong digest"
    return end + 4, fields, payload


def _plain(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes, str]]:
    """Records and gaps of uncompressed bytes: offset, length, fields, payload, and a gap's reason."""
    at = 0
    while at < len(data):
        found = _check(data, at)
        if isinstance(found, tuple):
            yield at, found[0] - at, found[1], found[2], ""
            at = found[0]
            continue
        after = at + 1
        while (line := _VERSION.search(data, after)) and isinstance(_check(data, line.start()), str):
            after = line.start() + 1
        end = line.start() if line else len(data)
        yield at, end - at, None, b"", found
        at = end


def _inflate(data: memoryview, at: int) -> tuple[bytes, int, bool] | None:
    """The content of the gzip member at a place, where it ends, and whether it is whole; None if none begins there.

    Of a damaged member this is what comes before the damage."""
    if data[at: at + 3] != _MEMBER:
        return None
    reader, out, step = zlib.decompressobj(31), [], 65536
    while not reader.eof and at < len(data):
        before = reader.copy()
        try:
            out.append(reader.decompress(data[at: at + step]))
            at += step
        except zlib.error:
            if step == 1:
                return b"".join(out), at, False
            reader, step = before, 1  # up to the damaged byte
    at = min(at, len(data))
    return b"".join(out), at - len(reader.unused_data), reader.eof


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes, str]]:
    """Records and gaps of an archive, in order: offset, length, fields, payload, and a gap's reason.

    Offsets are those of the file; records of one gzip member share its offset.
    """
    if not data.startswith(_MEMBER) and (_VERSION.search(data) or _MEMBER not in data):
        yield from _plain(data)
        return
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        found = _inflate(view, at)
        whole = found is not None and found[2]
        if not whole or gap is not None and not _VERSION.match(found[0]):
            after = data.find(_MEMBER, at + 1)
            after = len(data) if after < 0 else after
            records = list(_plain(found[0])) if found and _VERSION.match(found[0]) else []
            if records and not records[0][4]:
                if gap is not None:
                    yield gap, at - gap, None, b"", "damaged member"
                gap = min(found[1], after)
                yield from ((at, gap - at, fields, payload, why) for _, _, fields, payload, why in records)
            gap = at if gap is None else gap
            at = after
            continue
        if gap is not None:
            if at > gap:
                yield gap, at - gap, None, b"", "damaged member"
            gap = None
        text, end, _ = found
        while _check(text, 0) == "wrong length" and (more := _inflate(view, end)) and more[2] and not _VERSION.match(more[0]):
            text, end = text + more[0], more[1]  # a record in several members
        for _, _, fields, payload, why in _plain(text):
            yield at, end - at, fields, payload, why
        at = end
    if gap is not None and gap < len(data):
        yield gap, len(data) - gap, None, b"", "damaged member"


RECORDS = """file string, offset long, length long, gap string, record_id string, record_type string, url string,
refers_to string, payload_digest string, payload_bytes long, payload binary"""


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records below a folder, and one row for each range of bytes that could not be read.

    ``gap`` says what was wrong with such a range and is null for records. Without
    ``payloads`` their bytes are left out. A task holds one archive file at a time.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.replace("\n", " ").split(",")]
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for offset, length, fields, payload, why in salvage(content.as_py()):
                    f = fields or {}
                    strip = lambda name: f[name].strip("<>") if name in f else None
                    full = f.get("warc-payload-length", "")
                    rows.append((path.as_py(), offset, length, why or None, strip("warc-record-id"), f.get("warc-type"), f.get("warc-target-uri"),
                                 strip("warc-refers-to"), f["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in f else None,
                                 int(full) if full.isdigit() else None if why else len(payload), payload if payloads and not why else None))
                    size += len(payload) if payloads else 200
                    if size > 4_000_000:
                        yield _batch(rows, names)
                        rows, size = [], 0
                yield _batch(rows, names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0")
    return files.select("path", "content").mapInArrow(unpack, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = dict.fromkeys(names, pa.string()) | {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, kinds[n]) for n, c in zip(names, columns)], names)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archives all pages in a new shared folder and describes the records read back from it.

    Byte ranges that could not be read are logged in a table ``gaps`` beside the archives."""
    spark = pages.sparkSession
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, f"{folder}/files")
    found = saved(read_archives(spark, f"{folder}/files", payloads=False))
    found.where("gap is not null").select("file", "offset", "length", "gap").write.parquet(f"{folder}/gaps")
    page = lambda c: F.substring(c, len(RECORD_URN) + 1, 30).cast("long")
    return found.where("gap is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
