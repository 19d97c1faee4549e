"""Web archives: WARC records inside ZIP packages.

A package stores (never compresses) two members: ``archive/data.warc.gz``,
one gzip member per record, and ``indexes/index.tsv`` with every record's
offset and length.  A reader parses the ZIP directories, finds both members
and reads single records by byte range; nothing is unpacked.

Packages live in any store that pyarrow knows (local and shared folders,
HDFS, S3, GCS).  A task names its packages itself and reports them in its
result, so packages of lost or repeated task attempts are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.tables import written
from cobuy.sources.store import new_run_dir

PACKAGE_BYTES = 64 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.tsv"
MIN_REVISIT_BYTES = 1000
LOCAL, CENTRAL, END, END64, LOCATOR64 = b"PK\x03\x04", b"PK\x01\x02", b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
# Version 4.5, the first with ZIP64; stored; the date 1980-01-01.
LOCAL_HEADER, CENTRAL_HEADER = "<4s5H3I2H", "<4s6H3I5H2I"
BIG = 0xFFFFFFFF


def write_package(out, members: list[tuple[str, bytes]]) -> None:
    """Writes stored members with ZIP64 sizes and directories."""
    central, at = [], 0
    for name, data in members:
        crc, path = zlib.crc32(data), name.encode()
        extra = struct.pack("<2H2Q", 1, 16, len(data), len(data))
        head = struct.pack(LOCAL_HEADER, LOCAL, 45, 0, 0, 0, 33, crc, BIG, BIG, len(path), len(extra)) + path + extra
        extra = struct.pack("<2H3Q", 1, 24, len(data), len(data), at)
        central.append(
            struct.pack(CENTRAL_HEADER, CENTRAL, 45, 45, 0, 0, 0, 33, crc, BIG, BIG, len(path), len(extra), 0, 0, 0, 0, BIG)
            + path + extra
        )
        out.write(head)
        out.write(data)
        at += len(head) + len(data)
    directory = b"".join(central)
    count = len(members)
    out.write(directory)
    out.write(struct.pack("<4sQ2H2I4Q", END64, 44, 45, 45, 0, 0, count, count, len(directory), at))
    out.write(struct.pack("<4sIQI", LOCATOR64, 0, at + len(directory), 1))
    out.write(struct.pack("<4s4H2IH", END, 0, 0, count, count, len(directory), BIG, 0))


def read_range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def package_members(file) -> dict[str, tuple[int, int]]:
    """Byte range of each stored member's data, from the package's directories."""
    total = file.size()
    tail = read_range(file, max(0, total - 65_557), min(total, 65_557))
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    count, size, start = struct.unpack("<H2I", tail[end + 10 : end + 20])
    if tail[end - 20 : end - 16] == LOCATOR64:
        at = struct.unpack("<Q", tail[end - 12 : end - 4])[0]
        count, size, start = struct.unpack("<3Q", read_range(file, at, 56)[32:56])
    directory, members, at = read_range(file, start, size), {}, 0
    for _ in range(count):
        head = struct.unpack(CENTRAL_HEADER, directory[at : at + 46])
        method, stored, full, name_size, extra_size, comment_size, header = *(head[i] for i in (4, 8, 9, 10, 11, 12)), head[16]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<2H", extra[:4])
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4 : 4 + length // 8 * 8]))
                full = next(wide) if full == BIG else full
                stored = next(wide) if stored == BIG else stored
                header = next(wide) if header == BIG else header
            extra = extra[4 + length :]
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        name_size_local, extra_size_local = struct.unpack("<2H", read_range(file, header, 30)[26:30])
        members[name] = header + 30 + name_size_local + extra_size_local, stored
        at += 46 + name_size + extra_size + comment_size
    return members


def warc_record(page: dict) -> bytes:
    """One WARC record; a revisit names the payload's digest and leaves it out."""
    payload = (page["html"] or "").encode()
    revisit = page["record_type"] == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
        "WARC-Date": "1980-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
        "X-Payload-Length": str(len(payload)),
    }
    if page["page_id"] is not None:
        fields["X-Page-ID"] = str(page["page_id"])
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["X-Refers-To-Page-ID"] = str(page["refers_to"])
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """Fields and payload of a WARC record; the digest of a payload is checked."""
    head, block = gzip.decompress(data).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)[1]
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of {fields.get('WARC-Target-URI')}")
    page, refers_to = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
    return {
        "page_id": None if page is None else int(page),
        "url": fields.get("WARC-Target-URI", ""),
        "payload_bytes": len(payload) if response else int(fields["X-Payload-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": None if refers_to is None else int(refers_to),
        "payload": payload if response else None,
    }


def _write(folder: str, package_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records, index, at = [], [], 0

        def flush():
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out:
                write_package(out, [(RECORDS, b"".join(records)), (INDEX, "".join(index).encode())])
            return pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": [len(records)]})

        for batch in batches:
            for i in range(batch.num_rows):
                page = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                record = gzip.compress(warc_record(page), 1, mtime=0)
                records.append(record)
                index.append(f"{at}\t{len(record)}\n")
                at += len(record)
                if at >= package_bytes:
                    yield flush()
                    records, index, at = [], [], 0
        if records:
            yield flush()

    return run


PAGE_FIELDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _read(schema: pa.Schema, read_bytes: int = 8 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column("package").to_pylist():
                store, path = fs.FileSystem.from_uri(package)
                with store.open_input_file(path) as file:
                    members = package_members(file)
                    start, _ = members[RECORDS]
                    rows, size = [], 0
                    for line in read_range(file, *members[INDEX]).decode().splitlines():
                        offset, length = map(int, line.split("\t"))
                        rows.append(read_record(read_range(file, start + offset, length)))
                        size += rows[-1]["payload_bytes"]
                        if size >= read_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def archive_pages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Writes one record per page; returns the packages written.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Of pages with equal html
    of at least ``MIN_REVISIT_BYTES`` bytes, the one with the largest id is
    stored and the others refer to it.  A null html is an empty payload; pages
    with a null id are always stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digested = pages.select(
        "page_id", "url", "html", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).alias("size")
    )
    # Only payloads that repeat are on the other side of the join.
    repeated = (
        digested.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("other"))
        .where("stored > other")
        .select("payload_digest", "stored")
    )
    revisit = F.col("stored").isNotNull() & (F.col("page_id") < F.col("stored"))
    records = digested.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("stored")).alias("refers_to"),
    )
    return written(records.mapInArrow(_write(folder, package_bytes), "package string, records bigint"), "web_packages")


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the packages, with its payload unless ``payloads`` is false.

    Every package is read by a task of its own.
    """
    fields = [
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()),
    ] + [("payload", pa.binary())] * payloads
    # Without a number, tasks would be merged by the size of the names.
    spread = packages.select("package").repartitionByRange(max(packages.count(), 1), "package")
    return spread.mapInArrow(_read(pa.schema(fields)), PAGE_FIELDS + ", payload binary" * payloads)


def new_archive_folder(spark) -> str:
    """A new folder for packages in the cluster's shared work folder."""
    return new_run_dir(spark, "web_archives")
