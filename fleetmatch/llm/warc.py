"""Web archives in WARC 1.1, compressed record by record with a Zstandard dictionary.

Each file begins with a skippable frame that holds a dictionary built from the file's own first records, as the
Zstandard extension of the WARC format lays down; every record is a frame of its own. Readers therefore need nothing
but the file. A payload seen more than once is kept with one record, and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmatch.llm.storage import stored

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
TRAIN_BYTES = 1 << 20
LEVEL = 3
READ_BYTES = 64 << 10
BATCH_BYTES = 4 << 20


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page with a larger page_id also has: page_id, sha1 and refers_to."""
    html = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.sha1(html.cast("binary")).alias("sha1"))
    last = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    last = last.where("first < refers_to").drop("first")
    return digests.join(last, "sha1").where("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes each page as a WARC record and returns the files: path, records and bytes.

    pages: page_id (integer), url and html; other columns are ignored. A null html is an empty payload. Of pages with
    equal payloads of at least least_bytes, the one with the largest page_id is a response and the others revisit it.
    Rows that repeat both page_id and html are each a record of the same kind; a page without page_id is always a
    response. folder is an address that all executors can write to. A task that is run again writes a new file, and
    only files of tasks that ended well are returned.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    again = stored(revisits(pages, least_bytes), "revisits")
    rows = pages.withColumn("sha1", F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).join(again, ["page_id", "sha1"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row, date) for batch in batches for row in batch.to_pylist())
        first = next(records, None)
        if first is None:
            return
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        count = 0
        with store.open_output_stream(f"{root}/{name}") as out:
            head, size = [first], len(first)
            while size < TRAIN_BYTES and (record := next(records, None)) is not None:
                head.append(record)
                size += len(record)
            dictionary = _dictionary(head)
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes())
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
            for part in (head, records):
                for record in part:
                    out.write(compressor.compress(record))
                    count += 1
            written = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count], "bytes": [written]})

    return stored(rows.mapInArrow(write, "path string, records long, bytes long"), "archives")


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary; too few records to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _address(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _address(page["page_id"]), "WARC-Date": date}
    if page["url"]:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"])
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _address(page["refers_to"])
    else:
        block += payload
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def records_of(stream) -> Iterator[bytes]:
    """The records of one archive, read from a binary stream in small pieces."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            rest = stream.read(READ_BYTES)
            if not rest:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda address: int(address[len("<urn:page:") : -1]) if len(address) > len("<urn:page:>") else None
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (size != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Reads archives back, given a table with their path: one row per record.

    Returns page_id, url (null if it was null or empty), record_type, payload_bytes and payload_digest (bare base32
    SHA-1), both of the full payload, refers_to, and the payload of responses, left null if payloads is false. A
    record whose payload does not match its digest stops the job.
    """
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = dict(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()), strict=True))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        flush = lambda: pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds.items()))
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = pyarrow.fs.FileSystem.from_uri(path)
            with store.open_input_stream(name) as stream:
                for record in records_of(stream):
                    row = _parsed(record)
                    size += len(record) if payloads else 200
                    rows.append(row if payloads else row | {"payload": None})
                    if size >= BATCH_BYTES:
                        yield flush()
                        rows, size = [], 0
        yield flush()

    count = files.count()
    return files.select("path").repartition(max(1, count), "path").mapInArrow(read, schema)
