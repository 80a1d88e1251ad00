"""Web archives with dictionary-compressed records.

Pages are written as WARC records into ``.warc.zst`` files: the first frame is
skippable and holds a Zstandard dictionary built from the archived pages
themselves, then each record is a frame of its own.  So single records can be
read without the rest, and still share what pages have in common.

Pages with equal payloads are stored once: the one with the smallest id is a
``response``, the others are ``revisit`` records that refer to it.

Tasks write whole files to shared storage under names of their own and return a
line per record.  Only files of tasks that succeeded are listed, so retried or
speculative tasks leave nothing in the result.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.frames import saved, table
from accesslens.plans.workspace import new_location

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 100_000

#: Records from which the dictionary is built, and their bytes in all.
SAMPLE_RECORDS = 400
SAMPLE_BYTES = 20_000_000

#: A file is closed once it has this size.
FILE_BYTES = 256 << 20

DATE = "2026-01-01T00:00:00Z"
PAGE = "urn:page:"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """A WARC record; a revisit has no block."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "text/html; charset=utf-8",
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{PAGE}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Payload-Length"] = str(len(payload))
        payload = b""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def sample_payloads(pages: DataFrame, page_id: str, html: str) -> list[bytes]:
    """Beginnings of pages from the whole table, those whose ids have the smallest hashes."""
    start = F.substring(pages[html].cast("binary"), 1, SAMPLE_BYTES // SAMPLE_RECORDS)
    pages = pages.where(F.length(html) > 0).select(F.xxhash64(page_id).alias("hash"), start.alias("start"))
    chosen = pages.select("hash").orderBy("hash").limit(SAMPLE_RECORDS).collect()
    return [bytes(row["start"]) for row in pages.where(F.col("hash") <= chosen[-1]["hash"]).take(SAMPLE_RECORDS)] if chosen else []


def build_dictionary(pages: DataFrame, page_id: str, html: str) -> bytes:
    """A dictionary from a sample of the pages, or none where they are too few to learn from."""
    samples = [record(i, "", payload, "", None) for i, payload in enumerate(sample_payloads(pages, page_id, html))]
    size = sum(map(len, samples))
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 10), samples).as_bytes() if len(samples) > 7 else b""
    except zstandard.ZstdError:  # too little in common
        return b""


def with_first_copies(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``html`` with the smallest id of an equal payload.

    Digests are aggregated before the shuffle; only payloads that occur twice
    take part in the join, and adaptive execution may split a frequent one.
    """
    body = F.encode(F.coalesce(pages[html], F.lit("")), "utf-8")
    pages = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), pages[html].alias("html"), F.sha1(body).alias("sha1"))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return pages.join(first.drop("n"), "sha1", "left").drop("sha1")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages below ``folder``, a URI that executors reach; return the names of the files.

    Null pages have an empty payload.
    """
    dictionary = build_dictionary(pages, page_id, html)
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True).compress
        file, names, size = None, [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                number, link, text, first = (column[row].as_py() for column in batch.columns)
                if file is None or size > FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.zst")
                    file, size = store.open_output_stream(f"{base}/{names[-1]}", compression=None), 0
                    file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                payload = (text or "").encode("utf-8", "surrogatepass")
                frame = pack(record(number, link, payload, digest(payload), None if first in (None, number) else first))
                file.write(frame)
                size += len(frame)
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

    return saved(with_first_copies(pages, page_id, url, html).select("page_id", "url", "html", "first").mapInArrow(run, "file string"), "archives")


def frames(stream: pa.NativeFile) -> Iterator[bytes]:
    """Every record of an open archive, one after the other."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    dictionary = stream.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = stream.read(1 << 20)
    while rest:
        frame = reader.decompressobj()
        parts = [frame.decompress(rest)]
        while not frame.eof:
            more = stream.read(1 << 20)
            if not more:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(more))
        rest = frame.unused_data or stream.read(1 << 20)
        yield b"".join(parts)


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Every record of the named ``files``: page, type, payload size, digest, reference and payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for head, block in map(parse, frames(stream)):
                    refers = head.get("WARC-Refers-To")
                    length = int(head.get("WARC-Payload-Length", len(block)))
                    number = int(head["WARC-Record-ID"][len(PAGE) + 1 : -1])
                    first = int(refers[len(PAGE) + 1 : -1]) if refers else None
                    check = head["WARC-Payload-Digest"].removeprefix("sha1:") if refers else digest(block)
                    rows.append((number, length, check, head["WARC-Type"], first, block))
                    size += len(block)
                    if size > 1 << 24:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, schema)


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` below the shared checkpoint folder and list the records read back."""
    target = new_location(spark, "warc")
    files = write_archives(table(spark, folder, "pages"), target)
    return read_archives(files, target).drop("payload")
