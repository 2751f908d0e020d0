"""WARC archives of web pages, compressed record by record with a Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.llm.batches import byte_texts, chunks, stored

#: First bytes of the skippable frame that carries an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
#: Archived bytes that the dictionary is built from.
SAMPLE_BYTES = 2_000_000
#: Copies of a repeated payload's row, so that no task gets all pages with that payload.
SALTS = 32
LEVEL = 3
READ_BYTES = 16_384

WRITTEN = "file string, records long"
RECORDS = "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC/1.1 record: a response with its payload, or a revisit that only names the response."""
    revisit = refers_to is not None
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("X-Payload-Length", str(len(payload)))]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.splitlines())))
    if revisit:
        fields += [("WARC-Refers-To", record_id(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    body = b"" if revisit else payload
    fields.append(("Content-Length", str(len(body))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record that ``read_archives`` returns."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(text) if (text := fields.get(name, "")[len("<urn:page:"):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(fields["X-Payload-Length"]), "refers_to": number("WARC-Refers-To"),
            "payload": None if revisit else rest[:int(fields["Content-Length"])]}


def build_dictionary(sample: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the sampled records share; none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(size, sample, k=256, d=8, f=18, accel=2)
    except zstandard.ZstdError:
        return None


def compress_archive(records: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the frames of an archive: its dictionary, then one frame per record.

    The dictionary is built from the first ``SAMPLE_BYTES`` of records and leads
    the archive in a frame that ordinary decompressors skip.
    """
    records, sample, total = iter(records), [], 0
    for record in records:
        sample.append(record)
        total += len(record)
        if total >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(sample)
    content = dictionary.as_bytes() if dictionary else b""
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    if dictionary:
        dictionary.precompute_compress(level=LEVEL)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=True)
    yield from map(compressor.compress, sample)
    del sample
    yield from map(compressor.compress, records)


def decompress_archive(source) -> Iterator[bytes]:
    """Yield an archive's records one at a time from an open file."""
    magic, length = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no leading dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(source.read(length)) if length else None
    decompressor, ahead = zstandard.ZstdDecompressor(dict_data=dictionary), b""
    while ahead := ahead or source.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            ahead = ahead or source.read(READ_BYTES)
            if not ahead:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(ahead))
            ahead = frame.unused_data
        yield b"".join(parts)


def link_repeats(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with an equal payload, null for that page itself.

    Only payloads found more than once are looked up, and each of their rows is
    copied ``SALTS`` times, so pages that share a payload spread over tasks.
    """
    digest = F.unhex(F.sha1(F.coalesce("html", F.lit(""))))
    repeated = (pages.groupBy(digest.alias("_digest")).agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
                .filter("_n > 1").select("_digest", "_first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")
    other = ~F.col("page_id").eqNullSafe(F.col("_first"))
    return (pages.withColumns({"_digest": digest, "_salt": salt}).join(repeated, ["_digest", "_salt"], "left")
            .withColumn("refers_to", F.when(other, F.col("_first"))).drop("_digest", "_salt", "_first"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task below ``folder`` and return the files, with their record counts.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read.
    Of pages with equal payloads the one with the smallest id is a response and
    the others are revisits of it; rows that repeat this smallest id are
    responses too. A null html is an empty payload. A page without id is a
    revisit where another page has its payload and an id, else a response. An
    empty table gives no archives.

    ``folder`` must be shared by all executors and have a scheme that pyarrow
    can write. A task that runs again writes a file of its own; the returned
    table is stored and names exactly one file per task.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for part in chunks(batch, "html"):
                    for page, url, html, first in zip(part["page_id"].to_pylist(), part["url"].to_pylist(),
                                                      byte_texts(part["html"]), part["refers_to"].to_pylist()):
                        count += 1
                        yield record_bytes(page, url, html, first)

        filesystem, base = pa.fs.FileSystem.from_uri(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        found = records()
        head = next(found, None)
        if head is None:
            return
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/{name}") as out:
            for frame in compress_archive(_with_head(head, found)):
                out.write(frame)
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "records": count}])

    linked = link_repeats(pages.select("page_id", "url", "html"))
    return stored(linked.mapInArrow(write, WRITTEN), "archive-files")


def _with_head(head: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield head
    yield from rest


def read_archives(files: DataFrame) -> DataFrame:
    """The records of every archive that ``files`` names: ids, type, digest and length of the full payload, payload."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for file in batch["file"].to_pylist():
                filesystem, path = pa.fs.FileSystem.from_uri(file)
                with filesystem.open_input_stream(path) as source:
                    rows, held = [], 0
                    for record in map(parse_record, decompress_archive(source)):
                        rows.append(record)
                        held += len(record["payload"] or b"")
                        if held > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").repartition("file").mapInArrow(read, RECORDS)
