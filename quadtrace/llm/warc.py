"""WARC archives compressed with a Zstandard dictionary.

The dictionary is built from records of the archive and stands in a skippable
frame at the start of every file, as the WARC-Zstandard convention asks, so
each file can be read by itself.  Every record is a frame of its own.  Of pages
with equal payloads only one is stored in full; the others are ``revisit``
records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.session import scratch_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 400  # pages the dictionary is built from, at most
SAMPLE_CHARS = 32 << 10  # of each of them
FILE_BYTES = 256 << 20  # a new file starts beyond this compressed size
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


CONTROL = re.compile(r"[\x00-\x1f\x7f]")
EXACT_URI = "X-Exact-Target-URI"  # base64 of an address that a header line cannot hold


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path behind a local path or a URI as Spark writes it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def record(page: str, url: str, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {CONTROL.sub(lambda c: f'%{ord(c[0]):02X}', url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if CONTROL.search(url):  # such characters would end the header line
        head.append(f"{EXACT_URI}: {base64.b64encode(url.encode()).decode()}")
    if refers_to:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    else:
        block += payload
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes one record per row below ``folder`` and returns the files (path, records, bytes).

    Only the listed files belong to the archive: a task that was repeated leaves
    a file that is not listed.  Null payloads are stored as empty, null urls as
    an empty address.  Among rows with equal payloads the largest id is the
    ``response``; rows that repeat that id are responses too.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = rows.groupBy("sha1").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.select("sha1", "original"), "repeated_payloads")
    rows = rows.join(repeated, "sha1", "left")
    refers_to = F.when(F.col("original") != F.col("id"), F.col("original").cast("string")).alias("refers_to")
    rows = rows.select("page", "url", "payload", refers_to)

    # Ids are chosen first, so only the payloads of the chosen ones travel.
    chosen = stored(pages.select(F.col(id_col).cast("string").alias("page")).orderBy(F.xxhash64("page"), "page").limit(SAMPLE_RECORDS).distinct(), "sample_pages")
    sample = rows.join(F.broadcast(chosen), "page").select("page", "url", F.substring("payload", 1, SAMPLE_CHARS).alias("payload")).limit(SAMPLE_RECORDS)
    records = [record(r.page, r.url, date, r.payload.encode(), "", None) for r in sample.collect()]
    dictionary = build_dictionary(records)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, base = open_folder(folder)
        place.create_dir(base, recursive=True)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)
        out, files = None, []
        for batch in batches:
            for page, url, payload, refers in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = place.open_output_stream(f"{base}/{name}")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    files.append([f"{folder}/{name}", 0, 0])
                payload = payload.encode()
                out.write(compressor.compress(record(page, url, date, payload, payload_digest(payload), refers)))
                files[-1][1] += 1
                files[-1][2] = out.tell()
                if files[-1][2] >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*files)], names=["path", "records", "bytes"])

    return stored(rows.mapInArrow(write, "path string, records long, bytes long"), "archive_files")


def read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of every record of an archive file, one at a time."""
    place, name = open_folder(path)
    with place.open_input_stream(name) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary frame")
        dictionary = source.read(size)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if size else zstandard.ZstdDecompressor()
        data = source.read(READ_BYTES)
        while data:
            frame, parts = reader.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(READ_BYTES)
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[: int(fields["Content-Length"])]
            data = data or source.read(READ_BYTES)


def read_archives(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Reads archive files back, one row per record.

    Returns (page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload); the payload of a revisit is null, its size and digest
    are those of the full payload.  A payload that does not match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for fields, block in read_records(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"{fields['WARC-Record-ID']} in {path} does not match its digest")
                    page, refers = (fields[k][len("<urn:page:") : -1] if k in fields else None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    url = base64.b64decode(fields[EXACT_URI]).decode() if EXACT_URI in fields else fields["WARC-Target-URI"]
                    rows.append((None if page == "None" else page, url, size, digest, fields["WARC-Type"], refers, None if revisit else payload))
                    held += len(block)
                    if held >= READ_BYTES * 8:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["page", "url", "payload_bytes", "payload_digest", "record_type", "refers", "payload"])

    n = max(files.count(), 1)
    schema = "page string, url string, payload_bytes long, payload_digest string, record_type string, refers string, payload binary"
    records = files.select("path").repartition(n).mapInArrow(read, schema)
    return records.select(
        F.col("page").cast(id_type).alias("page_id"), "url", "payload_bytes", "payload_digest", "record_type", F.col("refers").cast(id_type).alias("refers_to"), "payload"
    )


def archived(pages: DataFrame, date: str, folder: str | None = None) -> DataFrame:
    """Writes pages to archives (in a new shared folder unless one is given) and reads them back."""
    folder = folder or scratch_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, date), dict(pages.dtypes)["page_id"])
