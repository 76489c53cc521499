"""Write web pages to dictionary-compressed WARC archives, and read them back.

Every archive (``.warc.zst``) starts with a skippable Zstandard frame that holds
the dictionary, followed by one compressed frame per record. The dictionary is
trained on a bounded sample of the records to be archived. A payload that occurs
more than once is stored once; the other pages get ``revisit`` records naming it.

Each task streams its records into files of its own in a shared folder. A file
counts only once the task has ended and its name is in the returned manifest,
so a repeated or abandoned attempt leaves nothing that is read later.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.session import materialize, scratch_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLE_RECORDS = 1000
SAMPLE_CHARS = 8192
ARCHIVE_BYTES = 256 * 1024 * 1024
LEAST_SHARED = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def _storage(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a Hadoop-style address."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def classify(pages: DataFrame) -> DataFrame:
    """Add ``payload`` (UTF-8; null: empty), its ``digest``, ``record_type`` and ``refers_to``.

    Of the pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id is the response and the others revisit it. Repeated rows
    with that page_id, and pages without one, are responses too.
    """
    rows = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    # Stored, so that the join reads two plain inputs and can split a payload that very many pages have.
    joined = rows.join(materialize(shared, "shared-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    return joined.select(
        "page_id",
        "url",
        "digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
    )


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has no payload."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    response = row["record_type"] == "response"
    block = HTTP_HEAD + row["payload"] if response else HTTP_HEAD
    head = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": name(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((row["url"] or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Payload-Length": str(row["payload_bytes"]),
    }
    if not response:
        head["WARC-Refers-To"] = name(row["refers_to"])
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from at most ``SAMPLE_RECORDS`` records, drawn at random; only their starts are used.

    All tasks together send little more than these to the driver.
    """
    share = min(1.0, 1.2 * SAMPLE_RECORDS / max(1, pages.count()))
    rows = (
        pages.sample(share, seed=1)
        .select("page_id", "url", F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_CHARS).alias("html"))
        .orderBy(F.xxhash64("page_id", "url"), "page_id")
        .limit(SAMPLE_RECORDS)
        .collect()
    )
    samples = []
    for r in rows:
        payload = r["html"].encode()
        digest = hashlib.sha256(payload).hexdigest()
        own = {"record_type": "response", "payload": payload, "digest": digest, "payload_bytes": len(payload)}
        samples.append(_record(r.asDict() | own, date))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: their text itself serves
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``, which all executors share.

    ``date`` is the capture time to state. Returns the manifest: path and number
    of records of each archive. An empty table gives no archive.
    """
    dictionary = train_dictionary(pages, date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        files, base = _storage(folder)
        done, out, name, count, size = [], None, "", 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for row in batch.slice(at, 256).to_pylist():
                    if out is None:
                        name, count, size = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                        files.create_dir(base, recursive=True)
                        out = files.open_output_stream(f"{base}/{name}")
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    frame = compress(_record(row, date))
                    out.write(frame)
                    count, size = count + 1, size + len(frame)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        done.append((f"{folder}/{name}", count))
                        out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", count))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
            ["path", "records"],
        )

    return materialize(classify(pages).mapInArrow(run, "path string, records long"), "archives")


def _records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a decompressed archive."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            key, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[key] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the archives at ``path``: page_id, url, record_type, refers_to, payload, payload_bytes, digest.

    A response's size and digest are taken from its payload, those of a revisit
    from its headers; a payload that doesn't match its stated digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "digest"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names
        )
        number = lambda name: (name or "").removeprefix("<urn:page:").removesuffix(">")
        page = lambda name: int(number(name)) if number(name) else None
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            files, own = _storage(path)
            with files.open_input_stream(own) as source:
                magic, size = struct.unpack("<II", source.read(8))
                if magic != DICTIONARY_FRAME:
                    raise ValueError(f"{path} does not start with a dictionary")
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
                rows = []
                for head, block in _records(
                    io.BufferedReader(reader.stream_reader(source, read_across_frames=True), 1 << 20)
                ):
                    payload = block.partition(b"\r\n\r\n")[2]
                    length, digest = int(head["WARC-Payload-Length"]), head["WARC-Payload-Digest"].partition(":")[2]
                    if head["WARC-Type"] == "response":
                        length, found = len(payload), hashlib.sha256(payload).hexdigest()
                        if found != digest:
                            raise ValueError(f"{path}: payload of {head['WARC-Record-ID']} is damaged")
                    refers = page(head.get("WARC-Refers-To"))
                    url = head["WARC-Target-URI"]
                    rows.append((page(head["WARC-Record-ID"]), url, head["WARC-Type"], refers, payload, length, digest))
                    if len(rows) == 256:
                        yield pack(rows)
                        rows = []
                if rows:
                    yield pack(rows)

    return manifest.select("path").mapInArrow(
        run,
        "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, digest string",
    )


def archive_folder(spark: SparkSession) -> str:
    """A fresh folder for archives under the session's shared checkpoint folder."""
    return scratch_path(spark, "warc")
