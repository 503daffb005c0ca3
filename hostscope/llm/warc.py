"""Write web pages to compressed WARC archives and read such archives.

An archive is a Zstandard file whose leading skippable frame holds the
compression dictionary, followed by one frame per record, so a record can be
decoded without the others.  Pages with equal payloads are stored once: one
``response`` record holds the payload and the others are ``revisit`` records
that refer to it.

Each task streams its records into one archive under a temporary name and
renames it when complete, so a repeated or speculative task leaves the same
file.  The folder is resolved as Spark resolves paths and may be any location
that Arrow's file systems open.

Archives of other writers can be read too: with request, metadata and warcinfo
records, with a dictionary that is compressed itself, or with none.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard as zstd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.llm.tables import read
from hostscope.session import scratch_path

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 * 1024
RECORD_ID = "urn:hostscope:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
CHUNK = 1 << 20


def digest_label(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary from sample records; empty when they are too few or too alike to train on."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record.  A revisit keeps the page's HTTP header, whose length is that of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<{RECORD_ID}{'' if page_id is None else page_id}>"),
              ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", "".join(url.split())))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if revisit:
        fields += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, named in lower case, and block of one record; raises ValueError when it is not well formed."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    if not gap or not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if missing := [k for k in REQUIRED if k.lower() not in fields]:
        raise ValueError(f"record without {', '.join(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields['warc-record-id']} is not {size} bytes long")
    return fields, rest[:size]


def read_frames(stream) -> Iterator[bytes]:
    """The decoded records of one open archive, one frame at a time."""
    data = stream.read(8)
    if len(data) < 8:
        return
    magic, size = struct.unpack("<II", data)
    words = b""
    if magic == DICTIONARY_FRAME:
        words, data = stream.read(size), b""
        if words.startswith(ZSTD_MAGIC):
            words = zstd.ZstdDecompressor().decompressobj().decompress(words)
    elif not data.startswith(ZSTD_MAGIC):
        raise ValueError("the archive starts with neither a dictionary nor a record")
    decoder = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(words)) if words else zstd.ZstdDecompressor()
    data += stream.read(CHUNK)
    while data:
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def describe(fields: dict[str, str], block: bytes) -> tuple:
    """One row of ``read_archives`` for a parsed record; raises ValueError when its payload does not match its digest."""
    kind = fields["warc-type"]
    http, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    full = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
    size = len(payload) if kind != "revisit" else int(full[1]) if full else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit":
        own = digest_label(hashlib.sha1(payload).digest())
        # Writers disagree on whether the digest of a payload sent in chunks covers the marks between them.
        whole = "warc-truncated" not in fields and not re.search(rb"(?im)^transfer-encoding:.*chunked", http)
        if kind == "response" and whole and re.fullmatch("[A-Z2-7]{32}", digest) and digest != own:
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        digest = digest or own
    return (page_of(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest or None, kind,
            page_of(fields.get("warc-refers-to")), fields["warc-record-id"].strip("<>"))


def resolved(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme and host that Spark reads and writes it under."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of every page whose payload a page with a larger id repeats."""
    ids = pages.select("page_id", "digest").distinct()
    first = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return ids.join(first.drop("n"), "digest").where("page_id < refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", sample: int = 400) -> None:
    """Archive ``pages`` (page_id, url, html) below ``folder``, one file per task.

    A null html is an empty payload.  Among equal payloads the page with the
    largest id is the response.  The dictionary is trained on ``sample``
    pages, of which at most 16,000 characters are used.
    """
    folder = resolved(pages.sparkSession, folder)
    samples = [(r.html or "").encode("utf-8", "replace")
               for r in pages.select(F.substring("html", 1, 16_000).alias("html")).limit(sample).collect()]
    words = train_dictionary(samples)
    full = (pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    linked = full.join(revisits(full), ["page_id", "digest"], "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.zst"
        partial, count = f"{name}.{uuid.uuid4().hex}.partial", 0
        encoder = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(words) if words else None,
                                      write_content_size=True)
        with store.open_output_stream(partial, compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
            for b in batches:
                for page_id, url, payload, digest, target in zip(b.page_id, b.url, b.payload, b.digest, b.refers_to):
                    label = digest_label(bytes.fromhex(digest))
                    target = None if pd.isna(target) else int(target)
                    out.write(encoder.compress(record(None if pd.isna(page_id) else int(page_id), url, payload,
                                                      len(payload), label, target, date)))
                    count += 1
        store.move(partial, name)
        yield pd.DataFrame({"records": [count]})

    columns = linked.select(F.col("page_id"), "url", "payload", "digest", "refers_to")
    columns.mapInPandas(write, "records long").agg(F.sum("records")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives below ``folder``, checked against its stated length and digest.

    ``payload_bytes`` of a revisit is what its HTTP header states, else null.
    ``page_id`` and ``refers_to`` are null for records that other writers named.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b.path):
            store, name = fs.FileSystem.from_uri(path)
            rows = []
            with store.open_input_stream(name, compression=None) as stream:
                for raw in read_frames(stream):
                    rows.append(describe(*parse(raw)))
                    if len(rows) == 5000:
                        yield frame_of(rows)
                        rows = []
            yield frame_of(rows)

    return files.mapInPandas(records, "page_id long, url string, payload_bytes long, payload_digest string, "
                                      "record_type string, refers_to long, record_id string")


def page_of(record_id: str | None) -> int | None:
    own = re.fullmatch(f"<?{RECORD_ID}(-?[0-9]+)>?", record_id or "")
    return int(own[1]) if own else None


def frame_of(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id"])
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    folder = scratch_path(spark, "warc")
    write_archives(read(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
