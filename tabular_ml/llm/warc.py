"""Write web pages as WARC archives and read archives back, one record at a time.

Archives hold one gzip member per record.  The reader inflates incrementally, frames each record by
its Content-Length and checks its digests, so its memory is bounded by one record and not by
the archive.  Files go through Arrow's file systems, which reach local, HDFS and object stores.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.session import new_work_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


class DigestMismatch(ValueError):
    """A record's block does not have the digest that its header states."""


@dataclass
class Record:
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(out: BinaryIO, headers: dict[str, str], block: bytes) -> None:
    """Append one gzip member with one record; its block digest and length are added."""
    fields = headers | {"WARC-Block-Digest": _sha1(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    out.write(packer.compress(head.encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush())


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Records of a gzipped archive in order; raises on cut, misframed or altered records."""
    data = source.read(_CHUNK)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data and not (data := source.read(_CHUNK)):
                raise EOFError("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
        yield _parse(b"".join(parts))
        data = data or source.read(_CHUNK)


def _parse(member: bytes) -> Record:
    head, found, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/"):
        raise ValueError("a member does not start with a WARC header")
    headers = {k: v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = int(headers["Content-Length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its Content-Length")
    record = Record(headers, rest[:size])
    if "WARC-Block-Digest" in headers and _sha1(record.block) != headers["WARC-Block-Digest"]:
        raise DigestMismatch(headers.get("WARC-Record-ID", ""))
    if headers.get("WARC-Type") != "revisit" and "WARC-Payload-Digest" in headers:
        if _sha1(record.block) != headers["WARC-Payload-Digest"]:
            raise DigestMismatch(headers.get("WARC-Record-ID", ""))
    return record


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the page whose record holds the payload, for pages that repeat it.

    Among pages with equal html of at least ``least_bytes``, the one with the largest page_id keeps
    the payload.  Null html counts as empty.  A null page_id never keeps a payload that others
    share; rows that repeat the keeping id keep theirs too.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= least_bytes, F.sha1("html"))
    groups = (keyed.select("page_id", digest.alias("digest")).where("digest is not null")
              .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
              .where("n > 1 and keeper is not null").drop("n"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    long = (keyed.withColumn("digest", digest).where("digest is not null").join(groups, "digest", "left")
            .select("page_id", "url", "html", refers_to.alias("refers_to")))
    # Short pages stay out of the join, where their null digests would all meet in one task.
    short = keyed.where(F.octet_length("html") < least_bytes)
    return long.unionByName(short.withColumn("refers_to", F.lit(None).cast(long.schema["refers_to"].dataType)))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, refers_to) below ``folder``; returns the archives' (file, records).

    Every attempt of a task writes a file of its own name and only completed tasks are listed, so
    a rerun after a lost executor leaves no half-written archive in the list.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        name, written, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page, url, html, keeper in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    files.create_dir(root)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                payload = html.encode()
                headers = {"WARC-Type": "response" if keeper is None else "revisit",
                           "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                           "WARC-Target-URI": "".join((url or "").splitlines()),
                           "WARC-Payload-Digest": _sha1(payload),
                           "X-Payload-Length": str(len(payload))}
                headers |= {} if page is None else {"X-Page-ID": str(page)}
                if keeper is not None:
                    headers |= {"WARC-Profile": REVISIT_PROFILE, "X-Refers-To-Page-ID": str(keeper)}
                write_record(out, headers, payload if keeper is None else b"")
                written += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [written]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "file string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the listed archives back: one row per record, with every digest checked."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (x for batch in batches for x in batch.column("file").to_pylist()):
            files, path = pa.fs.FileSystem.from_uri(uri)
            with files.open_input_stream(path, compression=None) as source:
                rows, held = [], 0
                for record in read_records(source):
                    h = record.headers
                    number = lambda name: int(h[name]) if name in h else None
                    digest = base64.b32decode(h["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    revisit = h["WARC-Type"] == "revisit"
                    rows.append((number("X-Page-ID"), h["WARC-Target-URI"], number("X-Payload-Length"), digest,
                                 h["WARC-Type"], number("X-Refers-To-Page-ID"), None if revisit else record.block))
                    held += len(record.block)
                    if held > _CHUNK:
                        yield _table(rows)
                        rows, held = [], 0
                if rows:
                    yield _table(rows)

    return archives.select("file").mapInArrow(read, schema)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)],
                                      list(kinds))


def archive_pages(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in the shared work folder and read the records back."""
    spark, folder = pages.sparkSession, new_work_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    write_archives(with_revisits(pages, least_bytes), f"{folder}/archives").write.parquet(f"{folder}/list")
    listed = spark.read.parquet(f"{folder}/list")
    return read_archives(listed.repartition(max(1, listed.count())))
