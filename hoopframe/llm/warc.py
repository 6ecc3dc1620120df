"""WARC archives of web pages: writing, normalising and reading.

``write_archives`` stores a table of pages as WARC files that are each one
gzip stream, the way plain compression leaves them.  Such a file can only be
read from its start.  ``normalise_archives`` inflates each file once, rewrites
every record as a gzip member of its own, and writes an index of the members
beside it (``<archive>.idx``: offset, length, type and id, separated by tabs).
``read_archives`` uses the index to read parts of a file in parallel.

Archives are reached through ``pyarrow.fs``, so local and mounted folders,
HDFS and object stores work alike.  A task writes under a name of its own and
renames when it is done; a repeated task replaces the file by an equal one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
SPLIT_BYTES = 8 << 20
INDEX_SUFFIX = ".idx"
_CRLF = "\r\n"
_HEAD_LIMIT = 1 << 16


def base32_of_hex(digest: Column) -> Column:
    """Upper-case base32 of a 40-digit hexadecimal SHA-1."""
    groups = [
        F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)
    ]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``value``: one WARC record, without its last line break, for each row of ``pages (page_id, url, html)``.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the
    one with the smallest id is a response and the others are revisits that
    refer to it.  NULL content is empty.  Rows that share the smallest id are
    all responses.  A page without an id, or without a URL, has an empty one.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    copies = (
        rows.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .select(F.col("digest").alias("copied"), "first_id")
    )
    # The digests are the built side, so pages are not sorted; a digest of very many pages can be split.
    rows = rows.join(copies.hint("shuffle_hash"), F.col("digest") == F.col("copied"), "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(_CRLF * 2),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))

    def page_uri(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    fields = {
        "WARC-Type": F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": page_uri("page_id"),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_of_hex(F.col("digest"))),
        "WARC-Refers-To": F.when(revisit, page_uri("first_id")),
        "WARC-Profile": F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    head = [F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)) for name, value in fields.items()]
    return rows.select(
        F.concat(F.lit(f"WARC/1.1{_CRLF}"), *(F.coalesce(x, F.lit("")) for x in head), F.lit(_CRLF), block, F.lit(_CRLF)).alias("value")
    )


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` as WARC files that are one gzip stream each."""
    page_records(pages, min_revisit_bytes).write.option("compression", "gzip").option("lineSep", _CRLF).text(path)


class _Inflated(io.RawIOBase):
    """The content of a gzip file of one or many members, read as a stream."""

    def __init__(self, source, size: int | None = None) -> None:
        self.source, self.left = source, size
        self.member = zlib.decompressobj(31)
        self.rest = b""
        self.inside = False

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while True:
            if not self.rest:
                self.rest = self.source.read(CHUNK if self.left is None else min(CHUNK, self.left))
                if self.left is not None:
                    self.left -= len(self.rest)
                if not self.rest:
                    if self.inside and not self.member.eof:
                        raise ValueError("the archive ends within a gzip member")
                    return 0
                self.inside = True
            if self.member.eof:
                self.member = zlib.decompressobj(31)
            data = self.member.decompress(self.rest, len(out))
            self.rest = self.member.unconsumed_tail or self.member.unused_data
            if data:
                out[: len(data)] = data
                return len(data)


def _record_heads(stream: io.BufferedReader) -> Iterator[tuple[bytes, dict[str, str]]]:
    """The header of each record; the caller reads the block before it asks for the next."""
    while line := stream.readline(_HEAD_LIMIT):
        if line in (b"\r\n", b"\n"):
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        lines = [line]
        while lines[-1] not in (b"\r\n", b"\n", b""):
            lines.append(stream.readline())
        fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:-1])
        yield b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def _blocks(stream: io.BufferedReader, size: int) -> Iterator[bytes]:
    while size:
        data = stream.read(min(size, CHUNK))
        if not data:
            raise ValueError("the archive ends within a record")
        size -= len(data)
        yield data


def _normalise_file(source: str, folder: str, level: int) -> int:
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(source)
    target_store, target = fs.FileSystem.from_uri(folder)
    target_store.create_dir(target, recursive=True)
    name = re.sub(r"(\.txt|\.warc)?\.gz$", "", path.rsplit("/", 1)[-1]) + ".warc.gz"
    own = f"{target}/_{uuid.uuid4().hex}"
    index, offset = [], 0
    with store.open_input_stream(path, compression=None) as raw, target_store.open_output_stream(own, compression=None) as out:
        stream = io.BufferedReader(_Inflated(raw), CHUNK)
        for head, fields in _record_heads(stream):
            member = zlib.compressobj(level, zlib.DEFLATED, 31)
            size = out.write(member.compress(head))
            for data in _blocks(stream, int(fields["content-length"])):
                size += out.write(member.compress(data))
            size += out.write(member.compress(b"\r\n\r\n") + member.flush())
            index.append(f"{offset}\t{size}\t{fields['warc-type']}\t{fields['warc-record-id']}\n")
            offset += size
    with target_store.open_output_stream(f"{own}{INDEX_SUFFIX}") as out:
        out.write("".join(index).encode())
    target_store.move(own, f"{target}/{name}")
    target_store.move(f"{own}{INDEX_SUFFIX}", f"{target}/{name}{INDEX_SUFFIX}")
    return len(index)


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> int:
    """Rewrite all ``*.gz`` archives of a folder with one gzip member for each record; returns the number of records.

    One task handles a file as a stream, so its memory does not depend on the
    size of files or records.  Archives that already have members for each
    record come out alike.  A file that is no WARC archive, or is cut short,
    ends the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"records": [_normalise_file(p, target, level) for p in pdf["path"]]})

    return files.mapInPandas(rewrite, "records bigint").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


RECORD = "record_id string, record_type string, uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def _read_part(archive: str, offset: int, size: int, payload: bool) -> Iterator[tuple]:
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_file(path) as raw:
        raw.seek(offset)
        stream = io.BufferedReader(_Inflated(raw, size), CHUNK)
        for _, fields in _record_heads(stream):
            block = b"".join(_blocks(stream, int(fields["content-length"])))
            http, _, body = block.partition(b"\r\n\r\n")
            full = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            if fields["warc-type"] == "response":
                found = base64.b32encode(hashlib.sha1(body).digest()).decode()
                if digest and digest != found:
                    raise ValueError(f"the payload of {fields['warc-record-id']} in {archive} is damaged")
                digest = found
            yield (
                fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                int(full[1]) if full else len(body), digest, body if payload else None,
            )


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of normalised archives (``RECORD``); without ``payload`` that column is NULL.

    Size and digest are those of the full payload also for revisits, whose own
    payload is empty.  Digests of responses are checked.
    """
    members = (
        spark.read.schema("offset bigint, size bigint, record_type string, record_id string")
        .option("sep", "\t").option("quote", "").option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .csv(path)
        .select("offset", "size", F.col("_metadata.file_path").alias("file"))
    )
    parts = members.groupBy("file", F.floor(F.col("offset") / SPLIT_BYTES).alias("part")).agg(
        F.min("offset").alias("offset"), F.sum("size").alias("size")
    )
    # The rows are few and tiny but stand for much work, so they are dealt out by number, not by bytes.
    parts = parts.repartition(4 * spark.sparkContext.defaultParallelism, "file", "part")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for pdf in batches:
            for row in pdf.itertuples():
                held, size = [], 0
                for record in _read_part(row.file.removesuffix(INDEX_SUFFIX), int(row.offset), int(row.size), payload):
                    held.append(record)
                    size += len(record[-1] or b"")
                    if size > 16 * CHUNK or len(held) >= 5000:
                        yield pd.DataFrame(held, columns=names)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=names)

    return parts.mapInPandas(read, RECORD)


def page_number(uri: Column) -> Column:
    """The page id in a record id of ``write_archives``."""
    return F.regexp_extract(uri, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
