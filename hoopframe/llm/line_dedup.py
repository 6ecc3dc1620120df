"""Removal of lines that repeat across documents.

A line's key is the line without white space at its ends and with A-Z
lower-cased.  A key of at least ``min_chars`` characters that stands in at
least ``min_docs`` documents loses all its lines except those of the document
with the largest id.  Only lines that may repeat are shuffled:

1. Every task notes its documents' keys in two Bloom filters of fixed size,
   for keys seen once and for keys seen again.  Merging the filters of all
   tasks gives one filter of the keys that more than one document may hold.
2. With that filter at hand, tasks send on the keys that it knows.  They are
   counted exactly, which removes the filter's false alarms.
3. The documents drop the lines that were confirmed.

The filters have the same size for any input.  On a table so large that they
fill up, more keys go through the exact count and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe import workspace
from hoopframe.llm.names import free_names
from hoopframe.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
FILTER_BITS = 1 << 27
SEGMENTS = 64
PROBES = 2


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """One entry for each line of a text: a digest of its key, None for keys that are too short."""
    out: list[bytes | None] = []
    for line in (text or "").split("\n"):
        key = line.strip(BLANKS)
        if len(key) < min_chars:
            out.append(None)
        else:
            # bytes.lower() changes A-Z only.
            out.append(hashlib.blake2b(key.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest())
    return out


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The bits that stand for each 16-byte key in a Bloom filter."""
    return keys.view("<u8").reshape(-1, 2)[:, :PROBES] % np.uint64(bits)


def _known(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _put(table: np.ndarray, places: np.ndarray) -> None:
    places = places.ravel()
    np.bitwise_or.at(table, places >> np.uint64(3), np.left_shift(np.uint8(1), (places & np.uint64(7)).astype(np.uint8)))


class SeenTwice:
    """Two Bloom filters: keys seen, and keys seen by more than one document."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.once = np.zeros(bits // 8, dtype=np.uint8)
        self.twice = np.zeros(bits // 8, dtype=np.uint8)

    def add(self, keys: bytes) -> None:
        """Keys of 16 bytes each, once for each document that holds them."""
        if not keys:
            return
        unique, counts = np.unique(np.frombuffer(keys, dtype="V16"), return_counts=True)
        places = _places(unique, self.bits)
        _put(self.twice, places[(counts > 1) | _known(self.once, places)])
        _put(self.once, places)


def _distinct(text: str | None, min_chars: int) -> set[bytes]:
    found = set(line_keys(text, min_chars))
    found.discard(None)
    return found


def repeated_filter(docs: DataFrame, min_chars: int, bits: int = FILTER_BITS) -> bytes:
    """The filter of keys that more than one row of ``docs (doc_id, text)`` may hold.

    What comes to the driver is ``bits / 8`` bytes for any input.
    """
    size = bits // 8 // SEGMENTS

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            seen = seen or SeenTwice(bits)
            seen.add(b"".join(b"".join(_distinct(t.as_py(), min_chars)) for t in batch.column("text")))
        for k in range(SEGMENTS if seen else 0):
            part = slice(k * size, (k + 1) * size)
            if seen.once[part].any():
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array([k], pa.int32()), "once": [seen.once[part].tobytes()], "twice": [seen.twice[part].tobytes()]}
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k, once, twice in zip(*(batch.column(c) for c in ("segment", "once", "twice")), strict=True):
                new_once, new_twice = (np.frombuffer(x.as_buffer(), dtype=np.uint8) for x in (once, twice))
                all_once, all_twice = held.setdefault(k.as_py(), [np.zeros(size, np.uint8), np.zeros(size, np.uint8)])
                all_twice |= new_twice | (all_once & new_once)
                all_once |= new_once
        for k, (_, twice) in held.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "twice": [twice.tobytes()]})

    # A segment's parts are merged as they stream by, so a merging task holds its segments only.
    parts = docs.select("text").mapInArrow(note, "segment int, once binary, twice binary")
    merged = parts.repartition(SEGMENTS, "segment").mapInArrow(merge, "segment int, twice binary")
    out = bytearray(bits // 8)
    for row in merged.toLocalIterator():
        out[row["segment"] * size : (row["segment"] + 1) * size] = row["twice"]
    return bytes(out)


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id, key``: the lines that documents lose.  Reads ``docs (doc_id, text)`` twice."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(repeated_filter(docs, min_chars, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(shared.value, dtype=np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                keys = [_distinct(t.as_py(), min_chars) for t in part.column("text")]
                flat = np.frombuffer(b"".join(b"".join(k) for k in keys), dtype="V16")
                rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                if len(flat):
                    kept = _known(table, _places(flat, bits))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(rows[kept])), pa.array(flat[kept].tolist(), pa.binary())],
                        names=["doc_id", "key"],
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(suspects, f"doc_id {kind}, key binary")
    found = workspace.materialize(found, workspace.run_dir(spark, "line_dedup"))
    # A repeated row of a document counts once; the two steps keep a key of very many documents spread out.
    holders = found.groupBy("key", "doc_id").agg(F.lit(1).alias("one"))
    confirmed = (
        holders.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= min_docs)
    )
    return (
        found.distinct().join(confirmed, "key").filter(~F.col("doc_id").eqNullSafe(F.col("keeper"))).select("doc_id", "key")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines, n_dropped`` added.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, except
    that ``n_lines`` and ``n_dropped`` are replaced.  Every input row comes
    back.  A NULL or empty text is one empty line and becomes an empty text.
    Rows with the same ``doc_id`` count as one document.  A NULL ``doc_id`` is
    a document of its own that never keeps a repeated line.
    """
    loser, lost_keys = free_names(docs, "loser", "lost_keys")
    lost = repeated_lines(docs, min_chars, min_docs, bits)
    lost = lost.groupBy(F.col("doc_id").alias(loser)).agg(F.collect_list("key").alias(lost_keys))
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    # The lists are the built side, so texts are neither sorted nor held.
    joined = docs.join(lost.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col(loser)), "left").drop(loser)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keys in zip(batch.column("text"), batch.column(lost_keys), strict=True):
                text, keys = text.as_py() or "", keys.as_py()
                n = text.count("\n") + 1
                if keys:
                    keys = set(keys)
                    kept = [x for x, k in zip(text.split("\n"), line_keys(text, min_chars), strict=True) if k not in keys]
                    text = "\n".join(kept)
                texts.append(text)
                lines.append(n)
                dropped.append(n - len(kept) if keys else 0)
            out = {c: batch.column(c) for c in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(out | {"n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    schema = docs.schema.add("n_lines", T.LongType()).add("n_dropped", T.LongType())
    return joined.mapInArrow(cut, schema)


def drop_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
