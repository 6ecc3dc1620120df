"""Training texts whose middle is to be filled in from what stands before and after it.

A text is cut in three at token borders, and the parts change places.  Cuts are
made on the UTF-8 bytes as Arrow holds them.  Where a place is asked for in
characters, a sparse index converts it: it lists only the characters of several
bytes, with the bytes that they and those before them take beyond one.  Between
two of them a character is one byte further on, so ASCII texts need no index at
all and other texts one entry for each such character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.operators.partitioning import spread
from hoopframe.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
OUTPUTS = ("n", "form", "prefix_chars", "middle_chars", "output")

#: Tokens are counted in blocks of so many bytes, to find one of them without listing all.
BLOCK = 1 << 12


class CharacterIndex:
    """Converts between places in characters and in bytes of one UTF-8 text."""

    def __init__(self, data: np.ndarray) -> None:
        leads = np.flatnonzero(data >= 0xC0)
        first = data[leads]
        #: Bytes beyond one up to and with each such character.
        self.excess = np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0), dtype=np.int64)
        #: Where each such character ends, in bytes and in characters.
        self.byte_ends = leads + 1 + np.diff(self.excess, prepend=0)
        self.char_ends = self.byte_ends - self.excess

    def _excess_at(self, ends: np.ndarray, place: int) -> int:
        before = int(np.searchsorted(ends, place, side="right"))
        return int(self.excess[before - 1]) if before else 0

    def to_bytes(self, chars: int) -> int:
        return chars + self._excess_at(self.char_ends, chars)

    def to_chars(self, place: int) -> int:
        """``place`` must be a border of characters."""
        return place - self._excess_at(self.byte_ends, place)


def token_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes at which a token starts: a run of ASCII letters, or any other single character."""
    letters = ((data | 0x20) - ord("a")) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return starts


def _nth(marks: np.ndarray, counts: np.ndarray, n: int) -> int:
    """Where the mark number ``n`` (from 0) is, or the end; ``counts`` adds up the marks to the end of each block."""
    block = int(np.searchsorted(counts, n, side="right"))
    if block == len(counts):
        return len(marks)
    before = int(counts[block - 1]) if block else 0
    return block * BLOCK + int(np.flatnonzero(marks[block * BLOCK : (block + 1) * BLOCK])[n - before])


def cut(text: bytes, draws: tuple[int, int, int, int], plain_share: int, suffix_first_share: int) -> tuple:
    """One text as ``OUTPUTS`` names it."""
    data = np.frombuffer(text, dtype=np.uint8)
    marks = token_starts(data)
    counts = np.cumsum(np.add.reduceat(marks, np.arange(0, len(marks), BLOCK), dtype=np.int64)) if text else np.zeros(0, dtype=np.int64)
    n = int(counts[-1]) if text else 0
    if not text or draws[2] % 100 >= 100 - plain_share or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    first, last = sorted(_nth(marks, counts, draw % (n + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    chars = CharacterIndex(data)
    ends = chars.to_chars(first), chars.to_chars(last)
    if draws[3] % 100 < suffix_first_share:
        return n, SUFFIX_FIRST, ends[0], ends[1] - ends[0], b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, PREFIX_FIRST, ends[0], ends[1] - ends[0], b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(df: DataFrame, key: str = "doc_id", seed: int = 1, plain_share: int = 10, suffix_first_share: int = 20) -> DataFrame:
    """``df`` with ``n, form, prefix_chars, middle_chars, output`` in place of ``text``.

    ``output`` is the text to train on, of ``n`` tokens without the marks.
    ``form`` says how it is ordered: ``psm`` and ``spm`` name the parts by their
    marks, ``plain`` texts are as they were.  The last are ``plain_share`` of a
    hundred, empty and NULL texts, and those that hold a mark themselves;
    ``suffix_first_share`` of a hundred of the others start with the suffix.
    The cuts depend on ``seed`` and the key alone, so reruns and lost tasks give
    the same; rows that share a key are cut by the same draws, and a NULL key
    counts as an empty one.  All rows come back.  Columns with the names of the
    results are replaced, but for the key.
    """
    if key in OUTPUTS:
        raise ValueError(f"the key must not be named like a result: {key}")
    others = [c for c in df.columns if c != "text" and c not in OUTPUTS]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]
    rows = df.select(F.struct(*others).alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.array(*draws).alias("draws"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = zip(part.column("text"), part.column("draws").to_pylist())
                columns = zip(*(cut(text.as_py(), tuple(d), plain_share, suffix_first_share) for text, d in texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *(pa.array(c, pa.binary()).cast(k) if n == "output" else pa.array(c, k) for c, k, n in zip(columns, kinds, OUTPUTS))],
                    names=["row", *OUTPUTS],
                )

    schema = T.StructType([rows.schema["row"]]).add("n", "long").add("form", "string").add("prefix_chars", "long")
    return rows.mapInArrow(rearrange, schema.add("middle_chars", "long").add("output", "string")).select("row.*", *OUTPUTS)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    # Texts with marks stay plain, so an output of another form has each mark once.
    parts = F.split(output, "<[PSM]>", -1)
    order = F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == PLAIN, output).otherwise(order)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every stored document was cut and ordered, with the digests of the result and of the text rebuilt from it."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
