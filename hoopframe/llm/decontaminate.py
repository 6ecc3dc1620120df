"""Finding benchmark items in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units are replaced by placeholders
of their kind.  Windows of template words are hashed and joined with those of
the benchmark.  An item counts as leaked if enough of its windows stand in the
document in the item's order, and if the placeholders fit: within one
occurrence, equal values of the item must have equal values in the document.

A Bloom filter of the benchmark's windows, of a fixed size, goes to all tasks,
so that only windows that the benchmark may hold are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.llm.text import shingle_hashes
from hoopframe.operators.partitioning import spread
from hoopframe.sources.tables import read_table

WINDOW = 8
#: Windows with fewer words that are no placeholders say too little.
MIN_LITERALS = 4
MIN_SHARE = 0.5
FILTER_BITS = 1 << 24

UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec min h hr hrs hours minutes seconds days weeks months years "
    "meters metres miles feet inches grams kilograms pounds liters litres percent dollars euros cents usd eur "
    "mph kmh hz khz mhz w kw v a j cal kcal degrees c f k".split()
)
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
_TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d]+|[%$€£°]|[.!?\n]")
_SLOT_SEPARATOR = "\x1f"


def template(text: str | None) -> tuple[list[str], dict[int, str]]:
    """The words of a text with placeholders, and the values that these replaced, by position.

    A name is a capitalised word within a sentence.  A unit follows a number,
    or is a currency or percent sign.
    """
    words: list[str] = []
    slots: dict[int, str] = {}
    begins = True
    for token in _TOKEN.findall(text or ""):
        if token in ".!?\n":
            begins = True
            continue
        low = token.lower()
        if token[0].isdigit():
            kind = NUMBER
        elif token in "%$€£°" or (low in UNITS and words and words[-1] == NUMBER):
            kind = UNIT
        elif not begins and token[0].isupper() and not token.isupper():
            kind = NAME
        else:
            kind = low
        if kind is not low:
            slots[len(words)] = low
        words.append(kind)
        begins = False
    return words, slots


def template_windows(text: str | None, sizes: Iterable[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, str]]:
    """Positions, hashes and sizes of the windows that say enough, and the replaced values.

    Windows are hashed with their placeholders, or as they are written; the
    latter have negative sizes.  Without ``sizes`` the text is an item: it has
    windows of ``WINDOW`` words, or a single one if it is shorter.  Too little
    may be left of an item beside its placeholders: sums consist of little but
    numbers.  So items without a window that says enough are hashed as written,
    and short items both ways, as a name at their start looks like any word.
    """
    words, slots = template(text)
    written = [slots.get(k, w) for k, w in enumerate(words)]
    filled = np.zeros(len(words) + 1, dtype=np.int64)
    filled[[k + 1 for k in slots]] = 1
    filled = np.cumsum(filled)
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64), 0)]
    wanted = [min(WINDOW, len(words)), -min(WINDOW, len(words))] if sizes is None else sizes
    for signed in wanted:
        size = abs(signed)
        if not 0 < size <= len(words):
            continue
        literals = size - (filled[size:] - filled[:-size])
        if signed > 0:
            good = literals >= min(MIN_LITERALS, size)
        elif sizes is not None:
            good = literals >= 0
        elif size < WINDOW:
            good = (literals > 0) & (literals < size)
        else:
            good = np.full(len(literals), len(found[-1][0]) == 0)
        places = np.flatnonzero(good)
        found.append((places, shingle_hashes(words if signed > 0 else written, size)[places], signed))
    places, hashes, lengths = zip(*found, strict=True)
    return np.concatenate(places), np.concatenate(hashes), np.repeat(lengths, [len(p) for p in places]), slots


def _window_rows(
    df: DataFrame, key: str, text: str, names: tuple[str, str, str, str], known: tuple[bytes, list[int]] | None = None
) -> DataFrame:
    """A row for each window: key, position, hash, and its replaced values as text.

    ``known`` has the filter of the items' windows and their sizes.  Without it
    the texts are items, and the rows also have the ``size`` of the window.
    """
    held = None if known is None else df.sparkSession.sparkContext.broadcast(known[0])
    sizes = None if known is None else known[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if held is None else np.frombuffer(held.value, dtype=np.uint8)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows, places, found, values, lengths = [], [], [], [], []
                for i, t in enumerate(part.column(text)):
                    at, hashes, spans, slots = template_windows(t.as_py(), sizes)
                    if table is not None:
                        kept = _in_filter(table, hashes)
                        at, hashes, spans = at[kept], hashes[kept], spans[kept]
                    rows += [i] * len(at)
                    places += at.tolist()
                    found.append(hashes)
                    lengths += spans.tolist()
                    values += [
                        _SLOT_SEPARATOR.join(slots[k] for k in range(p, p + n) if k in slots)
                        for p, n in zip(at.tolist(), spans.tolist(), strict=True)
                    ]
                columns = [
                    part.column(key).take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()),
                    pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64()), pa.array(values, pa.string()),
                ]
                if sizes is None:
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(lengths, pa.int32())], names=[*names, "size"])
                else:
                    yield pa.RecordBatch.from_arrays(columns, names=list(names))

    kind = df.schema[key].dataType.simpleString()
    k, place, window, slots = names
    schema = f"{k} {kind}, {place} bigint, {window} bigint, {slots} string"
    return df.select(key, text).mapInArrow(scan, schema if known else f"{schema}, size int")


def _in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    known = np.ones(len(hashes), dtype=bool)
    for shift in (0, 24):
        place = (hashes >> np.uint64(shift)) % np.uint64(FILTER_BITS)
        known &= (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return known


def _window_filter(windows: DataFrame) -> tuple[bytes, list[int]]:
    """A Bloom filter of window hashes, and the sizes of the windows; each task sends the driver one of the fixed size at most."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, dtype=bool)
        sizes: set[int] = set()
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            for shift in (0, 24):
                bits[(hashes >> np.uint64(shift)) % np.uint64(FILTER_BITS)] = True
            sizes.update(batch.column(1).unique().to_pylist())
        yield pa.RecordBatch.from_arrays(
            [pa.array([np.packbits(bits, bitorder="little").tobytes()]), pa.array([sorted(sizes)], pa.list_(pa.int32()))],
            names=["bits", "sizes"],
        )

    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    sizes: set[int] = set()
    for row in windows.select("window", "size").coalesce(64).mapInArrow(fill, "bits binary, sizes array<int>").toLocalIterator():
        out |= np.frombuffer(row["bits"], dtype=np.uint8)
        sizes.update(row["sizes"])
    return out.tobytes(), sorted(sizes)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``<key>, <item>, share, changed``: the benchmark items that stand in documents.

    ``share`` is the part of the item's windows that the document holds, and
    ``changed`` says that some numbers, names or units differ.  An item of
    fewer than eight words counts as one window, and is found in texts of any
    length.  An item that is little but numbers, names and units is only found as
    it is written, and if it has fewer than eight words and no other ones, not at
    all.  NULL and empty texts match nothing.  Rows with the same key count as
    one document, and a NULL key or item id is a value like others.  Other
    columns are not read.  Empty tables give an empty result.
    """
    items = _window_rows(benchmark, item, item_text, ("item", "item_at", "window", "item_slots")).distinct()
    sizes = items.groupBy("item").agg(F.countDistinct("item_at").alias("item_windows"))
    found = _window_rows(docs, key, text, ("doc", "doc_at", "doc_window", "doc_slots"), _window_filter(items))
    matched = found.distinct().join(items, F.col("doc_window") == F.col("window"))
    values = F.arrays_zip(F.split("item_slots", _SLOT_SEPARATOR).alias("item"), F.split("doc_slots", _SLOT_SEPARATOR).alias("doc"))
    # An occurrence keeps the distance between its positions and the item's.
    occurrences = matched.groupBy("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("distance")).agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(values))).alias("slots")
    )
    fits = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["item"])))
    leaked = (
        occurrences.filter(fits)
        .groupBy("doc", "item")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
            F.max(F.exists("slots", lambda s: s["item"] != s["doc"])).alias("changed"),
        )
        .join(sizes.withColumnRenamed("item", "_item"), F.col("item").eqNullSafe(F.col("_item")))
        .filter(F.col("places") >= min_share * F.col("item_windows"))
    )
    return leaked.select(
        F.col("doc").alias(key), F.col("item").alias(item), (F.col("places") / F.col("item_windows")).alias("share"), "changed"
    )


def find_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored benchmark items that stand in stored documents."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return find_leaks(docs, read_table(spark, data_dir, "benchmark"))
