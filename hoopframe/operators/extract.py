"""The distributed table extraction job.

Pages go through ``mapInArrow``: each Spark task streams Arrow batches of
pages through the per-page reader in ``hoopframe.functions.htmltable`` and
emits one row per page with the located table and its diagnostics.  There is
no shuffle: pages are parsed where they are read, once, and every column
other than the HTML passes through as Arrow data without touching Python
objects.  Filters and projections belong *before* this job, because Catalyst
cannot push them through a Python stage.

Deduplicating fetch copies happens after extraction, on the small per-page
results, so the HTML itself is never shuffled.

A batch may hold thousands of pages.  Their trees and cells take many times
the room of the HTML, so a task takes few pages apart at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from hoopframe import shipping
from hoopframe.functions import htmltable
from hoopframe.operators.partitioning import spread

RESULT_FIELDS = [
    T.StructField("found", T.BooleanType(), False),
    T.StructField("table_id", T.StringType(), True),
    T.StructField("n_body_rows", T.LongType(), False),
    T.StructField("removed", T.LongType(), False),
    T.StructField("kept_rows", T.LongType(), False),
    T.StructField("had_over", T.BooleanType(), False),
    T.StructField("own", T.BooleanType(), False),
    T.StructField("header_levels", T.IntegerType(), False),
    T.StructField("columns", T.ArrayType(T.StringType(), True), False),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType(), True), True), False),
]

_ARROW_RESULT = [
    ("found", pa.bool_()),
    ("table_id", pa.string()),
    ("n_body_rows", pa.int64()),
    ("removed", pa.int64()),
    ("kept_rows", pa.int64()),
    ("had_over", pa.bool_()),
    ("own", pa.bool_()),
    ("header_levels", pa.int32()),
    ("columns", pa.list_(pa.string())),
    ("rows", pa.list_(pa.list_(pa.string()))),
]

_NOTHING = {
    "found": False, "table_id": None, "n_body_rows": 0, "removed": 0, "kept_rows": 0,
    "had_over": False, "own": False, "header_levels": 0, "columns": [], "rows": [],
}


#: Pages whose trees and cells a task holds at a time.
PAGES_AT_ONCE = 16


def _few_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(at, PAGES_AT_ONCE)


def _page_reader(passthrough: list[str], keep_html: bool, fields: list[str]):
    """Build the function each task runs over its Arrow batches."""

    cells = "rows" in fields or "columns" in fields

    def read_pages(batches):
        for batch in _few_pages(batches):
            html = batch.column("html").to_pylist()
            target = batch.column("_target_id").to_pylist()
            drop_over = batch.column("_drop_over").to_pylist()
            results = [
                htmltable.extract_page(h, t, bool(d), cells) if h is not None and t is not None else _NOTHING
                for h, t, d in zip(html, target, drop_over)
            ]
            arrays = [batch.column(name) for name in passthrough]
            names = list(passthrough)
            if keep_html:
                arrays.append(batch.column("html"))
                names.append("html")
            for name, arrow_type in _ARROW_RESULT:
                if name not in fields:
                    continue
                arrays.append(pa.array([r[name] for r in results], type=arrow_type))
                names.append(name)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return read_pages


def extract_tables(
    pages: DataFrame,
    target_id: Column | str,
    drop_first_over_header: Column | bool = False,
    keep_html: bool = False,
    spread_input: bool = True,
    fields: Sequence[str] = tuple(f.name for f in RESULT_FIELDS),
) -> DataFrame:
    """Locate and flatten one table per page.

    ``pages`` needs an ``html`` column; every other column passes through.
    ``target_id`` is the element id to look for (a literal or a per-page
    column, e.g. chosen by URL kind).  With ``drop_first_over_header`` the
    page's first ``over_header`` row is removed before the table is read.
    The result adds the fields of ``RESULT_FIELDS``, or those named in
    ``fields``; ``rows`` holds the data rows in page order and ``columns``
    their names.  Cells are not laid out if neither is asked for.

    With ``spread_input`` (for pages read straight from storage) an input
    that arrives in fewer partitions than cores is spread over all of them
    first.  Pass False when ``pages`` comes out of a shuffle (an aggregate or
    a shuffle join): it already has the shuffle's partitions, and asking a
    shuffled plan for its partitioning would run the shuffle twice.
    """
    shipping.ship_library()
    target = F.lit(target_id) if isinstance(target_id, str) else target_id
    drop = F.lit(drop_first_over_header) if isinstance(drop_first_over_header, bool) else drop_first_over_header
    passthrough = [f for f in pages.schema.fields if f.name != "html"]
    src = pages.select(
        *[F.col(f.name) for f in passthrough],
        F.col("html"),
        target.cast("string").alias("_target_id"),
        drop.cast("boolean").alias("_drop_over"),
    )
    if spread_input:
        src = spread(src)
    schema_fields = list(passthrough)
    if keep_html:
        schema_fields.append(T.StructField("html", T.StringType(), True))
    schema = T.StructType(schema_fields + [f for f in RESULT_FIELDS if f.name in fields])
    return src.mapInArrow(_page_reader([f.name for f in passthrough], keep_html, list(fields)), schema)


_BY_HEADER = {
    "found": pa.bool_(), "table_id": pa.string(), "in_comment": pa.bool_(), "n_known": pa.int32(), "n_rows": pa.int64(),
    "columns": pa.list_(pa.string()), "rows": pa.list_(pa.list_(pa.string())),
}


def tables_by_header(pages: DataFrame, needed: Sequence[str], known: Sequence[str], fields: Sequence[str] = tuple(_BY_HEADER)) -> DataFrame:
    """Locate one table per page by the names in its header, so that renamed ids and tables in comments lose nothing.

    ``pages`` is as for ``extract_tables``, and so are ``columns`` and ``rows``
    of the result.  The table must have all ``needed`` names; the one with the
    most ``known`` names wins.  ``fields`` chooses from ``found, table_id,
    in_comment, n_known, n_rows, columns, rows``; cells are not laid out if
    neither of the last two is asked for.
    """
    shipping.ship_library()
    cells = "rows" in fields or "columns" in fields
    needed, known = frozenset(needed), frozenset(known)
    nothing = htmltable.find_by_header("", frozenset(("",)), known)
    passthrough = [c for c in pages.columns if c != "html"]

    def read_pages(batches):
        for batch in _few_pages(batches):
            found = [nothing if h is None else htmltable.find_by_header(h, needed, known, cells) for h in batch.column("html").to_pylist()]
            arrays = [pa.array([f[name] for f in found], type=_BY_HEADER[name]) for name in fields]
            yield pa.RecordBatch.from_arrays([*map(batch.column, passthrough), *arrays], names=[*passthrough, *fields])

    schema = T.StructType([pages.schema[c] for c in passthrough] + [T.StructField(n, from_arrow_type(_BY_HEADER[n])) for n in fields])
    return spread(pages.select(*passthrough, "html")).mapInArrow(read_pages, schema)


def table_cells(extracted: DataFrame, keys: list[str]) -> DataFrame:
    """One row per data cell: ``keys..., row_pos, col_pos, column, value``."""
    rows = extracted.select(*keys, "columns", F.posexplode("rows").alias("row_pos", "cells"))
    cells = rows.select(
        *keys,
        F.col("row_pos").cast("long").alias("row_pos"),
        "columns",
        F.posexplode("cells").alias("col_pos", "value"),
    )
    return cells.select(
        *keys,
        "row_pos",
        F.col("col_pos").cast("int").alias("col_pos"),
        F.get(F.col("columns"), F.col("col_pos")).alias("column"),
        "value",
    )


def header_cells(extracted: DataFrame, keys: list[str]) -> DataFrame:
    """One row per column name of each extracted table: ``keys..., col_pos, name``."""
    return extracted.select(*keys, F.posexplode("columns").alias("col_pos", "name")).select(
        *keys, F.col("col_pos").cast("int").alias("col_pos"), "name"
    )


def named_columns(extracted: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per data row: ``keys..., row_pos`` and the cells under the given header names.

    A name the table lacks gives NULL.  Cells are looked up by position in
    the table's own column list, so tables whose headers differ in order or
    width still line up by name.
    """
    rows = data_rows(extracted, keys)
    return rows.select(*keys, "row_pos", *[cell_under(name).alias(name) for name in names])


def data_rows(extracted: DataFrame, keys: list[str]) -> DataFrame:
    """One row per data row: ``keys..., row_pos, columns, cells``."""
    rows = extracted.select(*keys, "columns", F.posexplode("rows").alias("row_pos", "cells"))
    return rows.select(*keys, F.col("row_pos").cast("long").alias("row_pos"), "columns", "cells")


def cell_under(name: str) -> Column:
    """The cell of a ``data_rows`` row under header ``name``; NULL when the table lacks it."""
    return F.get(F.col("cells"), F.array_position(F.col("columns"), F.lit(name)).cast("int") - 1)
