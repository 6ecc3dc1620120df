"""Type inference for text cells taken off HTML tables.

A cell is *missing* when it is NULL or one of the usual missing-value tokens.
Thousands separators are removed before a cell is classified.  A column is
``bigint`` when every present cell is an optional sign plus digits, else
``double`` when every present cell is a decimal number, else ``boolean`` when
every present cell is ``True`` or ``False``, else ``string``.  A column with no
present cell is ``double``.

Classification is done with anchored regular expressions rather than casts,
because Spark's casts accept text such as ``1d`` that is not a number on a
statistics page.  Inference is one grouped aggregate over (column, value)
cells: partial aggregation runs in every task, so only a handful of
booleans and counts per column are shuffled, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.functions.columns import qcol

# Cell texts read as missing values (the defaults of the common table readers).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

BOOLEAN_TEXTS = ("True", "False")

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

TYPE_ORDER = ("bigint", "double", "boolean", "string")


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(list(MISSING_TOKENS))


def without_commas(cell: Column) -> Column:
    return F.replace(cell, F.lit(","), F.lit(""))


def cell_traits(cell: Column) -> dict[str, Column]:
    """Boolean columns saying what one cell can be read as."""
    missing = is_missing(cell)
    v = without_commas(cell)
    return {
        "missing": missing,
        "int_ok": missing | v.rlike(INTEGER_PATTERN),
        "num_ok": missing | v.rlike(DECIMAL_PATTERN),
        "bool_ok": missing | v.isin(list(BOOLEAN_TEXTS)),
    }


def type_from_traits(n_present: Column, all_int: Column, all_num: Column, all_bool: Column) -> Column:
    return (
        F.when(n_present == 0, F.lit("double"))
        .when(all_int, F.lit("bigint"))
        .when(all_num, F.lit("double"))
        .when(all_bool, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column of a wide text table: ``column, type, n_missing``.

    The columns are unpivoted into (column, value) cells and classified by a
    grouped aggregate.  This keeps the generated code small (one set of
    traits instead of one per column), and the partial aggregation in each
    task still ships only one short row per column and task.
    """
    cells = df.select(*[qcol(c) for c in columns]).unpivot([], list(columns), "column", "value")
    return infer_cell_types(cells).select("column", "type", "n_missing")


def infer_cell_types(
    cells: DataFrame, name_col: str = "column", value_col: str = "value", more: Sequence[Column] = (), more_names: Sequence[str] = ()
) -> DataFrame:
    """Types for a long table of cells grouped by column name: ``column, type, n_cells, n_missing``.

    Aggregates in ``more``, named by ``more_names``, are computed in the same pass.
    """
    t = cell_traits(F.col(value_col))
    return cells.groupBy(name_col).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(t["missing"]).alias("n_missing"),
        F.count_if(~t["missing"]).alias("_present"),
        F.bool_and(t["int_ok"]).alias("_int"),
        F.bool_and(t["num_ok"]).alias("_num"),
        F.bool_and(t["bool_ok"]).alias("_bool"),
        *[a.alias(n) for a, n in zip(more, more_names, strict=True)],
    ).select(
        F.col(name_col).alias("column"),
        type_from_traits(F.col("_present"), F.col("_int"), F.col("_num"), F.col("_bool")).alias("type"),
        "n_cells",
        "n_missing",
        *more_names,
    )


def typed_cell(cell: Column, type_name: str) -> Column:
    """The value of a text cell under an inferred type; missing cells become NULL."""
    v = F.when(~is_missing(cell), without_commas(cell))
    if type_name == "bigint":
        # The cast accepts an optional sign, so '+7' is 7.  A number beyond 64 bits ends the job.
        too_large = F.raise_error(F.concat(F.lit("no 64-bit whole number: "), v)).cast("bigint")
        return F.coalesce(v.try_cast("bigint"), F.when(v.isNotNull(), too_large))
    if type_name == "double":
        return v.try_cast("double")
    if type_name == "boolean":
        return F.when(v == "True", F.lit(True)).when(v == "False", F.lit(False))
    return v


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the text columns named in ``types``; other columns pass through unchanged."""
    return df.select(
        *[typed_cell(qcol(c), types[c]).alias(c) if c in types else qcol(c) for c in df.columns]
    )


def collect_types(type_table: DataFrame) -> dict[str, str]:
    """Bring a per-column type table to the driver (one short row per column)."""
    return {r["column"]: r["type"] for r in type_table.select("column", "type").collect()}
