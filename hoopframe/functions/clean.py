"""Row cleaning steps of the feature preparation, as native column expressions.

All of these are narrow transformations (no shuffle) and stay inside
whole-stage code generation.  Column names are matched exactly, case and
punctuation included, because game-log headers such as ``G`` and ``g`` or
``MP`` and ``MP.1`` are different columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe.functions.columns import qcol

# Statuses a game-log row shows instead of statistics when the player sat out
# and that the feature job removes.
DEFAULT_EXCLUDED = ("Inactive", "Did Not Dress")

# Game-log columns the feature job has no use for, under their page header names.
PAGE_DROP_COLUMNS = ("Rk", "Unnamed: 5", "Age", "Tm", "Unnamed: 7", "MP", "G", "+/-", "GS", "BLK", "STL", "ORB")

# The same columns under the names of the stored game-log table.
STORED_DROP_COLUMNS = ("rk", "venue", "age", "tm", "outcome", "mp", "g", "plus_minus", "gs", "blk", "stl", "orb")

# The game-result column is renamed when it survives the drop.
PAGE_RENAMES = {"Unnamed: 7": "W/L"}
STORED_RENAMES = {"outcome": "W/L"}


def fill_missing(df: DataFrame, value: int | float = 0, subset: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL by ``value`` in numeric columns and by its text in string columns.

    Date, timestamp and boolean columns keep their NULLs.  Key columns can be
    left out with ``subset``.
    """
    targets = set(subset) if subset is not None else set(df.columns)
    text = str(value)
    out = []
    for field in df.schema.fields:
        c = qcol(field.name)
        if field.name in targets and isinstance(field.dataType, T.StringType):
            c = F.coalesce(c, F.lit(text))
        elif field.name in targets and isinstance(field.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(value).cast(field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)


def fill_column(df: DataFrame, column: str, value) -> DataFrame:
    """Fill the NULLs of one column with a constant, leaving other columns alone."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.coalesce(qcol(column), F.lit(value).cast(dtype)))


def exclude_values(df: DataFrame, column: str, values: Iterable[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """Drop rows whose ``column`` equals one of ``values`` exactly.

    NULL and every other value survive.  The comparison is made on the text
    form, so a column typed as a number never raises.
    """
    values = list(values)
    hit = F.coalesce(qcol(column).cast("string").isin(values), F.lit(False))
    return df.filter(~hit)


def drop_columns(df: DataFrame, names: Iterable[str] = STORED_DROP_COLUMNS) -> DataFrame:
    """Drop the named columns that are present; names match exactly, absent ones are ignored.

    Columns are picked by position, so ``G`` and ``g`` stay distinct even
    though Spark resolves names without regard to case by default.
    """
    gone = set(names)
    keep = [i for i, c in enumerate(df.columns) if c not in gone]
    if len(keep) == len(df.columns):
        return df
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}") for i in keep]).toDF(*[df.columns[i] for i in keep])


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = STORED_RENAMES) -> DataFrame:
    """Rename the present columns of ``mapping``, matching names exactly (by position)."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def date_or_null(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """The date ``text`` spells in exactly the form ``fmt``, else NULL.

    Spaces, missing zero padding and impossible calendar dates are all
    rejected: the parsed date must print back to the very same text.
    """
    parsed = F.try_to_date(text, fmt)
    return F.when(F.date_format(parsed, fmt) == text, parsed)


def parse_date(df: DataFrame, column: str, fmt: str = "yyyy-MM-dd", strict: bool = True) -> DataFrame:
    """Parse a text column into a date.

    With ``strict`` any NULL or malformed value fails the job with an error
    naming the value; otherwise such values become NULL.
    """
    text = qcol(column)
    parsed = date_or_null(text, fmt)
    if strict:
        bad = F.raise_error(F.concat(F.lit(f"invalid {fmt} date in column {column}: "), F.coalesce(text, F.lit("NULL"))))
        parsed = F.when(parsed.isNotNull(), parsed).otherwise(bad.cast("date"))
    return df.withColumn(column, parsed)


def whole_number(column: str) -> Column:
    """The number of a text that consists of digits only, else NULL."""
    return F.when(qcol(column).rlike(r"^[0-9]+\z"), qcol(column).cast("bigint"))


def playing_seconds(column: str) -> Column:
    """The seconds of a playing time such as ``34:12``; NULL for other texts."""
    minutes = r"^([0-9]+):([0-9]+)\z"
    part = [F.regexp_extract(qcol(column), minutes, k).cast("bigint") for k in (1, 2)]
    return F.when(qcol(column).rlike(minutes), 60 * part[0] + part[1])
