"""Helpers for column names that hold punctuation (``FG%``, ``+/-``, ``MP.1``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")
