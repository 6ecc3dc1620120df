"""Loading the project's stored tables.

Every loader takes the folder holding the tables as an argument.  Loaders
never deduplicate by themselves: callers first project the columns they need
and then drop exact repeats, so that the shuffle carries as few bytes as
possible (rows that share a key are promised to be copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRY_DOCS = "registry_docs"
LOOKUPS = "lookups"
STAT_PAGES = "stat_pages"
SPLITS_PAGES = "splits_pages"
GAMELOG_ROWS = "gamelog_rows"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (a parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))
