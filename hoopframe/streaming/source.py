"""Reading a stored table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` in ``data_dir``.

    The table may be one file ``<name>.parquet`` or a folder of that name;
    its schema is taken from the stored files, as streams need a fixed one.
    The stream source lists its path as a glob pattern (a plain path must be
    a folder); the character class matches exactly the table's own name.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")
