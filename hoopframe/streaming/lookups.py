"""Name resolution kept up to date as lookups arrive on a stream.

The stream drops re-delivered lookups with Spark's streaming
de-duplication on ``lookup_id`` (rows sharing a lookup id are copies), then
counts lookups per name with a streaming aggregation.  Both operators keep
their state in the query's checkpoint, so a restarted query neither loses
nor double-counts a lookup.  Each micro-batch writes the names whose count
changed, in a folder named after the batch id (a rerun batch overwrites its
own folder); the current count of a name is that of its newest batch.

The registry is static: the final table joins the current counts to it and
forms the page URLs exactly as the batch resolution job does.

For large inputs, run the query with the RocksDB state store provider, which
keeps de-duplication state on local disk instead of the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.plans import requests
from hoopframe.sources import registry as registry_source
from hoopframe.sources.tables import LOOKUPS
from hoopframe.streaming.source import table_stream

RESOLVED_COLUMNS = ("player_name", "found", "url", "gamelog_url", "splits_url", "n_lookups")


def _count_writer(counts_dir: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}")

    return process


def lookup_counts(lookups: DataFrame) -> DataFrame:
    """Streaming counts of distinct lookups per non-NULL name."""
    named = lookups.filter(F.col("player_name").isNotNull()).select("lookup_id", "player_name")
    return named.dropDuplicates(["lookup_id"]).groupBy("player_name").agg(F.count(F.lit(1)).alias("n_lookups"))


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The newest count of every name written so far."""
    versions = spark.read.parquet(counts_dir)
    newest = F.max_by(F.col("n_lookups"), F.col("batch_id"))
    return versions.groupBy("player_name").agg(newest.alias("n_lookups"))


def lookup_stream_resolution(lookups: DataFrame, base: str, available_now: bool = True):
    """Start, or resume from ``base``, the stream of lookup counts."""
    writer = (
        lookup_counts(lookups)
        .writeStream.outputMode("update")
        .foreachBatch(_count_writer(f"{base}/counts"))
        .option("checkpointLocation", f"{base}/checkpoint")
        .queryName(f"lookup_counts_{abs(hash(base)) % 10**8}")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def resolved_counts(spark: SparkSession, counts_dir: str, registry: DataFrame) -> DataFrame:
    """The resolution table for the names counted so far."""
    return requests.resolve(current_counts(spark, counts_dir), registry).select(*RESOLVED_COLUMNS)


def lookup_stream_resolution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored lookups through the counting query and resolve the names counted."""
    base = out_dir or workspace.run_dir(spark, "lookup_stream_resolution")
    lookup_stream_resolution(table_stream(spark, data_dir, LOOKUPS), base)
    registry = registry_source.registry_frame(spark, data_dir)
    return workspace.materialize(resolved_counts(spark, f"{base}/counts", registry), f"{base}/resolved")
