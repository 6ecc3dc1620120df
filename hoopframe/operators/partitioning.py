"""Spreading CPU-heavy work over all cores when the input arrives in few partitions.

A parquet row group is never split, so a table stored as one large file is
read by a single task.  Page parsing and regex-based type checks are CPU
bound, so such an input is first redistributed round-robin over the
cluster's cores.  Inputs that already come in at least that many partitions
(any table big enough to matter) are left alone: no shuffle is added at
scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` round-robin repartitioned when it has fewer partitions than cores.

    Use it on data read straight from storage (scans, filters, projections):
    reading the partition count of such a plan runs nothing.  For a plan
    with a shuffle, adaptive execution would run the shuffle to answer.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
