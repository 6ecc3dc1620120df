"""The game-log feature table, kept up to date as game-log rows arrive on a stream.

A feed's rows may arrive over several micro-batches, and re-delivered rows
repeat earlier ones.  The stream is grouped by feed, and a stateful operator
(``applyInPandasWithState``) keeps each feed's distinct rows seen so far as
its state: a batch merges the feed's new rows into that state and emits the
feed's full current row set.  The state of one key is one table, so it stays
small even when one player owns a large share of all rows, and no batch ever
re-reads earlier input.

Each micro-batch then runs the batch feature job over the emitted rows of
the feeds it touched and writes them as a new version, in a folder named
after the batch id.  The feature table is, per feed, the version of the
latest batch that touched it.  Writing into a folder named after the batch
id makes a batch idempotent: when the job stops mid-batch, the restarted
query reruns that batch id from the state of the batch before, overwrites
its folder and commits it once.  Progress and state live in the query's
checkpoint, so a restart never reprocesses committed input.

For large streams, run the query with the RocksDB state store provider.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from hoopframe import shipping, workspace
from hoopframe.plans import gamelog
from hoopframe.sources.tables import GAMELOG_ROWS
from hoopframe.streaming.source import table_stream

NEEDED = ("feed_id", "player", "season", "row_pos", "game_date", "opp", "gs", "fg_pct", "pts")

ROW_TYPES = {
    "feed_id": T.LongType(), "player": T.StringType(), "season": T.IntegerType(), "row_pos": T.LongType(),
    "game_date": T.StringType(), "opp": T.StringType(), "gs": T.StringType(),
    "fg_pct": T.StringType(), "pts": T.StringType(),
}

ROW_SCHEMA = T.StructType([T.StructField(c, ROW_TYPES[c], True) for c in NEEDED])

# A feed's state: its distinct rows so far, one array per column.
STATE_COLUMNS = tuple(c for c in NEEDED if c != "feed_id")
STATE_SCHEMA = T.StructType([T.StructField(c, T.ArrayType(ROW_TYPES[c], True), True) for c in STATE_COLUMNS])


def _values(column: pd.Series) -> list:
    """Plain Python values of a column, missing values as None."""
    if column.dtype.kind == "f":  # pandas turns whole numbers with a missing one among them into floats
        return [None if v != v else int(v) for v in column.tolist()]
    return column.tolist()


def merge_feed_rows(key, batches, state):
    """Merge one feed's new rows into its state and emit the feed's distinct rows so far.

    Feeds are many and small, and each pandas call costs more than a feed's
    rows do, so the rows are compared as tuples.
    """
    (feed_id,) = key
    seen = dict.fromkeys(zip(*state.get)) if state.exists else {}
    for batch in batches:
        seen.update(dict.fromkeys(zip(*[_values(batch[c]) for c in STATE_COLUMNS])))
    rows = pd.DataFrame(list(seen), columns=STATE_COLUMNS, dtype=object)
    state.update(tuple(rows[c].tolist() for c in STATE_COLUMNS))
    rows.insert(0, "feed_id", feed_id)
    yield rows


def feed_row_sets(rows: DataFrame) -> DataFrame:
    """Streaming: the full distinct row set of every feed a micro-batch touched."""
    shipping.ship_library()
    return rows.select(*NEEDED).groupBy("feed_id").applyInPandasWithState(
        merge_feed_rows, ROW_SCHEMA, STATE_SCHEMA, "Update", GroupStateTimeout.NoTimeout
    )


def _batch_writer(versions: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        feed_rows = batch.repartition(*gamelog.TABLE_KEYS)
        features = gamelog.prepare_features(feed_rows).select(*gamelog.FEATURE_COLUMNS)
        features.write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}")

    return process


def latest_versions(spark: SparkSession, versions: str) -> DataFrame:
    """Per feed, the feature rows of the newest batch that touched it."""
    all_versions = spark.read.parquet(versions)
    newest = all_versions.groupBy("feed_id").agg(F.max("batch_id").alias("batch_id"))
    return all_versions.join(newest, ["feed_id", "batch_id"]).select(*gamelog.FEATURE_COLUMNS)


def game_features_incremental(rows: DataFrame, base: str, available_now: bool = True):
    """Start, or resume from ``base``, the stream of feature updates.

    ``rows`` is a streaming DataFrame of game-log rows.  With
    ``available_now`` the query processes what is available and stops, and
    this call waits for it; otherwise the running query is returned.
    """
    writer = (
        feed_row_sets(rows)
        .writeStream.outputMode("update")
        .foreachBatch(_batch_writer(f"{base}/versions"))
        .option("checkpointLocation", f"{base}/checkpoint")
        .queryName(f"game_features_{abs(hash(base)) % 10**8}")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def game_features_incremental_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored game-log rows through the incremental feature job and write the final table."""
    base = out_dir or workspace.run_dir(spark, "game_features_incremental")
    game_features_incremental(table_stream(spark, data_dir, GAMELOG_ROWS), base)
    return workspace.materialize(latest_versions(spark, f"{base}/versions"), f"{base}/features")
