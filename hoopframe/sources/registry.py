"""The player registry: JSON shards mapping player names to profile URLs.

A shard body is valid only when it is one JSON object whose values are all
strings.  Bodies are decoded by a small Arrow-batched Python function (JSON
with repeated keys and entry order is beyond Spark's JSON readers, which
keep neither faithfully); everything else is DataFrame work.  Invalid
shards are reported, never fatal.

For a name listed more than once, the entry of the latest-written shard
wins, then the larger shard id, then the later entry in the body.  The
choice is an aggregate with partial aggregation, so a name repeated across
many shards never gathers its entries in one task.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe import shipping, workspace
from hoopframe.sources.tables import REGISTRY_DOCS, read_table

ENTRY_TYPE = T.ArrayType(
    T.StructType([T.StructField("player", T.StringType()), T.StructField("url", T.StringType())])
)


class _Pairs(list):
    """The (key, value) pairs of one JSON object, in order and with repeats."""


def decode_registry_body(body: str | None) -> list[dict] | None:
    """Entries of one shard in body order, or None when the body is not a JSON object of strings."""
    if body is None:
        return None
    try:
        pairs = json.loads(body, object_pairs_hook=_Pairs)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, _Pairs) or any(not isinstance(v, str) for _, v in pairs):
        return None
    try:
        for k, v in pairs:
            k.encode("utf-8")
            v.encode("utf-8")
    except UnicodeEncodeError:
        return None
    return [{"player": k, "url": v} for k, v in pairs]


def _decode_bodies(bodies: pd.Series) -> pd.Series:
    return bodies.map(decode_registry_body)


def registry_entries(docs: DataFrame) -> DataFrame:
    """``doc_id, written_at, valid, entry_pos, player, url``; an invalid shard gives one row with entry_pos -1.

    Each body is decoded once: the decoded entries are exploded with
    ``posexplode_outer``, which also keeps one row for an invalid body (NULL
    entries); the row an empty but valid body would add is dropped.
    """
    shipping.ship_library()
    # Declared nondeterministic only so that the optimizer never copies the
    # call into a pushed-down filter, which would decode every body twice.
    decode = F.pandas_udf(_decode_bodies, ENTRY_TYPE).asNondeterministic()
    parsed = docs.select("doc_id", "written_at", decode(F.col("body")).alias("entries"))
    exploded = parsed.select(
        "doc_id", "written_at",
        F.col("entries").isNotNull().alias("valid"),
        F.posexplode_outer("entries").alias("pos", "e"),
    )
    return exploded.filter(~F.col("valid") | F.col("pos").isNotNull()).select(
        "doc_id", "written_at", "valid",
        F.coalesce(F.col("pos"), F.lit(-1)).cast("int").alias("entry_pos"),
        F.col("e.player").alias("player"), F.col("e.url").alias("url"),
    )


def winning_entries(entries: DataFrame) -> DataFrame:
    """One row per name: ``player, url, doc_id, written_at`` of the winning entry."""
    rank = F.struct("written_at", "doc_id", "entry_pos")
    best = F.max_by(F.struct("url", "doc_id", "written_at"), rank)
    return (
        entries.filter("valid")
        .groupBy("player")
        .agg(best.alias("w"))
        .select("player", "w.url", "w.doc_id", "w.written_at")
    )


def registry_conflicts(entries: DataFrame) -> DataFrame:
    """Names mapped to more than one distinct URL, with counts and the winning URL.

    Two aggregates, both with partial aggregation: first per (name, URL),
    then per name, so no task ever holds all URLs of a name.
    """
    rank = F.struct("written_at", "doc_id", "entry_pos")
    per_url = entries.filter("valid").groupBy("player", "url").agg(
        F.count(F.lit(1)).alias("n"), F.max(rank).alias("best")
    )
    per_name = per_url.groupBy("player").agg(
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("n").alias("n_entries"),
        F.max_by("url", "best").alias("winning_url"),
    )
    return per_name.filter(F.col("n_urls") >= 2)


# ----------------------------------------------------------------------------
# Jobs


def load_registry_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY_DOCS)


def registry_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name-to-URL registry as a DataFrame (not written)."""
    return winning_entries(registry_entries(load_registry_docs(spark, data_dir)))


def registry_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every valid shard in body order, plus one row per invalid shard."""
    docs = load_registry_docs(spark, data_dir).dropDuplicates(["doc_id"])
    return registry_entries(docs).select("doc_id", "entry_pos", "player", "url", "valid")


def registry_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the registry and a quarantine of rejected shards; return the registry.

    Shards are decoded once into a written entry table, which both outputs
    read, so no shard is parsed twice.
    """
    base = out_dir or workspace.run_dir(spark, "registry_build")
    docs = load_registry_docs(spark, data_dir)
    entries = workspace.materialize(registry_entries(docs), f"{base}/entries")
    rejected = docs.join(entries.filter(~F.col("valid")).select("doc_id"), "doc_id", "left_semi")
    workspace.write_table(rejected.select("doc_id", "written_at", "body"), f"{base}/quarantine")
    return workspace.materialize(winning_entries(entries), f"{base}/registry")


def registry_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names the registry shards map to several URLs."""
    return registry_conflicts(registry_entries(load_registry_docs(spark, data_dir)))


# ----------------------------------------------------------------------------
# Reference SQL over the stored shards, for tests and cross-checks (DuckDB)

# Entries of every shard in body order; an invalid shard gives one row with entry_pos -1.
REGISTRY_ENTRIES_SQL = """
WITH docs AS (SELECT DISTINCT doc_id, written_at, body FROM registry_docs),
objects AS (
  SELECT doc_id, written_at, json_keys(body) AS ks, json_extract(body, '$.*') AS vs
  FROM docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
string_objects AS (
  SELECT * FROM objects
  WHERE COALESCE(list_bool_and(list_transform(vs, lambda x: json_type(x) = 'VARCHAR')), true)),
entries AS (
  SELECT doc_id, written_at, true AS valid, CAST(i AS INTEGER) AS entry_pos,
         ks[i + 1] AS player, json_extract_string(vs[i + 1], '$') AS url
  FROM string_objects, range(0, len(ks)) AS t(i)),
invalid AS (
  SELECT doc_id, written_at, false AS valid, -1 AS entry_pos,
         CAST(NULL AS VARCHAR) AS player, CAST(NULL AS VARCHAR) AS url
  FROM docs WHERE doc_id NOT IN (SELECT doc_id FROM string_objects))
SELECT * FROM entries UNION ALL SELECT * FROM invalid
"""

REGISTRY_SCAN_SQL = f"SELECT doc_id, entry_pos, player, url, valid FROM ({REGISTRY_ENTRIES_SQL})"

# The winning entry per name: latest written shard, then larger doc_id, then later entry.
REGISTRY_SQL = f"""
SELECT player, url, doc_id, written_at FROM ({REGISTRY_ENTRIES_SQL})
WHERE valid
QUALIFY ROW_NUMBER() OVER (PARTITION BY player ORDER BY written_at DESC, doc_id DESC, entry_pos DESC) = 1
"""

REGISTRY_CONFLICTS_SQL = f"""
WITH e AS (SELECT * FROM ({REGISTRY_ENTRIES_SQL}) WHERE valid), w AS ({REGISTRY_SQL})
SELECT e.player, COUNT(DISTINCT e.url) AS n_urls, COUNT(*) AS n_entries, any_value(w.url) AS winning_url
FROM e JOIN w ON e.player = w.player
GROUP BY e.player
HAVING COUNT(DISTINCT e.url) >= 2
"""
