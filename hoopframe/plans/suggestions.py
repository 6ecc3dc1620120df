"""Registered players for requested names that the registry does not know.

Names are compared in a plain form, without accents, case and repeated
blanks.  Two names that differ by at most ``k`` letters become equal once up
to ``k`` letters are left out of each, so names meet in a join on such
shortened forms and only those that meet are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import shipping, workspace
from hoopframe.plans import requests
from hoopframe.sources import registry as registry_source

MAX_DISTANCE = 2
#: Names whose shortened forms one task takes; a name of 15 letters has over a hundred of them.
NAMES_A_TASK = 10_000


def plain_name(name: str) -> str:
    """``name`` in lower case, without combining marks, and with single blanks between its words."""
    letters = (c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def with_plain_names(names: DataFrame, column: str) -> DataFrame:
    """``names`` with the plain form of ``column`` as ``plain``."""
    shipping.ship_library()

    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        return values.map(plain_name)

    return names.withColumn("plain", plain(column))


def shortened(name: Column, most: int) -> Column:
    """The name and all that is left of it without up to ``most`` of its letters."""

    def without_one(s: Column) -> Column:
        places = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda k: F.overlay(s, F.lit(""), k, F.lit(1)))

    found = F.array(name)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def close_names(asked: DataFrame, known: DataFrame, most: int, tasks: int) -> DataFrame:
    """``asked, known, distance``: each two ``plain`` names that differ by at most ``most`` letters.

    The forms take far more room than the names they come from, so they are
    dealt over ``tasks`` tasks and sorted there, and never sent to all as a whole.
    """

    def forms(names: DataFrame, label: str) -> DataFrame:
        plain = names.select(F.col("plain").alias(label)).distinct().repartition(tasks)
        form = plain.select(label, F.explode(shortened(F.col(label), most)).alias("form"))
        # A hash is shorter than the form; the distance tells names apart that share no more than it.
        return form.select(label, F.xxhash64("form").alias("form")).repartition(tasks, "form")

    pairs = forms(asked, "asked").join(forms(known, "known").hint("merge"), "form").select("asked", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("asked", "known", most)).filter("distance >= 0")


def suggest_names(unknown: DataFrame, registry: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """``unknown`` with the closest registered ``player``, its ``url`` and the ``distance``.

    ``unknown`` has ``player_name``, ``registry`` has ``player`` and ``url``.
    ``distance`` counts the letters to insert, delete or replace.  All players
    at the least distance are given if it is at most ``most``; otherwise the
    name has one row of NULLs.  Names much longer than any registered one are not
    taken apart, as they cannot match.
    """
    asked = with_plain_names(unknown, "player_name")
    known = with_plain_names(registry.select("player", "url"), "player")

    spark = unknown.sparkSession
    longest, many = known.agg(F.max(F.length("plain")), F.count("*")).first()
    tasks = max(spark.sparkContext.defaultParallelism, (many + unknown.count()) // NAMES_A_TASK + 1)
    pairs = close_names(asked.filter(F.length("plain") <= (longest or 0) + most), known, most, tasks)
    # Written once, as the pairs are read twice.
    pairs = workspace.materialize(pairs, f"{workspace.run_dir(spark, 'close_names')}/pairs")
    # At most ``most + 1`` distances are possible, so the names of each are gathered before the least one is taken.
    closest = pairs.groupBy("asked").agg(F.min("distance").alias("distance"))
    closest = pairs.join(closest, ["asked", "distance"]).withColumnRenamed("known", "plain")
    players = closest.join(known, "plain").select(F.col("asked").alias("plain"), "player", "url", "distance")
    others = [c for c in unknown.columns if c != "player_name"]
    return asked.join(players, "plain", "left").select("player_name", "player", "url", "distance", *others)


def name_suggestions_job(spark: SparkSession, data_dir: str, most: int = MAX_DISTANCE) -> DataFrame:
    """The closest registered players for every requested name that is not registered."""
    base = workspace.run_dir(spark, "name_suggestions")
    # Written once, as the names are read several times and the registry is slow to decode.
    registry = workspace.materialize(registry_source.registry_frame(spark, data_dir).select("player", "url"), f"{base}/registry")
    names = requests.requested_names(spark, data_dir)
    unknown = names.join(registry.select(F.col("player").alias("player_name")), "player_name", "left_anti")
    return suggest_names(workspace.materialize(unknown, f"{base}/unknown"), registry, most)
