"""Players whose seasons look alike, to compare players or to stand in for those with few games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions.clean import playing_seconds, whole_number
from hoopframe.operators.near import nearest_points
from hoopframe.plans.games import merge_games
from hoopframe.sources.tables import GAMELOG_ROWS, read_table

MEASURES = ("seconds", "orb", "stl", "blk", "pts")


def season_profiles(games: DataFrame) -> DataFrame:
    """``season, player, place``: the means per game of each player's season, in standard deviations of that season.

    Games whose points are not digits were not played.  A measure in which all
    players of a season are equal is left out.
    """
    played = games.filter(whole_number("pts").isNotNull()).select(
        "season", "player", F.coalesce(playing_seconds("mp"), F.lit(0)).alias("seconds"),
        *[F.coalesce(whole_number(c), F.lit(0)).alias(c) for c in MEASURES[1:]],
    )
    means = played.groupBy("season", "player").agg(*[F.avg(c).alias(c) for c in MEASURES])
    spreads = means.groupBy("season").agg(*[F.stddev_pop(c).alias(f"{c}_spread") for c in MEASURES])
    scaled = F.array(*[F.when(F.col(f"{c}_spread") > 0, F.col(c) / F.col(f"{c}_spread")) for c in MEASURES])
    return means.join(F.broadcast(spreads), "season").select("season", "player", F.array_compact(scaled).alias("place"))


def similar_players_job(spark: SparkSession, data_dir: str, many: int = 10) -> DataFrame:
    """The ``many`` players with the most similar season for every player and season of the stored games."""
    profiles = season_profiles(merge_games(read_table(spark, data_dir, GAMELOG_ROWS)))
    found = nearest_points(profiles.select(F.col("season").alias("grp"), F.col("player").alias("name"), "place"), many)
    return found.select(F.col("name").alias("player"), F.col("grp").alias("season"), "neighbour", "rank", "distance")
