"""How much each player scores and how much each opponent allows, told apart.

A player's mean depends on the opponents met, and an opponent's on the players.
Both effects are fitted together by least squares with a penalty of one on each
squared effect, which has exactly one solution.

For given opponents' effects, those of the players follow one by one.  Putting
them in leaves one equation for each opponent.  Spark adds up the coefficients;
what is left to solve has the size of a league, however many players and games
there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import shipping, workspace
from hoopframe.plans.games import merge_games
from hoopframe.sources.tables import GAMELOG_ROWS, read_table


def _solve_season(parts: pd.DataFrame) -> pd.DataFrame:
    """The effect of each opponent of one season, from the summed coefficients."""
    names = np.unique(parts["opp"])
    row = np.searchsorted(names, parts["opp"])
    right = parts["other"].isna().to_numpy()
    matrix, target = np.eye(len(names)), np.zeros(len(names))
    np.add.at(target, row[right], parts["value"][right])
    np.add.at(matrix, (row[~right], np.searchsorted(names, parts["other"][~right])), parts["value"][~right])
    return pd.DataFrame({"season": parts["season"].iloc[0], "opp": names, "effect": np.linalg.solve(matrix, target)})


def team_strength(games: DataFrame) -> DataFrame:
    """``season, side, name, games, points`` for every player and opponent of a season.

    ``points`` is what the player would score on average against an average
    opponent, or an average player against this opponent.  Games whose points
    are not digits were not played.  Opponents are taken as they are written, a
    missing one as ``0``; a season's opponents are the teams of its leagues, and
    the square of their number has to fit into one task.
    """
    shipping.ship_library()
    played = games.filter(F.col("pts").rlike(r"^[0-9]+\z")).select(
        "season", "player", F.coalesce("opp", F.lit("0")).alias("opp"), F.col("pts").cast("bigint").alias("pts")
    )
    met = played.groupBy("season", "player", "opp").agg(F.count("*").alias("n"), F.sum("pts").alias("pts"))
    # Read several times, and far smaller than the games.
    met = workspace.materialize(met, workspace.run_dir(games.sparkSession, "team_strength"))
    means = met.groupBy("season").agg((F.sum("pts") / F.sum("n")).alias("mean"))
    # An array for each player, of at most as many opponents as a season has.
    players = met.join(F.broadcast(means), "season").groupBy("season", "player", "mean").agg(
        F.collect_list(F.struct("opp", "n", (F.col("pts") - F.col("n") * F.col("mean")).alias("above"))).alias("met"),
        F.sum("n").alias("games"), F.sum(F.col("pts") - F.col("n") * F.col("mean")).alias("above"),
    )
    weight = F.col("games") + 1
    one = players.select("season", "games", "above", "met", F.explode("met").alias("a"))
    targets = one.select("season", "a.opp", F.lit(None).cast("string").alias("other"), (F.col("a.above") - F.col("a.n") * F.col("above") / weight).alias("value"))
    own = one.select("season", "a.opp", F.col("a.opp").alias("other"), F.col("a.n").cast("double").alias("value"))
    shared = one.select("season", "games", "a", F.explode("met").alias("b")).select(
        "season", "a.opp", F.col("b.opp").alias("other"), (-F.col("a.n") * F.col("b.n") / weight).alias("value")
    )
    parts = targets.unionByName(own).unionByName(shared).groupBy("season", "opp", "other").agg(F.sum("value").alias("value"))
    effects = parts.groupBy("season").applyInPandas(_solve_season, "season int, opp string, effect double")

    by_opponent = F.map_from_entries(F.collect_list(F.struct("opp", "effect"))).alias("effects")
    seasons = F.broadcast(effects.groupBy("season").agg(by_opponent))
    allowed = F.aggregate("met", F.lit(0.0), lambda total, m: total + m["n"] * F.element_at(F.col("effects"), m["opp"]))
    scorers = players.join(seasons, "season").select(
        "season", F.lit("player").alias("side"), F.col("player").alias("name"), "games",
        (F.col("mean") + (F.col("above") - allowed) / weight).alias("points"),
    )
    opponents = met.groupBy("season", "opp").agg(F.sum("n").alias("games")).join(F.broadcast(effects), ["season", "opp"]).join(F.broadcast(means), "season")
    return scorers.unionByName(
        opponents.select("season", F.lit("opponent").alias("side"), F.col("opp").alias("name"), "games", (F.col("mean") + F.col("effect")).alias("points"))
    )


def team_strength_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strength of every player and opponent in the stored games, season by season."""
    return team_strength(merge_games(read_table(spark, data_dir, GAMELOG_ROWS)))
