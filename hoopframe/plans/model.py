"""Predicting a player's points in a game from what was known before it.

The inputs are those of ``hoopframe.plans.games``: rest days, home or away, the
opponent, and the means of earlier points by the player and against the
opponent.  Each game counts once, however many stored tables list it.  The
opponent has no order, so each one is an input of its own (one-hot).

Rows are split by player: a fifth of the players, chosen by a hash of the
name, are held out.  The model is Spark ML's linear regression, fitted in one
distributed pass over the training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.plans import games

NUMBERS = ("Rest", "at_home", "pts_before", "opp_before", "first_game")
HOLDOUT_BUCKETS = 5


def model_rows(features: DataFrame) -> DataFrame:
    """Rows of ``pregame_features`` with model inputs, label ``points`` and ``split`` ('train' or 'test').

    Means that do not exist yet count as 0, and ``first_game`` marks them.
    """
    bucket = F.pmod(F.xxhash64("player"), F.lit(HOLDOUT_BUCKETS))
    return features.select(
        *games.GAME,
        "opp",
        F.coalesce("Rest", F.lit(0.0)).alias("Rest"),
        F.col("home").cast("double").alias("at_home"),
        F.coalesce("pts_before", F.lit(0.0)).alias("pts_before"),
        F.coalesce("opp_before", F.lit(0.0)).alias("opp_before"),
        F.col("pts_before").isNull().cast("double").alias("first_game"),
        F.col("pts").cast("double").alias("points"),
        F.when(bucket == 0, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def fit_points_model(rows: DataFrame):
    """Fit the pipeline on the training rows."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="opp", outputCol="opp_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="opp_index", outputCol="opp_is"),
            VectorAssembler(inputCols=[*NUMBERS, "opp_is"], outputCol="inputs"),
            LinearRegression(featuresCol="inputs", labelCol="points", regParam=0.01),
        ]
    )
    return pipeline.fit(rows.filter(F.col("split") == "train"))


def points_predictions(features: DataFrame) -> DataFrame:
    """``player, season, game_date, split, points, prediction`` for every game played.

    The model rows are written once and read for fitting and for prediction.
    """
    path = workspace.run_dir(features.sparkSession, "points_model")
    rows = workspace.materialize(model_rows(features), path)
    return fit_points_model(rows).transform(rows).select(*games.GAME, "split", "points", "prediction")


def points_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training players' games and predict points for every game played."""
    rows = games.read_table(spark, data_dir, games.GAMELOG_ROWS)
    return points_predictions(games.pregame_features(games.merge_games(rows)))
