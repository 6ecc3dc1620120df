"""One record per game, and what was known before it.

Every fetch of a season's game-log table repeats the earlier games.  Merging
the tables leaves each game once, in its latest version; from these records
come the inputs of models that predict a game, none of which looks at that
game or a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.functions import clean
from hoopframe.operators import features
from hoopframe.plans.gamelog import TEXT_COLUMNS
from hoopframe.sources.tables import GAMELOG_ROWS, read_table

GAME = ("player", "season", "game_date")
GAME_TEXTS = tuple(c for c in TEXT_COLUMNS if c != "game_date")


def merge_games(rows: DataFrame) -> DataFrame:
    """The latest row of each player, season and game date, with the history of the game.

    The latest ``fetched_at`` wins, then the greatest ``feed_id`` and
    ``row_pos``.  ``n_versions`` above 1 says that the game was corrected.
    Repeated rows change nothing.
    """
    # As structs, games with a missing player, season or date meet in the join, too.
    rows = rows.select("feed_id", "fetched_at", "row_pos", F.struct(*GAME).alias("game"), F.struct(*GAME_TEXTS).alias("texts"))
    merged = rows.groupBy("game").agg(
        F.max(F.struct("fetched_at", "feed_id", "row_pos", "texts")).alias("n"),
        F.min("fetched_at").alias("first_seen"),
        F.count_distinct("texts").alias("n_versions"),
    )
    # Counted apart: with two distinct counts in one aggregate, Spark sorts every row three times.
    feeds = rows.groupBy("game").agg(F.count_distinct("feed_id").alias("n_feeds"))
    # Each game has its feeds; a left join is left out of plans that don't use their number.
    return merged.join(feeds, "game", "left").select(
        "game.*", "n.feed_id", *[f"n.texts.{c}" for c in GAME_TEXTS], "first_seen", "n_feeds", "n_versions"
    )


def pregame_features(games: DataFrame) -> DataFrame:
    """For each game played its points and what was known before it.

    ``Rest`` counts the days since the player's previous game of the season
    that was not missed as inactive.  ``pts_before`` is the mean of the
    player's earlier points of the season, ``opp_before`` that of all players
    against the same opponent on earlier dates.  A date that is none fails.
    """
    taken = clean.parse_date(clean.exclude_values(games, "gs"), "game_date")
    taken = features.encode_category(taken.withColumn("opp", F.coalesce("opp", F.lit("0"))), "opp")
    rows = taken.select(
        "player", "season", "game_date", "opp",
        F.coalesce(F.col("venue") != "@", F.lit(True)).alias("home"),
        F.when(F.col("pts").rlike(r"^[0-9]+\z"), F.col("pts").cast("bigint")).alias("pts"),
    )
    # Merged seasons hold a game a day at most, so a window is small whoever the player is.
    season = Window.partitionBy("player", "season").orderBy("game_date")
    rows = rows.withColumns(
        {
            "Rest": F.coalesce(F.date_diff("game_date", F.lag("game_date").over(season)), F.lit(0)).cast("double"),
            "pts_before": F.avg("pts").over(season.rowsBetween(Window.unboundedPreceding, -1)),
        }
    ).filter(F.col("pts").isNotNull())
    # Summed by day first: the window then has a row a day for each opponent.
    days = rows.groupBy("season", "opp", "game_date").agg(F.sum("pts").alias("total"), F.count("*").alias("n"))
    earlier = Window.partitionBy("season", "opp").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("season").alias("_season"), F.col("opp").alias("_opp"), F.col("game_date").alias("_date"),
        (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("opp_before"),
    )
    same_day = F.col("season").eqNullSafe(F.col("_season")) & (F.col("opp") == F.col("_opp")) & F.col("game_date").eqNullSafe(F.col("_date"))
    return rows.join(days, same_day, "left").select(
        *GAME, "opp", "home", "Rest", "pts_before", "opp_before", "pts"
    )


def season_games_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the merged game table."""
    path = out_dir or workspace.run_dir(spark, "season_games")
    return workspace.materialize(merge_games(read_table(spark, data_dir, GAMELOG_ROWS)), path)


def pregame_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the table of features known before each game."""
    path = out_dir or workspace.run_dir(spark, "pregame_features")
    return workspace.materialize(pregame_features(merge_games(read_table(spark, data_dir, GAMELOG_ROWS))), path)


# Reference SQL over the stored table, for tests and cross-checks

_TEXTS = ", ".join(GAME_TEXTS)

SEASON_GAMES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM gamelog_rows),
h AS (SELECT player, season, game_date, min(fetched_at) AS first_seen, count(DISTINCT feed_id) AS n_feeds,
             count(DISTINCT row({_TEXTS})) AS n_versions
      FROM r GROUP BY player, season, game_date),
w AS (SELECT * FROM r QUALIFY row_number() OVER (
        PARTITION BY player, season, game_date ORDER BY fetched_at DESC, feed_id DESC, row_pos DESC) = 1)
SELECT w.player, w.season, w.game_date, w.feed_id, {", ".join("w." + c for c in GAME_TEXTS)}, h.first_seen, h.n_feeds, h.n_versions
FROM w JOIN h ON w.player = h.player AND w.season = h.season AND w.game_date = h.game_date
"""
