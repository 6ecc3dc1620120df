"""Season splits: computed from the stored games, and a check of the published ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.functions import urls
from hoopframe.functions.clean import playing_seconds
from hoopframe.plans import requests
from hoopframe.plans.games import SEASON_GAMES_SQL, merge_games
from hoopframe.sources.tables import GAMELOG_ROWS, SPLITS_PAGES, read_table

CHECKED = ("G", "GS", "MP", "PTS")


def season_splits(games: DataFrame) -> DataFrame:
    """Games, starts, points and playing time of each player and season, by several splits.

    Games without points in digits were not played and are left out.  Each
    game counts once in every split, so all splits add up to ``Total``.
    """
    result = F.when(F.col("outcome").startswith("W"), "Win").when(F.col("outcome").startswith("L"), "Loss").otherwise("0")
    splits = {
        "Total": F.lit("All"),
        "Place": F.when(F.col("venue") == "@", "Road").otherwise("Home"),
        "Result": result,
        "Month": F.substring("game_date", 1, 7),
        "Opponent": F.coalesce("opp", F.lit("0")),
    }
    played = games.filter(F.col("pts").rlike(r"^[0-9]+\z")).select(
        "player", "season", F.col("pts").cast("bigint").alias("pts"), F.coalesce(playing_seconds("mp"), F.lit(0)).alias("seconds"),
        F.when(F.col("gs") == "1", 1).otherwise(0).alias("gs"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("split"), v.alias("value")) for k, v in splits.items()])).alias("s"),
    )
    sums = played.groupBy("player", "season", "s.split", "s.value").agg(
        F.count("*").alias("g"), F.sum("gs").alias("gs"), F.sum("pts").alias("pts"), F.sum("seconds").alias("seconds")
    )
    return sums.withColumn("pts_per_game", F.col("pts") / F.col("g"))


def season_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season splits of every player with stored games."""
    return season_splits(merge_games(read_table(spark, data_dir, GAMELOG_ROWS)))


def _number(row: Column, columns: Column, name: str) -> Column:
    """The whole number in a table row under ``name``, or under the name it has below a ``Totals`` header; else 0."""
    place = F.coalesce(*[F.nullif(F.array_position(columns, n), F.lit(0)) for n in (name, f"Totals_{name}")])
    text = F.replace(F.get(row, place.cast("int") - 1), F.lit(","), F.lit(""))
    return F.coalesce(F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.cast("bigint")), F.lit(0))


def check_totals(tables: DataFrame) -> DataFrame:
    """Whether the total row of each splits table is the sum of its Home and Road rows.

    ``tables`` has ``player, page_id, columns, rows``.  ``wrong`` names the
    columns that differ.  Both results are NULL for tables without a total row.
    """

    def first_row(label: str) -> Column:
        return F.get(F.filter("rows", lambda r: F.get(r, F.lit(1)) == label), F.lit(0))

    named = tables.select("player", "page_id", "columns", *[first_row(x).alias(x) for x in ("All", "Home", "Road")])
    total, home, road = ({c: _number(F.col(x), F.col("columns"), c) for c in CHECKED} for x in ("All", "Home", "Road"))
    wrong = F.concat_ws(",", *[F.when(total[c] != home[c] + road[c], c) for c in CHECKED])
    checked = named.select("player", "page_id", F.when(F.col("All").isNotNull(), wrong).alias("wrong"))
    return checked.select("player", "page_id", (F.col("wrong") == "").alias("adds_up"), "wrong")


def splits_totals_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check of the latest splits page of every requested player who has one."""
    return check_totals(requests.requested_tables(spark, data_dir, urls.SPLITS, pages=SPLITS_PAGES).filter("found"))


# Reference SQL over the stored table, for tests and cross-checks

SEASON_SPLITS_SQL = f"""
WITH g AS (
  SELECT *, regexp_extract(mp, '^([0-9]+):([0-9]+)$', ['m', 's']) AS t
  FROM ({SEASON_GAMES_SQL}) WHERE regexp_full_match(pts, '[0-9]+')),
s AS (
  SELECT *, 'Total' AS split, 'All' AS value FROM g
  UNION ALL SELECT *, 'Place', CASE WHEN venue = '@' THEN 'Road' ELSE 'Home' END FROM g
  UNION ALL SELECT *, 'Result', CASE WHEN outcome LIKE 'W%' THEN 'Win' WHEN outcome LIKE 'L%' THEN 'Loss' ELSE '0' END FROM g
  UNION ALL SELECT *, 'Month', substring(game_date, 1, 7) FROM g
  UNION ALL SELECT *, 'Opponent', COALESCE(opp, '0') FROM g)
SELECT player, season, split, value, count(*) AS g, count(*) FILTER (gs = '1') AS gs,
  CAST(sum(CAST(pts AS BIGINT)) AS BIGINT) AS pts,
  CAST(sum(COALESCE(TRY_CAST(t.m AS BIGINT) * 60 + TRY_CAST(t.s AS BIGINT), 0)) AS BIGINT) AS seconds,
  sum(CAST(pts AS BIGINT)) / count(*) AS pts_per_game
FROM s GROUP BY player, season, split, value
"""
