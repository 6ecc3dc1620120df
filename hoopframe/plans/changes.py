"""What each new fetch of a game log changed, and the versions a game went through.

The tables of a player's season follow each other in time.  Each is compared
with the one before it, game by game: a game's rows in two successive tables
meet by table and date, so no player or season gathers in one task however
often it was fetched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.operators.ordered import neighbours
from hoopframe.plans.games import GAME, GAME_TEXTS
from hoopframe.sources.tables import GAMELOG_ROWS, read_table

#: The running numbers rk and g say nothing about a game: they shift when another one is inserted.
COMPARED = ("game_date", *[c for c in GAME_TEXTS if c not in ("rk", "g")])
TABLE = ("player", "season", "feed_id", "fetched_at")


def compare_tables(rows: DataFrame) -> DataFrame:
    """One row for each game in which a table differs from the one before it, the first table from an empty one.

    ``player, season, feed_id, fetched_at, game_date`` name the later table and
    the game, ``change`` is ``inserted``, ``removed`` or ``corrected``, and
    ``old`` and ``new`` hold the compared cells; NULL where a table lacks the
    game.  Tables fetched at the same time follow each other by ``feed_id``.  If
    a table lists a date twice, its last row counts.  Repeated rows change nothing.
    """
    last = F.max(F.struct("row_pos", "player", "season", "fetched_at", *GAME_TEXTS)).alias("r")
    games = rows.groupBy("feed_id", "game_date").agg(last)
    games = games.select(
        "feed_id", "game_date", "r.player", "r.season", "r.fetched_at",
        F.struct("game_date", *[F.col(f"r.{c}") for c in COMPARED if c != "game_date"]).alias("cells"),
    )
    tables = rows.select(*TABLE).distinct()
    followed = neighbours(tables, ["player", "season"], "fetched_at", ["fetched_at", "feed_id"], ["feed_id", "fetched_at"], back=-1)
    followed = followed.filter("neighbour is not null and feed_id is not null").select(F.col("feed_id").alias("of_feed"), F.col("neighbour").alias("next"))
    # A plain equality would filter the games on this side only, and Spark would read and shuffle them once for each side.
    before = games.join(followed, F.col("feed_id").eqNullSafe(F.col("of_feed"))).select(
        F.col("next.feed_id").alias("b_feed"), F.col("next.fetched_at").alias("b_time"), F.col("game_date").alias("b_date"),
        F.col("player").alias("b_player"), F.col("season").alias("b_season"), F.col("cells").alias("old"),
    )
    both = before.join(games, (F.col("b_feed") == F.col("feed_id")) & (F.col("b_date") == F.col("game_date")), "full_outer")
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("cells").isNull(), "removed").otherwise("corrected")
    return both.filter(~F.col("old").eqNullSafe(F.col("cells"))).select(
        F.coalesce("player", "b_player").alias("player"), F.coalesce("season", "b_season").alias("season"),
        F.coalesce("feed_id", "b_feed").alias("feed_id"), F.coalesce("fetched_at", "b_time").alias("fetched_at"),
        F.coalesce("game_date", "b_date").alias("game_date"), change.alias("change"), "old", F.col("cells").alias("new"),
    )


def change_log(compared: DataFrame) -> DataFrame:
    """One row for each cell that differs: its column and its text before and after."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in COMPARED])
    changed = F.filter(cells, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return compared.select(
        "player", "season", "feed_id", "game_date", "fetched_at", "change", F.explode(changed).alias("cell")
    ).select("player", "season", "feed_id", "game_date", "cell.column", "fetched_at", "change", "cell.old_value", "cell.new_value")


def games_as_of(log: DataFrame, moment: datetime) -> DataFrame:
    """The game tables as they were at a moment, rebuilt from the change log: ``player, season`` and the compared columns."""
    known = log.filter(F.col("fetched_at") <= F.lit(moment)).withColumnRenamed("game_date", "of_date")
    latest = F.max_by("new_value", F.struct("fetched_at", "feed_id"))
    games = known.groupBy("player", "season", "of_date").pivot("column", list(COMPARED)).agg(latest)
    return games.filter("game_date is not null").drop("of_date")


def game_versions(compared: DataFrame) -> DataFrame:
    """Every version of every game with the time it was published: from ``valid_from`` until before ``valid_to``.

    ``valid_to`` is NULL for versions that still stand.  A version replaced by
    one fetched at the same moment was never valid and is left out.
    """
    game = Window.partitionBy(*GAME).orderBy("fetched_at", "feed_id")
    versions = compared.withColumn("valid_to", F.lead("fetched_at").over(game)).filter("new is not null")
    return versions.filter("valid_to is null or valid_to > fetched_at").select(
        "player", "season", "new.*", "feed_id", F.col("fetched_at").alias("valid_from"), "valid_to"
    )


def page_change_log_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the log of all changes to the stored game-log tables."""
    path = out_dir or workspace.run_dir(spark, "page_change_log")
    return workspace.materialize(change_log(compare_tables(read_table(spark, data_dir, GAMELOG_ROWS))), path)


def game_versions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the versions of all stored games, from which any past state of a season can be read."""
    path = out_dir or workspace.run_dir(spark, "game_versions")
    return workspace.materialize(game_versions(compare_tables(read_table(spark, data_dir, GAMELOG_ROWS))), path)


# Reference SQL over the stored table, for tests and cross-checks

_COMPARED_SQL = f"""
r AS (SELECT DISTINCT * FROM gamelog_rows
      QUALIFY row_number() OVER (PARTITION BY feed_id, game_date ORDER BY row_pos DESC) = 1),
t AS (SELECT *, lag(feed_id) OVER (PARTITION BY player, season ORDER BY fetched_at, feed_id) AS before_id
      FROM (SELECT DISTINCT {", ".join(TABLE)} FROM r)),
o AS (SELECT t.feed_id AS at_id, t.fetched_at AS at_time, r.* FROM t JOIN r ON r.feed_id = t.before_id),
j AS (SELECT o, n, COALESCE(n.player, o.player) AS player, COALESCE(n.season, o.season) AS season,
        COALESCE(n.feed_id, o.at_id) AS feed_id, COALESCE(n.game_date, o.game_date) AS game_date,
        COALESCE(n.fetched_at, o.at_time) AS fetched_at,
        CASE WHEN o.feed_id IS NULL THEN 'inserted' WHEN n.feed_id IS NULL THEN 'removed' ELSE 'corrected' END AS change
      FROM o FULL JOIN r AS n ON n.feed_id = o.at_id AND n.game_date = o.game_date)
"""

PAGE_CHANGES_SQL = f"WITH {_COMPARED_SQL}" + " UNION ALL ".join(
    f"""
SELECT player, season, feed_id, game_date, '{c}' AS "column", fetched_at, change, o.{c} AS old_value, n.{c} AS new_value
FROM j WHERE o.{c} IS DISTINCT FROM n.{c}"""
    for c in COMPARED
)

GAME_VERSIONS_SQL = f"""
WITH {_COMPARED_SQL},
v AS (SELECT *, lead(fetched_at) OVER (PARTITION BY player, season, game_date ORDER BY fetched_at, feed_id) AS valid_to
      FROM j WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in COMPARED)})
SELECT player, season, {", ".join(f"n.{c} AS {c}" for c in COMPARED)}, feed_id, fetched_at AS valid_from, valid_to
FROM v WHERE n.feed_id IS NOT NULL AND (valid_to IS NULL OR valid_to > fetched_at)
"""
