"""Jobs over the stored game-log rows: cleaning steps, windows, types and features.

The stored table holds one row per game-log table row, keyed by
``(feed_id, row_pos)``; a feed is one extracted table and ``row_pos`` its
page order.  Rows sharing that key are copies, so every job first projects
the columns it needs and then drops exact repeats with partial aggregation:
copies are removed in the task that read them, before any shuffle, so even a
feed delivered very many times never gathers its copies in one task.  Jobs
with per-table windows then hash-partition the distinct rows by ``feed_id``;
a feed is one page table of one player-season, so no window partition grows
beyond one table even when one player owns a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.functions import clean, types
from hoopframe.functions.columns import qcol
from hoopframe.operators import features
from hoopframe.sources.tables import GAMELOG_ROWS, read_table

KEYS = ("feed_id", "row_pos")
TABLE_KEYS = ("feed_id",)
ORDER = ("row_pos",)

# The sixteen text columns, one per game-log page header cell, in page order.
TEXT_COLUMNS = (
    "rk", "g", "game_date", "age", "tm", "venue", "opp", "outcome",
    "gs", "mp", "fg_pct", "orb", "stl", "blk", "pts", "plus_minus",
)

FEATURE_COLUMNS = ("feed_id", "player", "season", "row_idx", "game_date", "opp", "fg_pct", "pts", "Rest")


def distinct_rows(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """The projected game-log rows, each distinct row once."""
    return read_table(spark, data_dir, GAMELOG_ROWS).select(*columns).distinct()


def rows_by_table(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Projected distinct rows for the per-table windows (which partition them by table)."""
    return distinct_rows(spark, data_dir, columns)


# ----------------------------------------------------------------------------
# Operators on game-log DataFrames


def prepare_features(
    rows: DataFrame,
    excluded=clean.DEFAULT_EXCLUDED,
    drop=clean.STORED_DROP_COLUMNS,
    renames=clean.STORED_RENAMES,
    codes=features.TEAM_NUMBERS,
    strict: bool = True,
    keys=TABLE_KEYS,
    order_by=ORDER,
    status_column: str = "gs",
    date_column: str = "game_date",
    opponent_column: str = "opp",
    fill_columns=TEXT_COLUMNS,
) -> DataFrame:
    """The feature preparation of one or many game-log tables.

    In order: fill missing cells of ``fill_columns`` with 0 ('0' in text
    columns), drop excluded statuses, drop unused columns (then rename the
    result column if it survived), parse the date, take the rest days and
    dense row numbers in page order and encode the opponent.  Columns not
    named anywhere pass through.  The defaults name the stored game-log
    columns; page tables use ``GS``, ``Date`` and ``Opp``.
    """
    fill = [c for c in fill_columns if c in rows.columns]
    df = clean.fill_missing(rows, 0, subset=fill)
    if status_column in df.columns:
        df = clean.exclude_values(df, status_column, excluded)
    df = clean.drop_columns(df, drop)
    df = clean.rename_columns(df, renames)
    df = clean.parse_date(df, date_column, strict=strict)
    df = features.rest_days(df, date_column, keys, order_by)
    df = features.reindex_rows(df, keys, order_by)
    if opponent_column in df.columns:
        df = features.encode_category(df, opponent_column, codes)
    return df


# ----------------------------------------------------------------------------
# Jobs over the stored table


def fill_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing text cell becomes '0'; one row per distinct row."""
    rows = distinct_rows(spark, data_dir, KEYS + TEXT_COLUMNS)
    return clean.fill_missing(rows, 0, subset=TEXT_COLUMNS)


def exclude_values_job(spark: SparkSession, data_dir: str, excluded=clean.DEFAULT_EXCLUDED) -> DataFrame:
    """Rows whose gs is not one of the excluded statuses, with their key and gs."""
    return clean.exclude_values(distinct_rows(spark, data_dir, KEYS + ("gs",)), "gs", excluded)


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows without the twelve columns the feature job never uses."""
    rows = read_table(spark, data_dir, GAMELOG_ROWS)
    return clean.drop_columns(rows, clean.STORED_DROP_COLUMNS).distinct()


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows (key, opponent and result) with the result column renamed to W/L."""
    rows = distinct_rows(spark, data_dir, KEYS + ("opp", "outcome"))
    return clean.rename_columns(rows, clean.STORED_RENAMES)


def parse_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_date as a date; any value that is not a yyyy-MM-dd date fails the job."""
    return clean.parse_date(distinct_rows(spark, data_dir, KEYS + ("game_date",)), "game_date", strict=True)


def parse_date_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_date as a date, NULL where the text is not a valid yyyy-MM-dd date."""
    return clean.parse_date(distinct_rows(spark, data_dir, KEYS + ("game_date",)), "game_date", strict=False)


def fill_column_job(spark: SparkSession, data_dir: str, column: str = "fg_pct", value: str = "0") -> DataFrame:
    """One column with its NULLs filled by a constant."""
    return clean.fill_column(distinct_rows(spark, data_dir, KEYS + (column,)), column, value)


def encode_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent codes replaced by their fixed numbers; unknown codes stay."""
    return features.encode_category(distinct_rows(spark, data_dir, KEYS + ("opp",)), "opp")


def rest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since the previous row of the same table, in page order."""
    rows = rows_by_table(spark, data_dir, KEYS + ("game_date",))
    rows = clean.parse_date(rows, "game_date", strict=True)
    return features.rest_days(rows, "game_date", TABLE_KEYS, ORDER).select(*KEYS, "Rest")


def reindex_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based row numbers per table after dropping excluded statuses."""
    rows = clean.exclude_values(rows_by_table(spark, data_dir, KEYS + ("gs",)), "gs")
    return features.reindex_rows(rows, TABLE_KEYS, ORDER).select(*KEYS, "row_idx")


def game_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a DataFrame (not yet written)."""
    needed = ("feed_id", "player", "season", "row_pos", "game_date", "opp", "gs", "fg_pct", "pts")
    rows = rows_by_table(spark, data_dir, needed)
    return prepare_features(rows).select(*FEATURE_COLUMNS)


def game_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table of every stored game-log table and return it.

    The write is all-or-nothing: a bad date fails the job before any file is
    committed.
    """
    path = out_dir or workspace.run_dir(spark, "game_features")
    return workspace.materialize(game_features_frame(spark, data_dir), path)


def infer_column_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One type per text column over all stored rows."""
    rows = read_table(spark, data_dir, GAMELOG_ROWS).select(*TEXT_COLUMNS)
    return types.infer_column_types(rows, TEXT_COLUMNS)


def cast_inferred_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows with each text column cast to its inferred type.

    Inference is a separate aggregate action whose result (one short row per
    column) decides the output schema; the cast itself is a narrow map.
    """
    rows = read_table(spark, data_dir, GAMELOG_ROWS)
    chosen = types.collect_types(types.infer_column_types(rows.select(*TEXT_COLUMNS), TEXT_COLUMNS))
    return types.cast_columns(rows, chosen)


# ----------------------------------------------------------------------------
# Reference SQL over the stored table, for tests and cross-checks

_EXCLUDED_SQL = "('Inactive', 'Did Not Dress')"
_KEPT_SQL = f"(gs IS NULL OR gs NOT IN {_EXCLUDED_SQL})"
_OPP_CASE_SQL = (
    "CASE opp "
    + " ".join(f"WHEN '{code}' THEN '{n}'" for code, n in features.TEAM_NUMBERS.items())
    + " ELSE opp END"
)

FILLED_ROWS_SQL = (
    "SELECT DISTINCT feed_id, row_pos, "
    + ", ".join(f"COALESCE({c}, '0') AS {c}" for c in TEXT_COLUMNS)
    + " FROM gamelog_rows"
)

KEPT_STATUS_ROWS_SQL = f"SELECT DISTINCT feed_id, row_pos, gs FROM gamelog_rows WHERE {_KEPT_SQL}"

NARROW_ROWS_SQL = (
    "SELECT DISTINCT feed_id, player, season, row_pos, fetched_at, game_date, opp, fg_pct, pts FROM gamelog_rows"
)

RENAMED_RESULT_SQL = 'SELECT DISTINCT feed_id, row_pos, opp, outcome AS "W/L" FROM gamelog_rows'

PARSED_DATES_SQL = "SELECT DISTINCT feed_id, row_pos, CAST(game_date AS DATE) AS game_date FROM gamelog_rows"

LENIENT_DATES_SQL = (
    "SELECT DISTINCT feed_id, row_pos, "
    "CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(game_date AS DATE) END "
    "AS game_date FROM gamelog_rows"
)

FILLED_FG_PCT_SQL = "SELECT DISTINCT feed_id, row_pos, COALESCE(fg_pct, '0') AS fg_pct FROM gamelog_rows"

ENCODED_OPPONENTS_SQL = f"SELECT DISTINCT feed_id, row_pos, {_OPP_CASE_SQL} AS opp FROM gamelog_rows"

REST_DAYS_SQL = """
WITH r AS (SELECT DISTINCT feed_id, row_pos, CAST(game_date AS DATE) AS d FROM gamelog_rows)
SELECT feed_id, row_pos,
       CAST(COALESCE(date_diff('day', LAG(d) OVER (PARTITION BY feed_id ORDER BY row_pos), d), 0) AS DOUBLE) AS Rest
FROM r
"""

ROW_INDEX_SQL = f"""
WITH r AS (SELECT DISTINCT feed_id, row_pos, gs FROM gamelog_rows WHERE {_KEPT_SQL})
SELECT feed_id, row_pos, CAST(ROW_NUMBER() OVER (PARTITION BY feed_id ORDER BY row_pos) - 1 AS BIGINT) AS row_idx
FROM r
"""

GAME_FEATURES_SQL = f"""
WITH r AS (
  SELECT DISTINCT feed_id, player, season, row_pos, COALESCE(game_date, '0') AS game_date,
         COALESCE(opp, '0') AS opp, COALESCE(gs, '0') AS gs, COALESCE(fg_pct, '0') AS fg_pct,
         COALESCE(pts, '0') AS pts
  FROM gamelog_rows),
k AS (SELECT *, CAST(game_date AS DATE) AS d FROM r WHERE gs NOT IN {_EXCLUDED_SQL})
SELECT feed_id, player, season,
       CAST(ROW_NUMBER() OVER w - 1 AS BIGINT) AS row_idx,
       d AS game_date, {_OPP_CASE_SQL} AS opp, fg_pct, pts,
       CAST(COALESCE(date_diff('day', LAG(d) OVER w, d), 0) AS DOUBLE) AS Rest
FROM k WINDOW w AS (PARTITION BY feed_id ORDER BY row_pos)
"""

_MISSING_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in types.MISSING_TOKENS)

COLUMN_TYPES_SQL = f"""
WITH cells AS (
  SELECT * FROM (SELECT {", ".join(TEXT_COLUMNS)} FROM gamelog_rows)
  UNPIVOT INCLUDE NULLS (cell FOR "column" IN ({", ".join(TEXT_COLUMNS)}))),
c AS (SELECT "column", (cell IS NULL OR cell IN ({_MISSING_SQL})) AS missing, replace(cell, ',', '') AS v FROM cells)
SELECT "column",
  CASE WHEN count(*) FILTER (WHERE NOT missing) = 0 THEN 'double'
       WHEN bool_and(missing OR regexp_full_match(v, '[+-]?[0-9]+')) THEN 'bigint'
       WHEN bool_and(missing OR regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
       WHEN bool_and(missing OR v IN ('True', 'False')) THEN 'boolean'
       ELSE 'string' END AS type,
  count(*) FILTER (WHERE missing) AS n_missing
FROM c GROUP BY "column"
"""


def _typed_cell_sql(column: str, type_name: str) -> str:
    text = f"CASE WHEN {column} IS NULL OR {column} IN ({_MISSING_SQL}) THEN NULL ELSE replace({column}, ',', '') END"
    return f"CAST({text} AS BIGINT)" if type_name == "bigint" else text


# On the stored tables inference gives rk and g whole numbers and every other column text.
STORED_COLUMN_TYPES = {c: ("bigint" if c in ("rk", "g") else "string") for c in TEXT_COLUMNS}

TYPED_ROWS_SQL = (
    "SELECT feed_id, player, season, row_pos, fetched_at, "
    + ", ".join(f"{_typed_cell_sql(c, STORED_COLUMN_TYPES[c])} AS {c}" for c in TEXT_COLUMNS)
    + " FROM gamelog_rows"
)
