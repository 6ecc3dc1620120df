"""Feature preparation on a hand-built two-player game log, and its variants."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoopframe.functions import clean
from hoopframe.plans import gamelog

PAGE_COLUMNS = "player string, season int, row_pos long, Date string, Opp string, GS string, `FG%` string, PTS string"

# Made-up games of two made-up players.
GAMES = [
    ("Ada Example", 2025, 0, "2024-10-23", "POR", "1", ".400", "17"),
    ("Ada Example", 2025, 1, "2024-10-24", "UTA", "1", ".500", "20"),
    ("Ada Example", 2025, 2, "2024-10-27", "LAC", "Inactive", "Inactive", "Inactive"),
    ("Ada Example", 2025, 3, "2024-10-29", "NOP", "Did Not Dress", "Did Not Dress", "Did Not Dress"),
    ("Ada Example", 2025, 4, "2024-11-04", "WAS", "0", None, "0"),
    ("Ada Example", 2025, 5, "2024-11-06", "BOS", "Did Not Play", "Did Not Play", "Did Not Play"),
    ("Ada Example", 2025, 6, "2024-11-08", "XXX", None, ".250", "12"),
    ("Zoë Sample", 2025, 0, "2025-01-02", "ATL", "1", ".600", "30"),
    ("Zoë Sample", 2025, 1, "2024-12-30", None, "1", ".300", "9"),
    ("Zoë Sample", 2025, 2, "2024-12-30", "GSW", "1", "1.000", "2"),
]

EXPECTED = [
    ("Ada Example", 0, "2024-10-23", "25", ".400", "17", 0.0),
    ("Ada Example", 1, "2024-10-24", "29", ".500", "20", 1.0),
    ("Ada Example", 2, "2024-11-04", "30", "0", "0", 11.0),
    ("Ada Example", 3, "2024-11-06", "2", "Did Not Play", "Did Not Play", 2.0),
    ("Ada Example", 4, "2024-11-08", "XXX", ".250", "12", 2.0),
    ("Zoë Sample", 0, "2025-01-02", "1", ".600", "30", 0.0),
    ("Zoë Sample", 1, "2024-12-30", "0", ".300", "9", -3.0),
    ("Zoë Sample", 2, "2024-12-30", "10", "1.000", "2", 0.0),
]


def prepare_page_table(df, **kw):
    return gamelog.prepare_features(
        df,
        drop=kw.pop("drop", clean.PAGE_DROP_COLUMNS),
        renames=clean.PAGE_RENAMES,
        keys=("player", "season"),
        order_by=("row_pos",),
        status_column="GS",
        date_column="Date",
        opponent_column="Opp",
        fill_columns=[c for c in df.columns if c not in ("player", "season", "row_pos")],
        **kw,
    )


def collect(df):
    rows = df.select("player", "row_idx", F.date_format("Date", "yyyy-MM-dd"), "Opp", "`FG%`", "PTS", "Rest").collect()
    return sorted(tuple(r) for r in rows)


def test_feature_fixture(spark):
    out = prepare_page_table(spark.createDataFrame(GAMES, PAGE_COLUMNS))
    assert out.columns == ["player", "season", "row_pos", "Date", "Opp", "FG%", "PTS", "Rest", "row_idx"]
    assert dict(out.dtypes)["Date"] == "date" and dict(out.dtypes)["Rest"] == "double"
    assert dict(out.dtypes)["row_idx"] == "bigint"
    assert collect(out) == sorted(EXPECTED)


def test_rows_are_independent_of_partitioning(spark):
    df = spark.createDataFrame(GAMES, PAGE_COLUMNS)
    a = collect(prepare_page_table(df.repartition(5)))
    b = collect(prepare_page_table(df.coalesce(1)))
    assert a == b == sorted(EXPECTED)


def test_rest_sums_to_last_minus_first(spark):
    out = prepare_page_table(spark.createDataFrame(GAMES, PAGE_COLUMNS))
    sums = {r["player"]: r["s"] for r in out.groupBy("player").agg(F.sum("Rest").alias("s")).collect()}
    assert sums == {"Ada Example": 16.0, "Zoë Sample": -3.0}


def test_numeric_status_column_filters_nothing(spark):
    df = spark.createDataFrame([("a", 1, 0, "2024-01-01", 1), ("a", 1, 1, "2024-01-03", 0)], "player string, season int, row_pos long, Date string, GS long")
    out = prepare_page_table(df, drop=())
    assert out.count() == 2


def test_lowercase_g_survives_drop_of_g(spark):
    df = spark.createDataFrame([(1, "x", "y")], "G long, g string, `MP.1` string")
    assert clean.drop_columns(df, clean.PAGE_DROP_COLUMNS).columns == ["g", "MP.1"]


def test_result_column_renamed_only_when_kept(spark):
    df = spark.createDataFrame([("W (+5)", "1")], "`Unnamed: 7` string, GS string")
    assert "W/L" not in clean.rename_columns(clean.drop_columns(df, clean.PAGE_DROP_COLUMNS), clean.PAGE_RENAMES).columns
    kept = [c for c in clean.PAGE_DROP_COLUMNS if c != "Unnamed: 7"]
    assert clean.rename_columns(clean.drop_columns(df, kept), clean.PAGE_RENAMES).columns == ["W/L"]


def test_all_rows_excluded_keeps_schema(spark):
    df = spark.createDataFrame([("a", 1, 0, "2024-01-01", "Inactive")], "player string, season int, row_pos long, Date string, GS string")
    out = prepare_page_table(df)
    assert out.count() == 0 and "Rest" in out.columns and "row_idx" in out.columns


def test_exclude_values_keeps_null_and_other_statuses(spark):
    df = spark.createDataFrame([("Inactive",), ("Did Not Dress",), ("inactive",), (None,), ("Did Not Play",), ("0",)], "gs string")
    assert [r["gs"] for r in clean.exclude_values(df, "gs").collect()] == ["inactive", None, "Did Not Play", "0"]


def test_fill_missing_by_type(spark):
    df = spark.createDataFrame([(None, None, None, None)], "a string, b long, c double, d date")
    row = clean.fill_missing(df, 0).collect()[0]
    assert (row["a"], row["b"], row["c"], row["d"]) == ("0", 0, 0.0, None)
