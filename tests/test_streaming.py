"""The streaming jobs equal their batch jobs, across several batches, re-deliveries and a restart."""

import datetime as dt
import os

from hoopframe.plans import gamelog, requests
from hoopframe.sources import registry
from hoopframe.streaming import features as stream_features
from hoopframe.streaming import lookups as stream_lookups
from hoopframe.streaming.source import table_stream

T0 = dt.datetime(2025, 3, 1)
ROW_SCHEMA = (
    "feed_id long, row_pos long, player string, season int, fetched_at timestamp, "
    + ", ".join(f"{c} string" for c in gamelog.TEXT_COLUMNS)
)


def game(feed, pos, date, opp="BOS", gs="1", pts="10"):
    cells = {c: None for c in gamelog.TEXT_COLUMNS}
    cells.update(rk=str(pos + 1), game_date=date, opp=opp, gs=gs, pts=pts, fg_pct=".500")
    return (feed, pos, f"player{feed % 2}", 2025, T0) + tuple(cells[c] for c in gamelog.TEXT_COLUMNS)


def append_file(spark, folder, rows):
    spark.createDataFrame(rows, ROW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_incremental_features_match_batch(spark, tmp_path):
    data = str(tmp_path / "data")
    table = f"{data}/gamelog_rows.parquet"
    base = str(tmp_path / "job")
    # Feed 1 arrives over two files; the second file re-delivers one row.
    append_file(spark, table, [game(1, 0, "2024-10-01"), game(1, 1, "2024-10-03", gs="Inactive")])
    append_file(spark, table, [game(1, 1, "2024-10-03", gs="Inactive"), game(1, 2, "2024-10-06", opp="SEA"), game(2, 0, "2024-11-01")])
    stream = table_stream(spark, data, "gamelog_rows", max_files_per_trigger=1)
    query = stream_features.game_features_incremental(stream, base)
    assert len(query.recentProgress) >= 2
    assert os.path.isdir(f"{base}/checkpoint")
    columns = list(gamelog.FEATURE_COLUMNS)
    first = sorted_rows(stream_features.latest_versions(spark, f"{base}/versions"), columns)
    assert first == sorted_rows(gamelog.game_features_frame(spark, data), columns)

    # After a stop, more rows of feed 2 and a full re-delivery of feed 1 arrive.
    append_file(spark, table, [game(2, 1, "2024-11-02"), game(1, 0, "2024-10-01"), game(1, 2, "2024-10-06", opp="SEA")])
    stream = table_stream(spark, data, "gamelog_rows", max_files_per_trigger=1)
    stream_features.game_features_incremental(stream, base)
    final = stream_features.latest_versions(spark, f"{base}/versions")
    assert sorted_rows(final, columns) == sorted_rows(gamelog.game_features_frame(spark, data), columns)
    assert final.count() == 4 and final.select("feed_id", "row_idx").distinct().count() == final.count()


def test_redelivered_rows_with_missing_cells_count_once(spark, tmp_path):
    data = str(tmp_path / "data")
    table = f"{data}/gamelog_rows.parquet"
    bare = game(1, 0, "2024-10-01", opp=None, gs=None, pts=None)
    nameless = (None, 3, None, None) + game(1, 3, "2024-10-05")[4:]
    append_file(spark, table, [bare, bare, nameless])
    append_file(spark, table, [nameless, bare, game(1, 1, "2024-10-04", pts="")])
    stream = table_stream(spark, data, "gamelog_rows", max_files_per_trigger=1)
    stream_features.game_features_incremental(stream, str(tmp_path / "job"))
    versions = spark.read.parquet(str(tmp_path / "job/versions"))
    got = versions.filter("batch_id = 1").select("feed_id", "row_idx", "player", "season", "opp", "pts", "Rest").collect()
    assert sorted(map(tuple, got), key=repr) == [
        (1, 0, "player1", 2025, "0", "0", 0.0), (1, 1, "player1", 2025, "2", "", 3.0), (None, 0, None, None, "2", "10", 0.0),
    ]


def test_missing_seasons_do_not_change_the_other_rows_of_a_feed(spark, tmp_path):
    data = str(tmp_path / "data")
    table = f"{data}/gamelog_rows.parquet"
    first, second = game(1, 0, "2024-10-01"), game(1, 1, "2024-10-03")
    second = (*second[:3], None, *second[4:])
    append_file(spark, table, [first, second])
    append_file(spark, table, [first])
    stream = table_stream(spark, data, "gamelog_rows", max_files_per_trigger=1)
    stream_features.game_features_incremental(stream, str(tmp_path / "job"))
    final = stream_features.latest_versions(spark, str(tmp_path / "job/versions")).collect()
    assert sorted(final, key=repr) == sorted(gamelog.game_features_frame(spark, data).collect(), key=repr)


def test_stream_resolution_matches_batch(spark, tmp_path):
    data = str(tmp_path / "data")
    spark.createDataFrame(
        [(1, T0, '{"ada": "https://example.com/p/ada.html", "bea": "https://example.com/p/bea.html"}')],
        "doc_id long, written_at timestamp, body string",
    ).write.parquet(f"{data}/registry_docs.parquet")
    table = f"{data}/lookups.parquet"
    schema = "lookup_id long, requested_at timestamp, player_name string"
    # Made-up lookups; id 2 is re-delivered in a later file, and one name is NULL.
    spark.createDataFrame([(1, T0, "ada"), (2, T0, "bea"), (3, T0, None)], schema).coalesce(1).write.mode("append").parquet(table)
    spark.createDataFrame([(2, T0, "bea"), (4, T0, "ada"), (5, T0, "zed")], schema).coalesce(1).write.mode("append").parquet(table)
    base = str(tmp_path / "job")
    stream_lookups.lookup_stream_resolution(table_stream(spark, data, "lookups", max_files_per_trigger=1), base)
    spark.createDataFrame([(1, T0, "ada"), (6, T0, "bea")], schema).coalesce(1).write.mode("append").parquet(table)
    stream_lookups.lookup_stream_resolution(table_stream(spark, data, "lookups", max_files_per_trigger=1), base)
    reg = registry.registry_frame(spark, data)
    columns = list(stream_lookups.RESOLVED_COLUMNS)
    streamed = sorted_rows(stream_lookups.resolved_counts(spark, f"{base}/counts", reg), columns)
    batch = sorted_rows(requests.resolution_frame(spark, data), columns)
    assert streamed == batch
    assert {r[0]: r[-1] for r in streamed} == {"ada": 2, "bea": 2, "zed": 1}
