"""Registry shards: decoding, the winning entry, conflicts and name lookup."""

import datetime as dt

from hoopframe.plans import requests
from hoopframe.sources import registry

T0 = dt.datetime(2025, 1, 1)

# Made-up registry shards.  Shard 3 is truncated, shard 4 holds a number,
# shard 5 is a list, shard 6 breaks lines and escapes a non-ASCII name.
SHARDS = [
    (1, T0, '{"Ada Example": "https://example.com/p/old.html", "Zo\\u00eb Sample": "https://example.com/p/zoe.html", "Ada Example": "https://example.com/p/ada.html"}'),
    (2, T0 - dt.timedelta(days=1), '{"Ada Example": "https://example.com/p/older.html", "": "https://example.com/p/blank.html"}'),
    (3, T0, '{"Cut Short": "https://example.com/p/cut.ht'),
    (4, T0, '{"Num Ber": 7}'),
    (5, T0, '["not", "an", "object"]'),
    (6, T0 - dt.timedelta(days=2), '{\n"Short Url": "abc",\n"Empty Url": "",\n"Zoe\\u0308 Sample": "https://example.com/p/zoe2.html"\n}'),
]


def write_shards(spark, table_dir, shards=SHARDS):
    docs = spark.createDataFrame(shards, "doc_id long, written_at timestamp, body string")
    return table_dir(spark, {"registry_docs": docs})


def test_decode_keeps_order_and_repeats():
    assert registry.decode_registry_body('{"a": "1", "b": "2", "a": "3"}') == [
        {"player": "a", "url": "1"}, {"player": "b", "url": "2"}, {"player": "a", "url": "3"},
    ]
    assert registry.decode_registry_body('{"a": 1}') is None
    assert registry.decode_registry_body('{"a": "1"') is None
    assert registry.decode_registry_body("[]") is None
    assert registry.decode_registry_body("{}") == []


def test_scan_flags_invalid_bodies(spark, table_dir):
    d = write_shards(spark, table_dir)
    rows = {(r["doc_id"], r["entry_pos"]): (r["player"], r["url"], r["valid"]) for r in registry.registry_scan_job(spark, d).collect()}
    assert rows[(1, 2)] == ("Ada Example", "https://example.com/p/ada.html", True)
    assert rows[(1, 1)][0] == "Zoë Sample"
    for bad in (3, 4, 5):
        assert rows[(bad, -1)] == (None, None, False)
    assert len(rows) == 3 + 2 + 3 + 3


def test_build_picks_latest_doc_then_last_entry(spark, table_dir, tmp_path):
    d = write_shards(spark, table_dir)
    reg = {r["player"]: (r["url"], r["doc_id"]) for r in registry.registry_build_job(spark, d, str(tmp_path / "out")).collect()}
    assert reg["Ada Example"] == ("https://example.com/p/ada.html", 1)
    assert reg[""] == ("https://example.com/p/blank.html", 2)
    assert reg["Empty Url"] == ("", 6)
    assert "Zoë Sample" in reg and "Zoë Sample" in reg
    assert set(reg) == {"Ada Example", "Zoë Sample", "", "Short Url", "Empty Url", "Zoë Sample"}
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted(r["doc_id"] for r in quarantine.collect()) == [3, 4, 5]


def test_tie_on_written_at_goes_to_larger_doc_id(spark, table_dir):
    d = write_shards(spark, table_dir, [(8, T0, '{"A": "u8"}'), (9, T0, '{"A": "u9"}'), (7, T0, '{"A": "u7"}')])
    assert [r["url"] for r in registry.registry_frame(spark, d).collect()] == ["u9"]


def test_conflicts(spark, table_dir):
    d = write_shards(spark, table_dir)
    got = {r["player"]: (r["n_urls"], r["n_entries"], r["winning_url"]) for r in registry.registry_conflicts_job(spark, d).collect()}
    assert got == {"Ada Example": (3, 3, "https://example.com/p/ada.html")}


def test_lookup_is_exact(spark, table_dir):
    d = write_shards(spark, table_dir)
    # Made-up lookups: exact, wrong case, decomposed accent, unknown, empty, NULL and a repeat.
    lookups = spark.createDataFrame(
        [(1, T0, "Ada Example"), (2, T0, "ada example"), (3, T0, "Zoë Sample"), (4, T0, "Nobody"),
         (5, T0, ""), (6, T0, None), (1, T0, "Ada Example"), (7, T0, "Ada Example")],
        "lookup_id long, requested_at timestamp, player_name string",
    )
    lookups.write.parquet(f"{d}/lookups.parquet")
    got = {r["player_name"]: (r["url"], r["found"]) for r in requests.registry_lookup_job(spark, d).collect()}
    assert got["Ada Example"] == ("https://example.com/p/ada.html", True)
    assert got["ada example"] == (requests.NOT_FOUND, False)
    assert got["Zoë Sample"] == ("https://example.com/p/zoe2.html", True)
    assert got[None] == (requests.NOT_FOUND, False)
    assert got[""] == ("https://example.com/p/blank.html", True)
    resolved = {r["player_name"]: r for r in requests.resolution_frame(spark, d).collect()}
    assert None not in resolved
    ada = resolved["Ada Example"]
    assert ada["n_lookups"] == 2
    assert ada["gamelog_url"] == "https://example.com/p/ada/gamelog/2025"
    assert ada["splits_url"] == "https://example.com/p/ada/splits/2024"
    assert resolved["Nobody"]["gamelog_url"] is None and resolved["Nobody"]["url"] == requests.NOT_FOUND


def test_url_stem_and_page_urls(spark, table_dir):
    d = write_shards(spark, table_dir)
    stems = {r["player"]: r["stem"] for r in requests.url_stem_job(spark, d).collect()}
    assert stems["Short Url"] == "" and stems["Empty Url"] == "" and stems["Zoë Sample"] == "https://example.com/p/zoe"
    urls = {(r["player"], r["kind"], r["season"]): r["page_url"] for r in requests.page_urls_job(spark, d, (2024, 2025), (2024,)).collect()}
    assert urls[("Short Url", "gamelog", 2024)] == "/gamelog/2024"
    assert urls[("Ada Example", "splits", 2024)] == "https://example.com/p/ada/splits/2024"
    assert len(urls) == 6 * 3
