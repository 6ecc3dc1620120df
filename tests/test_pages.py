"""Jobs over a small made-up fetch history: filters, snapshots, extraction and triage."""

import datetime as dt

import pytest

from hoopframe.plans import requests

T0 = dt.datetime(2025, 3, 1)
BASE = "https://stats.example.test/players/a"

HEADER = "<tr><th>Rk</th><th>G</th><th>Date</th><th></th><th>Opp</th><th>GS</th><th>PTS</th></tr>"


def gamelog_html(rows, comment=False, decoy=True):
    body = ""
    for i, r in enumerate(rows):
        body += "<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>"
        if i == 1:
            body += '<tr class="thead partial">' + HEADER[4:]
    table = f'<table id="pgl_basic"><thead>{HEADER}</thead><tbody>{body}</tbody></table>'
    if comment:
        table = f"<!-- {table} -->"
    extra = '<table id="other"><tr class="thead"><th>x</th></tr><tr><td>1</td></tr></table>' if decoy else ""
    return f"<html><body><p>news<p>more{extra}<div id='all_pgl'>{table}</div></body></html>"


def splits_html(own_over=True):
    decoy = '<table id="decoy"><thead><tr class="over_header"><th>Earlier</th></tr><tr><th>A</th></tr></thead></table>'
    over = '<tr class="over_header"><th colspan="2"></th><th colspan="2">Totals</th></tr>' if own_over else ""
    return (
        f"<html><body>{'' if own_over else decoy}<table id=\"splits\"><thead>{over}"
        "<tr><th>Split</th><th>Value</th><th>G</th><th>PTS</th></tr></thead><tbody>"
        '<tr><td rowspan="2">Place</td><td>Home</td><td>40</td><td>1,200</td></tr>'
        "<tr><td>Road</td><td>10</td><td>300</td></tr></tbody>"
        "<tfoot><tr><td></td><td>Total</td><td>50</td><td>1,500</td></tr></tfoot></table></body></html>"
    )


GAMES = [
    ("1", "1", "2024-10-23", "@", "POR", "1", "17"),
    ("2", "2", "2024-10-25", "", "UTA", "1", "20"),
    ("3", "", "2024-10-27", "", "LAC", '<span style="display:none">x</span>Inactive'),
]


def fetches():
    # Made-up fetch history: ada has two gamelog fetches (the newer wins) and a
    # copy of one; bea's gamelog table sits in a comment; cal's fetch failed;
    # dee's page has no body; the news page is of another kind.
    return [
        (1, f"{BASE}/ada/gamelog/2025", 200, T0, gamelog_html(GAMES[:2])),
        (2, f"{BASE}/ada/gamelog/2025", 200, T0 + dt.timedelta(days=1), gamelog_html(GAMES)),
        (2, f"{BASE}/ada/gamelog/2025", 200, T0 + dt.timedelta(days=1), gamelog_html(GAMES)),
        (3, f"{BASE}/bea/gamelog/2025", 200, T0, gamelog_html(GAMES, comment=True)),
        (4, f"{BASE}/cal/gamelog/2025", 429, T0, gamelog_html(GAMES)),
        (5, f"{BASE}/dee/gamelog/2025", 200, T0, None),
        (6, f"{BASE}/ada/splits/2024", 200, T0, splits_html(own_over=False)),
        (7, f"{BASE}/ada/news", 200, T0, "<html><body>news</body></html>"),
        (8, f"{BASE}/bea/splits/2024", None, T0, None),
        (9, f"{BASE}/cal/splits/2024", 200, T0, splits_html()),
    ]


@pytest.fixture()
def data(spark, table_dir):
    pages_df = spark.createDataFrame(fetches(), "page_id long, url string, status int, fetched_at timestamp, html string")
    shards = spark.createDataFrame(
        [(1, T0, "{" + ", ".join(f'"{n}": "{BASE}/{n}.html"' for n in ("ada", "bea", "cal", "dee", "eve")) + "}")],
        "doc_id long, written_at timestamp, body string",
    )
    lookups = spark.createDataFrame(
        [(i, T0, n) for i, n in enumerate(["ada", "bea", "cal", "dee", "eve", "zed", None, "ada"])],
        "lookup_id long, requested_at timestamp, player_name string",
    )
    return table_dir(spark, {"stat_pages": pages_df, "registry_docs": shards, "lookups": lookups})


def test_game_logs_take_latest_fetch(spark, data):
    cells = requests.game_logs_job(spark, data)
    rows = {(r["player"], r["row_pos"], r["column"]): r["value"] for r in cells.collect()}
    assert {p for p, _, _ in rows} == {"ada"}
    assert rows[("ada", 2, "GS")] == "Inactive" and rows[("ada", 1, "Opp")] == "UTA"
    assert {r["page_id"] for r in cells.collect()} == {2}


def test_page_game_features(spark, data, tmp_path):
    got = requests.page_game_features_job(spark, data, str(tmp_path / "features"))
    assert got.columns == ["player", "page_id", "row_idx", "Date", "Opp", "FG%", "PTS", "Rest"]
    rows = sorted(tuple(r) for r in got.collect())
    # The Inactive game is dropped; POR and UTA are teams 25 and 29; the page has no FG% column.
    assert rows == [
        ("ada", 2, 0, dt.date(2024, 10, 23), "25", "0", "17", 0.0),
        ("ada", 2, 1, dt.date(2024, 10, 25), "29", "0", "20", 2.0),
    ]


def test_splits_and_player_splits(spark, data, tmp_path):
    cells = requests.splits_job(spark, data, str(tmp_path / "splits")).collect()
    by_player = {}
    for r in cells:
        by_player.setdefault(r["player"], {})[(r["row_pos"], r["column"])] = r["value"]
    assert set(by_player) == {"ada", "cal"}
    assert by_player["ada"][(1, "Split")] == "Place" and by_player["ada"][(2, "Split")] is None
    assert by_player["cal"][(0, "G")] == "40" and by_player["cal"][(0, "PTS")] == "1,200"
    one = {(r["row_pos"], r["column"]): r["value"] for r in requests.player_splits_job(spark, data, "cal").collect()}
    assert one == by_player["cal"]
    assert requests.player_splits_job(spark, data, "zed").count() == 0
    assert requests.player_splits_job(spark, data).count() == 0


def test_missing_requests_reasons(spark, data):
    got = {r["player_name"]: (r["reason"], r["gamelog_url"]) for r in requests.missing_requests_job(spark, data).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "bea": "no_table", "cal": "bad_status", "dee": "no_html", "eve": "no_page", "zed": "not_found",
    }
    assert got["zed"][1] is None and got["eve"][1] == f"{BASE}/eve/gamelog/2025"


def test_page_scan(spark, data):
    got = {(r["url"], r["page_id"]): r["latest"] for r in requests.page_scan_job(spark, data).collect()}
    assert got[(f"{BASE}/ada/gamelog/2025", 2)] is True and got[(f"{BASE}/ada/gamelog/2025", 1)] is False
    assert got[(f"{BASE}/eve/gamelog/2025", None)] is False
    assert got[(f"{BASE}/bea/splits/2024", 8)] is True


def test_splits_wide_types_and_union_of_headers(spark, data):
    wide = requests.splits_wide_job(spark, data)
    assert wide.columns[:3] == ["player", "page_id", "row_pos"]
    assert dict(wide.dtypes)["G"] == "bigint" and dict(wide.dtypes)["PTS"] == "bigint"
    rows = {(r["player"], r["row_pos"]): r for r in wide.collect()}
    assert rows[("ada", 0)]["PTS"] == 1200 and rows[("ada", 1)]["Split"] == "Place"
    assert rows[("cal", 2)]["Value"] == "Total" and rows[("cal", 2)]["Split"] is None
    assert len(rows) == 6


def test_game_logs_wide_types(spark, data):
    wide = requests.game_logs_wide_job(spark, data)
    types_ = dict(wide.dtypes)
    assert wide.columns == ["player", "page_id", "row_pos", "Rk", "G", "Date", "Unnamed: 3", "Opp", "GS", "PTS"]
    # Rk is whole numbers; G has a blank cell on the missed game; GS holds status text.
    assert types_["Rk"] == "bigint" and types_["G"] == "bigint" and types_["GS"] == "string"
    rows = {r["row_pos"]: r for r in wide.collect()}
    assert rows[0]["Rk"] == 1 and rows[2]["G"] is None and rows[2]["GS"] == "Inactive" and rows[0]["Unnamed: 3"] == "@"


def test_splits_column_types(spark, data):
    got = {r["column"]: (r["type"], r["n_cells"], r["n_missing"]) for r in requests.splits_column_types_job(spark, data).collect()}
    assert got == {"Split": ("string", 6, 2), "Value": ("string", 6, 0), "G": ("bigint", 6, 0), "PTS": ("bigint", 6, 0)}
