"""The page reader on odd and malformed pages; all markup here is made up."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopframe.functions import htmltable, types, urls
from hoopframe.operators import extract
from hoopframe.plans import requests


def table(body, head="<thead><tr><th>a</th><th>b</th></tr></thead>"):
    return f'<table id="t">{head}<tbody>{body}</tbody></table>'


def test_spans_come_out_in_full():
    tall = table('<tr><td rowspan="1500">g</td><td>0</td></tr>' + "".join(f"<tr><td>{k}</td></tr>" for k in range(1, 1500)))
    assert htmltable.extract_page(tall, "t")["rows"] == [["g", str(k)] for k in range(1500)]
    wide = htmltable.extract_page(table('<tr><td colspan="1500">x</td><td>y</td></tr>'), "t")
    assert wide["rows"] == [["x"] * 1500 + ["y"]]


def test_a_span_past_the_last_row_adds_rows():
    assert htmltable.extract_page(table('<tr><td rowspan="3">g</td><td>0</td></tr>'), "t")["rows"] == [["g", "0"], ["g", None], ["g", None]]


def test_hidden_cells_and_rows_have_no_text():
    body = '<tr><td style="display:none">x</td><td>1</td></tr><tr style="display: none"><td>y</td><td>2</td></tr>'
    assert htmltable.extract_page(table(body), "t")["rows"] == [[None, "1"], [None, None]]


def test_header_levels_count_after_the_single_removal():
    head = '<thead><tr class="over_header"><th>o</th></tr><tr class="thead"><th>x</th></tr><tr><th>a</th></tr></thead>'
    page = htmltable.extract_page(table("<tr><td>1</td></tr>", head), "t", True)
    assert page["header_levels"] == 2 and page["columns"] == ["a"]


@pytest.mark.parametrize("junk", ["<![foo[x]]>", "<![endif]>", "<div>" * 10_000, "<![", "<!x", "<?", "</", "&#xFFFFFFFF;"])
def test_malformed_pages_still_give_their_table(spark, junk):
    good = table("<tr><td>1</td><td>2</td></tr>")
    df = spark.createDataFrame([(good + junk,), (f"<div>{'<b>' * 2000}</div>{good}",)], "html string")
    assert [r["rows"] for r in extract.extract_tables(df, "t").collect()] == [[["1", "2"]]] * 2


MARKUP = ["<table id=t>", "</table>", "<tr>", "</tr>", "<td>", "<th rowspan=2>", "</td>", "<thead>", "<![CDATA[", "<![x[", "]]>", "<!--", "-->", "<!", "<p", ">", "x", "&", "<script>", "</script>", "<br/>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=40))
def test_any_markup_gives_a_rectangular_table(parts):
    page = htmltable.extract_page("".join(parts), "t")
    assert all(len(r) == len(page["columns"]) for r in page["rows"])


def test_large_whole_numbers(spark):
    cells = spark.createDataFrame([("n", "1234567890123456789"), ("n", "-1"), ("m", "12345678901234567890")], "column string, value string")
    assert {r["column"]: r["type"] for r in types.infer_cell_types(cells).collect()} == {"n": "bigint", "m": "bigint"}
    value = types.typed_cell(cells["value"], "bigint")
    assert cells.filter("column = 'n'").select(value).collect()[0][0] == 1234567890123456789
    with pytest.raises(Exception, match="no 64-bit whole number"):
        cells.select(value).collect()


def test_one_players_tables_filter_the_scan_by_url(spark, small_dir):
    known = requests.resolution_frame(spark, small_dir).filter("found").orderBy("player_name").first()["player_name"]
    for job, kind in ((requests.player_game_logs_job, urls.GAMELOG), (requests.player_splits_job, urls.SPLITS)):
        found = job(spark, small_dir, known)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(url," in plan and "registry_docs" not in plan
        everyone = requests.requested_cells(spark, small_dir, kind).filter(f"player = '{known}'") if "'" not in known else None
        if everyone is not None:
            assert sorted(found.collect()) == sorted(everyone.select(*found.columns).collect())
        assert job(spark, small_dir).count() == 0


def test_seasons_and_declared_schemas(spark, data_root):
    folder = f"{data_root.rstrip('/')}/sf0.01"
    urls_read = {r["url"] for r in requests.requested_tables(spark, folder, urls.SPLITS, season=2025).select("url").collect()}
    assert urls_read and all(u.endswith("/splits/2025") for u in urls_read)
    wide = requests.game_logs_wide_job(spark, folder, schema={"PTS": "string", "G": "bigint"})
    assert wide.columns == ["player", "page_id", "row_pos", "PTS", "G"]
    assert wide.filter("G > 1").count() > 0


def test_more_than_a_thousand_columns(spark, small_dir, monkeypatch):
    names = [f"c{k}" for k in range(1200)]
    wide = spark.createDataFrame([("p", 1, True, names, [[str(k) for k in range(1200)]])], "player string, page_id bigint, found boolean, columns array<string>, rows array<array<string>>")
    monkeypatch.setattr(requests, "requested_tables", lambda *a, **b: wide)
    got = requests.typed_wide_tables(spark, small_dir, urls.SPLITS)
    assert len(got.columns) == 1203 and got.dtypes[-1][1] == "bigint"


@pytest.mark.parametrize("span", ["colspan", "rowspan"])
def test_a_senseless_span_costs_only_its_own_table(spark, span):
    good = table("<tr><td>1</td><td>2</td></tr>")
    bad = table(f'<tr><td {span}="1000000000">x</td><td>y</td></tr>' * 20)
    df = spark.createDataFrame([(1, good), (2, bad), (3, good)], "page_id bigint, html string").coalesce(1)
    assert {r["page_id"]: (r["found"], r["rows"]) for r in extract.extract_tables(df, "t").collect()} == {
        1: (True, [["1", "2"]]), 2: (False, []), 3: (True, [["1", "2"]]),
    }


def test_padding_counts_as_cells():
    rows = '<tr><td colspan="100000">x</td></tr>' + "<tr><td>y</td></tr>" * 100
    assert not htmltable.extract_page(table(rows), "t")["found"]


LOG = "<thead><tr><th colspan=2>Games</th></tr><tr>{}</tr></thead><tbody>{}</tbody>"


def log(names, n_rows, attrs=""):
    head = "".join(f"<th>{n}</th>" for n in names.split())
    return f"<table {attrs}>{LOG.format(head, '<tr class=thead><th>Date</th></tr>' + f'<tr>{head}</tr>'.replace('th>', 'td>') * n_rows)}</table>"


def test_a_large_batch_is_taken_apart_in_small_parts():
    """The trees and cells of all pages of a batch would take many times its room."""
    many = 1000
    html = [table(f"<tr><td>{k}</td><td>x</td></tr>") for k in range(many)]
    batch = pa.RecordBatch.from_pydict({"page_id": range(many), "html": html, "_target_id": ["t"] * many, "_drop_over": [False] * many})
    parts = list(extract._page_reader(["page_id"], False, ["rows"])([batch]))
    assert max(p.num_rows for p in parts) <= extract.PAGES_AT_ONCE < 100
    assert [r for p in parts for r in p.to_pylist()] == [{"page_id": k, "rows": [[str(k), "x"]]} for k in range(many)]
