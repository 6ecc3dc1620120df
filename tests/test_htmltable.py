"""The per-page table reader: selection, pruning, spans, text and names."""

import html as html_lib

from hypothesis import given, settings
from hypothesis import strategies as st

from hoopframe.functions.htmltable import expand_spans, extract_page


def page(body: str) -> str:
    return f"<html><head><title>t</title><script>var s = '<table id=\"pgl_basic\">';</script></head><body>{body}</body></html>"


def test_table_in_comment_is_not_found():
    html = page('<!-- <table id="pgl_basic"><tr><td>1</td></tr></table> -->')
    assert extract_page(html, "pgl_basic")["found"] is False


def test_commented_copy_is_skipped_for_the_live_table():
    html = page(
        '<!-- <table id="pgl_basic"><tr><td>old</td></tr></table> -->'
        '<table id="pgl_basic"><tr><th>A</th></tr><tr><td>new</td></tr></table>'
    )
    r = extract_page(html, "pgl_basic")
    assert r["found"] and r["rows"] == [["new"]]


def test_id_on_div_takes_first_table():
    html = page(
        '<div id="pgl_basic"><p>intro<table id="a"><tr><th>X</th></tr><tr><td>1</td></tr></table>'
        '<table id="b"><tr><th>Y</th></tr><tr><td>2</td></tr></table></div>'
    )
    r = extract_page(html, "pgl_basic")
    assert r["table_id"] == "a" and r["rows"] == [["1"]]


def test_element_without_table_and_other_ids():
    assert extract_page(page('<div id="pgl_basic">none</div><table id="x"></table>'), "pgl_basic")["found"] is False
    assert extract_page(page('<table id="pgl_basic_x"><tr><td>1</td></tr></table>'), "pgl_basic")["found"] is False


def test_two_tables_share_the_id():
    html = page(
        '<table id="t"><tr><th>A</th></tr><tr><td>first</td></tr></table>'
        '<table id="t"><tr><th>A</th></tr><tr><td>second</td></tr></table>'
    )
    assert extract_page(html, "t")["rows"] == [["first"]]


def test_thead_class_token_rows_are_removed_page_wide():
    html = page(
        '<table id="decoy"><tr class="thead"><th>D</th></tr></table>'
        '<table id="t"><thead><tr><th>A</th><th>B</th></tr></thead><tbody>'
        "<tr><td>1</td><td>2</td></tr>"
        '<tr class="x thead"><th>A</th><th>B</th></tr>'
        '<tr class="thead partial"><th>A</th><th>B</th></tr>'
        '<tr class="theader"><td>3</td><td>4</td></tr>'
        '<tr class="xthead"><td>5</td><td>6</td></tr>'
        "</tbody></table>"
    )
    r = extract_page(html, "t")
    assert r["removed"] == 3
    assert r["n_body_rows"] == 5 and r["kept_rows"] == 3
    assert r["rows"] == [["1", "2"], ["3", "4"], ["5", "6"]]
    assert r["columns"] == ["A", "B"]


def test_rowspan_above_removed_row_lands_on_next_row():
    html = page(
        '<table id="t"><thead><tr><th>G</th><th>V</th></tr></thead><tbody>'
        '<tr><td rowspan="2">grp</td><td>1</td></tr>'
        '<tr class="thead"><th>G</th><th>V</th></tr>'
        "<tr><td>2</td></tr>"
        "</tbody></table>"
    )
    assert extract_page(html, "t")["rows"] == [["grp", "1"], ["grp", "2"]]


def test_over_header_of_earlier_table_is_the_one_removed():
    html = page(
        '<table id="decoy"><thead><tr class="over_header"><th>X</th></tr><tr><th>D</th></tr></thead></table>'
        '<table id="splits"><thead>'
        '<tr class="over_header"><th colspan="2"></th><th colspan="2">Totals</th><th>Per Game</th></tr>'
        "<tr><th>Split</th><th>Value</th><th>G</th><th>MP</th><th>MP</th></tr></thead>"
        "<tbody><tr><th>Place</th><td>Home</td><td>40</td><td>1,300</td><td>32.5</td></tr></tbody></table>"
    )
    r = extract_page(html, "splits", drop_first_over_header=True)
    assert r["had_over"] and not r["own"]
    assert r["header_levels"] == 2
    assert r["columns"] == ["Split", "Value", "Totals_G", "Totals_MP", "Per Game_MP"]


def test_splits_fixture():
    html = page(
        '<table id="splits"><thead>'
        '<tr class="over_header"><th colspan="2"></th><th colspan="2">Totals</th><th>Per Game</th></tr>'
        "<tr><th>Split</th><th>Value</th><th>G</th><th>MP</th><th>MP</th></tr></thead><tbody>"
        "<tr><th>Place</th><td>Home</td><td>40</td><td>1,300</td><td>32.5</td></tr>"
        '<tr class="thead"><th>Split</th><th>Value</th><th>G</th><th>MP</th><th>MP</th></tr>'
        "<tr><th></th><td>Road</td><td>10</td><td>300</td><td>30.0</td></tr></tbody>"
        "<tfoot><tr><th></th><td>Total</td><td>50</td><td>1,600</td><td>32.0</td></tr></tfoot></table>"
    )
    r = extract_page(html, "splits", drop_first_over_header=True)
    assert r["own"] and r["header_levels"] == 1
    assert r["columns"] == ["Split", "Value", "G", "MP", "MP.1"]
    assert r["rows"] == [
        ["Place", "Home", "40", "1,300", "32.5"],
        [None, "Road", "10", "300", "30.0"],
        [None, "Total", "50", "1,600", "32.0"],
    ]


def test_cell_text_rules():
    html = page(
        '<table id="t"><tr><th>A</th><th>B</th><th>C</th></tr>'
        '<tr><td><a href="#">A &amp; B</a><br>C</td><td>1<span style="display: none">9</span></td>'
        "<td>  x \n\n  y  </td></tr>"
        "<tr><td>only</td></tr></table>"
    )
    r = extract_page(html, "t")
    assert r["rows"] == [["A & B C", "1", "x y"], ["only", None, None]]


def test_unclosed_cells_and_paragraphs():
    html = page('<p>one<p>two<table id="t"><tr><th>A<th>B<tr><td>1<td>2<tr><td>3<td>4</table>')
    r = extract_page(html, "t")
    assert r["columns"] == ["A", "B"] and r["rows"] == [["1", "2"], ["3", "4"]]


def test_no_header_gives_position_names_and_blank_names():
    r = extract_page(page('<table id="t"><tr><td>1</td><td>2</td></tr></table>'), "t")
    assert r["columns"] == ["0", "1"] and r["header_levels"] == 0
    r = extract_page(page('<table id="t"><tr><th>Rk</th><th></th><th>Rk</th></tr><tr><td>1</td></tr></table>'), "t")
    assert r["columns"] == ["Rk", "Unnamed: 1", "Rk.1"]


def test_status_cell_spans_eight_columns():
    header = "".join(f"<th>{h}</th>" for h in "Rk G Date Age Tm".split()) + "<th></th><th>Opp</th><th></th>"
    header += "".join(f"<th>{h}</th>" for h in "GS MP FG% ORB STL BLK PTS +/-".split())
    row = "<td>3</td><td></td><td>2024-10-27</td><td>25-104</td><td>DEN</td><td>@</td><td>LAC</td><td>L (-3)</td>"
    row += '<td colspan="8">Inactive</td>'
    r = extract_page(page(f'<table id="pgl_basic"><thead><tr>{header}</tr></thead><tbody><tr>{row}</tr></tbody></table>'), "pgl_basic")
    assert r["columns"][5] == "Unnamed: 5" and r["columns"][7] == "Unnamed: 7"
    assert r["rows"][0][8:] == ["Inactive"] * 8 and r["rows"][0][1] is None


def test_nested_table_rows_stay_out():
    html = page('<table id="t"><tr><th>A</th></tr><tr><td><table><tr><td>inner</td></tr></table>outer</td></tr></table>')
    assert extract_page(html, "t")["rows"] == [["innerouter"]]


def test_expand_spans_colspan_and_rowspan():
    grid = expand_spans([[("a", 2, 1), ("b", 1, 2)], [("c", 1, 1), ("d", 1, 1)]])
    assert grid == [["a", "b", "b"], ["a", "c", "d"]]


cell_text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=0, max_size=8)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text(alphabet="abcXYZ%+/ ", min_size=1, max_size=5).map(lambda s: " ".join(s.split())).filter(bool), min_size=1, max_size=5, unique=True),
    st.data(),
)
def test_render_then_extract_round_trip(names, data):
    rows = data.draw(st.lists(st.lists(cell_text, min_size=len(names), max_size=len(names)), max_size=6))
    head = "".join(f"<th>{html_lib.escape(n)}</th>" for n in names)
    body = "".join("<tr>" + "".join(f"<td>{html_lib.escape(c)}</td>" for c in r) + "</tr>" for r in rows)
    r = extract_page(page(f'<table id="t"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'), "t")
    expected = [[(" ".join(c.split()) or None) for c in row] for row in rows]
    assert r["columns"] == names
    assert r["rows"] == expected
