"""Name suggestions against a comparison of every two names; all names are made up."""

import datetime as dt

from hoopframe.plans.history import page_at
from hoopframe.plans.splits import check_totals
from hoopframe.plans.suggestions import close_names, plain_name, suggest_names

KNOWN = ["Ann Lee", "Anna Lee", "Änn  lee", "Bo", "Bob Stone", "Rob Stone", "", "Łukasz Öz", "Maximilian Oberhausen"]
ASKED = ["ann lee", "An Lee", "Anne Leigh", "B", "Job Stone", "  ", "lukasz oz", "Maximilan Oberhauzen", "Stone Bob", "Xy"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    asked = spark.createDataFrame([(n, k) for k, n in enumerate(ASKED)], "player_name string, n_lookups long")
    registry = spark.createDataFrame([(n, f"u{k}") for k, n in enumerate(KNOWN)], "player string, url string")
    expected = set()
    for k, name in enumerate(ASKED):
        distances = {p: edits(plain_name(name), plain_name(p)) for p in KNOWN}
        least = min(distances.values())
        if least > 2:
            expected.add((name, None, None, None, k))
        else:
            expected |= {(name, p, f"u{KNOWN.index(p)}", least, k) for p, d in distances.items() if d == least}
    rows = [tuple(r) for r in suggest_names(asked, registry).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_no_registered_names(spark):
    asked = spark.createDataFrame([("Ann", 1)], "player_name string, n_lookups long")
    assert [tuple(r) for r in suggest_names(asked, spark.createDataFrame([], "player string, url string")).collect()] == [
        ("Ann", None, None, None, 1)
    ]


def test_page_at_takes_the_last_usable_fetch(spark):
    def at(day, second=0):
        return dt.datetime(2024, 5, day, 12, 0, second)

    fetches = [
        (1, "a", 200, at(1), "x"), (2, "a", 200, at(3), "x"), (3, "a", 200, at(3), "x"), (4, "a", 404, at(4), "x"),
        (5, "a", 200, at(4), None), (6, "a", 200, at(9, 1), "x"), (7, "b", 200, at(1), "x"),
    ]
    pages = spark.createDataFrame(fetches, "page_id long, url string, status int, fetched_at timestamp, html string")
    asked = [(1, "a", at(1)), (2, "a", at(2)), (3, "a", at(3)), (4, "a", at(9)), (5, "a", at(9, 1)), (6, None, at(9)), (7, "b", dt.datetime(2024, 4, 1))]
    lookups = spark.createDataFrame(asked, "lookup_id long, gamelog_url string, requested_at timestamp")
    found = {r["lookup_id"]: r["page_id"] for r in page_at(lookups, pages).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 6, 6: None, 7: None}


def test_totals_are_compared_by_column(spark):
    names = ["Split", "Value", "Totals_G", "GS", "PTS"]
    total, home, road = ["Total", "All", "3", "2", "1,050"], ["Place", "Home", "2", "2", "1,000"], [None, "Road", "1", "x", "50"]
    tables = [
        ("fits", 1, names, [total, home, road]),
        ("second home row", 2, names, [total, home, ["", "Home", "9", "9", "9"], road]),
        ("no road", 3, names, [total, home]),
        ("no total", 4, names, [home, road]),
        ("no rows", 5, names, []),
    ]
    rows = check_totals(spark.createDataFrame(tables, "player string, page_id long, columns array<string>, rows array<array<string>>"))
    assert {r["page_id"]: (r["adds_up"], r["wrong"]) for r in rows.collect()} == {
        1: (True, ""), 2: (True, ""), 3: (False, "G,PTS"), 4: (None, None), 5: (None, None)
    }


def test_a_name_of_very_many_letters_only_goes_unanswered(spark):
    """Made-up names."""
    unknown = spark.createDataFrame([("x" * 100_000,), ("Jon Doe",)], "player_name string")
    registry = spark.createDataFrame([("John Doe", "u")], "player string, url string")
    got = {len(r["player_name"]): r["player"] for r in suggest_names(unknown, registry).collect()}
    assert got == {100_000: None, 7: "John Doe"}


def test_shortened_names_are_never_sent_to_all_tasks(spark):
    """A few names look small to the planner, but their shortened forms take a hundred times their room."""
    names = spark.createDataFrame([("jon doe",), ("john doe",)], "plain string")
    pairs = close_names(names, names, 2, 3)
    assert sorted(map(tuple, pairs.collect())) == [("john doe", "john doe", 0), ("john doe", "jon doe", 1), ("jon doe", "john doe", 1), ("jon doe", "jon doe", 0)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
