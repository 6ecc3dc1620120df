"""Properties of the feature preparation over random game-log feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hoopframe.plans import gamelog

DAY0 = dt.date(2024, 10, 1)
STATUSES = ["1", "0", None, "Inactive", "Did Not Dress", "Did Not Play"]
OPPONENTS = ["BOS", "LAL", "SEA", None]

# Made-up feeds: each row is (day offset, gs, opp); days may go backwards.
feed = st.lists(
    st.tuples(st.integers(0, 200), st.sampled_from(STATUSES), st.sampled_from(OPPONENTS)), min_size=1, max_size=12
)


def to_rows(feeds):
    rows = []
    for feed_id, games in enumerate(feeds):
        for pos, (offset, gs, opp) in enumerate(games):
            date = (DAY0 + dt.timedelta(days=offset)).isoformat()
            rows.append((feed_id, f"player{feed_id % 2}", 2025, pos, date, opp, gs, ".500", "10"))
    return rows


SCHEMA = (
    "feed_id long, player string, season int, row_pos long, game_date string, "
    "opp string, gs string, fg_pct string, pts string"
)


def features_of(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = gamelog.prepare_features(df).select(*gamelog.FEATURE_COLUMNS)
    return {(r["feed_id"], r["row_idx"]): tuple(r) for r in out.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(feed, min_size=1, max_size=4))
def test_rest_sums_to_span_and_feeds_are_independent(spark, feeds):
    rows = to_rows(feeds)
    together = features_of(spark, rows)
    for feed_id, games in enumerate(feeds):
        kept = [DAY0 + dt.timedelta(days=o) for o, gs, _ in games if gs not in ("Inactive", "Did Not Dress")]
        mine = sorted(v for k, v in together.items() if k[0] == feed_id)
        # Dense row numbers over the kept games, in page order.
        assert [v[3] for v in mine] == list(range(len(kept)))
        assert [v[4] for v in mine] == kept
        # Rest telescopes: its sum is the last kept date minus the first.
        if kept:
            assert sum(v[8] for v in mine) == float((kept[-1] - kept[0]).days)
        # A feed prepared alone gives the same rows as within all feeds.
        alone = features_of(spark, [r for r in rows if r[0] == feed_id])
        assert sorted(alone.values()) == mine
