"""Page URLs built from registry profile URLs.

A profile URL ends in ``.html``; its stem is the URL without its last five
characters, whatever they are (a URL of five characters or fewer gives the
empty stem).  Page URLs append ``/<kind>/<season>`` to the stem.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GAMELOG = "gamelog"
SPLITS = "splits"

# The page kinds and the season each is fetched for by default.
DEFAULT_SEASONS = {GAMELOG: (2025,), SPLITS: (2024,)}

# The element id of each page kind's statistics table.
TABLE_IDS = {GAMELOG: "pgl_basic", SPLITS: "splits"}


def url_stem(url: Column, cut: int = 5) -> Column:
    """``url`` without its last ``cut`` characters (code points); '' when shorter."""
    return F.left(url, F.length(url) - F.lit(cut))


def page_url(stem: Column, kind: Column | str, season: Column | int) -> Column:
    """``stem/kind/season``; NULL when the stem is NULL."""
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    season_col = F.lit(season) if isinstance(season, int) else season
    return F.concat(stem, F.lit("/"), kind_col, F.lit("/"), season_col.cast("string"))


def url_kind(url: Column) -> Column:
    """'gamelog' or 'splits' for URLs ending in ``/<kind>/<4 digits>``, else 'other'."""
    return (
        F.when(url.rlike(r"/gamelog/[0-9]{4}\z"), F.lit(GAMELOG))
        .when(url.rlike(r"/splits/[0-9]{4}\z"), F.lit(SPLITS))
        .otherwise(F.lit("other"))
    )


def table_id_for(kind: Column) -> Column:
    """The statistics table id for a page kind, NULL for other pages."""
    return F.when(kind == GAMELOG, F.lit(TABLE_IDS[GAMELOG])).when(kind == SPLITS, F.lit(TABLE_IDS[SPLITS]))
