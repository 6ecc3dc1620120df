"""From requested player names to extracted statistics tables.

The flow for every page kind is the same:

1. Resolve each distinct requested name against the registry (exact match)
   and form its page URL.
2. Take the latest fetch of each requested URL.  When the counted request
   set is small enough it is broadcast to prune the fetch history where it
   is read, the newest fetch per URL is found from the metadata columns and
   picked by a broadcast of its ids, and the requests join as a broadcast:
   no page body is shuffled.  Larger request sets use shuffle plans.
3. Run the extraction job on usable fetches (status 200 with a body) in the
   tasks that read them, remove exact fetch copies on the extracted tables
   and explode the located table into cells.

Names that resolve to nothing, URLs never fetched, bad statuses and pages
without a table give no rows here; ``missing_requests_job`` explains them.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.functions import clean, types, urls
from hoopframe.operators import extract
from hoopframe.operators.partitioning import spread
from hoopframe.plans import gamelog
from hoopframe.sources import pages as page_source
from hoopframe.sources import registry as registry_source
from hoopframe.sources.tables import LOOKUPS, STAT_PAGES, read_table

NOT_FOUND = "Player not found."

# Requested URL sets up to this many rows are broadcast to prune the fetch history.
BROADCAST_MAX_URLS = 500_000

CELL_COLUMNS = ("player", "page_id", "row_pos", "col_pos", "column", "value")

# The header names of a game-log page table in page order; the two blank headers
# (home/away marker and game result) get their positional names.
PAGE_GAMELOG_COLUMNS = (
    "Rk", "G", "Date", "Age", "Tm", "Unnamed: 5", "Opp", "Unnamed: 7",
    "GS", "MP", "FG%", "ORB", "STL", "BLK", "PTS", "+/-",
)

PAGE_FEATURE_COLUMNS = ("player", "page_id", "row_idx", "Date", "Opp", "FG%", "PTS", "Rest")


# ----------------------------------------------------------------------------
# Resolution


def requested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL requested names with their lookup counts (repeated lookups once)."""
    lookups = read_table(spark, data_dir, LOOKUPS).filter(F.col("player_name").isNotNull())
    return lookups.groupBy("player_name").agg(F.count_distinct("lookup_id").alias("n_lookups"))


def resolve(names: DataFrame, registry: DataFrame, gamelog_season: int = 2025, splits_season: int = 2024) -> DataFrame:
    """Exact-match names to registry URLs and the page URLs fetched for them.

    Unknown names get the default URL text, ``found`` false and NULL page URLs.
    """
    reg = registry.select(F.col("player").alias("player_name"), F.col("url").alias("_url"))
    joined = names.join(reg, "player_name", "left")
    found = F.col("_url").isNotNull()
    stem = urls.url_stem(F.col("_url"))
    return joined.select(
        "player_name",
        found.alias("found"),
        F.coalesce(F.col("_url"), F.lit(NOT_FOUND)).alias("url"),
        F.when(found, urls.page_url(stem, urls.GAMELOG, gamelog_season)).alias("gamelog_url"),
        F.when(found, urls.page_url(stem, urls.SPLITS, splits_season)).alias("splits_url"),
        *[c for c in names.columns if c != "player_name"],
    )


def resolution_frame(spark: SparkSession, data_dir: str, seasons: Mapping[str, int] = MappingProxyType({})) -> DataFrame:
    """The requested names with their URLs; ``seasons`` gives the season of a page kind where it is not the usual one."""
    names = requested_names(spark, data_dir)
    registry = registry_source.registry_frame(spark, data_dir)
    return resolve(names, registry, **{f"{kind}_season": season for kind, season in seasons.items()}).select(
        "player_name", "found", "url", "gamelog_url", "splits_url", "n_lookups"
    )


def lookup_resolution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the resolved request table, one row per distinct requested name."""
    path = out_dir or workspace.run_dir(spark, "lookup_resolution")
    return workspace.materialize(resolution_frame(spark, data_dir), path)


def registry_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct requested name (NULL included) with its URL or the default text."""
    names = read_table(spark, data_dir, LOOKUPS).select("player_name").distinct()
    reg = registry_source.registry_frame(spark, data_dir).select(
        F.col("player").alias("player_name"), F.col("url").alias("_url")
    )
    return names.join(reg, "player_name", "left").select(
        "player_name",
        F.coalesce(F.col("_url"), F.lit(NOT_FOUND)).alias("url"),
        F.col("_url").isNotNull().alias("found"),
    )


def url_stem_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered player's URL and its stem."""
    reg = registry_source.registry_frame(spark, data_dir)
    return reg.select("player", "url", urls.url_stem(F.col("url")).alias("stem"))


def page_urls_job(
    spark: SparkSession,
    data_dir: str,
    gamelog_seasons=urls.DEFAULT_SEASONS[urls.GAMELOG],
    splits_seasons=urls.DEFAULT_SEASONS[urls.SPLITS],
) -> DataFrame:
    """Game-log and splits page URLs of every registered player for the given seasons."""
    reg = registry_source.registry_frame(spark, data_dir)
    plan = [(urls.GAMELOG, s) for s in gamelog_seasons] + [(urls.SPLITS, s) for s in splits_seasons]
    wanted = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(int(s)).alias("season")) for k, s in plan])
    rows = reg.select("player", urls.url_stem(F.col("url")).alias("stem"), F.explode(wanted).alias("p"))
    return rows.select(
        "player",
        F.col("p.kind").alias("kind"),
        F.col("p.season").alias("season"),
        urls.page_url(F.col("stem"), F.col("p.kind"), F.col("p.season")).alias("page_url"),
    )


# ----------------------------------------------------------------------------
# Fetching and extracting requested pages


def latest_requested(requests: DataFrame, pages: DataFrame, n_urls: int | None = None) -> DataFrame:
    """Requests (with a ``url`` column) left-joined to the latest fetch of their URL.

    ``pages`` is the stored fetch history as read.  With a request set of
    counted, bounded size, nothing but small sets is broadcast and no page
    body is shuffled: the history is pruned to requested URLs where it is
    read, the newest fetch of each URL is found from the metadata columns
    and picked by a broadcast of its ids, and the requests are joined as a
    broadcast.  Exact copies of a newest fetch stay in the result; callers
    remove them on their small per-page results.  Requests without any fetch
    are added back by an anti-join on URLs only.  Larger request sets use the
    shuffle plans, which give no copies.
    """
    if n_urls is None or n_urls > BROADCAST_MAX_URLS:
        return requests.join(page_source.latest_snapshot(pages), "url", "left")
    wanted = requests.select("url").distinct()
    # Stored pages arriving in fewer read splits than cores are spread before parsing.
    pruned = spread(pages).join(F.broadcast(wanted), "url", "left_semi")
    # At most one id per requested URL, so the id set is bounded by the counted requests.
    newest = page_source.newest_fetch_rows(pruned, page_source.newest_fetch_ids(pruned))
    fetched = newest.join(F.broadcast(requests), "url")
    unfetched = requests.join(pruned.select("url"), "url", "left_anti")
    return fetched.unionByName(unfetched, allowMissingColumns=True)


def fetch_and_extract(requests: DataFrame, pages: DataFrame, kind: str, n_urls: int | None = None) -> DataFrame:
    """The latest fetch of each request with its extracted table (no table when unusable).

    Pages are parsed in the tasks that read them; exact copies of a fetch are
    removed afterwards, on the extracted tables rather than the page bodies.
    """
    return _usable_tables(latest_requested(requests, pages, n_urls), kind)


def _usable_tables(fetches: DataFrame, kind: str) -> DataFrame:
    joined = fetches.withColumn("has_body", F.col("html").isNotNull())
    usable = (F.col("status") == 200) & F.col("has_body")
    target = F.when(usable, F.lit(urls.TABLE_IDS[kind]))
    tables = extract.extract_tables(joined, target, kind == urls.SPLITS, spread_input=False)
    return tables.distinct()


def page_requests(resolved: DataFrame, kind: str) -> DataFrame:
    """``player, url`` for the found names and one page kind."""
    column = "gamelog_url" if kind == urls.GAMELOG else "splits_url"
    return resolved.filter("found").select(F.col("player_name").alias("player"), F.col(column).alias("url"))


def _count_urls(requests: DataFrame) -> int:
    """Request rows, an upper bound on the distinct URLs and the size of the broadcast request set."""
    return requests.count()


def requested_tables(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str | None = None, season: int | None = None, pages: str = STAT_PAGES
) -> DataFrame:
    """Extracted tables of one page kind and season for all requested names, from the stored fetches in ``pages``.

    The resolved requests are written first: they are small, the write cuts
    their lineage (the registry is decoded once), and their row count decides
    whether the URL set is broadcast.
    """
    base = out_dir or workspace.run_dir(spark, f"{kind}_requests")
    resolved = resolution_frame(spark, data_dir, {} if season is None else {kind: season})
    requests = page_requests(workspace.materialize(resolved, f"{base}/requests"), kind)
    return fetch_and_extract(requests, read_table(spark, data_dir, pages), kind, _count_urls(requests))


def requested_cells(spark: SparkSession, data_dir: str, kind: str, season: int | None = None) -> DataFrame:
    tables = requested_tables(spark, data_dir, kind, season=season).filter("found")
    return extract.table_cells(tables, ["player", "page_id"]).select(*CELL_COLUMNS)


def game_logs_job(spark: SparkSession, data_dir: str, season: int = 2025) -> DataFrame:
    """Game-log cells of one season of every resolved requested player."""
    return requested_cells(spark, data_dir, urls.GAMELOG, season)


def page_game_features_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the feature table computed from the stored pages themselves.

    For every resolved requested player, the latest fetch of the season-2025
    game-log page is read by header name and prepared exactly as the stored
    game-log rows are: missing cells become '0', rows whose GS is Inactive or
    Did Not Dress go, the unused columns are dropped, Date is parsed (a bad
    date fails the job), Rest and row_idx follow page order and Opp is
    encoded.  One page is one table, so the windows are keyed by page.
    """
    base = out_dir or workspace.run_dir(spark, "page_game_features")
    keys = ["player", "page_id"]
    tables = requested_tables(spark, data_dir, urls.GAMELOG, f"{base}/tables").filter("found")
    rows = extract.named_columns(tables.select(*keys, "columns", "rows"), keys, list(PAGE_GAMELOG_COLUMNS))
    features = gamelog.prepare_features(
        rows,
        drop=clean.PAGE_DROP_COLUMNS,
        renames=clean.PAGE_RENAMES,
        keys=("page_id",),
        order_by=("row_pos",),
        status_column="GS",
        date_column="Date",
        opponent_column="Opp",
        fill_columns=PAGE_GAMELOG_COLUMNS,
    )
    return workspace.materialize(features.select(*PAGE_FEATURE_COLUMNS), f"{base}/features")


def splits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, season: int = 2024) -> DataFrame:
    """Write and return the splits cells of one season of every resolved requested player."""
    path = out_dir or workspace.run_dir(spark, "splits")
    return workspace.materialize(requested_cells(spark, data_dir, urls.SPLITS, season), path)


def player_cells(spark: SparkSession, data_dir: str, player: str, kind: str, season: int) -> DataFrame:
    """The cells of one player's table: ``row_pos, col_pos, column, value``.

    The player's page URL is looked up first, so the filter on it reaches the
    scan of the fetch history and other pages are skipped there.  Unknown
    names, missing pages, bad statuses and absent tables give no rows.
    """
    entry = registry_source.registry_frame(spark, data_dir).filter(F.col("player") == player)
    found = entry.select(urls.page_url(urls.url_stem(F.col("url")), kind, season)).first()
    url = F.lit(found[0] if found else None).cast("string")
    fetches = page_source.load_pages(spark, data_dir).filter(F.col("url") == url)
    # One URL has one newest fetch, so the broadcast holds one id.
    newest = page_source.newest_fetch_rows(fetches, page_source.newest_fetch_ids(fetches))
    cells = extract.table_cells(_usable_tables(newest, kind).filter("found"), ["page_id"])
    return cells.select("row_pos", "col_pos", "column", "value")


def player_game_logs_job(spark: SparkSession, data_dir: str, player: str = "", season: int = 2025) -> DataFrame:
    """One player's game-log cells, as a single fetch call would return them."""
    return player_cells(spark, data_dir, player, urls.GAMELOG, season)


def player_splits_job(spark: SparkSession, data_dir: str, player: str = "", season: int = 2024) -> DataFrame:
    """One player's splits cells, as a single fetch call would return them."""
    return player_cells(spark, data_dir, player, urls.SPLITS, season)


def splits_column_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One type per splits column name over all extracted splits cells."""
    return types.infer_cell_types(requested_cells(spark, data_dir, urls.SPLITS))


def _wide_names(names: list[str], reserved: set[str]) -> dict[str, str]:
    """Output names for pivoted columns, unique without regard to case and clear of key names."""
    taken = {r.lower() for r in reserved}
    out = {}
    for name in names:
        candidate = name
        k = 1
        while candidate.lower() in taken:
            candidate = f"{name}.{k}"
            k += 1
        taken.add(candidate.lower())
        out[name] = candidate
    return out


def typed_wide_tables(
    spark: SparkSession, data_dir: str, kind: str, season: int | None = None, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """The requested tables of one page kind as one typed wide table across all players.

    Columns are the union of the page headers, ordered by their first
    position and then by name, each cast to the type inferred over all of its
    cells.  Only the per-column summary reaches the driver.  The wide rows
    are read straight from the extracted row arrays by header name, so no
    pivot shuffle is needed.

    A declared ``schema`` (header names and types, in the wanted order) takes
    the place of inference: pages are then read once and nothing is stored.
    Headers that it does not name are left out.
    """
    base = workspace.run_dir(spark, f"{kind}_wide")
    keys = ["player", "page_id"]
    tables = requested_tables(spark, data_dir, kind, base, season).filter("found").select(*keys, "columns", "rows")
    if schema is None:
        tables = workspace.materialize(tables, f"{base}/tables")
        cells = extract.table_cells(tables, keys)
        summary = types.infer_cell_types(cells, more=[F.min("col_pos")], more_names=["first_pos"])
        schema = {r["column"]: r["type"] for r in summary.orderBy("first_pos", "column").collect()}
    names = list(schema)
    out_names = _wide_names(names, set(keys + ["row_pos"]))
    # Where a page has each column is found once a page, before its rows are taken apart.
    places = F.array(*[F.array_position("columns", n).cast("int") - 1 for n in names]).cast("array<int>")
    rows = tables.select(*keys, places.alias("places"), F.posexplode("rows").alias("row_pos", "cells"))
    cells = {n: F.get("cells", F.get("places", F.lit(k))) for k, n in enumerate(names)}
    return rows.select(
        *keys, F.col("row_pos").cast("long").alias("row_pos"), *[types.typed_cell(cells[n], schema[n]).alias(out_names[n]) for n in names]
    )


def splits_wide_job(
    spark: SparkSession, data_dir: str, season: int = 2024, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Splits rows of one season of every requested player as one typed wide table."""
    return typed_wide_tables(spark, data_dir, urls.SPLITS, season, schema)


def game_logs_wide_job(
    spark: SparkSession, data_dir: str, season: int = 2025, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Game-log rows of one season of every requested player as one typed wide table.

    This is the typed table a single-player game-log fetch returns, for all
    requested players at once: Rk and G are whole numbers, and a column
    holding status text on missed games stays text.
    """
    return typed_wide_tables(spark, data_dir, urls.GAMELOG, season, schema)


def page_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested page URLs matched to all their stored fetches, flagging the latest.

    The resolved requests are written first; their count bounds the URL set
    that is broadcast to prune the fetch history.
    """
    base = workspace.run_dir(spark, "page_scan")
    resolved = workspace.materialize(resolution_frame(spark, data_dir), f"{base}/requests").filter("found")
    requests = resolved.select(F.explode(F.array("gamelog_url", "splits_url")).alias("url"))
    return page_source.match_requests(requests, page_source.load_pages(spark, data_dir), requests.count())


def missing_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested names that produced no game-log rows, with the first reason that holds.

    Reasons: not_found (no registry entry), no_page (URL never fetched),
    bad_status (latest fetch not 200), no_html (latest fetch has no body),
    no_table (no game-log table with data rows on the latest fetch).
    """
    base = workspace.run_dir(spark, "missing_requests")
    resolved = workspace.materialize(resolution_frame(spark, data_dir), f"{base}/requests")
    requests = resolved.select(F.col("player_name").alias("player"), "found", F.col("gamelog_url").alias("url"))
    found_requests = requests.filter("found").select("player", "url")
    pages = page_source.load_pages(spark, data_dir)
    tables = fetch_and_extract(found_requests, pages, urls.GAMELOG, _count_urls(found_requests))
    fetched = tables.select(
        "player", "page_id", "status", "has_body", F.col("found").alias("has_table"), F.size("rows").alias("n_rows")
    )
    outcome = requests.join(fetched, "player", "left")
    reason = (
        F.when(~F.col("found"), F.lit("not_found"))
        .when(F.col("page_id").isNull(), F.lit("no_page"))
        .when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("bad_status"))
        .when(~F.col("has_body"), F.lit("no_html"))
        .when(~F.col("has_table") | (F.col("n_rows") == 0), F.lit("no_table"))
    )
    return outcome.select(
        F.col("player").alias("player_name"), F.col("url").alias("gamelog_url"), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


# ----------------------------------------------------------------------------
# Reference SQL over the stored tables, for tests and cross-checks (DuckDB)

_STEM_SQL = "substring(url, 1, greatest(length(url) - 5, 0))"

REGISTRY_LOOKUP_SQL = f"""
WITH r AS ({registry_source.REGISTRY_SQL})
SELECT n.player_name, COALESCE(r.url, '{NOT_FOUND}') AS url, r.url IS NOT NULL AS found
FROM (SELECT DISTINCT player_name FROM lookups) n LEFT JOIN r ON n.player_name = r.player
"""

URL_STEMS_SQL = f"SELECT player, url, {_STEM_SQL} AS stem FROM ({registry_source.REGISTRY_SQL})"

PAGE_URLS_SQL = f"""
SELECT player, k.kind, k.season, {_STEM_SQL} || '/' || k.kind || '/' || CAST(k.season AS VARCHAR) AS page_url
FROM ({registry_source.REGISTRY_SQL}), (VALUES ('gamelog', 2025), ('splits', 2024)) AS k(kind, season)
"""

RESOLVED_REQUESTS_SQL = f"""
WITH r AS (SELECT player, url, {_STEM_SQL} AS stem FROM ({registry_source.REGISTRY_SQL})),
n AS (SELECT player_name, COUNT(DISTINCT lookup_id) AS n_lookups FROM lookups
      WHERE player_name IS NOT NULL GROUP BY player_name)
SELECT n.player_name, r.url IS NOT NULL AS found, COALESCE(r.url, '{NOT_FOUND}') AS url,
  r.stem || '/gamelog/2025' AS gamelog_url, r.stem || '/splits/2024' AS splits_url, n.n_lookups
FROM n LEFT JOIN r ON n.player_name = r.player
"""

REQUESTED_FETCHES_SQL = f"""
WITH res AS ({RESOLVED_REQUESTS_SQL}),
req AS (SELECT gamelog_url AS url FROM res WHERE found UNION SELECT splits_url FROM res WHERE found),
hist AS (SELECT DISTINCT page_id, url, status, fetched_at FROM stat_pages),
hits AS (SELECT req.url, hist.page_id, hist.status, hist.fetched_at FROM req LEFT JOIN hist ON req.url = hist.url)
SELECT url, page_id, status, fetched_at,
  COALESCE(page_id IS NOT NULL
           AND ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1, false) AS latest
FROM hits
"""
