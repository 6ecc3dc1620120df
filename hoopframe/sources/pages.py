"""Stored page fetches: status filtering, latest fetch per URL, request matching.

The fetch history holds the bulk of all bytes (page HTML), so these
operators are written to keep HTML out of shuffles wherever the result does
not need it, and to collapse repeated fetches before anything crosses the
network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.sources.tables import STAT_PAGES, read_table

META_COLUMNS = ("page_id", "url", "status", "fetched_at")

# Sets of newest-fetch ids up to this many rows are broadcast (8-byte keys).
BROADCAST_MAX_IDS = 2_000_000


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAT_PAGES)


def status_filter(pages: DataFrame, status: int = 200) -> DataFrame:
    """Fetches whose HTTP status is exactly ``status``; NULL status never passes."""
    return pages.filter(F.col("status") == status)


def usable_pages(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a body."""
    return status_filter(pages).filter(F.col("html").isNotNull())


def newest_fetch_ids(pages: DataFrame) -> DataFrame:
    """``page_id`` of the newest fetch of each URL (greatest fetched_at, then page_id).

    Reads only the fetch metadata columns, never the bodies.
    """
    newest = F.max(F.struct("fetched_at", "page_id"))
    return pages.select("url", "fetched_at", "page_id").groupBy("url").agg(newest.alias("n")).select(
        F.col("n.page_id").alias("page_id")
    )


def newest_fetch_rows(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """The fetch rows whose page_id is in ``ids``, exact copies included.

    ``ids`` must be of checked, bounded size: it is broadcast, so the rows
    are picked where the table is read and no body is shuffled.
    """
    return pages.join(F.broadcast(ids), "page_id", "left_semi")


def latest_snapshot(pages: DataFrame, max_urls: int | None = None) -> DataFrame:
    """The newest fetch of each URL (greatest fetched_at, then page_id), whatever its status.

    The newest fetch of every URL is found from the metadata columns alone.
    When that id set is of checked, bounded size (``max_urls`` is an upper
    bound already known to the caller, otherwise the ids are counted) it is
    broadcast, and the bodies of the newest fetches are picked where the
    table is read: no body is sorted or shuffled except the newest ones,
    whose exact copies are then removed.  Beyond that size the ids are the
    built side of a shuffled hash join: each body is shuffled once, by its id,
    and none is sorted, so a URL fetched very often spreads over all tasks.
    """
    ids = newest_fetch_ids(pages)
    n_ids = max_urls if max_urls is not None else ids.count()
    if n_ids <= BROADCAST_MAX_IDS:
        newest = newest_fetch_rows(pages, ids)
        return newest.select("url", "page_id", "status", "fetched_at", "html").distinct()
    # Copies share a page_id, so the aggregate that removes them needs no second shuffle.
    newest = pages.join(ids.hint("shuffle_hash"), "page_id", "left_semi")
    return newest.select("url", "page_id", "status", "fetched_at", "html").distinct()


def match_requests(requests: DataFrame, pages: DataFrame, max_urls: int | None = None) -> DataFrame:
    """Each requested URL with each of its distinct fetches and a flag on the latest one.

    ``requests`` has a ``url`` column.  URLs without any fetch give one row
    with NULL page_id and ``latest`` false.  Bodies are never read.

    With a request set of checked, bounded size (``max_urls`` at most
    ``BROADCAST_MAX_IDS``) the URL set is broadcast: the history is pruned
    where it is read and never shuffled by URL, so a URL fetched very often
    cannot gather its fetches in one task; the newest fetch per URL is an
    aggregate with map-side combining, joined back as a broadcast of at most
    one row per requested URL.  Without such a bound, shuffle joins are used.
    """
    wanted = requests.select("url").distinct()
    small = max_urls is not None and max_urls <= BROADCAST_MAX_IDS
    meta = pages.select(*META_COLUMNS)
    if small:
        hits = meta.join(F.broadcast(wanted), "url", "left_semi").distinct()
    else:
        hits = meta.join(wanted, "url", "left_semi").distinct()
    newest = hits.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
    flagged = hits.join(F.broadcast(newest) if small else newest, "url").select(
        "url",
        "page_id",
        "status",
        "fetched_at",
        (F.struct("fetched_at", "page_id") == F.col("newest")).alias("latest"),
    )
    unfetched = wanted.join(newest.select("url"), "url", "left_anti").select(
        "url",
        F.lit(None).cast("long").alias("page_id"),
        F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(False).alias("latest"),
    )
    return flagged.unionByName(unfetched)
