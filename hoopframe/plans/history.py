"""Which stored page was current when a player was looked up.

Fetches and lookups of a URL are put in order of time, and each lookup takes
the last usable fetch before it.  The order is kept day by day: a URL that is
looked up very often is spread over its days, and one small row a day carries
the newest fetch over to later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.plans import requests
from hoopframe.sources import pages as page_source
from hoopframe.sources.tables import LOOKUPS, read_table


def page_at(lookups: DataFrame, pages: DataFrame, url: str = "gamelog_url", at: str = "requested_at") -> DataFrame:
    """``lookups`` with ``page_id, fetched_at`` of the latest usable fetch of its URL up to its time.

    A fetch at the very same time counts, and of fetches at one time the
    greatest ``page_id``.  Both are NULL where there is none, and for NULL
    URLs.  Late rows are answered by their own time.
    """
    fetch = F.struct("fetched_at", "page_id").alias("fetch")
    fetches = page_source.usable_pages(pages).select("url", F.col("fetched_at").alias("time"), fetch)
    asked = lookups.select(
        # Lookups without a URL match nothing; a key of their own keeps them from gathering in one task.
        F.coalesce(F.col(url), F.concat(F.lit("no page "), F.xxhash64(*lookups.columns))).alias("url"),
        F.col(at).alias("time"), F.struct(*lookups.columns).alias("lookup"),
    )
    events = fetches.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("time"))

    # The default frame takes in all rows of the same time, and so fetches at the moment of a lookup.
    same_day = F.max("fetch").over(Window.partitionBy("url", "day").orderBy("time"))
    earlier = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("url", "day").agg(F.max("fetch").alias("newest"))
    days = days.select("url", "day", F.max("newest").over(earlier).alias("carried")).filter("carried is not null")
    answered = events.withColumn("same_day", same_day).filter("lookup is not null").join(days, ["url", "day"], "left")
    page = F.coalesce("same_day", "carried")
    return answered.select("lookup.*", page["page_id"].alias("page_id"), page["fetched_at"].alias("fetched_at"))


def page_at_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup with the game-log page that was current then, and the page's age in seconds."""
    base = workspace.run_dir(spark, "page_at_request")
    resolved = requests.resolution_frame(spark, data_dir).select("player_name", "gamelog_url")
    lookups = read_table(spark, data_dir, LOOKUPS).select("lookup_id", "player_name", "requested_at").distinct()
    asked = workspace.materialize(lookups.join(resolved, "player_name", "left"), f"{base}/lookups")
    found = page_at(asked, page_source.load_pages(spark, data_dir))
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("fetched_at")) / 1_000_000)
    return found.select(
        "lookup_id", "player_name", "requested_at", "gamelog_url", "page_id", "fetched_at", age.cast("bigint").alias("age_seconds")
    )


# Reference SQL over the stored tables, for tests and cross-checks

PAGE_AT_REQUEST_SQL = f"""
WITH res AS ({requests.RESOLVED_REQUESTS_SQL}),
l AS (SELECT DISTINCT lookup_id, player_name, requested_at FROM lookups),
a AS (SELECT l.*, res.gamelog_url FROM l LEFT JOIN res ON l.player_name = res.player_name),
p AS (SELECT DISTINCT url, page_id, fetched_at FROM stat_pages WHERE status = 200 AND html IS NOT NULL)
SELECT a.lookup_id, a.player_name, a.requested_at, a.gamelog_url, p.page_id, p.fetched_at,
  CAST(floor((epoch_us(a.requested_at) - epoch_us(p.fetched_at)) / 1000000) AS BIGINT) AS age_seconds
FROM a LEFT JOIN p ON p.url = a.gamelog_url AND p.fetched_at <= a.requested_at
QUALIFY row_number() OVER (PARTITION BY a.lookup_id ORDER BY p.fetched_at DESC NULLS LAST, p.page_id DESC) = 1
"""
