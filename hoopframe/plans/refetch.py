"""Which pages to fetch again, going by how often their tables changed so far.

Two successive fetches tell only whether a page changed in between, not how
often.  If changes come at a steady rate, a page stays as it is for ``t`` days
with probability ``exp(-rate * t)``; the rate that makes what was seen most
likely is the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.functions import urls
from hoopframe.operators import extract
from hoopframe.operators.ordered import neighbours
from hoopframe.sources import pages as page_source

DAY = 86_400_000_000
#: Intervals that differ by less than this part of their length count as equally long, which bounds what is kept of a page.
CLOSE = 2.0**-13
#: Steps of the search for a rate; the first ones double it, the last ones double its digits.
STEPS = 48


def likeliest_rate(changed: Column, unchanged_days: Column) -> Column:
    """The rate that fits best, from an array of ``days, n`` of intervals with a change and the sum of the others.

    Newton's method, from a rate that is too small and so approaches the root
    from one side.
    """
    days = F.aggregate(changed, F.lit(0.0), lambda s, x: s + x["n"] * x["days"])
    many = F.aggregate(changed, F.lit(0.0), lambda s, x: s + x["n"])

    def step(rate: Column, _: Column) -> Column:
        start = F.struct((-unchanged_days).alias("f"), F.lit(0.0).alias("slope"))
        sums = F.aggregate(
            changed,
            start,
            lambda s, x: F.struct(
                (s["f"] + x["n"] * x["days"] / F.expm1(rate * x["days"])).alias("f"),
                (s["slope"] + x["n"] * x["days"] * x["days"] / (F.expm1(rate * x["days"]) * -F.expm1(-rate * x["days"]))).alias("slope"),
            ),
        )
        return F.get(F.transform(F.array(sums), lambda s: rate + s["f"] / s["slope"]), F.lit(0))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), many / (days / 2 + unchanged_days), step)


def plan_fetches(fetches: DataFrame, now: Column, budget: int = 100, prior_days: float = 7.0) -> DataFrame:
    """How often each page changes, and which ``budget`` pages to fetch next.

    ``fetches`` has ``url, fetched_at, page_id, content``: equal contents mean an
    unchanged page.  Of fetches at the same time the greatest ``page_id`` counts.
    Every page also gets one interval of ``prior_days`` with a change and one
    without, so that one fetch is enough for an estimate.  ``expected`` is the
    number of changes to expect since the last fetch until ``now``; the pages with
    the greatest ones are planned, of equal ones those with the smaller URL.
    """
    once = fetches.groupBy("url", "fetched_at").agg(F.max_by("content", "page_id").alias("content"))
    pairs = neighbours(once, ["url"], "fetched_at", ["fetched_at"], ["fetched_at", "content"])
    days = (F.unix_micros("fetched_at") - F.unix_micros("neighbour.fetched_at")) / DAY
    pairs = pairs.select("url", "fetched_at", days.alias("days"), (F.col("content") != F.col("neighbour.content")).alias("changed"))
    close = F.when(F.col("changed"), F.floor(F.log("days") / CLOSE))
    sums = pairs.groupBy("url", close.alias("close")).agg(
        F.count("*").alias("fetches"), F.count_if("changed").alias("n"), F.sum(F.when(F.col("changed"), F.col("days"))).alias("changed_days"),
        F.sum(F.when(~F.col("changed"), F.col("days"))).alias("unchanged_days"), F.max("fetched_at").alias("last"),
    )
    alike = F.struct((F.col("changed_days") / F.col("n")).alias("days"), F.col("n").cast("double").alias("n"))
    pages = sums.groupBy("url").agg(
        F.sum("fetches").alias("n_fetches"), F.sum("n").alias("n_changed"), F.max("last").alias("last"),
        F.collect_list(F.when(F.col("n") > 0, alike)).alias("seen"),
        (F.coalesce(F.sum("unchanged_days"), F.lit(0.0)) + prior_days).alias("unchanged_days"),
    )
    prior = F.array(F.struct(F.lit(prior_days).alias("days"), F.lit(1.0).alias("n")))
    rated = pages.withColumn("changed", F.concat("seen", prior)).select(
        "url", "n_fetches", "n_changed", "last", likeliest_rate(F.col("changed"), F.col("unchanged_days")).alias("rate")
    )
    waited = (F.unix_micros(now) - F.unix_micros("last")) / DAY
    rated = rated.select("url", "n_fetches", "n_changed", "rate", (F.col("rate") * waited).alias("expected"))
    rated = workspace.materialize(rated, workspace.run_dir(fetches.sparkSession, "refetch_plan"))
    chosen = rated.orderBy(F.col("expected").desc(), "url").limit(budget).select("url", F.lit(True).alias("planned"))
    return rated.join(F.broadcast(chosen), "url", "left").fillna(False, ["planned"])


def refetch_plan_job(spark: SparkSession, data_dir: str, budget: int = 100, prior_days: float = 7.0) -> DataFrame:
    """The plan for all stored pages that hold a game-log or splits table; only changes of its cells count."""
    stored = page_source.load_pages(spark, data_dir)
    kind = urls.url_kind(F.col("url"))
    usable = page_source.usable_pages(stored).filter(kind != "other").select("url", "fetched_at", "page_id", "html")
    tables = extract.extract_tables(usable, urls.table_id_for(kind), kind == urls.SPLITS, fields=("found", "rows"))
    fetches = tables.filter("found").select("url", "fetched_at", "page_id", F.sha2(F.to_json("rows"), 256).alias("content"))
    # Read twice, and the pages should be parsed once.
    fetches = workspace.materialize(fetches, workspace.run_dir(spark, "table_contents"))
    latest = stored.agg(F.max("fetched_at")).first()[0]
    return plan_fetches(fetches, F.lit(latest), budget, prior_days)
