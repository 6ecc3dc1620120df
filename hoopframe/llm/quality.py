"""Quality rules for documents, computed with Spark expressions only.

Two kinds of documents go:

* those that fail a base rule: fewer than ``min_words`` words, or more than
  half of the words in three-word windows that the text repeats;
* depleted documents.  Lines are normalised and hashed, and each counts the
  distinct documents of its host that hold it.  A line above the limits is
  boilerplate and is removed from all documents of the host but one, so that
  what it says is not lost: of those that pass the base rules the one with the
  smallest id.  A document of which too little is left is rejected, unless it
  keeps such a line for the others.

A line is boilerplate if it stands in at least ``min_line_docs`` documents of
the host and in more than ``max_line_share`` of them.  The share makes the
rule behave alike for small and large hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.llm.names import free_names
from hoopframe.sources.tables import read_table

MIN_WORDS = 50
MIN_LINE_DOCS = 20
MAX_LINE_SHARE = 0.01
MIN_LEFT = 0.3
SALTS = 8

_BLANK = r"\x20\x09-\x0D"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{_BLANK}]+"), lambda w: w != "")


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows of three that occur twice or more; ``windows`` has a hash for each."""
    # Equal windows are neighbours once sorted; each of them covers its own word and the next two.
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(r: Column) -> Column:
        again = F.filter(r, lambda x, k: (F.get(r, k - 1)["h"] == x["h"]) | (F.get(r, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(s: Column) -> Column:
        return F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
            F.lit(0).cast("bigint"),
            lambda total, n: total + n,
        )

    return _with(_with(ranked, starts), covered)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def base_counts(docs: DataFrame) -> DataFrame:
    """Adds the counts of the base rules and ``line_chars`` to ``docs (text)``; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{_BLANK}]"))
    hashes = F.transform(_words(text), lambda w: F.xxhash64(w))
    windows = _with(
        hashes,
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))
        ),
    )
    counted = docs.withColumns(
        {
            "n_words": F.size(hashes).cast("bigint"),
            "word_chars": F.length(F.regexp_replace(text, f"[{_BLANK}]+", "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
            "_lines": _with(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
            "n_repeat_words": _with(
                windows,
                lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(_repeated_words(w)),
            ),
        }
    )
    # With single blanks between its words, a line has one blank fewer than words.
    return counted.withColumns(
        {
            "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("bigint"),
            "line_chars": F.col("word_chars") + F.col("n_words") - F.col("_lines.all"),
        }
    ).drop("_lines")


def base_failed(min_words: int = MIN_WORDS) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _row_key(docs: DataFrame) -> Column:
    """Tells documents apart even where ids repeat; equal rows share a verdict."""
    return F.xxhash64("doc_id", "host", "text")


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, f"[{_BLANK}]+", " "))


def _line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, F.lower(_normal(line)))


def _join_common(lines: DataFrame, common: DataFrame) -> DataFrame:
    """``lines (line, row_key, ...)`` with what ``common`` has on each line, in one row.

    A very common line is spread over ``SALTS`` tasks, and the few rows of ``common`` are repeated for each.
    """
    common = common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    lines = lines.withColumn("salt", F.pmod("row_key", F.lit(SALTS)).cast("int"))
    return lines.join(common, ["line", "salt"]).drop("salt")


def common_lines(docs: DataFrame, min_line_docs: int, max_line_share: float) -> DataFrame:
    """``doc_id, row_key, at, line, chars``: where lines above the limits stand in ``docs (doc_id, host, text)``."""
    lines = (
        docs.select("doc_id", "host", _row_key(docs).alias("row_key"), F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .withColumn("chars", F.length(_normal(F.col("line"))))
        .filter("chars > 0")
        .withColumn("line", _line_key(F.col("host"), F.col("line")))
    )
    hosts = docs.groupBy("host").agg(F.count("*").alias("host_docs"))
    common = (
        lines.groupBy("line", "host", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("line", "host").agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_line_docs)
        .join(hosts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
        .filter(F.col("n") > max_line_share * F.col("host_docs"))
        .select("line")
    )
    # Repeated rows have equal lines at equal places and count once.
    return _join_common(lines, common).select("doc_id", "row_key", "at", "line", "chars").distinct()


def lost_lines(common: DataFrame, passed: DataFrame, largest: bool) -> DataFrame:
    """``_id, _key, lost_lines, lost_chars, keeps`` of documents with common lines: what they lose, and whether they keep a line for others.

    ``passed (doc_id, row_key)`` are the documents that may keep lines; the one with the smallest or ``largest`` id does.
    """
    able = passed.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
    keepers = (
        common.join(able, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        .groupBy("line").agg((F.max if largest else F.min)("doc_id").alias("keeper"))
    )
    keeps = F.col("keeper").eqNullSafe(F.col("doc_id"))
    return (
        _join_common(common, keepers)
        .groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
        .agg(
            F.collect_set(F.when(~keeps, F.col("line"))).alias("lost_lines"),
            F.sum(F.when(~keeps, F.col("chars")).otherwise(0)).alias("lost_chars"),
            F.max(keeps).alias("keeps"),
        )
    )


def judge_documents(
    docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS, min_line_docs: int = MIN_LINE_DOCS,
    max_line_share: float = MAX_LINE_SHARE, min_left: float = MIN_LEFT, largest: bool = False,
) -> DataFrame:
    """One row for each document with the base counts, ``base_failed``, ``kept`` and ``lost_lines``.

    ``lost_lines`` has the keys of the common lines that another document
    keeps: the one with the smallest id, or with the ``largest``.

    Reads ``doc_id, text`` and the ``host`` column and no others.  NULL and
    empty texts have no words and fail.  Documents without a host count as one
    host.  Repeated rows get the same verdict, and a repeated id counts once
    for a line.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), "text")
    folder = workspace.run_dir(docs.sparkSession, "quality")
    counted = base_counts(rows.withColumn("row_key", _row_key(rows))).drop("text", "host").withColumn("base_failed", base_failed(min_words))
    counted = workspace.materialize(counted, f"{folder}/counts")
    common = workspace.materialize(common_lines(rows, min_line_docs, max_line_share), f"{folder}/common_lines")
    lost = lost_lines(common, counted.filter("not base_failed"), largest)
    judged = counted.join(lost, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    depleted = ~F.col("keeps") & (F.col("line_chars") - F.col("lost_chars") < min_left * F.col("line_chars"))
    return judged.select(
        "doc_id", "row_key", *_COUNTS, "base_failed", (~F.col("base_failed") & ~F.coalesce(depleted, F.lit(False))).alias("kept"), "lost_lines"
    )


def keep_good_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns, and without the lines that another document keeps."""
    key, number, lost = free_names(docs, "row_key", "number", "lost")
    judged = judge_documents(docs, host, **limits).filter("kept").dropDuplicates(["row_key", "doc_id"])
    judged = judged.select(F.col("row_key").alias(key), F.col("doc_id").alias(number), F.col("lost_lines").alias(lost))
    same = (F.xxhash64("doc_id", F.col(host), "text") == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(number))
    kept = docs.join(judged, same)
    left = F.filter(F.split("text", "\n", -1), lambda x: ~F.array_contains(lost, _line_key(F.col(host), x)))
    text = F.when(F.size(lost) > 0, F.array_join(left, "\n")).otherwise(F.col("text"))
    return kept.withColumn("text", text).select(*docs.columns)


def judge_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every stored document, with its ``source`` as host."""
    return judge_documents(read_table(spark, data_dir, "documents")).drop("row_key", "lost_lines")
