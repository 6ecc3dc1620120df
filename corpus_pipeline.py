"""From raw documents to token ids: five filtering and encoding stages.

Each stage takes the documents its predecessor kept and decides for itself
which of them, or which of their lines, go on.  ``run`` writes every stage's
result as a table in the shared folder, so a lost executor costs the work of
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.llm import quality
from hoopframe.llm.decontaminate import find_leaks
from hoopframe.llm.line_dedup import drop_repeated_lines
from hoopframe.llm.names import free_names
from hoopframe.llm.piece_encoding import encode_and_restore
from hoopframe.llm.similar import similar_documents
from hoopframe.sources.tables import read_table

#: A document of fewer words that lost most of its text as repeated lines says nothing any more.
MIN_WORDS = quality.MIN_WORDS


def _where_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` whose id is (``left_semi``) or is not (``left_anti``) in ``ids (doc_id)``; the ids are the built side, so texts are not sorted."""
    name = free_names(docs, "listed")[0]
    listed = ids.select(F.col("doc_id").alias(name)).distinct().hint("shuffle_hash")
    return docs.join(listed, F.col("doc_id").eqNullSafe(F.col(name)), how)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, less the common lines of their host; ``n_chars`` follows the text.

    Like the stages after it, this one leaves a shared line in the document with the largest id.
    NULL and empty texts go.
    """
    kept = quality.keep_good_documents(docs, largest=True)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less the lines that another document keeps; ``n_chars`` follows the text.

    Those that lost more than half of their characters and have fewer than
    ``MIN_WORDS`` words left consisted of repeated text, and go.
    """
    before = free_names(docs, "before")[0]
    left = drop_repeated_lines(docs.withColumn(before, F.length("text")))
    words = F.size(F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " "))
    depleted = (2 * F.length("text") < F.col(before)) & (words < MIN_WORDS)
    left = left.filter(~F.coalesce(depleted, F.lit(False)))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the longest text of each group of similar ones, of equals the one with the largest id.

    Of lines that documents shared, one of them has what is left, and so is
    longer than its near copies.  Rows that share an id stay or go together.
    NULL and empty texts are similar to nothing.
    """
    classes = similar_documents(docs.select("doc_id", "text"), largest=True)
    sizes = docs.groupBy(F.col("doc_id").alias("sized")).agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    sized = classes.join(sizes, F.col("doc_id").eqNullSafe(F.col("sized")))
    longest = sized.groupBy("class_id").agg(F.max(F.struct("chars", "doc_id")).alias("best"))
    return _where_id(docs, longest.select("best.doc_id"), "left_semi")


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; NULL and empty texts hold none."""
    return _where_id(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")), "left_anti")


def as_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids in place of its text, and whether decoding them gave the text back; NULL and empty texts have no ids."""
    return encode_and_restore(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_similar),
    ("benchmark decontamination", without_leaks),
    ("SentencePiece encoding and decoding", as_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    folder = workspace.run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = workspace.materialize(stage(spark, docs, data_dir), f"{folder}/{k}")
    return docs
