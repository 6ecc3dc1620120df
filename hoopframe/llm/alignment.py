"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text falls apart into groups that can be compared: the left one's
tokens on one side, the right one's on the other.  The two tokens that end
there are linked, and how often two ids are linked in the whole corpus tells
which of them mean the same.

Copies of a text are frequent and tokenising is dear, so texts are shuffled
whole, each distinct one is cut and aligned once, and its links count as often
as the text occurs.

The left tokenizer is a byte-level BPE vocabulary whose ids are in merge order,
the right one a SentencePiece model without text normalisation, which puts a
blank in front of the text.  The left one gets that blank too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.sources.tables import read_table

#: How byte-level vocabularies cut texts before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The faster library overflows its stack on longer runs of white space.
LONG_BLANKS = re.compile(r"\s{20000}")
#: A text that makes up more than this share of all rows is joined by broadcast; there are fewer than 1000 of them.
COMMON_SHARE = 0.001

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_ALIGNED = "digest string, copies bigint, n_a bigint, n_b bigint, groups string, pairs array<bigint>, times array<int>"


def _printed_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Cuts texts with both tokenizers and groups the tokens."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = vocabulary
        bpe = json.loads(vocabulary)["model"]
        printed = _printed_bytes()
        tokens = {bytes(map(printed.__getitem__, t)): k for t, k in bpe["vocab"].items()}
        if [bpe["vocab"]["".join(m)] for m in bpe["merges"]] != list(range(256, 256 + len(bpe["merges"]))):
            raise ValueError("the ids of the vocabulary must be in merge order")
        self.left = tiktoken.Encoding("left", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.right = SentencePieceProcessor(model_proto=model)
        self.n_right = self.right.get_piece_size()
        left_bytes = [b""] * (max(tokens.values()) + 1)
        for token, k in tokens.items():
            left_bytes[k] = token
        right_bytes = [
            bytes([int(piece[3:5], 16)]) if self.right.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.right.id_to_piece, range(self.n_right)))
        ]
        self.spelling = [pa.array(t, pa.binary()) for t in (left_bytes, right_bytes)]
        self.sizes = [np.array(list(map(len, t)), dtype=np.int64) for t in (left_bytes, right_bytes)]
        # Every id as text with each sign that may follow it.
        self.n_ids = max(len(left_bytes), len(right_bytes))
        self.numbers = pa.array([f"{k}{sign}" for sign in ",|;" for k in range(self.n_ids)], pa.string())

    def _left_ids(self, text: str) -> list[int]:
        if len(text) > 20_000 and LONG_BLANKS.search(text):
            from tokenizers import Tokenizer

            slower = Tokenizer.from_str(self.vocabulary)
            slower.encode_special_tokens = True
            return slower.encode(text, add_special_tokens=False).ids
        return self.left.encode_ordinary(text)

    def align(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        """Both token counts, the groups as text, and the linked ids as ``left * n_right + right``.

        None for empty texts, and for those that one of the tokenizers does not give back.
        """
        if not text:
            return None
        text = " " + text
        a = np.array(self._left_ids(text), dtype=np.int64)
        b = np.array(self.right.encode(text[1:]), dtype=np.int64)
        data = text.encode()
        if _joined(self.spelling[0], a) != data or _joined(self.spelling[1], b) != data:
            return None
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # The last tokens of the groups: where each right token ends, does a left one end too?
        at = np.searchsorted(ends_a, ends_b)
        last_b = np.flatnonzero(ends_a[at] == ends_b)
        last_a = at[last_b]
        links = a[last_a] * self.n_right + b[last_b]
        # In the written form, the tokens of one side stand behind those of the other up to and with their group.
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = a
        order[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b
        order[last_a + np.append(0, last_b[:-1] + 1)] += self.n_ids
        order[last_a + last_b + 1] += 2 * self.n_ids
        return len(a), len(b), _joined(self.numbers, order)[:-1].decode(), links


def _joined(spelling: pa.Array, ids: np.ndarray) -> bytes:
    """The entries of some ids one after the other, as Arrow keeps them."""
    taken = spelling.take(pa.array(ids))
    _, ends, data = taken.buffers()
    return data.to_pybytes()[: np.frombuffer(ends, dtype=np.int32)[len(taken)]] if data else b""


def _text_digest():
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _files(vocabulary: str | None, model: str | None) -> tuple[str, bytes]:
    """Both tokenizers' contents, so that tasks need no files; by default those in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(vocabulary, encoding="utf-8") as v, open(model, "rb") as m:
        return v.read(), m.read()


def align_texts(df: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Each distinct text of ``df`` once: ``digest, copies, n_a, n_b, groups, pairs, times``.

    ``digest`` is the text's SHA-256 and ``copies`` the number of its rows.
    ``groups`` writes the ids of both sides as ``1,2|3;4|5,6``: two groups here.
    ``pairs`` has each linked pair of ids once, as left id times the size of the
    right vocabulary plus right id, and ``times`` how often the text links it.
    NULL counts as an empty text, which has no tokens.  Neither has a text that
    a tokenizer does not give back byte by byte, for example one with ``▁``.
    """
    files = _files(vocabulary, model)
    # Copies are counted where they are read, so a text that fills a third of the table is sent once by each task.
    texts = df.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(*files)
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows = []
                for text in part.column("text"):
                    n_a, n_b, groups, links = aligner.align(text.as_py()) or (0, 0, "", np.empty(0, dtype=np.int64))
                    rows.append((n_a, n_b, groups, *np.unique(links, return_counts=True)))
                types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                names = ["digest", "copies", "n_a", "n_b", "groups", "pairs", "times"]
                yield pa.RecordBatch.from_arrays([part.column("digest"), part.column("copies"), *arrays], names=names)

    return texts.select(_text_digest().alias("digest"), "copies", "text").mapInArrow(align, _ALIGNED)


def count_pairs(aligned: DataFrame, n_right: int) -> DataFrame:
    """How often the corpus links two ids, and whether no id is linked more often to the right one: ``pair, count, best``.

    Linked tokens end together, so one of them ends with the other.  A token
    has no more endings than bytes, so there are at most as many pairs as both
    vocabularies have bytes, however large the corpus is.
    """
    linked = aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = linked.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum(F.col("link.times") * F.col("copies")).alias("count"))
    right = F.col("pair") % n_right
    most = counts.groupBy(right.alias("right")).agg(F.max("count").alias("most"))
    return counts.join(most, right == F.col("right")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _measure(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of its pairs."""
    # Bounded by the vocabularies, see count_pairs.
    known = counts.orderBy("pair").toPandas()
    pair, count, best = (known[c].to_numpy() for c in ("pair", "count", "best"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            at = np.searchsorted(pair, pairs.flatten().to_numpy())
            weight = times.flatten().to_numpy().astype(np.int64)
            ends = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
            sums = [np.append(0, np.cumsum(w)) for w in (weight, weight * best[at], weight * count[at])]
            arrays = [pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()) for s in sums]
            others = [n for n in batch.schema.names if n not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *arrays], names=[*others, "n_links", "n_best", "count_sum"])

    schema = aligned.drop("pairs", "times").schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(look_up, schema)


def align_documents(df: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """``df`` with measures of how its two token sequences match in place of ``text``.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups, ``n_links`` the
    linked tokens and ``n_best`` those of them whose right id is linked to no
    other id more often in all of ``df``.  ``count_sum`` adds up, over the links,
    how often ``df`` links their ids.  ``groups_sha256`` identifies the groups as
    ``align_texts`` writes them; it is empty for texts without tokens, whose
    other measures are 0.  All rows come back, repeated ones too.  Columns with
    these names are replaced.
    """
    from sentencepiece import SentencePieceProcessor

    folder = workspace.run_dir(df.sparkSession, "alignment")
    aligned = align_texts(df, vocabulary, model)
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    n_groups = F.when(F.col("n_a") > 0, F.length("groups") - F.length(F.replace("groups", F.lit(";"), F.lit(""))) + 1).otherwise(0)
    aligned = workspace.materialize(
        aligned.withColumn("groups_sha256", groups).withColumn("n_groups", n_groups.cast("bigint")).drop("groups"), f"{folder}/texts"
    )
    n_right = SentencePieceProcessor(model_proto=_files(vocabulary, model)[1]).get_piece_size()
    counts = workspace.materialize(count_pairs(aligned, n_right), f"{folder}/pairs")
    texts = workspace.materialize(_measure(aligned, counts), f"{folder}/measures")

    outputs = (*MEASURES, "groups_sha256")
    others = [c for c in df.columns if c != "text" and c not in outputs]
    rows = df.select(F.struct(*others).alias("row"), _text_digest().alias("digest"))
    total = texts.agg(F.sum("copies")).first()[0] or 0
    common = F.broadcast(texts.filter(F.col("copies") > COMMON_SHARE * total))
    rare = texts.filter(F.col("copies") <= COMMON_SHARE * total)
    measured = [rows.join(common, "digest"), rows.join(common.select("digest"), "digest", "left_anti").join(rare, "digest")]
    return measured[0].unionByName(measured[1]).select("row.*", *outputs)


def align_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every stored document."""
    return align_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
