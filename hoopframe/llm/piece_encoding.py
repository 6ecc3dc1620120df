"""Encoding texts as SentencePiece ids, and decoding them.

An Aho-Corasick automaton holds all pieces.  One pass over a chunk of text
yields, at each position, every piece that ends there, from the longest on:
the automaton's output links.  Each of them offers a way to reach the position
from the piece's start, and the best allowed one is kept (Viterbi).  In a BPE
model one way at most is allowed.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopframe import workspace
from hoopframe.llm.names import free_names
from hoopframe.llm.pieces import BLANK_SIGN, BPE, MEMORY, PieceModel, model_path
from hoopframe.operators.partitioning import spread
from hoopframe.sources.tables import read_table


class _Met(dict):
    """Results by chunk, found out when a chunk is first met.

    When half of the memory is full, its contents become the older half, from
    which chunks come back when they are met again.  So frequent ones stay.
    """

    def __init__(self, find_out: Callable[[str], bytes]) -> None:
        self.find_out = find_out
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        found = self.older.get(chunk) or self.find_out(chunk)
        if len(self) >= MEMORY // 2:
            self.older = dict(self)
            self.clear()
        if len(chunk) < 64:
            self[chunk] = found
        return found


class PieceEncoder:
    def __init__(self, model: PieceModel) -> None:
        import ahocorasick

        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece, k in model.ids.items():
            self.automaton.add_word(piece, (k, len(piece), model.scores[k]))
        self.automaton.make_automaton()
        self.letters = {p for p in model.ids if len(p) == 1}
        self.seen = _Met(self._encode_chunk)

    def _best_path(self, chunk: str) -> list[int]:
        known, follows, many = self.model.pairs.get, self.model.follows, self.model.many
        n = len(chunk)
        # The last piece on the way to each position, and its length; None: not reached.
        last: list[int | None] = [-1] + [None] * n
        sizes = [0] * (n + 1)
        if self.model.kind == BPE:
            # Only one way is allowed, so the first one found is the best, and the shorter pieces there can be passed over.
            reached = -1
            for end, (piece, size, _) in self.automaton.iter(chunk):
                if end == reached:
                    continue
                before = last[end + 1 - size]
                if before is None:
                    continue
                # Most pairs have been met, and looking them up here saves a call.
                allowed = known(before * many + piece)
                if allowed or (allowed is None and follows(before, piece)):
                    last[end + 1], sizes[end + 1] = piece, size
                    reached = end
        else:
            best = [0.0] + [float("-inf")] * n
            for end, (piece, size, score) in self.automaton.iter(chunk):
                end += 1
                score += best[end - size]
                if score > best[end]:
                    best[end], last[end], sizes[end] = score, piece, size
        out = []
        while n:
            out.append(last[n])
            n -= sizes[n]
        return out[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        out: list[int] = []
        for part in [chunk] if self.letters.issuperset(chunk) else self.model.split_known(chunk):
            if part not in self.model.ids and len(part) == 1:
                out += self.model.byte_ids(part)
            elif self.model.merges_blanks(part):
                out += self.model.merged(part)
            else:
                out += self._best_path(part)
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> array:
        """The ids of a text; NULL and empty texts have none."""
        return array("i", b"".join(map(self.seen.__getitem__, self.model.chunks(text or ""))))


def encode_texts(df: DataFrame, model_file: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with its text column replaced by the ``ids`` of each text, an array without NULLs.

    NULL and empty texts give an empty array.  A column already named ``ids``
    is replaced.  All rows come back.
    """
    model = PieceModel(model_path(model_file))
    others = [c for c in df.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                offsets, flat = array("i", [0]), array("i")
                for t in part.column(text):
                    flat.extend(encoder.encode(t.as_py()))
                    offsets.append(len(flat))
                lists = pa.ListArray.from_arrays(pa.array(memoryview(offsets), pa.int32()), pa.array(memoryview(flat), pa.int32()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), lists], names=[*others, ids])

    schema = df.select(*others).schema.add(ids, T.ArrayType(T.IntegerType(), False))
    return df.select(*others, text).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, model_file: str | None = None, ids: str = "ids", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """``df`` with its ids column replaced by the text they spell, or joined by it if ``keep_ids``.

    This restores encoded texts exactly, except that ``▁`` itself comes back
    as a blank, as the format has no other sign for it.  NULL ids give an empty
    text.  Ids of control pieces spell nothing, and bytes that are not UTF-8
    become U+FFFD.
    """
    model = PieceModel(model_path(model_file))
    spelled = {k: t.encode() for k, t in model.texts.items()} | {k: bytes([b]) for b, k in model.bytes.items()}
    others = [c for c in df.columns if c != text and (keep_ids or c != ids)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry stands for ids that spell nothing.
        nothing = max(spelled) + 1
        table = pa.array([spelled.get(k, b"") for k in range(nothing + 1)], pa.binary())
        for batch in batches:
            texts = []
            for row in batch.column(ids):
                data = b""
                if row.is_valid and len(row.values):
                    known = pc.fill_null(row.values, nothing).to_numpy()
                    spelling = table.take(pa.array(np.where((known < 0) | (known > nothing), nothing, known)))
                    # Arrow keeps the bytes of all pieces one after the other.
                    _, ends, joined = spelling.buffers()
                    data = joined.to_pybytes()[: np.frombuffer(ends, dtype=np.int32)[len(spelling)]] if joined else b""
                texts.append(data.decode("utf-8", "replace").removeprefix(" "))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(texts, pa.string())], names=[*others, text])

    schema = df.select(*others).schema.add(text, T.StringType())
    return df.select(*others, *([] if keep_ids else [ids])).mapInArrow(decode, schema)


def encode_and_restore(df: DataFrame) -> DataFrame:
    """``df`` with ``ids, restored`` in place of its ``text``; ``restored`` says that decoding the ids gave the text back.

    NULL and empty texts have no ids and come back as empty ones; an empty table stays empty.
    """
    name = free_names(df, "digest")[0]
    digest = F.sha2(F.replace(F.coalesce("text", F.lit("")), F.lit(BLANK_SIGN), F.lit(" ")), 256)
    encoded = encode_texts(df.withColumn(name, digest))
    # Stored in between, so that an executor never holds the processes of both steps at once.
    encoded = workspace.materialize(encoded, workspace.run_dir(df.sparkSession, "piece_ids"))
    decoded = decode_ids(encoded, keep_ids=True)
    return decoded.withColumn("restored", F.sha2("text", 256) == F.col(name)).drop("text", name)


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, restored`` for every stored document; ``restored`` says that decoding gave its text back."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return encode_and_restore(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "restored")
