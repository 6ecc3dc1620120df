"""Token counts under a SentencePiece model, without building the tokens.

The distinct chunks of a batch of texts form a trie.  Sorted, they pass
through it depth first, and a stack keeps the forward scores of the current
path, so the scores of a prefix are computed once for all chunks that share
it.  The end of each chunk stores how many tokens lead there.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hoopframe.llm.pieces import BPE, MEMORY, PieceModel, model_path
from hoopframe.operators.partitioning import spread
from hoopframe.sources.tables import read_table

#: Texts whose new chunks go through the trie together.
TEXTS_AT_ONCE = 2000
CHARS_AT_ONCE = 8_000_000


def count_spelled(model: PieceModel, chunks: list[str]) -> dict[str, int]:
    """The number of tokens of each chunk; all of its characters must be pieces."""
    counts: dict[str, int] = {}
    ids, scores, follows, longest = model.ids, model.scores, model.follows, model.longest
    only_path = model.kind == BPE
    # For each prefix on the path: its best score, its last piece and its number of tokens.
    best: list[float | None] = [0.0]
    last, tokens = [-1], [0]
    before = ""
    for chunk in sorted(chunks):
        shared = len(commonprefix((before, chunk)))
        del best[shared + 1 :], last[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(chunk) + 1):
            top, piece_there, n = None, -1, 0
            for start in range(max(0, end - longest), end):
                piece = ids.get(chunk[start:end])
                if piece is None or best[start] is None:
                    continue
                score = best[start] + scores[piece]
                if (top is None or score > top) and follows(last[start], piece):
                    top, piece_there, n = score, piece, tokens[start] + 1
                    if only_path:
                        break
            best.append(top)
            last.append(piece_there)
            tokens.append(n)
        counts[chunk] = tokens[-1]
        before = chunk
    return counts


def count_chunks(model: PieceModel, chunks: set[str]) -> dict[str, int]:
    """The number of tokens of any chunks."""
    direct = {c for c in chunks if not model.merges_blanks(c) and all(x in model.ids for x in c)}
    parts = {c: model.split_known(c) for c in chunks - direct}
    spelled = {p for split in parts.values() for p in split if p in model.ids or len(p) > 1}
    counts = count_spelled(model, [*direct, *(p for p in spelled if not model.merges_blanks(p))])
    counts |= {p: len(model.merged(p)) for p in spelled if model.merges_blanks(p)}
    for c, split in parts.items():
        counts[c] = sum(counts[p] if p in spelled else len(model.byte_ids(p)) for p in split)
    return counts


def count_tokens(df: DataFrame, model_file: str | None = None, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``df`` with its text column replaced by the number of tokens.

    NULL and empty texts have 0.  A column already named like ``count`` is
    replaced.  All rows come back.
    """
    model = PieceModel(model_path(model_file))
    others = [c for c in df.columns if c not in (text, count)]

    def slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[list[str]]]]:
        begin, size, held = 0, 0, []
        for k, t in enumerate(batch.column(text)):
            chunks = model.chunks(t.as_py() or "")
            held.append(chunks)
            size += len(t.as_py() or "")
            if len(held) >= TEXTS_AT_ONCE or size >= CHARS_AT_ONCE or k == batch.num_rows - 1:
                yield batch.slice(begin, len(held)), held
                begin, size, held = k + 1, 0, []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for part, texts in slices(batch):
                if len(known) >= MEMORY:
                    known.clear()
                known |= count_chunks(model, {c for chunks in texts for c in chunks} - known.keys())
                totals = [sum(map(known.__getitem__, chunks)) for chunks in texts]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(totals, pa.int64())], names=[*others, count])

    return df.select(*others, text).mapInArrow(run, df.select(*others).schema.add(count, T.LongType()))


def count_document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens`` for every stored document."""
    return count_tokens(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
