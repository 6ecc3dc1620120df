"""Token alignment against plain Python over made-up texts, cut by another tokenizer library."""

import hashlib
import json
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from hoopframe.llm import alignment

#: Made up, with characters that one of the vocabularies lacks, markup of special tokens, and copies.
TEXTS = [
    "The committee's 42 members don't agree; they'll meet again.", "Größere Häuser kosten 1.234,50 € im Monat.", "naïve café — 東京 🙂 \x00 end",
    "<s>plain</s> <unk> <|endoftext|> text", "  two  blanks\n\n\tand a tab ", "a sign ▁ that comes back as a blank", "", None, " ", "x",
    *["a text that many rows share"] * 30, "many rows share a text",
]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        names = {k: t for t, k in json.load(f)["model"]["vocab"].items()}
    letters = alignment._printed_bytes()
    assert ByteLevel().decode([names[k] for k in left.encode(" é").ids]) == " é"

    def right_bytes(k):
        piece = right.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if right.is_byte(k) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in TEXTS:
        a = [(k, bytes(letters[c] for c in names[k])) for k in left.encode(" " + text).ids] if text else []
        b = [(k, right_bytes(k)) for k in right.encode(text)] if text else []
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            a = b = []
        ends = [{len(b"".join(x for _, x in side[: i + 1])): i for i in range(len(side))} for side in (a, b)]
        groups, i, j = [], 0, 0
        links = []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            last_a, last_b = ends[0][end], ends[1][end]
            groups.append(",".join(str(k) for k, _ in a[i : last_a + 1]) + "|" + ",".join(str(k) for k, _ in b[j : last_b + 1]))
            links.append((a[last_a][0], b[last_b][0]))
            i, j = last_a + 1, last_b + 1
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (
            n_a, n_b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(groups.encode()).hexdigest() if n_a else "",
        )
        for n_a, n_b, groups, links in rows
    ]


def test_measures_equal_brute_force(spark, expected):
    rows = [(k, text, "x", 1) for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, count_sum int").repartition(3)
    got = alignment.align_documents(docs)
    assert got.columns == ["doc_id", "digest", *alignment.MEASURES, "groups_sha256"]
    assert {r["doc_id"]: tuple(r)[2:] for r in got.collect()} == dict(enumerate(expected))
    assert sum(e[4] < e[3] for e in expected) > 0


def test_repeated_rows_and_missing_ids_come_back(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, "some words"), (2, None)], "doc_id bigint, text string")
    got = alignment.align_documents(docs).collect()
    assert Counter((r["doc_id"], r["n_a"], r["count_sum"]) for r in got) == {(1, 2, 6): 2, (None, 2, 6): 1, (2, 0, 0): 1}


def test_very_long_runs_are_aligned():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as v, open(f"{folder}/piece_bpe_32k.model", "rb") as m:
        aligner = alignment.Aligner(v.read(), m.read())
    for text in (" " * 1_000_000 + "x", "a" * 1_000_000, "so, " * 250_000):
        n_a, n_b, groups, links = aligner.align(text)
        assert groups.count(";") + 1 == len(links) and min(n_a, n_b) >= len(links) > 0


def test_empty_table(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
