"""Fill-in-the-middle texts against plain Python over code points, and back."""

import hashlib
import random
import re

import numpy as np

from hoopframe.llm import middle

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    first, last = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    a, b, c = ("".join(x) for x in (tokens[:first], tokens[first:last], tokens[last:]))
    if h4 % 100 < 20:
        return len(tokens), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(tokens), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def made_up_texts():
    rng = random.Random(4)
    letters = "abcXYZ  \n\t.,0é߿ࠀ東�🙂\x00[@`{<P>S"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(300)]
    return [*texts, None, "", "x", "é", "a text with <M> in it", "<", "<<<S", "word " * 40_000 + "é" * 9_000, "a" * 200_000]


def test_texts_equal_plain_python(spark):
    rows = [(k, text, "mine", 5) for k, text in enumerate(made_up_texts())] + [(None, "no key here", "x", 1), (3, "same key, other text", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string, row int").repartition(3)
    out = middle.fill_in_middle(docs)
    assert out.columns == ["doc_id", "row", *middle.OUTPUTS]
    got = out.withColumn("back", middle.restored(out["output"], out["form"])).collect()
    want = sorted(((doc, *expected(doc, text), text or "") for doc, text, *_ in rows), key=repr)
    assert sorted(((r["doc_id"], *r[2:]) for r in got), key=repr) == want
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_places_convert_both_ways():
    for text in made_up_texts():
        text = (text or "")[:300]
        index = middle.CharacterIndex(np.frombuffer(text.encode(), dtype=np.uint8))
        ends = [len(text[:k].encode()) for k in range(len(text) + 1)]
        assert [index.to_bytes(k) for k in range(len(text) + 1)] == ends
        assert [index.to_chars(e) for e in ends] == list(range(len(text) + 1))


def test_empty_table(spark):
    assert middle.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
