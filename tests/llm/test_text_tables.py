"""Line dedup, quality rules, the similarity join and decontamination against plain Python over small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from hoopframe.llm import decontaminate, line_dedup, quality, similar

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, source string, n_lines string, root string, size string"


def words(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, copies, shared lines, and odd ones."""
    rng = random.Random(3)
    shared = [" ".join(words(rng, 8)) for _ in range(4)]
    out = []
    for k in range(60):
        lines = [" ".join(words(rng, 12)) for _ in range(rng.randrange(1, 8))]
        if k % 3 == 0:
            lines.insert(rng.randrange(len(lines) + 1), f"  {shared[k % 4].upper()}\t")
        out.append((k, "\n".join(lines), f"host{k % 2}"))
    base = words(rng, 120)
    for k in range(60, 90):
        near = list(base)
        for _ in range(k % 4):
            near[rng.randrange(120)] = "changed"
        out.append((k, " ".join(near), "host0"))
    odd = [None, "", " \n\t ", "two words", "Ärger\x00 mit Zeichen", "same line of twenty chars\n" * 5, "w " * 30_000]
    out += [(90 + k, text, None) for k, text in enumerate(odd)]
    out += [out[3], out[3], (None, "a text without an id, five words", "host1"), (None, None, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(5)


def test_repeated_lines_stay_in_the_largest_document(docs, rows):
    holders = defaultdict(set)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))

    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = Counter()
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(d for d in holders[key(x)] if d is not None)
        ]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_repeated_lines(docs)
    assert set(got.columns) == set(docs.columns) | {"n_dropped"}
    assert Counter(tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == expected
    assert sum(k[3] for k in expected) > 10


def test_a_full_filter_changes_nothing(docs):
    """With a filter far too small every line is a suspect, and the exact count decides."""
    usual = line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "n_dropped")
    tiny = line_dedup.drop_repeated_lines(docs, bits=64 * 8 * 2).select("doc_id", "text", "n_dropped")
    assert Counter(usual.collect()) == Counter(tiny.collect())


def shingles(text):
    w = (text or "").lower().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_similar_documents_equal_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 8)  # so that clusters are dealt out as pairs of blocks
    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = Counter((rows[k][0], least[group[k]], links[k]) for k in range(len(rows)))
    assert Counter(tuple(r) for r in similar.similar_documents(docs).collect()) == expected
    assert max(links) > 20


def test_a_line_of_many_documents_outlives_the_removal_of_near_copies(spark):
    """Made up: two of the four documents with a line are near copies."""
    rng = random.Random(7)
    shared, body = " ".join(words(rng, 8)), " ".join(words(rng, 150))
    rows = [(k, f"{shared}\n{body if k in (1, 4) else ' '.join(words(rng, 150))}", 0) for k in range(1, 5)]
    docs = corpus_pipeline.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"), "")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.one_of_similar(spark, docs, "").collect()}
    assert left.keys() == {2, 3, 4}
    assert [k for k, text in left.items() if shared in text] == [4]


def test_pairs_at_the_threshold_are_not_pruned():
    least = similar.least_agreement(0.8)
    n = similar.BANDS * similar.BAND_ROWS
    assert all(least[k] <= 0.8 * k for k in range(n + 1))
    assert least[n] > 0.4 * n


def test_base_counts_and_verdict(docs, rows):
    got = defaultdict(list)
    for r in quality.judge_documents(docs).collect():
        got[r["doc_id"]].append(r)
    assert sum(map(len, got.values())) == len(rows)
    for doc, text, _ in rows:
        if doc is None:
            continue
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
        r = got[doc][0]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered),
        ), doc
        assert r["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))


def test_depleted_documents_go_and_one_keeps_the_lines(spark):
    """Made up: thirty pages of one host are little but its notice; another host has the notice once."""
    rng = random.Random(5)
    notice = "\n".join(" ".join(words(rng, 20)) for _ in range(4))
    thin = [(k, f"{notice}\npage {k}", "a") for k in range(30)]
    full = [(100 + k, f"{notice}\n" + "\n".join(" ".join(words(rng, 20)) for _ in range(9)), "a") for k in range(30)]
    other = [(200, notice, "b")]
    docs = spark.createDataFrame(thin + full + other, "doc_id bigint, text string, source string")
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert kept == {0, 200, *range(100, 130)}


def test_common_lines_stay_in_a_document_that_is_kept(spark):
    """Made up: pages of one host are little but its notice; the first one only repeats it, and later ones have one more line."""
    rng = random.Random(6)
    *notice, more = [" ".join(words(rng, 20)) for _ in range(5)]
    rows = [(0, "\n".join(notice * 3), "a")]
    rows += [(k, "\n".join([*notice, *[more][: k >= 5], f"page {k}"]), "a") for k in range(1, 35)]
    docs = spark.createDataFrame(rows + rows[7:8], "doc_id bigint, text string, source string")
    assert {r["doc_id"] for r in quality.keep_good_documents(docs).collect()} == {1, 5}


def test_common_lines_leave_the_kept_texts(spark):
    """Made-up pages of one host with the same short line."""
    rng = random.Random(8)
    bodies = [" ".join(words(rng, 60)) for _ in range(30)]
    docs = spark.createDataFrame([(k, f"{b}\n Share  this\n\nend {k}", "a", 0) for k, b in enumerate(bodies)], "doc_id bigint, text string, source string, n_chars bigint")
    got = {r["doc_id"]: r for r in corpus_pipeline.good_documents(spark, docs, "").collect()}
    assert {k: r["text"] for k, r in got.items()} == {k: f"{b}\n{' Share  this' + chr(10) if k == 29 else ''}\nend {k}" for k, b in enumerate(bodies)}
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


ITEM = "Then Anna drove 120 km to Berlin and then paid 35 euros for a ticket while Anna waited two more hours at the gate."


def test_leaks_with_other_values_are_found(spark):
    """Made-up benchmark items in made-up documents."""
    benchmark = spark.createDataFrame(
        [(1, ITEM), (2, "short item here"), (3, None), (4, ""), (5, "1 2 3 4 5 6 7 8 9 10")], "item_id bigint, text string"
    )
    renamed = "so " + ITEM.replace("Anna", "Maria").replace("120", "80").replace("Berlin", "Paris")
    mixed = "so " + ITEM.replace("while Anna", "while Maria")
    rows = [
        (10, f"Some words before. so {ITEM} And after."), (11, renamed), (12, mixed), (13, None), (14, ""),
        (15, "nothing of the kind stands in this text about trains and gates"), (16, "a short item here too"), (17, "9 8 7 6 5 4 3 2 1 0"),
        (10, f"Some words before. so {ITEM} And after."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, window string")
    got = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got.keys() >= {(10, 1), (11, 1), (16, 2)}
    assert got[11, 1] and (12, 1) not in got
    assert not {d for d, _ in got} & {13, 14, 15, 17}


def test_short_items_are_found_in_longer_texts(spark):
    """Made-up questions in made-up documents."""
    benchmark = spark.createDataFrame(
        [(1, "Who wrote Hamlet?"), (2, "What is the capital of France?"), (3, "Why?"), (4, "7 8 9")], "item_id bigint, text string"
    )
    rows = [
        (1, "They were asked: Who wrote Hamlet? Nobody in the room had an answer to that."),
        (2, "The first question was: What is the capital of France? It is an easy one."),
        (3, "It is often asked what is the capital of Spain, and the answer is Madrid."),
        (4, "Who wrote Faust? The numbers 7 8 9 are not an answer to this question."),
    ]
    got = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"], r["changed"]) for r in got) == [(1, 1, 1.0, False), (2, 2, 1.0, False), (3, 2, 1.0, True)]


def test_encoded_documents_are_decoded_and_compared(spark):
    docs = spark.createDataFrame([(1, "Some words,  and Ärger.\n", "a"), (2, None, "b")], "doc_id bigint, text string, source string")
    got = corpus_pipeline.as_ids(spark, docs, "")
    assert got.columns == ["doc_id", "source", "ids", "restored"]
    assert {r["doc_id"]: (len(r["ids"]) > 0, r["restored"]) for r in got.collect()} == {1: (True, True), 2: (False, True)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert quality.judge_documents(empty).count() == 0
    assert similar.similar_documents(empty).count() == 0
    assert decontaminate.find_leaks(empty, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_digest_depends_on_the_set_only():
    a = similar.shingle_set("a b c d e f a b c d e f")
    assert len(a) == len(shingles("a b c d e f a b c d e f"))
    assert len(hashlib.sha256(similar.set_digest(a)).digest()) == 32


def test_sums_are_found_as_they_are_written(spark):
    """Made-up items of little but numbers."""
    benchmark = spark.createDataFrame(
        [(1, "What is 12 + 34 + 56 + 78 + 90 + 11 + 13?"), (2, "3 1 4 1 5 9 2 6 5 3"), (3, ITEM)], "item_id bigint, text string"
    )
    rows = [
        (1, "Some words first. What is 12 + 34 + 56 + 78 + 90 + 11 + 13? It is 294."), (2, "What is 12 + 34 + 56 + 78 + 91 + 11 + 14? Hard."),
        (3, "the digits are 3 1 4 1 5 9 2 6 5 3 and so on"), (4, "the digits are 3 1 4 2 5 9 2 7 5 3 and so on"), (5, f"so {ITEM}"),
    ]
    got = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(1, 1), (3, 2), (5, 3)]


def test_leaks_equal_brute_force(spark):
    """Verbatim pieces of made-up items, long and short ones, in made-up documents."""
    rng = random.Random(21)

    def sentence(n):
        return " ".join(rng.choice([str(rng.randrange(100)), *words(rng, 3)]) for _ in range(n))

    items = [(k, sentence(rng.randrange(3, 30))) for k in range(60)]
    docs = []
    for k in range(200):
        item = rng.choice(items)[1].split()
        size = rng.randrange(1, len(item) + 1)
        at = rng.randrange(len(item) - size + 1)
        docs.append((k, f"{sentence(rng.randrange(20))} {' '.join(item[at : at + size])} {sentence(rng.randrange(20))}"))
    want = set()
    for i, item in items:
        sizes = set(decontaminate.template_windows(item)[2].tolist())
        for d, doc in docs:
            own = set(zip(*decontaminate.template_windows(item)[:2]))
            there = set(decontaminate.template_windows(doc, sizes)[1].tolist())
            if own and len({p for p, h in own if int(h) in there}) >= decontaminate.MIN_SHARE * len({p for p, _ in own}):
                want.add((d, i))
    schema = "bigint, text string"
    got = decontaminate.find_leaks(spark.createDataFrame(docs, f"doc_id {schema}"), spark.createDataFrame(items, f"item_id {schema}"))
    found = {(r["doc_id"], r["item_id"]) for r in got.collect()}
    # Windows may stand there with values that do not fit, so the plain comparison finds no fewer.
    assert found <= want and {(d, i) for d, doc in docs for i, item in items if f" {item} " in f" {doc} "} <= found and len(found) > 50
