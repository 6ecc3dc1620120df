"""The whole pipeline on small made-up tables."""

import random

import corpus_pipeline

#: The names of columns that operators might use for themselves.
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, lost string, listed string, digest string, row_key string, lost_keys string, `before` string"


def sentence(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(60)) for _ in range(n))


def tables(spark, rows):
    docs = spark.createDataFrame([(k, t, "host", 0, *"abcdef") for k, t in rows], SCHEMA)
    benchmark = spark.createDataFrame([(1, "Is the answer to 17 + 25 + 31 + 48 + 92 + 77 + 15 really 305?"), (2, None)], "item_id bigint, text string")
    return {"documents": docs, "benchmark": benchmark}


def test_every_stage_takes_effect(spark, table_dir):
    rng = random.Random(31)
    shared = [sentence(rng, 12) for _ in range(8)]
    own = {k: sentence(rng, 120) for k in range(1, 12)}
    rows = [(k, f"{own[k]}\n{shared[k % 2]}") for k in range(1, 9)]
    near = own[9].split()
    near[7] = "changed"
    rows += [(9, own[9]), (10, " ".join(near)), (10, " ".join(near))]
    rows += [(11, f"{own[11]}\nIs the answer to 17 + 25 + 31 + 48 + 92 + 77 + 15 really 305?")]
    # Little but shared lines: the last one keeps them, the others have nothing left.
    rows += [(k, "\n".join(shared[2:])) for k in (20, 21, 22, 23)]
    rows += [(30, None), (31, ""), (32, "too short"), (33, "again and again " * 40), (None, sentence(rng, 80))]
    got = corpus_pipeline.run(spark, table_dir(spark, tables(spark, rows))).collect()
    ids = [r["doc_id"] for r in got if r["doc_id"] is not None]
    longer = [9] if len(own[9]) > len(" ".join(near)) else [10, 10]
    assert sorted(ids) == [*range(1, 9), *longer, 23]
    assert all(len(r["ids"]) >= 10 and r["restored"] and r["lost"] == "a" for r in got)


def test_near_copies_leave_the_one_with_the_shared_line(spark):
    """The last document with a line is a near copy of a later one that never had it."""
    rng = random.Random(32)
    line, body = sentence(rng, 9), sentence(rng, 150)
    docs = [(1, f"{sentence(rng, 60)}\n{line}"), (2, f"{sentence(rng, 60)}\n{line}"), (3, f"{body}\n{line}"), (4, body)]
    df = tables(spark, docs)["documents"]
    left = corpus_pipeline.one_of_similar(spark, corpus_pipeline.without_repeated_lines(spark, df, ""), "")
    assert [r["doc_id"] for r in left.collect() if line in r["text"]] == [3]


def test_empty_tables_stay_empty(spark, table_dir):
    assert corpus_pipeline.run(spark, table_dir(spark, tables(spark, []))).count() == 0
