"""Operators that judge or convert one text at a time, against other implementations or exact round trips."""

import gzip
import hashlib
import io
import os
import random
import re
from fnmatch import fnmatchcase

import pytest

from hoopframe.llm import chat, licenses, piece_encoding, token_counts, urls, warc
from hoopframe.llm.pieces import PieceModel, model_path

ODD_TEXTS = [
    None, "", " ", "  two  blanks ", "line\n\nbreaks\r\n\ttab", "日本語 𐍈 é é", "\x00<s></s><0x0A>", "a" * 70, "x" * 5000 + " y",
    "      six blanks", "naïve.²." * 3, "def f(x):\n        return x",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = "the of ing tion er un re  \n . , ( ) 12 7 ß ü ñ ▁".split(" ")
    return ODD_TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(200)]


def unigram_model(folder):
    """The pieces of the BPE model with scores like logarithms of frequencies, as a unigram model."""
    import math

    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_path(), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    for k, piece in enumerate(proto.pieces):
        if piece.type == piece.NORMAL:
            # Multiples of 1/64 add up exactly, whatever the precision.
            piece.score = -round(64 * math.log(k + 10)) / 64
    path = os.path.join(folder, "unigram.model")
    with open(path, "wb") as f:
        f.write(proto.SerializeToString())
    return path


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_ids_and_counts_equal_the_library(spark, texts, kind, tmp_path):
    from sentencepiece import SentencePieceProcessor

    path = model_path() if kind == "bpe" else unigram_model(tmp_path)
    processor = SentencePieceProcessor(model_file=path)
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "key int, text string, n_tokens string")
    encoded = piece_encoding.encode_texts(df, path)
    ids = {r["key"]: r["ids"] for r in encoded.collect()}
    sums = {r["key"]: r["n_tokens"] for r in token_counts.count_tokens(df, path).collect()}
    scores = PieceModel(path).ranks
    for k, text in enumerate(texts):
        expected = processor.encode(text or "")
        if kind == "unigram":  # another path may be as good
            assert sum(scores.get(i, 0) for i in ids[k]) == pytest.approx(sum(scores.get(i, 0) for i in expected)), text
        else:
            assert ids[k] == expected, text
        assert sums[k] == len(ids[k])
    back = {r["key"]: r["text"] for r in piece_encoding.decode_ids(encoded, path).collect()}
    assert back == {k: (t or "").replace("▁", " ") for k, t in enumerate(texts)}


def test_globs_match_like_regular_expressions():
    rng = random.Random(2)
    globs = ["", "*", "**", "?", "*.com/**", "a*b", "*a*a*", "\\*a", "*ab/??", "**/b", "a" * 70 + "*", "é*"]
    globs += ["".join(rng.choice(["a", "b", "/", "*", "**", "?"]) for _ in range(rng.randrange(9))) for _ in range(60)]
    strings = ["", "a", "/", "*a", "é/", "é1", "a" * 75, ".x.com/", ".com/a/b"]
    strings += ["".join(rng.choice("aab/.") for _ in range(rng.randrange(12))) for _ in range(400)]

    def pattern(glob):
        parts = re.findall(r"\\.|\*+|.", glob)
        return "".join("[^/]*" if p == "*" else ".*" if p[0] == "*" else "[^/]" if p == "?" else re.escape(p[-1]) for p in parts)

    automaton = urls.GlobAutomaton(globs)
    assert automaton.words > 2
    expected = [next((k for k, g in enumerate(globs) if re.fullmatch(pattern(g), s, re.S)), -1) for s in strings]
    assert automaton.first_match([s.encode() for s in strings]).tolist() == expected
    assert urls.GlobAutomaton(["*x*"]).first_match([b"axb", b"ab"]).tolist() == [0 if fnmatchcase("axb", "*x*") else -1, -1]


def test_thousands_of_rules_equal_regular_expressions():
    """Made-up block list: hosts, words of hosts and paths."""
    rng = random.Random(5)
    names = ["".join(rng.choice("abcde") for _ in range(rng.randrange(3, 6))) for _ in range(3000)]
    lines = ["verdict,kind,pattern", "# a comment", ""]
    lines += [f"block,word,{n}" if k % 3 else f"allow,glob,*.{n}.org/{n[0]}/**" for k, n in enumerate(names)]
    rules = urls.parse_rules(lines)
    assert len(rules) == 9000
    hosts = [rng.choice([".", ".www.", ".m-"]) + rng.choice(names)[: rng.randrange(3, 6)] + rng.choice([".org", "-x.net"]) for _ in range(500)]
    texts = [h + rng.choice(["", "/", "/a/1", "/b/c/2"]) for h in hosts]
    patterns = [re.compile(re.escape(r.glob).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")) for r in rules]
    expected = [next((k for k, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts]
    assert 0 < expected.count(-1) < len(texts)
    assert urls.GlobAutomaton([r.glob for r in rules]).first_match([t.encode() for t in texts]).tolist() == expected
    with pytest.raises(ValueError, match="not a rule"):
        urls.parse_rules(["verdict,kind,pattern", "deny,word,x"])


def test_urls_are_judged_by_the_longest_rule(spark):
    """Made-up addresses."""
    cases = {
        "http://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://a.net/es/1#top": ("a.net", "/es/1", "net/es/", "block"),
        "https://a.org/x.net/es/": ("a.org", "/x.net/es/", None, "allow"),
        "https://casino-x.org": ("casino-x.org", "", None, "block"),
        "https://a.com": ("a.com", "", None, "allow"),
        "https://adult-education.org/1": ("adult-education.org", "/1", None, "allow"),
        "https://adulthood.org/casino": ("adulthood.org", "/casino", None, "allow"),
        "https://free-Bets.org/1": ("free-bets.org", "/1", None, "block"),
        "https://a.org/x.zip?y": ("a.org", "/x.zip", None, "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "a/" * 3000: ("a", "/" + "a/" * 2999, None, "allow"),
    }
    df = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)], "page_id bigint, url string, host string")
    got = urls.filter_urls(df, "page_id", "url", urls.SITE_RULES, urls.read_rules(spark, str(urls.GENERAL_RULES))).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in got} == dict(enumerate(cases.values()))


def test_chats_round_trip(spark):
    """Made-up turns whose texts look like control strings."""
    tricky = ["<|end|>", "<\\|next|>", "<\\\\|turn user|>\n", "a<", "|>", "", None, "\\### Assistant: </turn> ok", "$1 \\1"]
    rows = [(1, k, ("user", "assistant")[k % 3 == 0], t, "x") for k, t in enumerate(tricky)]
    rows += [(2, 0, "a|>\nb", "odd role", "x"), (2, 1, None, "no role", "x"), (2, None, "assistant", "first", "x"), (None, 0, "assistant", "t", "x")]
    rows += [(3, 5, "assistant", "same", "x")] * 2
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, turns string").repartition(4)
    chats = chat.format_chats(df)
    got = {r["conv_id"]: r for r in chats.withColumn("turns", chat.read_turns(chats["formatted"])).withColumn("loss", chat.trained_texts(chats["formatted"], chats["loss_spans"])).collect()}
    assert len(got) == 4
    for conversation, r in got.items():
        turns = sorted((x[1] is not None, x[1] or 0, x[2] or "", x[3] or "") for x in rows if x[0] == conversation)
        assert [tuple(t) for t in r["turns"]] == [t[2:] for t in turns]
        assert r["loss"] == [t[3] for t in turns if t[2] == "assistant"]
    # Neighbours of one role share a block.
    assert got[1]["formatted"].count("<|turn ") < len(tricky)
    digests = {r["conv_id"]: r for r in chat.chat_digests(chats).collect()}
    assert digests[3]["loss_sha256"] == hashlib.sha256(b"samesame").hexdigest()


def test_licenses_are_found_in_place(spark):
    filler = " ".join(f"word{k}" for k in range(300))
    rows = [(k, f"{filler}. {text} {filler}") for k, texts in enumerate(licenses.NOTICES.values()) for text in texts]
    rows += [(90, None), (91, ""), (92, filler), (93, "Licensed under the"), (94, "RELEASED under the\nMIT   License")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, license string")
    got = licenses.find_licenses(df).collect()
    names = list(licenses.NOTICES)
    assert sorted((r["doc_id"], r["license"]) for r in got) == sorted((k, names[k] if k < 90 else "MIT") for k, _ in rows if k < 90 or k == 94)
    assert all(r["first_word"] == 300 for r in got if r["doc_id"] < 90)
    assert all(r["containment"] == 1 for r in got)


def test_a_notice_of_few_words_is_found_in_a_longer_text():
    finder = licenses.NoticeFinder(licenses.NOTICES, licenses.MIN_CONTAINMENT)
    assert finder.find("Copyright 2020 Someone. All rights reserved. All of these rights are reserved.") == [("All rights reserved", 3, 6, 1.0)]
    assert finder.find("All Rights Reserved") == [("All rights reserved", 0, 3, 1.0)]


def test_related_licenses_are_told_apart():
    """The notices are worded as in source files; the names in them are made up."""
    finder = licenses.NoticeFinder(licenses.NOTICES, licenses.MIN_CONTAINMENT)
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:\n{}Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.\n{}Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.\n"
    )
    names = (
        "{}Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.\n"
    )
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    texts = {
        gnu.format("General Public License", "3"): "GPL-3.0",
        gnu.format("General Public License", "2"): "GPL-2.0",
        gnu.format("Lesser General Public License", "3"): "LGPL-3.0",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        bsd.format("1. ", "2. ") + end: "BSD-2-Clause",
        bsd.format("* ", "* ") + end: "BSD-2-Clause",
        (bsd + names).format("1. ", "2. ", "3. ") + end: "BSD-3-Clause",
        (bsd + names).format("* ", "* ", "* ") + end: "BSD-3-Clause",
    }
    assert [[f[0] for f in finder.find(t)] for t in texts] == [[name] for name in texts.values()]


def test_archives_hold_each_record_as_a_member(spark, tmp_path):
    pages = [(5, "http://a/\r\nX: y", "<p>é</p>"), (3, "http://b", "<p>é</p>"), (9, None, None), (7, "http://c", ""), (1, "http://d", "z\r\n\r\nWARC/1.1\r\n" * 9), (None, "http://e", "e")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string").coalesce(2)
    warc.write_archives(df, str(tmp_path / "plain"))
    assert warc.normalise_archives(spark, str(tmp_path / "plain"), str(tmp_path / "members")) == len(pages)
    records = warc.read_archives(spark, str(tmp_path / "members"))
    got = {r["page"]: r for r in records.withColumn("page", warc.page_number(records["record_id"])).collect()}
    assert {k: r["record_type"] for k, r in got.items()} == {5: "revisit", 3: "response", 9: "revisit", 7: "response", 1: "response", None: "response"}
    assert got[5]["refers_to"] == "<urn:page:3>" and got[5]["payload_bytes"] == len("<p>é</p>".encode())
    assert bytes(got[1]["payload"]).decode() == pages[4][2]
    for index in (tmp_path / "members").glob("*.idx"):
        data = index.with_name(index.name.removesuffix(".idx")).read_bytes()
        for line in index.read_text().splitlines():
            offset, size, kind, name = line.split("\t")
            record = gzip.decompress(data[int(offset) : int(offset) + int(size)])
            assert record.startswith(b"WARC/1.1\r\n") and name.encode() in record and kind.encode() in record
    # Normalised archives come out the same, and damage is noticed.
    again = warc.normalise_archives(spark, str(tmp_path / "members"), str(tmp_path / "again"))
    assert again == len(pages)
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "x.gz").write_bytes(gzip.compress(b"no archive"))
    with pytest.raises(Exception, match="no WARC record"):
        warc.normalise_archives(spark, str(tmp_path / "bad"), str(tmp_path / "out"))


def test_each_of_many_notices_has_its_own_place():
    """Texts put together from notices, some side by side, and made-up words; what was put in is what has to be found."""
    finder = licenses.NoticeFinder(licenses.NOTICES, licenses.MIN_CONTAINMENT)
    rng = random.Random(12)
    notices = [(name, t) for name, texts in licenses.NOTICES.items() for t in texts if name != "BSD"]
    for _ in range(150):
        text, want, at = [], [], 0
        for _ in range(rng.randrange(1, 9)):
            name, part = (None, " ".join(rng.choice("red green blue".split()) for _ in range(rng.randrange(1, 70))))
            if rng.random() < 0.7:
                name, part = rng.choice(notices)
            size = len(licenses.license_words(part))
            want += [(name, at, at + size, 1.0)] if name else []
            text.append(part)
            at += size
        assert finder.find("\n".join(text)) == want
    many = finder.find("Released under the MIT License. " * 20_000)
    assert len(many) == 20_000 and many[-1][1:3] == (99_995, 100_000)


def test_archives_cut_anywhere_are_noticed():
    """A made-up archive of one gzip stream, cut at each of its bytes."""
    record = b"WARC/1.1\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    data = gzip.compress(record * 40)
    for cut in range(1, len(data)):
        stream = io.BufferedReader(warc._Inflated(io.BytesIO(data[:cut])))
        with pytest.raises(ValueError, match="ends within"):
            while stream.read(1 << 16):
                pass
    assert io.BufferedReader(warc._Inflated(io.BytesIO(data))).read() == record * 40


def test_long_runs_of_blanks_merge_fast():
    piece_model = PieceModel(model_path())
    for size in (2, 3, 7, 40, 333):
        for parts in piece_model._merges(" " * size):
            pass
        assert piece_model.merged(" " * size) == [piece_model.ids[p] for p in parts]
    assert sum(len(piece_model.texts[k]) for k in piece_model.merged(" " * 300_000)) == 300_000
