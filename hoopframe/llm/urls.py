"""URL filtering with wildcard rules, all matched at once by a bit-parallel automaton.

Every rule is a glob over a canonical URL: a dot, the lower-cased host, and
the path (``.www.example.com/en/1``).  In a glob

* ``*`` stands for any run of characters without ``/``,
* ``**`` stands for any run of characters,
* ``?`` stands for one byte other than ``/``,
* a backslash makes the next character stand for itself.

The rules are packed side by side into 64-bit words, one bit for each
character of a rule.  Reading one byte of a URL advances all rules together
(Shift-And): a shift moves every partial match on, a mask drops those that the
byte does not continue, and a second mask keeps those that wait in a wildcard.
A batch of URLs is read column by column, so the work is a few numpy
operations for each character position.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
_SLASH = ord("/")
_U = np.uint64
#: Words of automaton state that are worked on at once, so that they stay in a core's cache.
_STATE_WORDS = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported when ``glob`` is the first of the rules to match a URL."""

    name: str
    glob: str
    verdict: str


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains, and all paths that start with ``path``."""
    literal = "".join("\\" + c if c in "*?\\" else c for c in f".{host.lower()}{path}")
    return UrlRule(f"{host}{path}", f"*{literal}**", verdict)


def longest_first(rules: list[UrlRule]) -> list[UrlRule]:
    """The order in which the longest rule wins; equal lengths go by name."""
    return sorted(rules, key=lambda r: (-len(r.name), r.name))


#: Sites for which the language folders of the crawl are decided by hand.
SITE_RULES = longest_first(
    [
        site_rule("com", "/", ALLOW),
        site_rule("example.com", "/en/", BLOCK),
        site_rule("www.example.com", "/en/", ALLOW),
        site_rule("net", "/es/", BLOCK),
        site_rule("net", "/fr/", BLOCK),
    ]
)

#: The rules that come with the library, in the format that ``read_rules`` reads.
GENERAL_RULES = Path(__file__).with_name("url_rules.txt")

#: Rules go to every task as one automaton; more than these would take hundreds of MB there.
MAX_RULES = 50_000


def word_rules(word: str, verdict: str) -> list[UrlRule]:
    """Rules for hosts with ``word`` among their words, which dots and hyphens part."""
    return [UrlRule(word, f"*{before}{word.lower()}{after}**", verdict) for before in ".-" for after in ".-"]


def parse_rules(lines: Iterable[str]) -> list[UrlRule]:
    """Rules from lines of ``verdict,kind,pattern`` below a header; ``#`` starts a comment line."""
    out: list[UrlRule] = []
    table = csv.DictReader(x for x in lines if x.strip() and not x.startswith("#"))
    for row in table:
        verdict, kind, pattern = row["verdict"], row["kind"], row["pattern"]
        if verdict not in (ALLOW, BLOCK) or kind not in ("word", "glob") or not pattern:
            raise ValueError(f"not a rule: {row}")
        out += word_rules(pattern, verdict) if kind == "word" else [UrlRule(pattern, pattern, verdict)]
        if len(out) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules")
    return out


def read_rules(spark: SparkSession, path: str) -> list[UrlRule]:
    """The rules of a text file in any store that Spark reads, in the order of its lines."""
    return parse_rules(spark.read.text(path, wholetext=True).first()["value"].splitlines())


class GlobAutomaton:
    """Matches many globs against many strings; the earliest matching glob wins."""

    def __init__(self, globs: list[str]) -> None:
        # A rule owns one start bit and one bit for each character it must read.
        rows: list[tuple[int, np.ndarray | None, np.ndarray | None]] = []  # rule, bytes read into it, bytes to wait on
        finals = []
        every = np.ones(256, dtype=bool)
        inside = every.copy()
        inside[_SLASH] = False
        for k, glob in enumerate(globs):
            rows.append((k, None, None))
            data, at = glob.encode(), 0
            while at < len(data):
                c = data[at : at + 1]
                if c == b"*":
                    double = data[at + 1 : at + 2] == b"*"
                    owner, read, wait = rows[-1]
                    rows[-1] = (owner, read, every if double or wait is every else inside)
                    at += 1 + double
                    continue
                if c == b"\\" and at + 1 < len(data):
                    at += 1
                    c = data[at : at + 1]
                    read = np.arange(256) == c[0]
                else:
                    read = inside if c == b"?" else np.arange(256) == c[0]
                rows.append((k, read, None))
                at += 1
            finals.append(len(rows) - 1)
        self.words = max(1, -(-len(rows) // 64))
        self.start = self._pack(np.array([r[1] is None for r in rows], dtype=bool))
        self.final = self._pack(np.isin(np.arange(len(rows)), finals))
        none = np.zeros(256, dtype=bool)
        self.read = np.stack([self._pack(b) for b in np.array([none if r[1] is None else r[1] for r in rows]).T]) if rows else np.zeros((256, 1), _U)
        self.wait = np.stack([self._pack(b) for b in np.array([none if r[2] is None else r[2] for r in rows]).T]) if rows else np.zeros((256, 1), _U)
        self.rule_of = {final: k for k, final in enumerate(finals)}

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, dtype=bool)
        padded[: len(bits)] = bits
        return np.packbits(padded, bitorder="little").view("<u8").astype(_U)

    def first_match(self, texts: list[bytes]) -> np.ndarray:
        """For each text the position of the first glob that matches all of it, else -1."""
        at_once = max(64, _STATE_WORDS // self.words)
        parts = [self._first_match(texts[k : k + at_once]) for k in range(0, len(texts), at_once)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)

    def _first_match(self, texts: list[bytes]) -> np.ndarray:
        out = np.full(len(texts), -1, dtype=np.int64)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts) + b"\0", dtype=np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        left = lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        live = int(np.searchsorted(-left, 0))
        at = 0
        while live:
            seen = data[begins[:live] + at]
            old = state[:live]
            moved = old << _U(1)
            moved[:, 1:] |= old[:, :-1] >> _U(63)
            state[:live] = (moved & self.read[seen]) | (old & self.wait[seen])
            at += 1
            live = int(np.searchsorted(-left[:live], -at))
        ended = state & self.final
        for row, word in zip(*np.nonzero(ended), strict=True):
            bits = int(ended[row, word])
            while bits:
                low = bits & -bits
                rule = self.rule_of[int(word) * 64 + low.bit_length() - 1]
                at_row = order[row]
                if out[at_row] < 0 or rule < out[at_row]:
                    out[at_row] = rule
                bits ^= low
        return out


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def filter_urls(
    df: DataFrame, key: str, url: str, rules: list[UrlRule], more: list[UrlRule] = (), default: str = ALLOW
) -> DataFrame:
    """Judge every row's URL.

    ``rules`` come first and are reported in ``rule``; where none matches, the
    first of ``more`` decides and ``rule`` is NULL; else ``default`` holds.
    One row comes back for each input row, with ``key, host, path, rule,
    verdict``.  NULL, empty and relative URLs have an empty host and path, and
    get what the rules say of ``.``, in practice ``default``.  Other columns
    are not read, so their names do not matter.
    """
    all_rules = [*rules, *more]
    named = len(rules)
    schema = df.select(F.col(key)).schema[0]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobAutomaton([r.glob for r in all_rules])
        names = np.array([r.name if k < named else None for k, r in enumerate(all_rules)] + [None], dtype=object)
        verdicts = np.array([r.verdict for r in all_rules] + [default], dtype=object)
        for pdf in batches:
            found = automaton.first_match([f".{h}{p}".encode() for h, p in zip(pdf["host"], pdf["path"], strict=True)])
            yield pdf.assign(rule=names[found], verdict=verdicts[found])

    host, path = host_and_path(F.col("url"))
    parts = df.select(F.col(key).alias("key"), F.col(url).alias("url")).select("key", host.alias("host"), path.alias("path"))
    judged = parts.mapInPandas(judge, f"key {schema.dataType.simpleString()}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("key", key)


def filter_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every stored page."""
    general = parse_rules(GENERAL_RULES.read_text().splitlines())
    return filter_urls(read_table(spark, data_dir, "pages"), "page_id", "url", SITE_RULES, general)
