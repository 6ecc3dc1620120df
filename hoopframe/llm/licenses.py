"""Finding license notices in documents.

Documents are read as overlapping windows of ``WINDOW`` shingles of five
words.  Each window has ``BANDS`` MinHash values, and one value shared with a
window of a template is enough to look at that template.  A notice of a single
shingle makes up at least a quarter of some window, so it is found with a
probability of ``1 - (3/4) ** BANDS``, over 0.9999; one that fills a window is
always found.  What was retrieved is then verified: the share of the
template's shingles that stand at that place of the document is exact.

Notices with fewer words than a shingle are searched word by word.  Where
notices overlap, the one of which the most shingles stand there is reported:
licenses of one family share most of their text, and that one also accounts
for the words in which they differ.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoopframe.llm.text import shingle_hashes, signature_factors
from hoopframe.operators.partitioning import spread
from hoopframe.sources.tables import read_table

SHINGLE = 5
STRIDE = 2
WINDOW = 2 * STRIDE
BANDS = 32
MIN_CONTAINMENT = 0.8
MAX_TEMPLATE_WORDS = 200_000

_GNU = (
    "it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
_BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the copyright holder."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _bsd(*clauses: str) -> list[str]:
    """The opening with its clauses, as a plain and as a numbered list."""
    return [" ".join([_BSD, *clauses]), " ".join([_BSD, *(f"{k}. {c}" for k, c in enumerate(clauses, 1))])]


#: License names and the notices that stand for them.  ``BSD`` is the opening that its variants share.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to '
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU.format("General Public License", "3"),
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format("General Public License", "2"),
    ],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", "3")],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", "2.1")],
    "LGPL-2.0": [_GNU.format("Library General Public License", "2")],
    "AGPL-3.0": [_GNU.format("Affero General Public License", "3")],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "BSD": [_BSD],
    "BSD-2-Clause": _bsd(_BSD_SOURCE, _BSD_BINARY),
    "BSD-3-Clause": _bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_NAMES),
    "BSD-4-Clause": _bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_ADVERTISING, _BSD_NAMES),
    "All rights reserved": ["All rights reserved."],
}


def license_words(text: str | None) -> list[str]:
    return re.findall(r"\w+", text.lower()) if text else []


def places_of(notice: list[str], words: list[str]) -> list[int]:
    """Where the words of a short notice stand one after the other."""
    if not all(w in words for w in notice):
        return []
    return [k for k, w in enumerate(words) if w == notice[0] and words[k : k + len(notice)] == notice]


class NoticeFinder:
    def __init__(self, notices: dict[str, list[str]], min_containment: float) -> None:
        self.least = min_containment
        self.factors = signature_factors(BANDS)
        split = [(name, license_words(t)) for name, texts in notices.items() for t in texts]
        self.short = [(name, words) for name, words in split if 0 < len(words) < SHINGLE]
        split = [(name, words) for name, words in split if len(words) >= SHINGLE]
        #: Names, positions of each shingle, and lengths in words.
        self.templates: list[tuple[str, dict[int, list[int]], int]] = []
        for name, words in split:
            places: dict[int, list[int]] = {}
            for k, h in enumerate(shingle_hashes(words, SHINGLE).tolist()):
                places.setdefault(h, []).append(k)
            self.templates.append((name, places, len(words)))
        self.wanted = [np.array(sorted(places), dtype=np.uint64) for _, places, _ in self.templates]
        if sum(len(words) for _, words in self.short + split) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"notices may have {MAX_TEMPLATE_WORDS} words in all, as every task holds them")
        windows = []
        for k, (_, words) in enumerate(split):
            hashes = shingle_hashes(words, SHINGLE)
            for at in range(max(1, len(hashes) - WINDOW + 1)):
                windows.append((k, hashes[at : at + WINDOW]))
        #: For each band the sorted values of the templates' windows, and whose they are.
        self.owners, self.values = [], []
        for factor in self.factors:
            values = np.array([(w * factor).min() for _, w in windows if len(w)], dtype=np.uint64)
            order = np.argsort(values)
            self.values.append(values[order])
            self.owners.append(np.array([k for k, w in windows if len(w)])[order])
        self.maybe = np.zeros((BANDS, 1 << 16), dtype=bool)
        for band, values in enumerate(self.values):
            self.maybe[band, values >> np.uint64(48)] = True

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Windows (by their first shingle) and the templates with which they share a MinHash value."""
        padded = np.concatenate([hashes, np.repeat(hashes[-1:], -len(hashes) % STRIDE)])
        found: set[tuple[int, int]] = set()
        for band, factor in enumerate(self.factors):
            steps = (padded * factor).reshape(-1, STRIDE).min(axis=1)
            least = np.minimum(steps[:-1], steps[1:]) if len(steps) > 1 else steps
            for at in np.flatnonzero(self.maybe[band, least >> np.uint64(48)]):
                lo = np.searchsorted(self.values[band], least[at], "left")
                hi = np.searchsorted(self.values[band], least[at], "right")
                found.update((int(at) * STRIDE, int(k)) for k in self.owners[band][lo:hi])
        return found

    def occurrences(self, hashes: np.ndarray, k: int, windows: list[int]) -> Iterator[tuple[int, float, int, int]]:
        """Shingles found, containment, first and end word of each place around the windows where template ``k`` stands.

        The template's shingles are lined up by their positions: where they begin
        anew, so does another notice.
        """
        _, places, words = self.templates[k]
        least = self.least * len(places)
        seen: set[int] = set()
        begin = end = done = 0
        last = -1
        for window in sorted(windows):
            near = slice(max(done, window - words), window + WINDOW + words)
            done = max(done, near.stop)
            for at in (np.flatnonzero(np.isin(hashes[near], self.wanted[k])) + near.start).tolist():
                shingle = int(hashes[at])
                place = next((p for p in places[shingle] if p > last), None)
                if not seen or place is None or at - begin > 2 * words:
                    if seen and len(seen) >= least:
                        yield len(seen), len(seen) / len(places), begin, end
                    seen, begin, place = set(), at, places[shingle][0]
                seen.add(shingle)
                last, end = place, at + SHINGLE
        if seen and len(seen) >= least:
            yield len(seen), len(seen) / len(places), begin, end

    def find(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """``license, first word, end word, containment`` of each notice; of those that overlap the one with the most shingles."""
        text_words = license_words(text)
        found = [(1, 1.0, name, at, at + len(notice)) for name, notice in self.short for at in places_of(notice, text_words)]
        hashes = shingle_hashes(text_words, SHINGLE) if len(text_words) >= SHINGLE else np.empty(0, dtype=np.uint64)
        windows: dict[int, list[int]] = {}
        for at, k in self.candidates(hashes) if len(hashes) else ():
            windows.setdefault(k, []).append(at)
        for k, places in windows.items():
            found += [(n, share, self.templates[k][0], begin, end) for n, share, begin, end in self.occurrences(hashes, k, places)]
        # Sorted by their places, notices that were chosen can only overlap their neighbours.
        out: list[tuple[int, int, str, float]] = []
        for _, share, name, begin, end in sorted(set(found), key=lambda x: (-x[0], -x[1], x[2:])):
            at = bisect(out, (begin,))
            if (at == 0 or out[at - 1][1] <= begin) and (at == len(out) or out[at][0] >= end):
                out.insert(at, (begin, end, name, share))
        return [(name, begin, end, share) for begin, end, name, share in out]


def find_licenses(
    docs: DataFrame, notices: dict[str, list[str]] = NOTICES, min_containment: float = MIN_CONTAINMENT,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``<key>, license, first_word, end_word, containment``: a row for each notice in a text.

    Words are runs of letters and digits, counted from 0.  NULL, empty and
    notice-free texts give no row, and neither do empty tables; repeated rows
    give their notices again.  Other columns are not read.  The notices may have
    ``MAX_TEMPLATE_WORDS`` words in all, as every task holds them.
    """
    finder = NoticeFinder(notices, min_containment)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *f) for i, t in enumerate(batch.column(text)) for f in finder.find(t.as_py())]
            i, names, begins, ends, shares = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(i, pa.int64())), pa.array(names, pa.string()),
                    pa.array(begins, pa.int64()), pa.array(ends, pa.int64()), pa.array(shares, pa.float64()),
                ],
                names=[key, "license", "first_word", "end_word", "containment"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, license string, first_word bigint, end_word bigint, containment double"
    return docs.select(key, text).mapInArrow(scan, schema)


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every stored document."""
    return find_licenses(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
