"""Joining documents whose word shingles overlap (Jaccard similarity).

1. Each document gets a sketch: MinHash values of its set of five-word shingles
   and a digest of that set.  Documents with equal sets are copies and go on as one.
2. Sets whose MinHash values agree in a band of five are candidates.  A pair of
   similarity 0.8 shares a band with a probability of over 0.9999.
3. Candidates are compared value by value.  After every few values the
   probability that the pair still reaches the threshold follows from Bayes'
   rule, and pairs for which it is below ``TOLERANCE`` are dropped.
4. Sets with a pair left meet again in the same bucket, now with their whole
   shingles, and the similarity of each such pair is computed exactly.  Classes
   are joined from the pairs that pass.

A pair that shares several bands counts in the first of them only, so each pair
is compared once, and sets that share no band never meet, however long the chain
of similar texts between them.  Pairs are compared inside tasks and never become
rows: tasks return how many links each set has, and as many edges as connect what
belongs together.  A bucket of many sets is dealt out as pairs of blocks of
``BLOCK`` sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopframe import workspace
from hoopframe.llm.components import connected_components
from hoopframe.llm.text import minhash, mix, shingle_hashes, signature_factors, words_of
from hoopframe.operators.partitioning import spread
from hoopframe.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 24, 5
TOLERANCE = 1e-6
STEP = 15
BLOCK = 512


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes(words_of(text), SHINGLE))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, set_id, bands, signature`` of the documents that have words.

    A signature is one byte of each MinHash value, then the eight bytes of each band's key.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = signature_factors(BANDS * BAND_ROWS)
        for batch in batches:
            rows, ids, bands, signatures = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                shingles = shingle_set(text.as_py())
                if not len(shingles):
                    continue
                least = minhash(shingles, factors)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    key = mix(key ^ least[k::BAND_ROWS])
                rows.append(i)
                ids.append(set_digest(shingles))
                bands.append(key.view(np.int64))
                signatures.append(least.astype(np.uint8).tobytes() + key.tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(ids, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "set_id", "bands", "signature"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, set_id binary, bands array<bigint>, signature binary")


def least_agreement(threshold: float, tolerance: float = TOLERANCE, values: int = BANDS * BAND_ROWS) -> list[int]:
    """For each number of compared values the fewest agreeing ones with which a pair may reach the threshold."""
    similarity = (np.arange(2000) + 0.5) / 2000
    # Signatures keep one byte of each value, which also agrees by chance.
    agree = similarity + (1 - similarity) / 256
    out = [0]
    for n in range(1, values + 1):
        m = np.arange(n + 1)[:, None]
        likely = m * np.log(agree) + (n - m) * np.log1p(-agree)
        likely = np.exp(likely - likely.max(axis=1, keepdims=True))
        reached = likely[:, similarity >= threshold].sum(axis=1) / likely.sum(axis=1)
        out.append(int(np.argmax(reached >= tolerance)))
    return out


def promising_pairs(a: np.ndarray, b: np.ndarray, least: list[int], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two signature matrices that the comparison does not rule out; each pair once if they are the same."""
    agreeing = np.zeros((len(a), len(b)), dtype=np.uint8)
    for k in range(STEP):
        agreeing += a[:, k, None] == b[None, :, k]
    alive = agreeing >= least[STEP]
    i, j = np.nonzero(np.triu(alive, 1) if same else alive)
    matches = agreeing[i, j].astype(np.int64)
    for at in range(STEP, a.shape[1], STEP):
        if not len(i):
            break
        matches += (a[i, at : at + STEP] == b[j, at : at + STEP]).sum(axis=1)
        alive = matches >= least[min(at + STEP, a.shape[1])]
        i, j, matches = i[alive], j[alive], matches[alive]
    return i, j


def forest(i: np.ndarray, j: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Pairs that connect ``n`` things as all given pairs do, fewer than ``n``."""
    parent = list(range(n))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    out = []
    for x, y in zip(i.tolist(), j.tolist(), strict=True):
        u, v = top(x), top(y)
        if u != v:
            parent[u] = v
            out.append((x, y))
    return out


def _by_block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Deal the rows of each group out so that every two of them meet in exactly one place.

    Adds ``left`` and ``right``, the blocks that meet, and ``block``, the row's own.
    ``members`` has ``size``, the number of rows of the group.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    rows = members.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("set_id"), blocks).cast("int")})
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other", "blocks", "size")
    return rows.repartition(group, "left", "right").sortWithinPartitions(group, "left", "right", "set_id")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """The rows of each key, which come one after the other, as lists by column."""
    held: dict[str, list] = {}
    now = None
    for batch in batches:
        data = batch.to_pydict()
        marks = list(zip(*(data[k] for k in keys), strict=True))
        begin = 0
        while begin < len(marks):
            end = begin + 1
            while end < len(marks) and marks[end] == marks[begin]:
                end += 1
            if marks[begin] != now:
                if held:
                    yield held
                now, held = marks[begin], {c: [] for c in data}
            for c, values in data.items():
                held[c] += values[begin:end]
            begin = end
    if held:
        yield held


def _pairs_of(rows: dict[str, list], least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Promising pairs among the rows of one meeting of blocks, without those that share an earlier band."""
    whole = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(len(rows["signature"]), -1)
    values = BANDS * BAND_ROWS
    signatures, bands = whole[:, :values], np.ascontiguousarray(whole[:, values:]).view(np.int64)
    if rows["left"][0] == rows["right"][0]:
        i, j = promising_pairs(signatures, signatures, least, same=True)
    else:
        block = np.array(rows["block"])
        a, b = np.flatnonzero(block == rows["left"][0]), np.flatnonzero(block == rows["right"][0])
        i, j = promising_pairs(signatures[a], signatures[b], least, same=False)
        i, j = a[i], b[j]
    for k in range(rows["pos"][0]):
        new = bands[i, k] != bands[j, k]
        i, j = i[new], j[new]
    return i, j


def candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """``set_id, pos, band``: the buckets in which a set has a promising pair, from ``sets (set_id, bands, signature)``."""
    banded = sets.select("set_id", F.posexplode("bands").alias("pos", "band"))
    buckets = banded.groupBy("pos", "band").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members"), F.min("set_id").alias("least")
    )
    # Near copies share most bands.  Of buckets of the same sets the first is the one where their pairs count.
    buckets = buckets.filter("size > 1").groupBy("members", "size", "least").agg(F.min(F.struct("pos", "band")).alias("first"))
    buckets = buckets.select("first.pos", "first.band", "size")
    members = banded.join(buckets, ["pos", "band"]).join(sets.select("set_id", "signature"), "set_id")

    least = least_agreement(threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["band", "left", "right"]):
            paired = np.unique(np.concatenate(_pairs_of(rows, least)))
            if len(paired):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([rows["set_id"][k] for k in paired], pa.binary()),
                        pa.array([rows["pos"][0]] * len(paired), pa.int32()), pa.array([rows["band"][0]] * len(paired), pa.int64()),
                    ],
                    names=["set_id", "pos", "band"],
                )

    return _by_block_pairs(members, "band").mapInArrow(compare, "set_id binary, pos int, band bigint").distinct()


def _exact(shingles: list[np.ndarray], i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs reach the threshold exactly."""
    sizes = np.array([len(s) for s in shingles])
    _, local = np.unique(np.concatenate(shingles), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    good = np.zeros(len(i), dtype=bool)
    marked = np.zeros(int(local.max()) + 1, dtype=bool)
    order = np.argsort(i, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(i[order])) + 1) if len(order) else ():
        one = i[part[0]]
        own = local[begins[one] : begins[one] + sizes[one]]
        marked[own] = True
        common = np.array([np.count_nonzero(marked[local[begins[k] : begins[k] + sizes[k]]]) for k in j[part].tolist()])
        marked[own] = False
        good[part] = common >= threshold * (sizes[one] + sizes[j[part]] - common) - 1e-9
    return good


def exact_links(docs: DataFrame, sets: DataFrame, met: DataFrame, threshold: float) -> DataFrame:
    """``set_id, links`` with the linked documents found in each place, and ``a, b`` edges (in rows of their own)."""
    sizes = met.groupBy("pos", "band").agg(F.count("*").alias("size"))
    # A set has one place for each band at most.
    places = met.join(sizes, ["pos", "band"]).groupBy("set_id").agg(F.collect_list(F.struct("pos", "band", "size")).alias("places"))
    wanted = sets.select("set_id", "copies", "signature", F.col("named_doc").alias("wanted_doc")).join(places, "set_id")
    texts = docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("wanted_doc"))).drop("wanted_doc")
    columns = ["set_id", "copies", "signature", "places"]

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [shingle_set(t.as_py()) for t in part.column("text")]
                # Where ids repeat, the text with the set in question counts.
                kept = [k for k, (s, d) in enumerate(zip(found, part.column("set_id").to_pylist(), strict=True)) if set_digest(s) == d]
                rows = part.select(columns).take(pa.array(kept, pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([found[k].tobytes() for k in kept], pa.binary())], names=[*columns, "shingles"])

    kinds = "set_id binary, copies bigint, signature binary, places array<struct<pos:int,band:bigint,size:bigint>>, shingles binary"
    members = texts.mapInArrow(with_shingles, kinds).select("*", F.inline("places")).drop("places")

    least = least_agreement(threshold)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, ["band", "left", "right"]):
            # Repeated rows of a document come several times.
            first = {s: k for k, s in reversed(list(enumerate(rows["set_id"])))}
            rows = {c: [v[k] for k in first.values()] for c, v in rows.items()}
            ids = rows["set_id"]
            i, j = _pairs_of(rows, least)
            good = _exact([np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]], i, j, threshold)
            i, j = i[good], j[good]
            copies = np.array(rows["copies"])
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            edges = forest(i, j, len(ids))
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[k] for k in linked] + [ids[x] for x, _ in edges], pa.binary()),
                    pa.array([None] * len(linked) + [ids[y] for _, y in edges], pa.binary()),
                    pa.array([int(x) for x in links[linked]] + [0] * len(edges), pa.int64()),
                ],
                names=["a", "b", "links"],
            )

    return _by_block_pairs(members, "band").mapInArrow(verify, "a binary, b binary, links bigint")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, largest: bool = False) -> DataFrame:
    """``doc_id, class_id, n_links``: one row for each row of ``docs (doc_id, text)``.

    ``n_links`` is the number of other rows whose similarity is at least
    ``threshold`` (from 0.8 on).  Rows connected by links have the same
    ``class_id``, the smallest id among them, or the ``largest``.  NULL, empty and blank texts have
    no links and are classes of their own.  Rows with the same id are separate
    texts; a NULL id is a value like others, and is the class id only where no
    other id is in the class.  Other columns are not read.
    """
    if threshold < THRESHOLD:
        raise ValueError(f"the bands are made for similarities of at least {THRESHOLD}")
    pick = F.max if largest else F.min
    spark = docs.sparkSession
    folder = workspace.run_dir(spark, "similar")
    rows = workspace.materialize(sketches(docs), f"{folder}/sketches")
    sets = rows.groupBy("set_id").agg(
        pick("doc_id").alias("named_doc"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    )
    sets = workspace.materialize(sets, f"{folder}/sets")
    met = workspace.materialize(candidates(sets, threshold), f"{folder}/candidates")
    found = workspace.materialize(exact_links(docs, sets, met, threshold), f"{folder}/links")
    groups = connected_components(found.filter("b is not null").select("a", "b"))

    links = found.filter("b is null").groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    joined = (
        sets.select("set_id", "named_doc", "copies")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(links, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    classes = joined.groupBy("root").agg(pick("named_doc").alias("class_id"))
    per_set = joined.join(classes, "root").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    with_words = rows.select("doc_id", "set_id").join(per_set, "set_id").select("doc_id", "class_id", "n_links")
    wordless = docs.filter(~F.coalesce(F.col("text"), F.lit("")).rlike(r"(?U)[^\s\x1C-\x1F]"))
    return with_words.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links")))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every stored document."""
    return similar_documents(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))
