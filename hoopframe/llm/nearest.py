"""The vectors with the greatest inner products, found exactly through M-trees.

An M-tree is a tree of pages.  Each page has a centre, which is one of the
vectors, and a covering radius; each of its entries keeps its distance to the
centre.  By the triangle inequality these stored numbers tell for many entries
and whole pages that they are too far away, without looking at them.  A search
opens the pages in the order of how near their contents may be, and ends when
no page left can hold anything nearer than what it has.

Inner products become distances by one more component that gives all vectors
the same length: the greatest product is then the least distance.

The vectors are dealt out evenly over as many trees as there is memory and work
for, so no vector or cluster, however frequent, makes one of them large.  Every
query visits every tree, in blocks, and its best finds are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopframe.sources.tables import read_table

#: Entries of a page, and pages below an inner one.
PAGE, FANOUT = 256, 32
#: A tree has so many vector components at most, and so many vectors at least if there are others.
TREE_VALUES, TREE_ROWS = 16_000_000, 2_048
#: Queries that search a tree together.
BLOCK = 512


class MetricTree:
    """Pages over some vectors; of equal vectors only the ``copies`` smallest ids are kept, as others can never be among the best."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int) -> None:
        # Equal vectors are put side by side by a hash, smaller ids first.
        factors = np.random.default_rng(1).random(vectors.shape[1])
        order = np.lexsort((ids, vectors @ factors))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        kept = np.arange(len(ids)) - first < copies
        self.ids, self.vectors = ids[kept], vectors[kept]
        lengths = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.square = lengths.max()
        self.lifts = np.sqrt(self.square - lengths)
        # Of each page: the row of its centre, its radius, its entries (rows or pages), and their distances to the centre.
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.entries: list[tuple[bool, np.ndarray, np.ndarray]] = []
        rows = np.arange(len(self.ids))
        self._grow(rows, 0, self._apart(rows, rows[:1])[:, 0])
        self.radius = np.array(self.radii)

    def _apart(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Distances between stored vectors."""
        products = self.vectors[rows] @ self.vectors[others].T + np.outer(self.lifts[rows], self.lifts[others])
        return np.sqrt(np.maximum(2 * (self.square - products), 0))

    def _grow(self, rows: np.ndarray, centre: int, far: np.ndarray) -> int:
        """Add the page of ``rows``, which are ``far`` from its centre, and those below it."""
        page = len(self.centres)
        self.centres.append(centre)
        self.radii.append(float(far.max()))
        self.entries.append((True, rows, far))
        groups = []
        if len(rows) > PAGE:
            seeds = np.random.default_rng(page).choice(rows, FANOUT, replace=False)
            blocks = [self._apart(rows[at : at + 8192], seeds) for at in range(0, len(rows), 8192)]
            nearest = np.concatenate([b.argmin(axis=1) for b in blocks])
            least = np.concatenate([b.min(axis=1) for b in blocks])
            groups = [(s, nearest == k) for k, s in enumerate(seeds)]
            groups = [(s, rows[g], least[g]) for s, g in groups if g.any()]
        if len(groups) > 1:
            below = np.array([self._grow(members, seed, near) for seed, members, near in groups])
            self.entries[page] = (False, below, self._apart(np.array([s for s, *_ in groups]), np.array([centre]))[:, 0])
        else:
            # In the order of their distances, the entries that a search needs are one slice.
            order = np.argsort(far)
            self.entries[page] = (True, rows[order], far[order])
        return page

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best of each query, but for its own id: positions of the queries, ids and inner products."""
        squares = np.einsum("ij,ij->i", queries, queries) + self.square
        slack = 1e-6 * np.sqrt(squares)
        reach = np.full(len(queries), np.finfo(float).max)  # how far the k-th best is
        least = np.full(len(queries), -np.inf)  # and its inner product
        nearest = np.full((len(queries), len(self.centres)), np.inf)  # how near the contents of unopened pages may be
        nearest[:, 0] = 0
        to_centre = np.zeros_like(nearest)
        to_centre[:, 0] = self._distances(squares, queries @ self.vectors[0])
        who, ids, scores = np.empty(0, dtype=np.int64), self.ids[:0], np.empty(0)
        opened = 1
        while (nearest <= reach[:, None]).any():
            # Each query opens its nearest pages, twice as many each time, so that queries meet on a page.
            some = np.argpartition(nearest, opened - 1, axis=1)[:, :opened] if opened < nearest.shape[1] else np.arange(nearest.shape[1])[None, :]
            mark = np.zeros(nearest.shape, dtype=bool)
            np.put_along_axis(mark, np.broadcast_to(some, (len(queries), some.shape[1])), True, axis=1)
            mark &= nearest <= reach[:, None]
            nearest[mark] = np.inf
            found = [(who, ids, scores)]
            for page in np.flatnonzero(mark.any(axis=0)):
                here = np.flatnonzero(mark[:, page])
                rows, entries, far = self.entries[page]
                centre = to_centre[here, page]
                if not rows:
                    below = (np.abs(centre[:, None] - far) - self.radius[entries] <= reach[here, None]).any(axis=0)
                    entries = entries[below]
                    centres = self.vectors[[self.centres[e] for e in entries]]
                    apart = self._distances(squares[here, None], queries[here] @ centres.T)
                    to_centre[np.ix_(here, entries)] = apart
                    nearest[np.ix_(here, entries)] = np.maximum(apart - self.radius[entries] - slack[here, None], 0)
                    continue
                needed = slice(*np.searchsorted(far, [(centre - reach[here]).min(), (centre + reach[here]).max()]))
                products = queries[here] @ self.vectors[entries[needed]].T
                good, at = np.nonzero(products >= least[here, None])
                found.append((here[good], self.ids[entries[needed][at]], products[good, at]))
            who, ids, scores = map(np.concatenate, zip(*found))
            others = ids != own[who]
            who, ids, scores = who[others], ids[others], scores[others]
            order = np.lexsort((ids, -scores, who))
            who, ids, scores = who[order], ids[order], scores[order]
            best = np.arange(len(who)) - np.searchsorted(who, who) < k
            who, ids, scores = who[best], ids[best], scores[best]
            last = np.flatnonzero(np.arange(len(who)) - np.searchsorted(who, who) == k - 1)
            least[who[last]] = scores[last]
            reach[who[last]] = self._distances(squares[who[last]], scores[last]) + 2 * slack[who[last]]
            opened *= 2
        return who, ids, scores

    @staticmethod
    def _distances(squares: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares - 2 * products, 0))


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows; those shorter than the width end in zeros."""
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    width = int(sizes.max()) if width is None else width
    if (sizes == width).all():
        return values.reshape(-1, width)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes)[place < width], place[place < width]] = values[place < width]
    return out


def _search_partition(k: int):
    """Reads the vectors of one tree, then the queries for it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, pa.Array]] = []
        tree = None
        for batch in batches:
            n_stored = batch.num_rows - batch.column("asks").true_count
            stored, asked = batch.slice(0, n_stored), batch.slice(n_stored)
            if n_stored:
                parts.append((stored.column("id").to_numpy(), stored.column("vector")))
            if not asked.num_rows or not (parts or tree):
                continue
            if tree is None:
                width = max(int(v.value_lengths().to_numpy().max()) for _, v in parts)
                tree = MetricTree(np.concatenate([i for i, _ in parts]), np.concatenate([_matrix(v, width) for _, v in parts]), k + 1)
                parts = []
            for at in range(0, asked.num_rows, BLOCK):
                part = asked.slice(at, BLOCK)
                own = part.column("id").to_numpy()
                who, ids, scores = tree.search(own, _matrix(part.column("vector"), tree.vectors.shape[1]), k)
                arrays = [pa.array(own[who]), part.column("copy").take(pa.array(who)), pa.array(ids), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "copy", "id", "score"])

    return search


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner products for each query: ``query_id, rank, id, score``.

    Both tables have ``id bigint, vector array<double>``; other columns don't
    matter.  Ranks count from 1, equal scores go to the smaller id.  A query
    does not find vectors of its own id, and finds fewer than ``k`` where there
    are no more.  Rows without an id take no part, nor do vectors that are NULL
    or empty or hold NULL, NaN or infinity.  A vector meets a longer one as if it
    ended in zeros.  Repeated rows count once; if an id has several vectors, each
    of them is found, or asked for, on its own.  Sums of products are exact for
    whole numbers as long as they stay below 2**53.
    """
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", _is_finite)
    stored = vectors.select("id", "vector").filter(usable).distinct()
    asked = queries.select("id", "vector").filter(usable).distinct()
    size = stored.agg(F.count("*").alias("rows"), F.sum(F.size("vector")).alias("values")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_trees = max(1, -(-(size["values"] or 0) // TREE_VALUES), min(cores, -(-size["rows"] // TREE_ROWS)))

    tree = F.pmod(F.xxhash64("id", "vector"), F.lit(n_trees)).cast("int")
    stored = stored.select(F.lit(False).alias("asks"), "id", F.lit(0).cast("bigint").alias("copy"), "vector", tree.alias("tree"))
    asked = asked.select(
        F.lit(True).alias("asks"), "id", F.xxhash64("vector").alias("copy"), "vector",
        F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"),
    )
    dealt = stored.unionByName(asked).repartitionById(n_trees, F.col("tree")).sortWithinPartitions("asks")
    found = dealt.select("asks", "id", "copy", "vector").mapInArrow(_search_partition(k), "query_id bigint, copy bigint, id bigint, score double")
    best = Window.partitionBy("query_id", "copy").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _is_finite(x: Column) -> Column:
    return F.coalesce(F.abs(x) < float("inf"), F.lit(False))


def greatest_products_job(spark: SparkSession, data_dir: str, every: int = 50, steps: int = 256) -> DataFrame:
    """The five best matches of each stored vector whose id is divisible by ``every``.

    Components are rounded down to whole steps of 1/256, so that scores are
    exact.
    """
    table = read_table(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    vectors = table.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = greatest_products(vectors, vectors.filter(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))
