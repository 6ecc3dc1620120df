"""The nearest points of each point, found exactly without comparing all with all.

Space is cut into boxes that hold about equally many points.  A point first
looks for neighbours in its own box.  How far the last of them is bounds where
better ones can be, so it then visits only the boxes that reach into that range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopframe import shipping, workspace

#: Points in a box, and the most boxes of a group; more points make larger boxes.
BOX, MAX_BOXES = 2_000, 1_024
#: The cuts are fitted to so many points of all groups at most.
SAMPLE = 200_000

_FOUND = "grp int, name string, neighbour string, distance double"


class Boxes:
    """Cuts through some points, each through the middle of the fullest box across its longest side."""

    def __init__(self, points: np.ndarray, many: int) -> None:
        self.cuts: list[tuple[int, int, float]] = []
        self.low, self.high = np.full((1, points.shape[1]), -np.inf), np.full((1, points.shape[1]), np.inf)
        members = [points]
        while len(members) < many and points.shape[1]:
            box = max(range(len(members)), key=lambda k: len(members[k]))
            inside = members[box]
            side = int(np.ptp(inside, axis=0).argmax()) if len(inside) else 0
            cut = float(np.median(inside[:, side])) if len(inside) else 0.0
            above = inside[:, side] > cut
            if not above.any():
                break  # the points of the fullest box cannot be told apart by this side
            self.cuts.append((box, side, cut))
            self.low, self.high = (np.concatenate([x, x[box : box + 1]]) for x in (self.low, self.high))
            self.high[box, side] = self.low[-1, side] = cut
            members.append(inside[above])
            members[box] = inside[~above]

    def of(self, points: np.ndarray) -> np.ndarray:
        box = np.zeros(len(points), dtype=np.int32)
        for new, (old, side, cut) in enumerate(self.cuts, 1):
            box[(box == old) & (points[:, side] > cut)] = new
        return box

    def within(self, point: np.ndarray, distance: float) -> np.ndarray:
        """The boxes that are no farther away than ``distance``."""
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero(np.sqrt((gaps**2).sum(axis=1)) <= distance * (1 + 1e-9))


def _nearest(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest points of each query, but for itself; equally near ones by name."""
    points = points.sort_values("name")
    names, places = points["name"].to_numpy(), np.stack(points["place"]) if len(points) else np.empty((0, 0))
    out = []
    for name, place in zip(queries["name"], queries["place"]):
        if not len(points):
            continue
        distance = np.sqrt(((places - place) ** 2).sum(axis=1))
        distance[names == name] = np.inf
        if len(distance) > k:
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
        else:
            near = np.arange(len(distance))
        near = near[np.argsort(distance[near], kind="stable")][:k]
        near = near[np.isfinite(distance[near])]
        out.append(pd.DataFrame({"grp": queries["grp"].iloc[0], "name": name, "neighbour": names[near], "distance": distance[near]}))
    return pd.concat(out) if out else pd.DataFrame(columns=["grp", "name", "neighbour", "distance"])


def nearest_points(points: DataFrame, k: int) -> DataFrame:
    """``grp, name, neighbour, rank, distance``: the ``k`` nearest other points of the same group.

    ``points`` has ``grp int, name string, place array<double>``; names are
    unique within a group and places equally long, without NULL.  Ranks count
    from 1 by distance, then name.  A point has fewer neighbours only if its
    group has no more.
    """
    shipping.ship_library()
    folder = workspace.run_dir(points.sparkSession, "nearest_points")
    points = workspace.materialize(points.select("grp", "name", "place"), f"{folder}/points")
    sizes = {r["grp"]: r["count"] for r in points.groupBy("grp").count().collect()}
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    chosen = points.filter(F.pmod(F.xxhash64("name"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()
    boxes = {
        grp: Boxes(np.stack(part["place"]), min(MAX_BOXES, -(-sizes[grp] // BOX)))
        for grp, part in chosen.groupby("grp")
    }

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for grp, part in frame.groupby("grp"):
                box = boxes[grp].of(np.stack(part["place"])) if grp in boxes else 0
                yield pd.DataFrame({"grp": grp, "name": list(part["name"]), "place": list(part["place"]), "box": box})

    dealt = points.mapInPandas(deal, "grp int, name string, place array<double>, box int")
    dealt = workspace.materialize(dealt, f"{folder}/boxes")
    at_home = dealt.groupBy("grp", "box").applyInPandas(lambda part: _nearest(part, part, k), _FOUND)
    at_home = workspace.materialize(at_home, f"{folder}/at_home")
    reach = at_home.groupBy("grp", "name").agg(F.count("*").alias("n"), F.max("distance").alias("far"))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for grp, name, place, box, far in frame.itertuples(index=False):
                if grp in boxes:
                    rows += [(grp, name, place, b) for b in boxes[grp].within(place, far) if b != box]
            yield pd.DataFrame(rows, columns=["grp", "name", "place", "box"])

    farthest = F.when(F.col("n") == k, F.col("far")).otherwise(float("inf"))
    guests = dealt.join(reach, ["grp", "name"], "left").select("grp", "name", "place", "box", F.coalesce(farthest, F.lit(float("inf"))).alias("far"))
    guests = guests.mapInPandas(visit, "grp int, name string, place array<double>, box int")
    elsewhere = guests.groupBy("grp", "box").cogroup(dealt.groupBy("grp", "box")).applyInPandas(lambda asks, has: _nearest(asks, has, k), _FOUND)
    best = Window.partitionBy("grp", "name").orderBy("distance", "neighbour")
    found = at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("grp", "name", "neighbour", "rank", "distance")
