"""K-means segmentation of documents on named numeric fields.

Several restarts run side by side: every pass over the points serves all of
them.  A Lloyd step measures distances with numpy inside ``mapInPandas`` and
returns only per-partition sums per (restart, label), which Spark adds up.
Seeding is k-means++: each new centre is drawn with probability proportional
to the squared distance to the nearest chosen one, as a weighted sample
``max_by(point, ln(u) / D^2)``.  A restart stops when its centres no longer
move or at the limit of steps.  The cheapest restart wins; its labels are
renumbered by centre in ascending order of the fields, and ties in distance go
to the lower label.  Only ``restarts * k`` centres ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import parse_decimal


def assemble_features(docs: DataFrame, fields: Sequence[str], key: str = "id", keep_fields: bool = False) -> DataFrame:
    """``key`` and ``features`` (doubles in the requested order, unscaled; NULL if any is missing).

    Repeated documents are identical rows and are removed by ``distinct``.
    With ``keep_fields`` each field's own reading (NULL if unreadable) is kept too.
    """
    vals = [parse_decimal(F.col(f)) for f in fields]
    complete = F.lit(True)
    for v in vals:
        complete = complete & v.isNotNull()
    kept = [v.alias(f) for f, v in zip(fields, vals)] if keep_fields else []
    return docs.select(key, *fields).distinct().select(
        F.col(key).alias(key), *kept, F.when(complete, F.array(*vals)).alias("features")
    )


def _lit_centres(centres: Sequence[Sequence[float]]) -> Column:
    """Centres as one constant ``array<array<double>>``."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])


def _distances(centres: Column) -> Column:
    """Squared distances of the point to each centre (same order as ``centres``)."""
    return F.transform(
        centres,
        lambda c: F.aggregate(
            F.zip_with(F.col("features"), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        ),
    )


def _nearest_of(centres: Column) -> Column:
    """Label of the nearest centre, ties to the lower label."""
    d = _distances(centres)
    return F.array_min(F.transform(d, lambda x, j: F.struct(x.alias("d"), j.alias("label"))))["label"]


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    return _nearest_of(_lit_centres(centres))


def _candidates(centres: list[list[list[float]]], step: int, seed: int):
    """mapInPandas step of k-means++: each partition's best candidate per restart.

    A point's key is ``ln(u) / D^2`` (``u`` uniform, ``D^2`` the squared
    distance to the restart's nearest chosen centre; ``u`` alone for the first
    centre), so the overall maximum is a draw proportional to ``D^2``.
    The returned function refers to nothing but numpy and pandas, so tasks can
    run it without importing this package.
    """
    restarts = len(centres)
    mask = (1 << 64) - 1

    def uniform(h: np.ndarray, salt: int) -> np.ndarray:
        # splitmix64 finaliser over the Spark-side hash of the point: the draw
        # does not depend on how the data is partitioned
        z = h.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) & mask)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
        return ((z >> np.uint64(11)).astype(float) + 0.5) / float(1 << 53)

    def pick(batches):
        best = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            h = pdf["h"].to_numpy()
            for r in range(restarts):
                u = uniform(h, seed * 1_000_003 + r * 1009 + step)
                if step == 0:
                    key = u
                else:
                    c = np.array(centres[r], dtype=float)
                    d2 = ((x[:, None, :] - c[None]) ** 2).sum(-1).min(1)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, np.log(u) / np.where(d2 > 0, d2, 1.0), -np.inf)
                i = int(np.argmax(key))
                if np.isfinite(key[i]) and (r not in best or key[i] > best[r][0]):
                    best[r] = (float(key[i]), list(map(float, x[i])))
        yield pd.DataFrame([(r, k, f) for r, (k, f) in best.items()], columns=["r", "key", "features"])

    return pick


def _seed_centres(points: DataFrame, k: int, restarts: int, seed: int) -> list[list[list[float]]]:
    """k-means++ seeding for all restarts; one pass over the points per centre."""
    hashed = points.select("features", F.xxhash64("features").alias("h"))
    centres: list[list[list[float]]] = [[] for _ in range(restarts)]
    for j in range(k):
        rows = (
            hashed.mapInPandas(_candidates(centres, j, seed), "r int, key double, features array<double>")
            .groupBy("r")
            .agg(F.max_by("features", "key").alias("f"))
            .collect()
        )
        found = {row["r"]: list(row["f"]) for row in rows}
        for r in range(restarts):
            # every point coincides with a chosen centre: reuse one, the cluster stays empty
            centres[r].append(found.get(r, centres[r][0] if centres[r] else None))
    return centres


def _cost_sums(centres: dict[int, list[list[float]]]):
    """mapInPandas step: per partition, the total squared distance to the nearest centre per restart."""
    runs = sorted(centres)
    grid = np.array([centres[r] for r in runs], dtype=float)
    middle = grid.mean((0, 1))
    flat = (grid - middle).reshape(-1, grid.shape[2])

    def cost(batches):
        acc = np.zeros(len(runs))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            near = ((flat**2).sum(1) - 2 * (x - middle) @ flat.T).reshape(len(x), *grid.shape[:2]).argmin(-1)
            for i in range(len(runs)):
                acc[i] += ((x - grid[i][near[:, i]]) ** 2).sum()
        yield pd.DataFrame({"i": np.arange(len(runs), dtype=np.int32), "cost": acc})

    return cost


def _partial_sums(centres: dict[int, list[list[float]]], dims: int):
    """mapInPandas step: per partition, sums and counts of points by (restart, nearest label).

    The nearest of all centres of all restarts come from one matrix product per
    Arrow batch, so memory doesn't grow with the number of fields; only ``restarts * k`` partial rows leave each partition, and
    Spark adds the partials up.
    """
    runs = sorted(centres)
    grid = np.array([centres[r] for r in runs], dtype=float)  # (runs, k, dims)
    middle = grid.mean((0, 1))  # distances are taken from here, for large values lose fewer digits
    flat = (grid - middle).reshape(-1, dims)

    def step(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)  # (n, dims)
            d = (flat**2).sum(1) - 2 * (x - middle) @ flat.T  # but for the point's own square
            lab = d.reshape(len(x), *grid.shape[:2]).argmin(-1)  # first minimum: ties go to the lower label
            for i in range(len(runs)):
                for j in np.unique(lab[:, i]):
                    sel = x[lab[:, i] == j]
                    key = (i, int(j))
                    s0, c0 = acc.get(key, (np.zeros(dims), 0))
                    acc[key] = (s0 + sel.sum(0), c0 + len(sel))
        rows = [(i, j, list(map(float, sm)), int(c)) for (i, j), (sm, c) in acc.items()]
        yield pd.DataFrame(rows, columns=["i", "label", "sums", "n"])

    return step


def _lloyd_step(pts: DataFrame, centres: dict[int, list[list[float]]], dims: int) -> dict[int, list[list[float]]]:
    """One Lloyd step for several restarts: new centres (an empty cluster keeps its centre)."""
    runs = sorted(centres)
    partials = pts.mapInPandas(_partial_sums(centres, dims), "i int, label int, sums array<double>, n long")
    rows = (
        partials.groupBy("i", "label")
        .agg(*[F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(dims)], F.sum("n").alias("n"))
        .collect()
    )
    new = {r: [list(c) for c in centres[r]] for r in runs}
    for row in rows:
        new[runs[row["i"]]][row["label"]] = [row[f"s{d}"] / row["n"] for d in range(dims)]
    return new


def _settled(old: Sequence[Sequence[float]], new: Sequence[Sequence[float]], tol: float = 1e-9) -> bool:
    """Centres moved by no more than rounding noise (sums are re-associated across partitions)."""
    return all(abs(a - b) <= tol * max(1.0, abs(a)) for co, cn in zip(old, new) for a, b in zip(co, cn))


def _costs(pts: DataFrame, centres: dict[int, list[list[float]]]) -> dict[int, float]:
    runs = sorted(centres)
    rows = pts.mapInPandas(_cost_sums(centres), "i int, cost double").groupBy("i").agg(F.sum("cost").alias("c")).collect()
    return {runs[row["i"]]: float(row["c"]) for row in rows}


def fit_centres(points: DataFrame, k: int, max_iter: int = 100, restarts: int = 10,
                seed: int = 1) -> tuple[list[list[float]], float]:
    """Sorted centres and total squared distance of the best restart (``points.features``).

    Every restart runs until its centres settle or ``max_iter`` steps are done.
    The cheapest wins.  One that has settled is preferred to one that hasn't and
    is up to 1% cheaper, as only then each centre is the mean of its own points.
    """
    pts = points.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = dict(enumerate(_seed_centres(pts, k, restarts, seed)))
        dims = len(centres[0][0])
        active = set(centres)
        for _ in range(max_iter):
            if not active:
                break
            new = _lloyd_step(pts, {r: centres[r] for r in active}, dims)
            active = {r for r in active if not _settled(centres[r], new[r])}
            centres.update(new)
        costs = _costs(pts, centres)
    finally:
        pts.unpersist()
    best = min(centres, key=lambda r: (costs[r] * (1.01 if r in active else 1.0), r))
    return sorted(centres[best]), costs[best]


def cluster_documents(docs: DataFrame, fields: Sequence[str], k: int, max_iter: int = 100, key: str = "id",
                      restarts: int = 10, seed: int = 1, keep_fields: bool = False) -> DataFrame:
    """``key``, ``features`` and ``cluster`` (NULL for incomplete documents)."""
    feats = assemble_features(docs, fields, key, keep_fields)
    complete = feats.where(F.col("features").isNotNull())
    centres, _ = fit_centres(complete, k, max_iter, restarts, seed)
    kept = list(fields) if keep_fields else []
    return feats.select(
        key, *kept, "features", F.when(F.col("features").isNotNull(), _nearest(centres)).cast("int").alias("cluster")
    )
