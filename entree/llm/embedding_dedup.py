"""Link near-duplicate vectors with a forest of random-projection trees.

Each tree splits the vectors again and again along random directions, where few of them lie, and sends those
close to a border to both sides. A part stays whole when borders would separate too many of its similar pairs.
Vectors that meet in a leaf of any tree are compared. The trees are fitted to a bounded sample; every vector is
sent through them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from entree.llm.components import components
from entree.llm.shared import written


@dataclass
class Forest:
    """Nodes of all trees: a direction, a border and two children each; a negative child ``-1 - k`` is leaf k.

    ``whole`` are the leaves that are larger than wanted, as no border divides them well.
    """

    spill: float
    directions: list[np.ndarray] = field(default_factory=list)
    borders: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    n_leaves: int = 0
    whole: set[int] = field(default_factory=set)

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of each unit vector, in rising order; one at least from every tree."""
        found: list[list[int]] = [[] for _ in vectors]
        waiting = [(root, np.arange(len(vectors))) for root in self.roots]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                for row in rows:
                    found[row].append(-1 - node)
            elif len(rows):
                side = vectors[rows] @ self.directions[node] - self.borders[node]
                waiting.append((self.children[node][0], rows[side < self.spill]))
                waiting.append((self.children[node][1], rows[side >= -self.spill]))
        return [sorted(own) for own in found]


def similar_pairs(vectors: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (i, j) of rows whose cosine is ``similarity`` or more."""
    return np.nonzero(np.triu(vectors @ vectors.T >= similarity, 1))


def fit_forest(sample: np.ndarray, n_rows: int, trees: int, leaf_rows: int, spill: float, similarity: float, seed: int = 0) -> Forest:
    """Trees whose leaves hold about ``leaf_rows`` of ``n_rows`` vectors, judged by a sample of unit vectors.

    A border runs between the first and the last quarter of the vectors, where the fewest are near it and it
    separates the fewest pairs of the wanted similarity. A part stays whole, as a larger leaf, when most of it
    is near every border, or when less than half of the similar pairs would still be together after all
    borders on the way to it. So every tree finds about half of the links or more, and all trees nearly all.
    """
    random, forest = np.random.default_rng(seed), Forest(spill)

    def leaf(whole: bool = False) -> int:
        if whole:
            forest.whole.add(forest.n_leaves)
        forest.n_leaves += 1
        return -forest.n_leaves

    def grow(rows: np.ndarray, together: float = 1.0) -> int:
        if len(rows) < 8 or len(rows) * n_rows <= leaf_rows * len(sample):
            return leaf()
        best, some = None, sample[rows[:300]]
        a, b = similar_pairs(some, similarity)
        for _ in range(4):
            direction = random.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            places = np.sort(sample[rows] @ direction)
            borders = places[len(rows) // 4 : len(rows) - len(rows) // 4]
            near = np.searchsorted(places, borders + 3 * spill) - np.searchsorted(places, borders - 3 * spill)
            ends = np.sort((some @ direction)[np.stack([a, b])], axis=0)
            low, high = ends[:, ends[1] - ends[0] > 2 * spill]
            parted = np.searchsorted(np.sort(low + spill), borders) - np.searchsorted(np.sort(high - spill), borders)
            near, parted = near / len(rows), parted / max(1, len(a))
            k = int((near + parted).argmin())
            if best is None or near[k] + parted[k] < best[0] + best[1]:
                best = near[k], parted[k], direction, float(borders[k])
        near, parted, direction, border = best
        together *= 1 - parted
        if near > 0.7 or together < 0.5:
            return leaf(whole=True)
        node = len(forest.borders)
        forest.directions.append(direction)
        forest.borders.append(border)
        forest.children.append([0, 0])
        side = sample[rows] @ direction - border
        forest.children[node] = [grow(rows[side < spill], together), grow(rows[side >= -spill], together)]
        return node

    forest.roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    return forest


def unit(embeddings: list) -> np.ndarray:
    vectors = np.array(embeddings, dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def local_groups(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest id that it reaches."""
    labels = ids.copy()
    while True:
        reached = np.minimum(labels, np.where(linked, labels, np.iinfo(np.int64).max).min(1))
        if (reached == labels).all():
            return labels
        labels = reached


def compare_block(rows: pa.Table, similarity: float) -> pa.Table:
    """Links within one leaf between two slices of it, or within one slice: (id, n_links, joined)."""
    leaf, low, high = (rows.column(c)[0].as_py() for c in ("leaf", "low", "high"))
    vectors, ids = unit(rows.column("embedding").to_pylist()), rows.column("id").to_numpy()
    slices, weights = rows.column("slice").to_numpy(), rows.column("copies").to_numpy()
    linked = vectors @ vectors.T >= similarity
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= slices[:, None] != slices[None, :]
    hit = linked.any(1)
    linked, ids, weights = linked[np.ix_(hit, hit)], ids[hit], weights[hit]
    # A pair counts in the first leaf that it shares only.
    earlier = [[k for k in own if k < leaf] for own, h in zip(rows.column("leaves").to_pylist(), hit) if h]
    place = {k: i for i, k in enumerate(sorted({k for own in earlier for k in own}))}
    held = np.zeros((len(ids), len(place)), dtype=np.float32)
    for row, own in enumerate(earlier):
        held[row, [place[k] for k in own]] = 1
    first = linked & (held @ held.T == 0)
    joined = local_groups(linked, ids) if len(ids) else ids
    return pa.table({"id": pa.array(ids, pa.int64()), "n_links": pa.array((first * weights).sum(1), pa.int64()), "joined": pa.array(joined, pa.int64())})


def leaf_slices(counts: DataFrame, block_rows: int) -> DataFrame:
    """The slices of each leaf for rows of (leaf, met, count): ``n_slices`` from ``first`` on, of ``n_in_leaf``.

    Slices are ``known`` when all their vectors met in one earlier leaf. Only more than ``block_rows`` such
    vectors get slices of their own; the others share theirs.
    """
    known = (F.col("met") >= 0) & (F.col("count") > block_rows)
    parts = counts.withColumns({"known": known, "part": F.when(known, F.col("met")).otherwise(-1)})
    parts = parts.withColumn("n_slices", F.ceil(F.sum("count").over(W.partitionBy("leaf", "part")) / block_rows))
    # The slices of a part count once, with its first row.
    own = F.when(F.row_number().over(W.partitionBy("leaf", "part").orderBy("met")) == 1, F.col("n_slices")).otherwise(0)
    parts = parts.withColumn("own", own)
    before = F.sum("own").over(W.partitionBy("leaf").orderBy("part").rangeBetween(W.unboundedPreceding, W.currentRow))
    return parts.select(
        "leaf", "met", "known", "n_slices", (before - F.col("n_slices")).alias("first"), F.sum("own").over(W.partitionBy("leaf")).alias("n_in_leaf")
    )


def link_vectors(
    vectors: DataFrame, similarity: float = 0.9, trees: int = 10, leaf_rows: int = 1000, spill: float = 0.01, sample_rows: int = 20_000, block_rows: int = 1500
) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links`` and ``component_id``.

    Vectors are linked when their cosine is ``similarity`` or more, and they meet in a leaf. ``n_links`` is
    the number of other vectors linked directly, ``component_id`` the smallest ``vec_id`` that links lead to.
    Equal vectors go through the trees as one. A leaf of more than ``block_rows`` is compared in blocks, without
    those in which all vectors have met before.

    Null, empty and zero vectors, and those with null or non-finite components, have no links. Rows that
    repeat an id and vector are one vector. All vectors must have the same length.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)).select("vec_id", "embedding").distinct()
    classes = written(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("embedding").toArrow().column(0).to_pylist()
    out = vectors.select("vec_id", "embedding")
    if not sample:
        return out.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    shared = vectors.sparkSession.sparkContext.broadcast(fit_forest(unit(sample), classes.count(), trees, leaf_rows, spill, similarity))

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                leaves = shared.value.leaves(unit(batch.column("embedding").to_pylist()))
                whole = [next((k for k in own if k in shared.value.whole), None) for own in leaves]
                columns = [*batch.columns, pa.array(leaves, pa.list_(pa.int64())), pa.array(whole, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "leaves", "whole"])

    routed = classes.select("id", "copies", "embedding").mapInArrow(route, "id long, copies long, embedding array<float>, leaves array<long>, whole long")
    routed = written(routed)
    # Vectors that met in an earlier whole leaf (``met``) have slices of their own, which aren't compared with each other again.
    in_leaf = routed.withColumn("leaf", F.explode("leaves")).withColumn("met", F.when(F.col("whole") < F.col("leaf"), F.col("whole")).otherwise(-1)).drop("whole")
    slices = written(leaf_slices(in_leaf.groupBy("leaf", "met").count(), block_rows))
    sliced = in_leaf.join(F.broadcast(slices), ["leaf", "met"]).withColumn("slice", F.col("first") + F.pmod(F.xxhash64("id"), F.col("n_slices")))
    others = F.filter(
        F.sequence(F.lit(0).cast("long"), F.col("n_in_leaf") - 1),
        lambda k: ~F.col("known") | (k < F.col("first")) | (k >= F.col("first") + F.col("n_slices")),
    )
    blocks = sliced.withColumn("other", F.explode(others))
    blocks = blocks.withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")})
    blocks = blocks.select("id", "copies", "embedding", "leaves", "leaf", "slice", "low", "high")
    found = blocks.groupBy("leaf", "low", "high").applyInArrow(lambda rows: compare_block(rows, similarity), "id long, n_links long, joined long")
    found = written(found)

    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_others"))
    groups = components(found.select(F.col("id").alias("a"), F.col("joined").alias("b"))).toDF("id", "component_id")
    linked = classes.join(counts, "id", "left").join(groups, "id", "left")
    linked = usable.join(linked, "embedding").groupBy("vec_id").agg(
        F.sum(F.col("copies") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links"), F.min(F.coalesce("component_id", "id")).alias("component_id")
    )
    return out.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
