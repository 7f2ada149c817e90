"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again into clusters of equal size. Every vector goes
to the list of its nearest centroid and, near a boundary, to further lists that are almost
as near. A query walks a graph of the centroids, takes every list whose centroid is within
a ratio of the nearest one's distance, and compares itself exactly with their vectors. The
ratio that finds the neighbours depends on the table, so it is measured on some of the
queries, whose true neighbours a full comparison finds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.sources.workspace import materialize

# Vectors that the centroids are fitted on, and how many lists there can be.
SAMPLE = 40_000
MOST_LISTS = 4_096
# Vectors aimed at per list; longer lists are searched in blocks of BLOCK vectors.
LIST_VECTORS = 384
BLOCK = 2_048
# Queries that meet a block of a list in one task.
QUERY_BLOCK = 4_096
# A vector joins further lists up to this ratio of its nearest centroid's distance.
BOUNDARY_RATIO, REPLICAS = 1.03, 2
# The ratio for queries is the least that finds this share of the neighbours.
RECALL = 0.95
# Queries that the share is measured on.
TRIED = 200
# Centroids kept in view while placing a vector that is stored.
PLACING_WIDTH = 12
# Neighbours of a centroid in the graph, and the least number of centroids that a walk starts from.
DEGREE, ENTRIES = 24, 16


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, the nearest neighbours of each, and the centroids that a search starts from."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> CentroidGraph:
        rng, parts = np.random.default_rng(11), [np.arange(len(sample))]
        while len(parts) < n_lists:
            parts.sort(key=len)
            part = parts.pop()
            if len(part) < 2:
                parts.append(part)
                break
            points = sample[part]
            a, b = points[rng.choice(len(part), 2, replace=False)]
            for _ in range(6):
                nearer = ((points - a) ** 2).sum(1) <= ((points - b) ** 2).sum(1)
                if nearer.all() or not nearer.any():
                    break
                a, b = points[nearer].mean(0), points[~nearer].mean(0)
            order = np.argsort(points @ (a - b), kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        centroids = np.array([sample[p].mean(0) for p in parts]) if len(sample) else np.zeros((0, 0))
        near = [np.argsort(((centroids - c) ** 2).sum(1), kind="stable")[1 : DEGREE + 1] for c in centroids]
        entries = rng.permutation(len(centroids))[: max(ENTRIES, int(len(centroids) ** 0.5))]
        return cls(centroids, np.array(near, np.int64) if near else np.zeros((0, 0), np.int64), entries)

    def nearest(self, vectors: np.ndarray, width: int, ratio: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids that a walk finds for each vector, nearest first, and their distances.

        The walk goes on from the nearest centroids whose neighbours it hasn't seen, and not
        from those beyond ``ratio`` times the nearest one's distance. A wide one takes
        several at once.
        """
        squares, at_once = (self.centroids**2).sum(1), max(1, min(32, width // 32))

        def apart(ids):
            products = np.matmul(self.centroids[ids], vectors[:, :, None])[:, :, 0]
            return np.sqrt(np.maximum(squares[ids] - 2 * products + (vectors**2).sum(1)[:, None], 0))

        seen = np.zeros((len(vectors), len(self.centroids)), np.int32)
        found = np.repeat(self.entries[None], len(vectors), 0)
        seen[:, self.entries] = 1
        distance, walked = apart(found), np.zeros(found.shape, bool)
        while True:
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            found, distance, walked = (np.take_along_axis(x, order, 1) for x in (found, distance, walked))
            open_ = ~walked & np.isfinite(distance) & (distance <= distance[:, :1] * ratio + 1e-12)
            if not open_.any() or not self.neighbours.shape[1]:
                return found, distance
            at = np.argsort(~open_, axis=1, kind="stable")[:, :at_once]
            np.put_along_axis(walked, at, True, 1)
            new = self.neighbours[np.take_along_axis(found, at, 1)].reshape(len(vectors), -1)
            known, place = np.take_along_axis(seen, new, 1) > 0, np.arange(1, new.shape[1] + 1, dtype=np.int32)
            np.put_along_axis(seen, new, place[None], 1)
            known |= np.take_along_axis(seen, new, 1) != place  # met twice in this step
            found = np.concatenate([found, new], 1)
            distance = np.concatenate([distance, np.where(known, np.inf, apart(new))], 1)
            walked = np.concatenate([walked, known], 1)

    def lists(self, vectors: np.ndarray, ratio: float, most: int | None = None) -> list[np.ndarray]:
        """Lists within ``ratio`` of the nearest one's distance, nearest first; at most ``most`` if given."""
        result, width = [], max(most, PLACING_WIDTH) if most else len(self.centroids)
        for start in range(0, len(vectors) if len(self.centroids) else 0, 500):
            ids, distance = self.nearest(vectors[start : start + 500], width, np.inf if most else ratio)
            keep = np.isfinite(distance) & (distance <= distance[:, :1] * ratio + 1e-12)
            result += [i[k][:most].astype(np.int32) for i, k in zip(ids, keep)]
        return result or [np.zeros(0, np.int32)] * len(vectors)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id, embedding``) that can be compared.

    Leaves out null and zero vectors, those with a null or non-finite component, and those
    of another length than the most common one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (lengths["n"] if lengths else 0))


def _with_lists(rows: DataFrame, graph: CentroidGraph, ratio: float, most: int | None = None) -> DataFrame:
    def place(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(lists=graph.lists(np.array(batch["embedding"].tolist()), ratio, most))

    return rows.mapInPandas(place, ", ".join(f"{n} {t}" for n, t in rows.dtypes) + ", lists array<int>")


def ratio_to_search(placed: DataFrame, asking: DataFrame, graph: CentroidGraph, k: int) -> float:
    """Up to which ratio of the nearest centroid's distance a query searches lists to find ``RECALL`` of its ``k`` neighbours.

    Compares up to ``TRIED`` of the queries with every vector of ``placed`` (``embedding,
    lists``). Copies of a query stand in its own lists, so only other vectors count.
    """
    tried = np.array([r["embedding"] for r in asking.select("embedding").orderBy(F.xxhash64("embedding")).limit(TRIED).collect()])

    def closest(batches):
        for batch in (b for b in batches if len(b)):
            points = np.array(batch["embedding"].tolist())
            for query, vector in enumerate(tried):
                distance = ((points - vector) ** 2).sum(1)
                best = np.argsort(np.where(distance > 0, distance, np.inf), kind="stable")[:k]
                best = best[distance[best] > 0]
                yield pd.DataFrame({"query": query, "distance": distance[best], "lists": batch["lists"].iloc[best].tolist()})

    found = placed.select("embedding", "lists").mapInPandas(closest, "query int, distance double, lists array<int>")
    order = Window.partitionBy("query").orderBy("distance")
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "lists").collect()
    if not true:
        return BOUNDARY_RATIO
    distance = np.sqrt(np.array([((graph.centroids - vector) ** 2).sum(1) for vector in tried]))
    ratios = distance / np.maximum(distance.min(1, keepdims=True), 1e-12)
    needed = [ratios[r["query"], r["lists"]].min() for r in true]
    return max(BOUNDARY_RATIO, float(np.quantile(needed, RECALL, method="higher")))


def _compare(k: int):
    def compare(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(stored) and len(asking):
            points = np.array(stored["embedding"].tolist())
            ids = stored["ids"].tolist()
            first = np.array([i[0] for i in ids])
            for query, vector in zip(asking["query"], asking["embedding"]):
                distance = np.sqrt(((points - vector) ** 2).sum(1))
                for at in np.lexsort((first, distance))[:k]:
                    rows += [(query, i, distance[at]) for i in ids[at]]
        return pd.DataFrame(rows, columns=["query", "vec_id", "score"])

    return compare


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, list_vectors: int = LIST_VECTORS) -> DataFrame:
    """The ``k`` nearest other vectors of each query row: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``; other columns are ignored. ``score`` is the
    Euclidean distance in double precision, ties go to the smaller ``vec_id``, and a row
    that repeats an id counts once. Vectors that ``usable_vectors`` leaves out neither ask
    nor answer. Equal vectors are stored once with their ``k + 1`` smallest ids, which is
    all that any answer can use; the rest of a large group of copies costs nothing. Lists
    hold about ``list_vectors`` vectors.
    """
    wanted = k + 1  # a query may find itself
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = usable_vectors(vectors).withColumn("place", F.dense_rank().over(copies)).where(F.col("place") <= wanted)
    points = materialize(rows.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "vector_search", "points")
    total = points.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = points.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < share * 1_000_000).select("embedding").toPandas()
    graph = CentroidGraph.fit(np.array(sample["embedding"].tolist()), min(MOST_LISTS, max(1, total // list_vectors)))

    placed = materialize(_with_lists(points, graph, BOUNDARY_RATIO, REPLICAS), "vector_search", "lists")
    stored = placed.withColumn("list", F.explode("lists")).drop("lists")
    n_blocks = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    stored = stored.join(n_blocks, "list").withColumn("block", F.pmod(F.xxhash64("ids"), "n_blocks").cast("int"))

    rows = usable_vectors(queries).dropDuplicates(["vec_id"])
    asking = rows.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    probes = materialize(_with_lists(asking, graph, ratio_to_search(placed, asking, graph, k)), "vector_search", "probes")
    probes = probes.withColumn("list", F.explode("lists")).drop("lists")
    n_parts = probes.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("n_parts"))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    # Every block of a list's vectors meets every part of its queries in a task of its own.
    stored = stored.drop("n_blocks").join(n_parts, "list").withColumn("part", every("n_parts")).drop("n_parts")
    probes = probes.join(n_parts, "list").withColumn("part", F.pmod(F.xxhash64("query"), "n_parts").cast("int")).drop("n_parts")
    probes = probes.join(n_blocks, "list").withColumn("block", every("n_blocks")).drop("n_blocks")
    found = stored.groupBy("list", "block", "part").cogroup(probes.groupBy("list", "block", "part")).applyInPandas(
        _compare(wanted), "query bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    answers = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)
    members = rows.join(asking, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        members.join(answers.drop("rank"), "query")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
