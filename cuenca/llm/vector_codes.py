"""Compress vectors to short codes of codebook entries, with exact k-means over metric trees.

Vectors become whole numbers and are cut into parts; each part position has its own
codebook. Rows are kept in blocks, and every block holds one metric tree per part position,
built from the middle out: far-apart anchors take the points nearest to them, the anchors'
balls are merged upwards into one root, and each anchor's ball is split further in the same way.
Every ball caches the number and the sum of its points.

To assign points, a ball inherits its parent's list of candidate entries and strikes those
that are farther from all of its points than another candidate is. Once a single entry is
left it owns the ball, whose cached sum and count are used without looking at the points.
Results equal those of comparing every point with every entry.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.operators.relate import sized_broadcast
from cuenca.sources.workspace import materialize

# Rows whose parts share one set of trees, and points that are compared one by one.
BLOCK, LEAF = 4_096, 24
# Components are stored as whole multiples of 1 / SCALE.
SCALE = 1_024
# Squared distances and sums stay exact in double precision while components are below this.
EXACT = 2**21


@dataclass(frozen=True)
class Balls:
    """A metric tree over points; ball 0 is the root and children follow their parents.

    Ball ``i`` holds the points ``order[begin[i]:end[i]]``; ``children[i]`` are -1 in leaves.
    """

    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    children: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    def to_row(self) -> dict[str, bytes]:
        return {name: np.ascontiguousarray(getattr(self, name), kind).tobytes() for name, kind in _STORED.items()}

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> Balls:
        found = {name: np.frombuffer(row[name], kind) for name, kind in _STORED.items()}
        count = len(found["begin"])
        return cls(**found | {"children": found["children"].reshape(count, 2), "sums": found["sums"].reshape(count, -1)})


_STORED = {"order": np.int32, "begin": np.int32, "end": np.int32, "children": np.int32, "sums": np.float64, "radii": np.float64}


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor nearest to each point, after adding the farthest point as a new anchor ``count - 1`` times."""
    nearest, owner = ((points - points[0]) ** 2).sum(1), np.zeros(len(points), np.int64)
    for anchor in range(1, count):
        far = int(nearest.argmax())
        if nearest[far] == 0:
            break
        distance = ((points - points[far]) ** 2).sum(1)
        closer = distance < nearest
        nearest[closer], owner[closer] = distance[closer], anchor
    return owner


def _merged(points: np.ndarray, groups: list[np.ndarray]):
    """Join groups two by two, always the pair with the smallest common ball; a nested pair of groups."""
    centres = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres)])
    trees, alive = list(groups), np.ones(len(groups), bool)
    apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(2))
    size = (apart + radii[:, None] + radii) / 2
    np.fill_diagonal(size, np.inf)
    for _ in range(len(groups) - 1):
        i, j = divmod(int(size.argmin()), len(groups))
        reach = max(size[i, j], radii[i], radii[j])
        towards = 0.0 if apart[i, j] == 0 else min(max((reach - radii[i]) / apart[i, j], 0), 1)
        centres[i], radii[i], trees[i], alive[j] = centres[i] + towards * (centres[j] - centres[i]), reach, (trees[i], trees[j]), False
        apart[i] = apart[:, i] = np.sqrt(((centres - centres[i]) ** 2).sum(1))
        size[i] = size[:, i] = np.where(alive, (apart[i] + radii + radii[i]) / 2, np.inf)
        size[i, i] = np.inf
        size[j] = size[:, j] = np.inf
    return trees[int(np.flatnonzero(alive)[0])]


def grow_balls(points: np.ndarray) -> Balls:
    """The anchors hierarchy over the rows of ``points``."""
    order, placed, begin, children = [], 0, [], []
    waiting = [(np.arange(len(points)), -1, 0)]
    while waiting:
        tree, parent, side = waiting.pop()
        ball = len(begin)
        begin.append(placed)
        children.append([-1, -1])
        if parent >= 0:
            children[parent][side] = ball
        if isinstance(tree, np.ndarray) and len(tree) > LEAF:
            owner = _anchors(points[tree], int(len(tree) ** 0.5))
            groups = [tree[owner == a] for a in np.unique(owner)]
            tree = _merged(points, groups) if len(groups) > 1 else tree
        if isinstance(tree, tuple):
            waiting += [(tree[1], ball, 1), (tree[0], ball, 0)]
        else:
            order.append(tree)
            placed += len(tree)
    order, end = np.concatenate(order), np.zeros(len(begin), np.int64)
    sums, radii = np.zeros((len(begin), points.shape[1])), np.zeros(len(begin))
    for ball in range(len(begin) - 1, -1, -1):
        first, second = children[ball]
        end[ball] = end[second] if second >= 0 else begin[ball + 1] if ball + 1 < len(begin) else len(order)
        own = points[order[begin[ball] : end[ball]]]
        sums[ball] = sums[first] + sums[second] if second >= 0 else own.sum(0)
        radii[ball] = np.sqrt(((own - sums[ball] / len(own)) ** 2).sum(1).max())
    return Balls(order, np.array(begin), end, np.array(children), sums, radii)


def assign(balls: Balls, points: np.ndarray, entries: np.ndarray, each: bool = False):
    """Points per entry and their sums; with ``each`` also the entry of every point, else None.

    A point goes to its nearest entry, ties to the first.
    """
    count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape)
    chosen = np.zeros(len(points), np.int64) if each else None
    squares = (entries**2).sum(1)
    distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])  # a repeated entry never wins
    waiting = [(0, distinct)]
    while waiting:
        ball, candidates = waiting.pop()
        members = balls.order[balls.begin[ball] : balls.end[ball]]
        if len(candidates) > 1:
            own = entries[candidates]
            distance = ((own - balls.sums[ball] / len(members)) ** 2).sum(1)
            best = int(distance.argmin())
            # A candidate stays unless the whole ball lies on the best one's side; the last term covers rounding.
            reach = 2 * balls.radii[ball] * np.sqrt(((own - own[best]) ** 2).sum(1)) + 1e-9 * (1 + distance)
            candidates = candidates[distance - distance[best] <= reach]
        if len(candidates) == 1:
            count[candidates[0]] += len(members)
            total[candidates[0]] += balls.sums[ball]
            if each:
                chosen[members] = candidates[0]
        elif balls.children[ball, 0] >= 0:
            waiting += [(child, candidates) for child in balls.children[ball]]
        else:
            own = points[members]
            nearest = candidates[(squares[candidates] - 2 * own @ entries[candidates].T).argmin(1)]
            count += np.bincount(nearest, minlength=len(entries))
            np.add.at(total, nearest, own)
            if each:
                chosen[members] = nearest
    return count, total, chosen


def _cut(width: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equally long where ``width`` allows."""
    edges = [len(part) for part in np.array_split(np.arange(width), parts)]
    return [slice(sum(edges[:i]), sum(edges[: i + 1])) for i in range(parts)]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (``vec_id, label, vector``) with components as whole numbers, rounded down.

    Leaves out null vectors and those with a null or non-finite component; of vectors that
    differ in length, only those of the most common length stay. Components beyond
    ``EXACT`` are set to it.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label").cast("string") if "label" in vectors.columns else F.lit(None).cast("string")
    rows = vectors.select("vec_id", label.alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("embedding").isNotNull() & finite)
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-EXACT), F.least(F.lit(EXACT), F.floor(x * SCALE))).cast("int"))
    return rows.where(F.size("embedding") == (lengths["n"] if lengths else 0)).select("vec_id", "label", whole.alias("vector"))


def _blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Rows in blocks: ids, labels, vectors and one tree per part position."""

    def build(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, labels, vectors = batch.slice(start, BLOCK).columns
                points = vectors.flatten().to_numpy().reshape(len(ids), -1)
                trees = [grow_balls(points[:, cut].astype(np.float64)).to_row() for cut in _cut(points.shape[1], parts)]
                row = {"ids": [ids.to_pylist()], "labels": [labels.to_pylist()], "points": [points.astype(np.int32).tobytes()], "trees": [trees]}
                yield pa.RecordBatch.from_pydict(row, schema)

    tree = pa.struct([(name, pa.binary()) for name in _STORED])
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("points", pa.binary()), ("trees", pa.list_(tree))])
    fields = ", ".join(f"{name}: binary" for name in _STORED)
    return rows.mapInArrow(build, f"ids array<bigint>, labels array<string>, points binary, trees array<struct<{fields}>>")


def _opened(batch: pa.RecordBatch, cuts: list[slice]):
    """Per block: its row and, for every part position, the tree and its points."""
    for at in range(batch.num_rows):
        row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
        points = np.frombuffer(row["points"], np.int32).reshape(-1, cuts[-1].stop)
        yield row, [(Balls.from_row(tree), points[:, cut].astype(np.float64)) for tree, cut in zip(row["trees"], cuts)]


def _moved(blocks: DataFrame, books: list[np.ndarray], cuts: list[slice]) -> list[np.ndarray]:
    """The codebooks after each entry moved to the mean of its points, rounded down; unused entries stay."""

    def tally(batches):
        found = [[np.zeros(len(book), np.int64), np.zeros(book.shape)] for book in books]
        for batch in batches:
            for _, trees in _opened(batch, cuts):
                for (tree, points), book, sums in zip(trees, books, found):
                    count, total, _ = assign(tree, points, book)
                    sums[0] += count
                    sums[1] += total
        for part, (count, total) in enumerate(found):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part] * len(used), pa.int32()), "entry": pa.array(used, pa.int32()), "n": count[used],
                 "total": pa.array(list(total[used].astype(np.int64)), pa.list_(pa.int64()))}
            )

    sums = blocks.select("points", "trees").mapInArrow(tally, "part int, entry int, n bigint, total array<bigint>")
    total = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(max(cut.stop - cut.start for cut in cuts))])
    moved = [book.copy() for book in books]
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        moved[row["part"]][row["entry"]] = [x // row["n"] for x in row["total"] if x is not None]
    return moved


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` (``vec_id, embedding`` and, if there is one, ``label``) and the codebooks.

    Codebooks start as the parts of the vectors with the smallest ``vec_id`` and move
    ``rounds`` times to the means of their points. The codes have ``vec_id``, ``label`` as
    text, ``code`` (entry number per part) and ``error``, the squared distance to the coded
    vector in squared units of 1 / ``SCALE``. See ``whole_vectors`` for rows left out. Rows that
    repeat an id are coded each for itself; fewer rows than ``entries`` make smaller codebooks.
    """
    rows = materialize(whole_vectors(vectors), "vector_codes", "rows")
    first = np.array([r["vector"] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()], np.float64)
    result = "vec_id bigint, label string, code array<int>, error bigint"
    if not len(first):
        return rows.sparkSession.createDataFrame([], result), []
    cuts = _cut(first.shape[1], parts)
    books = [first[:, cut] for cut in cuts]
    blocks = materialize(_blocks(rows, parts), "vector_codes", "blocks")
    for _ in range(rounds):
        books = _moved(blocks, books, cuts)

    def encode(batches):
        for batch in batches:
            for row, trees in _opened(batch, cuts):
                codes = [assign(tree, points, book, each=True)[2] for (tree, points), book in zip(trees, books)]
                error = sum(((points - book[code]) ** 2).sum(1) for (_, points), book, code in zip(trees, books, codes))
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": pa.array(row["ids"], pa.int64()), "label": pa.array(row["labels"], pa.string()),
                     "code": pa.array(list(np.stack(codes, 1).astype(np.int32)), pa.list_(pa.int32())), "error": error.astype(np.int64)}
                )

    return blocks.mapInArrow(encode, result), [book.astype(np.int64) for book in books]


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows with the same ``label``; null labels count as one."""
    codes = materialize(codes, "vector_codes", "codes")
    sums = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return codes.join(sized_broadcast(sums), codes["label"].eqNullSafe(F.col("own"))).drop("own")


def books_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, written as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
