"""Draw documents that resemble a target corpus, by importance resampling.

Words fall into hashed buckets. A bucket's gain says how much more often the target texts
use it than the documents do; a document's weight is the mean gain of its words. Random
noise fixed by the document's id turns the best scores into a draw by weight.

The lowest drawn score is found without sorting all of them: every chunk of rows reports
the median of its remaining keys, the median of these (weighted by the keys left in each
chunk) splits the table, and the side that can't hold the cutoff is discarded. That removes
at least a quarter of the keys a round. Only the drawn rows are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.llm.words import LETTERS_AND_DIGITS
from cuenca.sources.workspace import materialize


@dataclass(frozen=True)
class Draw:
    """What to draw: ``percent`` of the documents with at least ``min_words`` words.

    Features are all runs of 1 to ``longest_run`` consecutive words.
    """

    percent: int = 10
    min_words: int = 20
    buckets: int = 10_000
    longest_run: int = 1
    seed: int = 2024


# Bytes of a text that are split into words at once, and keys that one median speaks for.
_PART = 1_000_000
_CHUNK = 500_000
_SPACED = bytes(np.where(LETTERS_AND_DIGITS == 0, 32, LETTERS_AND_DIGITS).astype(np.uint8))


class _Buckets(dict):
    """Bucket of each word (its bytes); remembers a bounded number of short words."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, word: bytes) -> int:
        bucket = zlib.crc32(word) % self.count
        if len(word) <= 32 and len(self) < 200_000:
            self[word] = bucket
        return bucket


def _features(text: bytes | None, known: _Buckets, longest_run: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all features of a text, part by part."""
    spaced, start, tail = (text or b"").translate(_SPACED), 0, []
    while start < len(spaced):
        stop = spaced.find(b" ", start + _PART)
        stop = len(spaced) if stop < 0 else stop
        new = spaced[start:stop].split()
        runs = list(new)
        for length in range(2, longest_run + 1):
            joined = tail[1 - length :] + new
            runs += [b" ".join(joined[i : i + length]) for i in range(len(joined) - length + 1)]
        yield len(new), np.fromiter(map(known.__getitem__, runs), np.int64, len(runs))
        tail = (tail + new)[1 - longest_run :] if longest_run > 1 else []
        start = stop


def bucket_counts(texts: DataFrame, draw: Draw) -> np.ndarray:
    """How many features of a ``text`` column fall into each bucket, repeats counted."""
    buckets, longest_run = draw.buckets, draw.longest_run

    def count(batches):
        known, total, waiting, size = _Buckets(buckets), np.zeros(buckets, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                for _, found in _features(text.as_py(), known, longest_run):
                    waiting.append(found)
                    size += len(found)
                    if size > _PART:
                        total += np.bincount(np.concatenate(waiting), minlength=buckets)
                        waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    result = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in the target and in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    drawn = int(hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, draw: Draw) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of each row; a text without words has weight 0."""
    longest_run, seed = draw.longest_run, draw.seed

    def score(batches):
        known = _Buckets(len(gains))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words = n_features = total = 0
                for words, found in _features(text.as_py(), known, longest_run):
                    n_words, n_features, total = n_words + words, n_features + len(found), total + int(gains[found].sum())
                weight = total // n_features if n_features else 0
                rows.append((doc_id, n_words, n_features, weight, weight + _noise(seed, doc_id)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    given = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return given.mapInArrow(score, ", ".join(f"{n} bigint" for n in names))


def _before(place, tie, key: tuple[int, int]):
    """Whether keys come before ``key``; for columns and for arrays."""
    return (place < key[0]) | ((place == key[0]) & (tie < key[1]))


def _medians(pivot: tuple[int, int] | None):
    """Per chunk and side of the pivot (-1 before it, 0 equal, 1 after): number of keys and their median."""

    def report(batches):
        waiting, size = [], 0

        def speak():
            place, tie = (np.concatenate(x) for x in zip(*waiting))
            if pivot is None:
                side = np.ones(len(place), np.int8)
            else:
                side = np.where(_before(place, tie, pivot), -1, np.where((place == pivot[0]) & (tie == pivot[1]), 0, 1))
            rows = []
            for which in (-1, 0, 1):
                at = np.flatnonzero(side == which)
                if len(at):
                    middle = at[np.lexsort((tie[at], place[at]))[(len(at) - 1) // 2]]
                    rows.append((which, len(at), place[middle], tie[middle]))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["side", "n", "place", "tie"])

        for batch in (b for b in batches if b.num_rows):
            waiting.append([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            size += batch.num_rows
            if size >= _CHUNK:
                yield speak()
                waiting, size = [], 0
        if waiting:
            yield speak()

    return report


def kth_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The ``k``-th smallest pair (from 1) of two whole-number columns ``place, tie``.

    Rows may repeat. Only counts and medians of chunks reach the driver.
    """
    place, tie, pivot = F.col("place"), F.col("tie"), None
    after, until = F.lit(True), F.lit(True)
    while True:
        remaining = keys.where(after & until).select("place", "tie")
        found = remaining.mapInArrow(_medians(pivot), "side bigint, n bigint, place bigint, tie bigint").collect()
        before, same = (sum(r["n"] for r in found if r["side"] == side) for side in (-1, 0))
        if before < k <= before + same:
            return pivot
        side = -1 if k <= before else 1
        if side < 0:
            until = _before(place, tie, pivot)
        elif pivot is not None:
            after = (place > pivot[0]) | ((place == pivot[0]) & (tie > pivot[1]))
        k -= before + same if side > 0 else 0
        medians = sorted((r["place"], r["tie"], r["n"]) for r in found if r["side"] == side)
        half, weight = sum(n for *_, n in medians) / 2, 0
        for *median, n in medians:
            weight += n
            if weight >= half:
                pivot = tuple(median)
                break
        else:
            raise ValueError("there are fewer keys than k")


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank`` (from 1) by ``place, tie``: a distributed sort, then each partition adds the sizes before it."""
    parted = rows.orderBy("place", "tie").withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    parted = materialize(parted, "target_resampling", "sorted")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition of the sort
    sizes = parted.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    sizes = sizes.select("part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = parted.join(F.broadcast(sizes), "part")
    return placed.withColumn("rank", F.col("before") + F.col("at") - F.col("first") + 1).select(*rows.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) against the ``text`` of ``target`` and rank those drawn.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` per row of ``docs``; other
    columns are ignored. ``rank`` counts from 1 by falling score, ties to the smaller
    ``doc_id``, and is null for rows that are not drawn. A null text has no words. A row
    without a ``doc_id`` is scored like the id ``null`` and comes last among ties; rows that
    repeat an id are scored and drawn each for itself. Without target texts every bucket counts as
    equally wanted.
    """
    gains = bucket_gains(bucket_counts(docs, draw), bucket_counts(target, draw))
    scored = materialize(score_documents(docs, gains, draw), "target_resampling", "scores")
    tie = F.coalesce("doc_id", F.lit(2**63 - 1))
    keyed = scored.withColumns({"place": -F.col("score"), "tie": tie})
    long_enough: Column = F.col("n_words") >= draw.min_words
    drawn = draw.percent * keyed.where(long_enough).count() // 100
    result = ["doc_id", "n_words", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*result, F.lit(None).cast("bigint").alias("rank"))
    last = kth_key(keyed.where(long_enough), drawn)
    wins = long_enough & (_before(F.col("place"), F.col("tie"), last) | ((F.col("place") == last[0]) & (F.col("tie") == last[1])))
    winners = _ranked(keyed.where(wins))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))  # repeated rows may share the last key
    return winners.select(*result, rank.alias("rank")).union(keyed.where(~wins).select(*result, F.lit(None).cast("bigint")))
