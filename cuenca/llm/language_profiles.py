"""Identify languages by comparing rank-ordered character n-gram profiles.

A profile lists the most frequent n-grams of a text, most frequent first. A text gets
the language whose profile has the smallest out-of-place distance to its own: the sum,
over the text's n-grams, of how many ranks apart each stands in the two lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.llm.words import release_memory

# Ranks kept of each profile; an n-gram outside a language's profile counts as this far away.
PROFILE_LENGTH = 300
# Labelled texts used for each language's profile, at most about this many.
TEXTS_PER_LANGUAGE = 5_000
UNDETERMINED = "und"

_SLICE = 200_000
_HASH_BITS = np.uint64(40)


@cache
def _letters() -> np.ndarray:
    """Code point to lower-case letter; everything that is not a letter becomes 0."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x40000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _gram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hashed n-gram and count for every distinct n-gram of 1 to 3 characters.

    N-grams lie within words, which count as padded with one blank on each side.
    """
    joined = " " + "".join(f"{t or ''} " for t in texts)
    code = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t or "") + 1 for t in texts]) << _HASH_BITS
    last, middle, first = code[1:], code[:-1], np.concatenate([np.zeros(1, np.uint64), code[:-2]])
    single, pair, triple = last > 0, (last > 0) | (middle > 0), middle > 0
    grams = np.concatenate([last[single], (last | middle << np.uint64(21) | np.uint64(1 << 63))[pair], (last | middle << np.uint64(21) | first << np.uint64(42))[triple]])
    grams = grams * np.uint64(0x9E3779B97F4A7C15)
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(24)
    keys = np.sort(grams | np.concatenate([owner[single], owner[pair], owner[triple]]))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[at], np.diff(np.append(at, len(keys)))
    return (keys >> _HASH_BITS).astype(np.int64), (keys & np.uint64((1 << 40) - 1)).astype(np.int64), counts


def _slices(texts: pd.Series) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else None
        part.append(text)
        size += len(text or "")
        if size >= _SLICE or len(part) >= 100_000:
            yield part
            part, size = [], 0
    if part:
        yield part
    release_memory()


@dataclass(frozen=True)
class Profiles:
    """Rank of every profiled n-gram in each language; ``ranks`` has one row per n-gram."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Nearest language of each text and its similarity, from 0 (nothing shared) to 1 (same order)."""
        owner, grams, counts = _gram_counts(texts)
        order = np.argsort((owner << 32) - counts, kind="stable")
        owner, grams = owner[order], grams[order]
        per_text = np.bincount(owner, minlength=len(texts))
        rank = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        owner, grams, rank = owner[rank < PROFILE_LENGTH], grams[rank < PROFILE_LENGTH], rank[rank < PROFILE_LENGTH]
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not len(owner) or not self.languages:
            return names, scores
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        apart = np.abs(self.ranks[at] - rank[:, None])
        apart[self.grams[at] != grams] = PROFILE_LENGTH
        begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        distance = np.add.reduceat(np.minimum(apart, PROFILE_LENGTH), begin, axis=0)
        best = distance.argmin(axis=1)
        used = np.diff(np.append(begin, len(owner)))
        for text, language in zip(owner[begin].tolist(), best.tolist()):
            names[text] = self.languages[language]
        scores[owner[begin]] = 1 - distance[np.arange(len(best)), best] / (used * PROFILE_LENGTH)
        return names, scores


def learn_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Profiles from ``text`` and ``lang`` of labelled rows; ``doc_id`` only picks the sample.

    Each language is learned from about ``texts_per_language`` of its texts, chosen by a
    hash of ``doc_id``, or from all if it has fewer. Rows without text or language are
    ignored.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r[0]: r[1] for r in labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                for part in _slices(texts):
                    _, grams, counts = _gram_counts(part)
                    kinds, index = np.unique(grams, return_inverse=True)
                    total = np.bincount(index, counts, len(kinds)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(kinds), pa.string()), "gram": kinds, "n": total})

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(by_count))
    found = top.where(F.col("place") <= PROFILE_LENGTH).select("lang", "gram", (F.col("place") - 1).alias("rank")).toPandas()
    languages, grams = sorted(found["lang"].unique()), np.unique(found["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE_LENGTH, np.int64)
    ranks[np.searchsorted(grams, found["gram"]), found["lang"].map(languages.index)] = found["rank"]
    return Profiles(languages, grams, ranks)


def language_of(text: Column, profiles: Profiles) -> Column:
    """Struct ``lang, score`` of a text column: the nearest language and its similarity (0 to 1).

    A null text or one without a letter is ``und`` with score 0. A text that shares no
    n-gram with any profile still gets a language, with score 0. Ties go to the language
    that comes first in alphabetical order; n-grams of equal count rank by their hash.
    """

    @F.pandas_udf("lang string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for part in _slices(texts):
                found = profiles.nearest(part)
                names += found[0]
                scores.append(found[1])
            yield pd.DataFrame({"lang": names, "score": np.concatenate(scores) if scores else []})

    # Spark repeats a deterministic function for every later step that reads its result.
    return nearest.asNondeterministic()(text)
