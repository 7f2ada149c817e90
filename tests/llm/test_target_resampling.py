"""Importance resampling against a plain version over small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from cuenca.llm import target_resampling
from cuenca.llm.target_resampling import Draw, kth_key, resample

ODD = [None, "", " -- ", "x", "A\nb  c", "日本語 текст Ünï", "w " * 40_000, "tie tie tie"]


def plain(docs, target, draw):
    """The same scores and ranks by sorting everything."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, draw.longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % draw.buckets for r in runs]

    counts = []
    for texts in ([t for _, t in docs], target):
        counts.append([0] * draw.buckets)
        for text in texts:
            for bucket in features(text)[1]:
                counts[-1][bucket] += 1
    (s, t), n = counts, draw.buckets
    gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + n) / ((s[b] + 1) * (sum(t) + n)))) for b in range(n)]
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{draw.seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = sorted((r for r in rows if r[1] >= draw.min_words), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(long_enough[: draw.percent * len(long_enough) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("draw", [Draw(), Draw(percent=50, min_words=3, buckets=50, longest_run=3, seed=7)])
def test_equals_a_plain_version(spark, monkeypatch, draw):
    monkeypatch.setattr(target_resampling, "_PART", 200)
    rng = random.Random(4)
    texts = ODD + [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = list(enumerate(texts)) + [(None, texts[20]), (30, texts[30]), (30, texts[31])]
    target = ["w1 w2 w3 " * 9, None, "w40 x"]
    frame = spark.createDataFrame([(i, t, "en", 0) for i, t in docs], "doc_id bigint, text string, score string, rank int").repartition(5)
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), draw)
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, target, draw)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(i, f"some words {i} " * 9) for i in range(30)], "doc_id bigint, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).where("rank is not null").count() == 3


def test_cutoff_among_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(target_resampling, "_CHUNK", 7)
    rng = random.Random(2)
    keys = [(rng.randrange(9), rng.randrange(5)) for _ in range(300)] + [(4, 4)] * 200
    frame = spark.createDataFrame(keys, "place bigint, tie bigint").repartition(6)
    for k in (1, 2, 150, 333, 499, 500):
        assert kth_key(frame, k) == sorted(keys)[k - 1]
    with pytest.raises(ValueError):
        kth_key(frame, 501)
