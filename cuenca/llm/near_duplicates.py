"""Group near-duplicate documents with b-bit MinHash.

Band keys of full minima propose candidates; the two lowest bits of 128 minima, packed
into four integers, estimate each candidate's similarity with one XOR and bit count;
what passes is confirmed on the full shingle sets. Documents with the same set are one
class and meet the others through one representative, so large groups of copies stay
cheap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuenca.llm.words import UNSPACED, hash_words, mix, release_memory, text_slices
from cuenca.operators.graph import connected_components
from cuenca.sources.workspace import materialize

SHINGLE_WORDS = 5
# Pairs link when 100 * |A and B| >= SIMILARITY * |A or B|.
SIMILARITY = 75
# A pair at the threshold meets in no band with probability (1 - 0.75^5)^32 = 0.0002.
BANDS, BAND_ROWS = 32, 5
PACKED = 128
# Estimates this far below the threshold are 4.5 standard errors off.
ESTIMATE_MARGIN = 0.21
# Members of a bucket compared with each other in one row.
BLOCK = 200
# Members of one component that speak for themselves in a bucket; of more, one does.
FEW = 8
# Texts compared with as many others in one row.
TEXT_BLOCK = 128

_SEEDS = np.random.default_rng(7919).integers(1, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_SIGNATURE = "doc_id bigint, n_shingles bigint, print bigint, bits array<bigint>, bands array<bigint>"


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Sorted distinct shingles of all texts: text index in the high bits, hash below; counts; hash shift."""
    words, n_words = hash_words(texts, UNSPACED)
    ends = np.cumsum(n_words)
    per_text = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(n_words)), per_text)
    start = np.arange(len(owner)) + np.repeat(ends - n_words - np.cumsum(per_text) + per_text, per_text)
    words, limit = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64)), ends[owner]
    total = np.zeros(len(owner), np.uint64)
    for step in range(SHINGLE_WORDS):
        total = (total + np.where(start + step < limit, words[start + step], np.uint64(0))) * np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(max(1, len(n_words) - 1).bit_length())
    keys = np.sort(owner.astype(np.uint64) << (np.uint64(64) - shift) | mix(total) >> shift)
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys, np.bincount((keys >> (np.uint64(64) - shift)).astype(np.int64), minlength=len(n_words)), shift


def _sign(batches):
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column("text")):
            keys, counts, shift = _shingles(texts)
            filled = np.flatnonzero(counts)
            begin = (np.cumsum(counts) - counts)[filled]
            minima = np.zeros((BANDS * BAND_ROWS, len(counts)), np.uint32)
            prints = np.zeros(len(counts), np.uint64)
            if len(filled):
                hashes = keys << shift
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for row, seed in enumerate(_SEEDS):
                    minima[row, filled] = np.minimum.reduceat((short ^ (seed >> np.uint32(7))) * seed, begin)
                prints[filled] = np.add.reduceat(mix(hashes >> np.uint64(24)), begin)
            bands = np.zeros((len(counts), BANDS), np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands + minima[row::BAND_ROWS].T + np.arange(BANDS, dtype=np.uint64) * np.uint64(BAND_ROWS + 1) + np.uint64(1))
            planes = [np.packbits((minima[:PACKED].T >> np.uint32(16 + bit)) & np.uint32(1), axis=1) for bit in (0, 1)]
            packed = np.ascontiguousarray(np.concatenate([p.astype(np.uint8) for p in planes], axis=1)).view(np.int64)
            empty = counts == 0
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").slice(done, len(texts)),
                    "n_shingles": counts.astype(np.int64),
                    "print": prints.view(np.int64),
                    "bits": _lists(packed, empty),
                    "bands": _lists(bands.view(np.int64), empty),
                }
            )
            done += len(texts)


def _lists(rows: np.ndarray, empty: np.ndarray) -> pa.Array:
    """One list per row; none of the values where ``empty``."""
    offsets = np.concatenate([[0], np.cumsum(np.where(empty, 0, rows.shape[1]))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(rows[~empty].ravel()))


def sign_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): set size, set fingerprint, packed low bits and band keys."""
    return docs.select("doc_id", "text").mapInArrow(_sign, _SIGNATURE)


def estimated_similarity(bits_a: Column, bits_b: Column) -> Column:
    """Jaccard similarity estimated from packed bits, corrected for chance agreement of two bits."""
    differ = F.lit(0)
    for at in range(PACKED // 64):
        low = bits_a[at].bitwiseXOR(bits_b[at])
        high = bits_a[at + PACKED // 64].bitwiseXOR(bits_b[at + PACKED // 64])
        differ = differ + F.bit_count(low.bitwiseOR(high))
    return (1 - differ / F.lit(PACKED) - 0.25) / 0.75


def _promising(a: Column, b: Column) -> Column:
    sizes = F.least(a["n_shingles"], b["n_shingles"]) * 100 >= F.greatest(a["n_shingles"], b["n_shingles"]) * SIMILARITY
    return sizes & (estimated_similarity(a["bits"], b["bits"]) >= SIMILARITY / 100 - ESTIMATE_MARGIN)


@F.pandas_udf(T.BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    def full_set(text):
        return _shingles(pa.array([text], pa.string()))[0]

    result, last, known = [], None, None
    for left, right in zip(a, b):
        if right != last:
            last, known = right, full_set(right)
        mine = full_set(left)
        both = len(np.intersect1d(mine, known, assume_unique=True))
        result.append(100 * both >= SIMILARITY * (len(mine) + len(known) - both))
    release_memory()
    return pd.Series(result, dtype=bool)


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(_similar("text_a", "text_b")).select("a", "b")


def _near_groups(members: DataFrame) -> DataFrame:
    """Pairs of different components that may hold a link, from the buckets they share.

    A component with more than ``FEW`` members in a bucket is represented there by one of
    them and counts as near to every other. A bucket of many components is split into
    blocks and every two blocks meet in a row of their own.
    """
    per_group = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    several = per_group.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum(F.least("n", F.lit(FEW))).alias("n_met"))
    several = several.where("low <> high").select("key", F.ceil(F.col("n_met") / BLOCK).alias("n_blocks"))
    met = members.join(per_group, ["key", "component"]).where((F.col("n") <= FEW) | (F.col("doc_id") == F.col("first")))
    placed = met.join(several, "key").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
    rows = placed.groupBy("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).agg(
        F.collect_list(F.struct("component", "n", "n_shingles", "bits", "block")).alias("members")
    )

    def partners(a: Column) -> Column:
        near = F.filter(
            "members",
            lambda b: (b["component"] > a["component"])
            & ((F.col("i") == F.col("j")) | (a["block"] != b["block"]))
            & ((a["n"] > FEW) | (b["n"] > FEW) | _promising(a, b)),
        )
        return F.transform(near, lambda b: F.struct(a["component"].alias("low"), b["component"].alias("high")))

    pairs = F.array_distinct(F.flatten(F.transform("members", partners)))
    return rows.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def _guest_links(docs: pd.DataFrame) -> pd.DataFrame:
    """For every guest text, one similar text of the host's block, if there is one."""
    host, guests = docs[~docs["guest"]], docs[docs["guest"]]
    found = []
    if len(host) and len(guests):
        sets = [_shingles(pa.array([text], pa.string()))[0] for text in host["text"]]
        sizes = np.array([len(s) for s in sets])
        hashes, begin = np.concatenate(sets), np.cumsum(sizes) - sizes
        for doc, text in zip(guests["doc_id"], guests["text"]):
            own = _shingles(pa.array([text], pa.string()))[0]
            at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
            both = np.add.reduceat((own[at] == hashes).astype(np.int64), begin)
            similar = np.flatnonzero(100 * both >= SIMILARITY * (sizes + len(own) - both))
            if len(similar):
                found.append((host["doc_id"].iloc[similar[0]], doc))
    release_memory()
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def links_between(near: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join near components (``low, high``), tested exactly over all their members.

    Members of two small components meet in pairs. A large component is host to all others
    near it: its texts and theirs meet in blocks, and a guest needs one link to a block, so
    what comes out grows with the number of texts and not of their pairs.
    """
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    for side in ("low", "high"):
        near = near.join(sizes.select(F.col("component").alias(side), F.col("n").alias(f"n_{side}")), side)
    near = materialize(near, "near_duplicates", "near_sizes")
    few = F.greatest("n_low", "n_high") <= FEW
    low, high = (labels.select(F.col("component").alias(s), F.col("doc_id").alias(d)) for s, d in (("low", "b"), ("high", "a")))
    pairs = near.where(few).select("low", "high").join(low, "low").join(high, "high").select("a", "b")

    larger = F.col("n_low") >= F.col("n_high")
    visits = near.where(~few).select(F.when(larger, F.col("low")).otherwise(F.col("high")).alias("host"), F.when(larger, F.col("high")).otherwise(F.col("low")).alias("component"))
    guests = visits.join(labels, "component").select("host", "doc_id")
    rooms = guests.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / TEXT_BLOCK).alias("n_guests"))
    rooms = materialize(
        rooms.join(sizes, rooms["host"] == sizes["component"]).select("host", "n_guests", F.ceil(F.col("n") / TEXT_BLOCK).alias("n_hosts")),
        "near_duplicates", "rooms",
    )

    def seated(docs: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        rows = docs.join(rooms, "host").withColumn(own, F.pmod(F.xxhash64("doc_id"), own_count))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_count) - 1)))
        return rows.select("host", "i", "j", "doc_id", F.lit(own == "j").alias("guest"))

    hosts = labels.select(F.col("component").alias("host"), "doc_id")
    present = seated(hosts, "i", "n_hosts", "j", "n_guests").union(seated(guests, "j", "n_guests", "i", "n_hosts"))
    met = present.join(texts, "doc_id").groupBy("host", "i", "j").applyInPandas(_guest_links, "a bigint, b bigint")
    return confirmed_links(pairs, texts).union(met)


def _labels(links: DataFrame, texts: DataFrame) -> DataFrame:
    """Component of every document of ``texts`` (``doc_id, component``)."""
    found = connected_components(links, "a", "b").select(F.col("node").alias("doc_id"), F.col("component").alias("linked"))
    labels = texts.select("doc_id").join(found, "doc_id", "left")
    return materialize(labels.select("doc_id", F.coalesce("linked", "doc_id").alias("component")), "near_duplicates", "components")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after ``links`` between documents (``a, b``) join some of the components."""
    for side in ("a", "b"):
        links = links.join(labels.select(F.col("doc_id").alias(side), F.col("component").alias(f"of_{side}")), side)
    found = connected_components(links.select("of_a", "of_b").distinct(), "of_a", "of_b")
    wider = found.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    return labels.join(wider, "component", "left").select("doc_id", F.coalesce("wider", "component").alias("component"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every document under links of similarity 0.75 or more on 5-word shingles.

    Reads ``doc_id, text`` and ignores other columns. Words are runs without ASCII white
    space, A-Z lower-cased; a text of fewer than five words is one shingle; one without
    words (or null) has none and links with nothing. Returns ``doc_id, n_shingles,
    component_id`` (smallest id reachable) per row; rows that repeat a ``doc_id`` with the
    same text give equal rows. A row without a ``doc_id`` belongs to no group: its
    ``component_id`` is null and it links no others.

    The smallest and the largest id of each bucket stand for it. A document is first compared
    with two of those it meets: the smallest and the one that looks closest. Wherever that
    leaves near components apart, all their members are compared.
    """
    signed = materialize(sign_documents(docs), "near_duplicates", "signatures")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("print", "n_shingles").agg(
        F.min(F.struct("doc_id", "bits", "bands")).alias("first")
    )
    classes = materialize(
        classes.select("print", "n_shingles", "first.doc_id", "first.bits", "first.bands"), "near_duplicates", "classes"
    )
    keyed = classes.select("doc_id", "n_shingles", "bits", F.explode("bands").alias("key"))
    member = F.struct("doc_id", "n_shingles", "bits")
    ends = keyed.groupBy("key").agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low.doc_id <> high.doc_id")
    buckets = materialize(keyed.join(ends, "key"), "near_duplicates", "buckets")

    involved = buckets.select("doc_id").distinct()
    texts = materialize(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near_duplicates", "texts")
    stars = buckets.withColumn("end", F.explode(F.array("low", "high"))).select(member.alias("m"), "end")
    stars = stars.where((F.col("m.doc_id") != F.col("end.doc_id")) & _promising(F.col("m"), F.col("end")))
    closeness = F.struct(estimated_similarity(F.col("m.bits"), F.col("end.bits")), -F.col("end.doc_id"))
    ends = stars.groupBy("m.doc_id").agg(F.min("end.doc_id").alias("smallest"), F.max_by("end.doc_id", closeness).alias("closest"))
    met = ends.select("doc_id", F.explode(F.array("smallest", "closest")).alias("end"))
    pairs = met.select(F.least("doc_id", "end").alias("b"), F.greatest("doc_id", "end").alias("a"))
    links = materialize(confirmed_links(pairs.distinct(), texts), "near_duplicates", "links")

    groups = _labels(links, texts)
    near = materialize(_near_groups(buckets.select("key", "doc_id", "n_shingles", "bits").join(groups, "doc_id")), "near_duplicates", "near")
    involved = near.select(F.explode(F.array("low", "high")).alias("component")).distinct()
    more = materialize(links_between(near, groups.join(involved, "component", "left_semi"), texts), "near_duplicates", "links")
    if not more.isEmpty():
        groups = _joined(groups, more)

    labels = classes.select("print", "n_shingles", "doc_id").join(groups, "doc_id", "left")
    labels = labels.select("print", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    return signed.select("doc_id", "n_shingles", "print").join(labels, ["print", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )
