"""Find passages of a test set inside training documents with a positional inverted index.

The index is stored as a table whose rows are segments: runs of whole documents with
the postings (word, position) of the words that the test set uses. Every segment is
searched where it lies, so a word or passage that a third of all documents share adds
work to each segment in proportion and never gathers in one task. The test set is
searched in blocks of bounded size, of which one at a time is in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.llm.words import LETTERS_AND_DIGITS, hash_word_list, hash_words, ragged, text_slices
from cuenca.sources.workspace import materialize

WINDOW = 10
# A word may stand this many places from its place in the phrase in a proximity match.
SLACK = 3
# Words of the test set searched at once; a larger set is searched in blocks.
BLOCK_WORDS = 500_000
# Postings are kept of words whose first WORD_BITS hash bits some test word shares.
WORD_BITS = 22

_SEGMENT = (
    "doc_ids array<bigint>, n_words array<bigint>, terms binary, counts binary, positions binary, "
    "found array<struct<start: bigint, length: int, item: string, exact: boolean>>"
)
_REPORT = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, near_items array<string>"


@dataclass(frozen=True)
class Phrases:
    """Windows of test items as places in ``vocabulary``, the sorted word hashes; ``owners`` are places in ``items``."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: list[str | None]


def phrases_of(rows, window: int = WINDOW) -> Phrases:
    """Distinct windows of ``window`` consecutive words per item; a shorter item is one window."""
    items, parts, lengths = [], [np.zeros((0, window), np.uint64)], []
    for item, text in rows:
        hashes = hash_word_list(text, LETTERS_AND_DIGITS)
        if len(hashes):
            padded = np.append(hashes, np.zeros(max(0, window - len(hashes)), np.uint64))
            parts.append(np.unique(np.lib.stride_tricks.sliding_window_view(padded, window), axis=0))
            items.append(item)
            lengths.append(min(window, len(hashes)))
    n_windows = [len(part) for part in parts[1:]]
    vocabulary, words = np.unique(np.concatenate(parts), return_inverse=True)
    owners = np.repeat(np.arange(len(items)), n_windows)
    return Phrases(vocabulary, words.reshape(-1, window).astype(np.int32), np.repeat(np.array(lengths, np.int64), n_windows), owners, items)


def word_filter(tests: DataFrame) -> np.ndarray:
    """For every value of the first ``WORD_BITS`` bits of a word hash, whether a test word has it."""

    def starts(batches):
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                found = np.unique(hash_words(texts, LETTERS_AND_DIGITS)[0] >> np.uint64(64 - WORD_BITS))
                yield pa.RecordBatch.from_pydict({"start": found.astype(np.int32)})

    used = np.zeros(1 << WORD_BITS, bool)
    used[tests.select("text").mapInArrow(starts, "start int").distinct().toPandas()["start"].to_numpy(np.int64)] = True
    return used


def _places(n_words: np.ndarray, window: int) -> np.ndarray:
    """Position of each document's first word; gaps keep phrases from running into the next document."""
    return np.cumsum(n_words + window + 2 * SLACK) - n_words


def index_documents(docs: DataFrame, used: np.ndarray, window: int = WINDOW) -> DataFrame:
    """Segments of ``docs`` (``doc_id, text``) with the postings of the words that the filter ``used`` lets through."""
    packed = np.packbits(used)

    def build(batches):
        used = np.unpackbits(packed).astype(bool)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text")):
                hashes, n_words = hash_words(texts, LETTERS_AND_DIGITS)
                place = np.arange(len(hashes)) + np.repeat(_places(n_words, window) - np.cumsum(n_words) + n_words, n_words)
                known = used[hashes >> np.uint64(64 - WORD_BITS)]
                term, place = hashes[known], place[known]
                order = np.argsort(term, kind="stable")
                terms, counts = np.unique(term[order], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_ids": [batch.column("doc_id").slice(done, len(texts)).to_pylist()],
                        "n_words": [n_words],
                        "terms": [terms.tobytes()],
                        "counts": [counts.astype(np.int32).tobytes()],
                        "positions": [place[order].astype(np.int32).tobytes()],
                        "found": pa.array([[]], _FOUND),
                    }
                )
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(build, _SEGMENT)


_FOUND = pa.list_(
    pa.struct([("start", pa.int64()), ("length", pa.int32()), ("item", pa.string()), ("exact", pa.bool_())])
)


def _align(phrases: Phrases, terms, counts, positions, slack):
    """Phrase and start of every match whose words all stand within ``slack`` of their places.

    Starts from the postings of each phrase's rarest word in this segment and narrows
    them with the next-rarest word's postings, shifted by the words' distance.
    """
    phrase_terms, lengths = phrases.words, phrases.lengths
    rank = np.minimum(np.searchsorted(terms, phrases.vocabulary), len(terms) - 1)  # of each phrase word in this segment
    size = np.where(terms[rank] == phrases.vocabulary, counts[rank], 0).astype(np.int64)
    first = (np.cumsum(counts) - counts)[rank]
    real = np.arange(phrase_terms.shape[1]) < lengths[:, None]
    rarity = np.where(real, size[phrase_terms], np.iinfo(np.int64).max)
    phrase = np.flatnonzero(rarity.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    order = np.argsort(rarity[phrase], axis=1, kind="stable")
    lead = phrase_terms[phrase, order[:, 0]]
    start = positions[ragged(first[lead], size[lead])] - np.repeat(order[:, 0], size[lead])
    row = np.repeat(np.arange(len(phrase)), size[lead])
    keys = np.repeat(np.arange(len(terms)), counts) << 32 | positions
    for step in range(1, phrase_terms.shape[1]):
        going = step < lengths[phrase[row]]
        offset = order[row, step]
        wanted = rank[phrase_terms[phrase[row], offset]] << 32 | np.maximum(start + offset - slack, 0)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        fits = ~going | ((keys[at] >= wanted) & (keys[at] <= wanted + 2 * slack))
        row, start = row[fits], start[fits]
    return phrase[row], start


def search_index(index: DataFrame, phrases: Phrases, slack: int = SLACK) -> DataFrame:
    """Add the matches of ``phrases`` to the ``found`` column of every segment."""

    def search(batches):
        for batch in batches:
            for segment in batch.to_pylist():
                terms = np.frombuffer(segment["terms"], np.uint64)
                counts, positions = (np.frombuffer(segment[c], np.int32) for c in ("counts", "positions"))
                found = segment["found"]
                if len(terms) and len(phrases.items):
                    positions = positions.astype(np.int64)
                    for exact, allowed in ((True, 0), (False, slack)):
                        phrase, start = _align(phrases, terms, counts, positions, allowed)
                        found += [
                            {"start": s, "length": n, "item": phrases.items[i], "exact": exact}
                            for s, n, i in zip(start.tolist(), phrases.lengths[phrase].tolist(), phrases.owners[phrase].tolist())
                        ]
                columns = {name: [segment[name]] for name in batch.schema.names if name != "found"}
                yield pa.RecordBatch.from_pydict(columns | {"found": pa.array([found], _FOUND)}, schema=batch.schema)

    return index.mapInArrow(search, _SEGMENT)


def _per_document(index: DataFrame, window: int) -> DataFrame:
    def report(batches):
        for batch in batches:
            for segment in batch.select(["doc_ids", "n_words", "found"]).to_pylist():
                n_words = np.array(segment["n_words"], np.int64)
                places, found = _places(n_words, window), segment["found"]
                steps = np.zeros(int(places[-1] + n_words[-1]) + 2 * window + 2, np.int32)
                exact: list[set] = [set() for _ in n_words]
                near: list[set] = [set() for _ in n_words]
                owner = np.searchsorted(places, [f["start"] + SLACK for f in found], "right") - 1
                for match, doc in zip(found, owner.tolist()):
                    near[doc].add(match["item"])
                    if match["exact"]:
                        exact[doc].add(match["item"])
                        steps[match["start"]] += 1
                        steps[match["start"] + match["length"]] -= 1
                covered = np.concatenate([[0], np.cumsum(np.cumsum(steps) > 0)])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                        "n_words": n_words,
                        "n_hit": covered[places + n_words] - covered[places],
                        "items": pa.array([sorted(x - {None}) for x in exact], pa.list_(pa.string())),
                        "near_items": pa.array([sorted(x - {None}) for x in near], pa.list_(pa.string())),
                    }
                )

    return index.select("doc_ids", "n_words", "found").mapInArrow(report, _REPORT)


def find_test_passages(docs: DataFrame, tests: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of each document that lie in a passage shared with a test item.

    ``docs`` has ``doc_id, text`` and ``tests`` has ``item_id, text``; further columns are
    ignored. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Returns one row per document row: ``n_words``, ``n_hit`` (words inside an
    exact occurrence of a window), ``items`` (sorted ids of items with an exact
    occurrence) and ``near_items`` (ids whose window occurs with every word at most
    ``SLACK`` places off). Null and empty texts have no words; a repeated item counts
    once; an item without an id marks words but is not listed. Without tests or
    documents, nothing is hit or returned.

    Test items are read and searched in blocks of about ``block_words`` words, one after
    the other, so the part held in memory stays bounded however large the test set grows.
    """
    tests = tests.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    size = tests.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    n_blocks = int(size // block_words) + 1
    index = materialize(index_documents(docs, word_filter(tests), window), "passage_index")
    for block in range(n_blocks):
        rows = tests.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        index = search_index(index, phrases_of((tuple(row) for row in rows.toLocalIterator()), window))
        if n_blocks > 1:
            index = materialize(index, "passage_index")
    return _per_document(index, window)
