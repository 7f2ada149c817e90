"""Encode texts into SentencePiece ids, and back, one trie walk per batch of texts.

Each batch's distinct marked words are sorted, which is the depth-first order of their
trie. The walk keeps, for every prefix on the current path, the forward score and the
last piece of the prefix's best segmentation; a word continues from the prefix it shares
with the word before it, so shared beginnings are scored once.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuenca.llm.words import ragged, text_slices

MARK = "▁"
# Bytes of text encoded with one trie.
BATCH_BYTES = 2_000_000
# Remembered answers about neighbouring pieces, per Python worker.
REMEMBERED_PAIRS = 150_000
# Encoded words kept for later batches, per Python worker.
REMEMBERED_WORDS = 100_000
# Longer words, such as whole lines of languages without blanks, are encoded anew each time.
LONGEST_REMEMBERED = 40

# No piece holds a mark after another character or a line break, so words never interact.
_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


@dataclass
class Pieces:
    """The vocabulary of a SentencePiece model.

    ``by_merges`` says how the model segments. True (BPE models): a segmentation is the
    encoder's own exactly if every two neighbours would come out of the merges just as they
    are, so the walk extends prefixes by such pieces only. False (unigram models): the
    segmentation with the highest sum of piece scores wins.
    """

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    unknown: int
    by_merges: bool = True
    _stable: dict = field(default_factory=dict, repr=False)
    _known: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, model_file: str, by_merges: bool = True) -> Pieces:
        """Read a model file; only the process that calls this needs to reach it."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in every]
        return cls(
            [model.id_to_piece(i) if plain[i] else "" for i in every],
            [model.get_score(i) for i in every],
            [i for i in every if model.is_byte(i)],
            model.unk_id(),
            by_merges,
        )

    def __reduce__(self):
        return _restore, (self.pieces, self.scores, self.byte_ids, self.unknown, self.by_merges)

    @cached_property
    def endings(self) -> dict[str, int]:
        """Id of every piece, and -1 for every other text that some piece ends in."""
        tails = {piece[at:]: -1 for piece in self.pieces for at in range(1, len(piece))}
        return tails | {piece: i for i, piece in enumerate(self.pieces) if piece}

    @cached_property
    def uncovered(self) -> float:
        """Score of a character that no piece covers: below every piece."""
        return min(self.scores, default=0) - 10

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, best piece first and leftmost among equals, until none fit."""
        parts = list(text)
        while len(parts) > 1:
            fits = [(-self.scores[i], at) for at in range(len(parts) - 1) if (i := self.endings.get(parts[at] + parts[at + 1], -1)) >= 0]
            if not fits:
                break
            at = min(fits)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _neighbours(self, left: str, right: str) -> bool:
        if len(self._stable) >= REMEMBERED_PAIRS:
            self._stable.clear()
        known = self._stable[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def _by_merges(self, word: str, end: int, last: list[str]) -> tuple[str, int]:
        """Last piece and its id of ``word[:end]``, whose shorter prefixes end in ``last``."""
        endings, stable = self.endings, self._stable
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            number = endings.get(piece)
            if number is None:
                break
            if number >= 0:
                left = last[start]
                known = stable.get((left, piece))
                if known or known is None and self._neighbours(left, piece):
                    return piece, number
        return word[end - 1], -1

    def _by_score(self, word: str, end: int, scores: list[float]) -> tuple[float, str, int]:
        """Forward score, last piece and its id of ``word[:end]``."""
        best = scores[end - 1] + self.uncovered, word[end - 1], -1
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            number = self.endings.get(piece)
            if number is None:
                break
            if number >= 0 and scores[start] + self.scores[number] > best[0]:
                best = scores[start] + self.scores[number], piece, number
        return best

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of every distinct word as packed 32-bit integers, visiting their trie depth-first."""
        encoded: dict[str, bytes] = {}
        last, numbers, scores, before = [""], [-1], [0.0], ""
        pack = [struct.pack("i", i) for i in range(len(self.pieces))]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], numbers[shared + 1 :], scores[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                if self.by_merges:
                    piece, number = self._by_merges(word, end, last)
                else:
                    score, piece, number = self._by_score(word, end, scores)
                    scores.append(score)
                last.append(piece)
                numbers.append(number)
            found, end = [], len(word)
            while end:
                number = numbers[end]
                if number >= 0:
                    found.append(pack[number])
                elif self.byte_ids:
                    found += [pack[self.byte_ids[b]] for b in reversed(last[end].encode())]
                else:
                    found.append(pack[self.unknown])
                end -= len(last[end])
            encoded[word] = b"".join(found[::-1])
            before = word
        return encoded

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null or empty text has none.

        Encoded words are remembered for later batches, up to ``REMEMBERED_WORDS``.
        """
        index: dict[str, int] = {}
        number = index.setdefault
        order = [
            np.array([number(w, len(index)) for w in _WORD.findall(MARK + t.replace(" ", MARK))] if t else [], np.int64)
            for t in texts
        ]
        known = self._known
        new = self.encode_words(w for w in index if w not in known)
        words = [new[w] if w in new else known[w] for w in index]
        if len(known) < REMEMBERED_WORDS:
            known.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_REMEMBERED)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) // 4
        starts = np.cumsum(lengths) - lengths
        ids = np.frombuffer(b"".join(words), np.int32)
        return [ids[ragged(starts[words], lengths[words])] for words in order]

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        of = [piece.replace(MARK, " ").encode() for piece in self.pieces]
        for value, number in enumerate(self.byte_ids):
            of[number] = bytes([value])
        of[self.unknown] = " ⁇ ".encode()
        lengths = np.array([len(b) for b in of], np.int64)
        return np.frombuffer(b"".join(of), np.uint8), np.cumsum(lengths) - lengths, lengths

    def decode(self, ids: np.ndarray) -> str:
        """Text of a row of ids, without the blank that encoding puts first."""
        if not len(ids):
            return ""
        data, starts, lengths = self._bytes
        text = data[ragged(starts[ids], lengths[ids])].tobytes().decode("utf-8", "replace")
        return text[1:] if self.pieces[ids[0]].startswith(MARK) else text


_RESTORED: dict[int, Pieces] = {}


def _restore(pieces, scores, byte_ids, unknown, by_merges) -> Pieces:
    """One vocabulary per Python worker, so later tasks find what earlier ones remembered."""
    key = hash(("\n".join(pieces), sum(scores), unknown, by_merges))
    if key not in _RESTORED:
        _RESTORED[key] = Pieces(pieces, scores, byte_ids, unknown, by_merges)
    return _RESTORED[key]


def with_piece_ids(docs: DataFrame, pieces: Pieces, keep: list[str] | None = None, checked: bool = False) -> DataFrame:
    """The ``keep`` columns of ``docs`` (by default all) with the ids of its ``text`` as ``piece_ids``.

    Null and empty texts give an empty array. With ``checked``, ``round_trip`` tells whether
    the ids decode to exactly the text. Columns of ``docs`` with these names are replaced.
    Texts pass in parts of about ``BATCH_BYTES``, whatever number of rows arrives together.
    """
    added = ["piece_ids", "round_trip"][: 1 + checked]
    keep = [c for c in keep or docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in keep]).add("piece_ids", T.ArrayType(T.IntegerType()))
    if checked:
        schema = schema.add("round_trip", T.BooleanType())

    def encode(batches):
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text"), BATCH_BYTES):
                texts = part.to_pylist()
                ids = pieces.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [batch.column(c).slice(done, len(texts)) for c in keep]
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)))
                if checked:
                    columns.append(pa.array([pieces.decode(row) == (text or "") for row, text in zip(ids, texts)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, [*keep, *added])
                done += len(texts)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(encode, schema)


def text_of_ids(ids: Column, pieces: Pieces) -> Column:
    """Text of an id column. A literal U+2581 in the original comes back as a blank."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield rows.map(lambda ids: None if ids is None else pieces.decode(np.asarray(ids, np.int64)))

    return decode(ids)
