"""Long CSV files whose values may hold line breaks, read by many tasks.

A line break may stand inside a quoted value, so Spark reads such a file whole in one task.
Here its lines are first staged in short pieces, each with what it does to an open value. That
tells where every piece begins, inside a value or not, and so each piece gives its own records.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.sources.workspace import materialize

PIECE_CHARS = 65_536
# Whether a value is open after a piece that begins outside a value (outside) or inside one
# (inside), whether that one's record goes on after the piece (through), and whether the first
# line ends in \r\n (crlf).
PIECES = "file bigint, block bigint, number bigint, text string, outside boolean, inside boolean, through boolean, crlf boolean"


def open_after(sep: str, escape: str) -> Callable[[str, bool], bool]:
    """A function that tells whether a quoted value is open after a line, from whether one was before it."""
    e = re.escape(escape)
    value = re.compile(r'[^"]*(?:""[^"]*)*' if escape == '"' else rf'[^"{e}]*(?:{e}(?:.|\Z)[^"{e}]*)*', re.S)

    def after(line: str, inside: bool) -> bool:
        text, at = (line, 0) if inside else (sep + line, 0)
        while inside or (at := text.find(sep + '"', at) + 2) > 1:
            at = value.match(text, at).end()
            if at == len(text):
                return True
            inside, at = False, at + 1
        return False

    return after


def stage_pieces(spark: SparkSession, path: str, after: Callable[[str, bool], bool]) -> DataFrame:
    """Write the lines of CSV files to a new folder in pieces of about ``PIECE_CHARS`` characters, and read them back."""
    chars = PIECE_CHARS

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (file, block), lines in groupby(rows, lambda row: row[:2]):
            number, held, length, outside, inside, through = 0, [], 0, False, True, True

            def piece() -> pa.RecordBatch:
                row = (file, block, number, "\n".join(held), outside, inside, through, held[0].endswith("\r"))
                return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))])

            for _, _, line in lines:
                if block == number == 0 and not held and "\r" in line[:-1]:
                    raise ValueError("lines of a long CSV file must end in \\n or \\r\\n, not in \\r alone")
                held.append(line)
                length += len(line) + 1
                if '"' in line:
                    outside, inside = after(line, outside), after(line, inside)
                through = through and inside
                if length >= chars:
                    yield piece()
                    number, held, length, outside, inside, through = number + 1, [], 0, False, True, True
            if held:
                yield piece()

    names = [field.split()[0] for field in PIECES.split(", ")]
    file = F.xxhash64("_metadata.file_path").alias("file")
    lines = spark.read.text(path, lineSep="\n").select(file, F.col("_metadata.file_block_start").alias("block"), "value")
    return materialize(lines.mapInArrow(pieces, PIECES), "csv_pieces")


def follow_pieces(pieces: pd.DataFrame) -> pd.DataFrame:
    """For each piece of one file: its place, the place where the record open at its beginning began, if one is, and the file's line end."""
    pieces = pieces.sort_values(["block", "number"], ignore_index=True)
    begun, starts = None, []
    for at, (outside, inside, through) in enumerate(zip(pieces["outside"], pieces["inside"], pieces["through"], strict=True)):
        starts.append(begun)
        if begun is None or not through:
            begun = at if (outside if begun is None else inside) else None
    return pieces[["file", "block", "number"]].assign(place=range(len(pieces)), begun=pd.array(starts, "Int64"), crlf=pieces["crlf"].iloc[0])


def csv_records(spark: SparkSession, path: str, sep: str, escape: str) -> DataFrame:
    """Every record of a CSV file or folder as text (``record``), without the header of each file.

    Lines end in ``\\n`` or, if a file's first one does, in ``\\r\\n``, which becomes ``\\n`` in values too,
    as when Spark reads the file whole. Only records that lie in several pieces are shuffled.
    """
    after = open_after(sep, escape)

    @F.udf("array<struct<begun: bigint, record: string>>", useArrow=False)
    def cut(text: str, place: int, begun: int | None) -> list[tuple[int | None, str]]:
        found, held, inside, first = [], [], begun is not None, begun
        for line in text.split("\n"):
            held.append(line)
            if '"' in line:
                inside = after(line, inside)
            if not inside:
                found.append((first, "\n".join(held)))
                held, first = [], None
        if held:
            found.append((place if first is None else first, "\n".join(held)))
        if place == 0:  # the header is the first line that isn't empty
            del found[: next((i + 1 for i, (_, record) in enumerate(found) if record), len(found))]
        return found

    pieces = stage_pieces(spark, path, after)
    key = ["file", "block", "number"]
    followed = "file bigint, block bigint, number bigint, place bigint, begun bigint, crlf boolean"
    order = pieces.drop("text").groupBy("file").applyInPandas(follow_pieces, followed)
    text = F.when(F.col("crlf"), F.regexp_replace("text", r"\r(?=\n|\z)", "")).otherwise(F.col("text"))
    placed = pieces.select(*key, "text", "outside").join(F.broadcast(order), key).withColumn("text", text)
    # without quotes, every line is a record
    plain = F.col("begun").isNull() & ~F.contains("text", F.lit('"')) & (F.col("place") > 0)
    cut_off = F.col("begun").isNotNull() | F.col("outside")

    def records(rows: DataFrame) -> DataFrame:
        return rows.select("file", "place", F.explode(cut("text", "place", "begun")).alias("r")).select("file", "place", "r.*")

    lines = placed.where(plain).select(F.explode(F.split("text", "\n")).alias("record"))
    whole = records(placed.where(~plain)).where("begun IS NULL").select("record")
    parts = records(placed.where(cut_off)).where("begun IS NOT NULL").groupBy("file", "begun")
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("place", "record"))).alias("parts"))
    # a header that lies in several pieces has lost its beginning
    joined = joined.where(F.col("parts")[0]["place"] == F.col("begun")).select(F.array_join("parts.record", "\n").alias("record"))
    return lines.union(whole).union(joined).where("record != ''")
