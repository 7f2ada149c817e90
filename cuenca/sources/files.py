"""Delimited-text and Parquet files.

Readers keep every value as text (no schema inference pass, splittable input).
Writers create a new folder (they fail if it exists, so nothing is ever
overwritten) and write in parallel; a single output file is opt-in through
``files=1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Options of ';'-separated extracts: a doubled quote escapes a quote, one record per line.
SEMICOLON_CSV = {"sep": ";", "quote": '"', "escape": '"', "multiLine": "false"}
# Options of ','-separated files with the reader's defaults (backslash escape).
COMMA_CSV = {"sep": ","}
# Text whose values may hold line breaks is read file by file, so it is written as compressed
# files of so many rows: however large the table, no task reads more than a few of them.
PARTED_TEXT = {"compression": "gzip", "maxRecordsPerFile": "200000"}
# Options of the headerless text stage: NULL is written as \N after a space and empty text
# as "", quotes are doubled and spaces kept. Staged values are trimmed, so every one reads
# back exactly.
STAGE_TEXT = {
    **PARTED_TEXT,
    "sep": ";",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": " \\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def all_text_schema(columns: Sequence[str]) -> StructType:
    """A schema of nullable strings in the given order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv(spark: SparkSession, paths: str | Sequence[str], options: dict | None = None) -> DataFrame:
    """Read delimited text with a header line; every column is a string."""
    opts = {"header": "true", "inferSchema": "false", **(options or COMMA_CSV)}
    return spark.read.options(**opts).csv(list(paths) if not isinstance(paths, str) else paths)


def write_csv(df: DataFrame, path: str, options: dict | None = None, files: int | None = None) -> None:
    """Write headerless delimited text (``STAGE_TEXT`` by default) to the new folder ``path``."""
    out = df.coalesce(files) if files else df
    out.write.mode("errorifexists").options(**(options or STAGE_TEXT)).csv(path)


def read_stage_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headerless stage text written by :func:`write_csv`, binding columns by position."""
    return spark.read.schema(all_text_schema(columns)).options(**STAGE_TEXT, multiLine="true").csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    files: int | None = None,
    partition_by: Sequence[str] = (),
    rebalance: bool = False,
) -> None:
    """Write Parquet to the new folder ``path``, optionally partitioned into ``col=value`` folders.

    No shuffle is added by default: each task writes its own file per folder it
    holds, which suits folders that follow the input files (an extract per
    file). With ``rebalance`` the rows are first rebalanced on the partition
    columns (an AQE rebalance: rows of one folder go to few tasks, but a folder
    holding a large share of the data is split across many), so folders such as
    months, which every input task touches, get a few well-sized files instead
    of one small file per task.
    """
    out = df
    if files:
        out = out.repartition(files)
    elif partition_by and rebalance:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def rows_per_file(df: DataFrame) -> DataFrame:
    """Rows read from each input file of a file-based DataFrame (``file_name``, ``rows``).

    Uses Spark's hidden ``_metadata`` column, so it audits any CSV or Parquet
    landing in one aggregation; files without rows do not appear.
    """
    return df.select(F.col("_metadata.file_name").alias("file_name")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
