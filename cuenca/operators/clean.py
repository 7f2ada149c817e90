"""Projection, renaming, filtering and union operators for raw extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from cuenca.functions.text import AIRLINE_PLACEHOLDERS, sanitize_name

log = logging.getLogger(__name__)


def quoted(name: str) -> Column:
    """Reference a column whose header may hold spaces, dots, slashes or accents."""
    return F.col("`" + name.replace("`", "``") + "`")


def combine_extracts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append extracts by column name, keeping duplicates.

    Columns may come in any order; a column missing from any extract is an error
    (``unionByName`` without ``allowMissingColumns``).
    """
    return reduce(lambda a, b: a.unionByName(b), others, first)


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``{output: source}`` columns in mapping order; one source may feed several outputs."""
    return df.select([quoted(src).alias(out) for out, src in mapping.items()])


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Trim each header, then turn spaces and dots into underscores; case is kept."""
    return df.toDF(*[sanitize_name(n) for n in df.columns])


def first_present(df: DataFrame, candidates: Sequence[str], *, required: bool, what: str) -> Column:
    """The first column of ``candidates`` that exists in ``df``.

    If none exists: raise when ``required``; otherwise log a warning and return a
    NULL string column, so that a lookup on it matches nothing.
    """
    for name in candidates:
        if name in df.columns:
            return quoted(name)
    if required:
        raise ValueError(f"{what}: none of the columns {list(candidates)} exists in {df.columns}")
    log.warning("%s: none of the columns %s exists; the lookup will match nothing", what, list(candidates))
    return F.lit(None).cast("string")


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove leading and trailing spaces from the named columns; NULL stays NULL."""
    return df.withColumns({c: F.trim(quoted(c)) for c in cols})


def exclude_containing(df: DataFrame, col: str, text: str) -> DataFrame:
    """Drop rows whose lower-cased value contains ``text``; NULL values are dropped too."""
    return df.where(~F.lower(quoted(col)).contains(text))


def exclude_value_ci(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows equal to ``value`` ignoring case; NULL values are dropped too."""
    return df.where(F.lower(quoted(col)) != value.lower())


def require(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where ``col`` has a value."""
    return df.where(quoted(col).isNotNull())


def keep_between(df: DataFrame, col: str, low, high) -> DataFrame:
    """Keep rows with ``low <= col <= high``; NULL is dropped. Pushes down to Parquet."""
    return df.where(quoted(col).between(F.lit(low), F.lit(high)))


def exclude_placeholders(df: DataFrame, col: str, tokens: Sequence[str] = AIRLINE_PLACEHOLDERS) -> DataFrame:
    """Drop NULL and values that, trimmed, equal a placeholder token (case-sensitive)."""
    c = quoted(col)
    return df.where(c.isNotNull() & ~F.trim(c).isin(list(tokens)))


def conform_schema(df: DataFrame, schema: StructType, int_reader: Callable[[Column], Column]) -> DataFrame:
    """Cast and order columns to ``schema`` in one projection.

    Columns already of the target type pass through; other integer columns are
    read with ``int_reader`` (text rules of the caller's choice); the rest use
    ``try_cast``, so a bad value is NULL, not an error.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        c = quoted(field.name)
        if current.get(field.name) == field.dataType:
            out.append(c.alias(field.name))
        elif isinstance(field.dataType, IntegerType):
            out.append(int_reader(c).alias(field.name))
        else:
            out.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(out)
