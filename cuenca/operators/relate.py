"""Lookup joins against small reference tables.

Reference tables (airports, states) are small, but nothing guarantees it at any
scale. Each lookup first proves a bound on the lookup side by counting at most
``max_broadcast_rows + 1`` of its rows; only then is the side broadcast. Beyond
the bound the join is left to Catalyst and AQE (sort-merge with skew splitting).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.operators.clean import quoted
from cuenca.sources.workspace import ensure_checkpoint_dir

# Largest lookup (in rows) that is broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def materialized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Compute a derived lookup once (reliable checkpoint), then broadcast it if its size is proven small.

    For lookups aggregated from large data: the checkpoint avoids computing the
    aggregate twice (once for the size check, once for the join).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return sized_broadcast(df.checkpoint(), max_rows)


def canonicalize(
    df: DataFrame,
    lookup: DataFrame,
    col: str,
    lookup_col: str,
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replace ``col`` by the lookup's spelling of the same name, ignoring case.

    A left join on lower-cased names: a row pairs with every lookup row whose
    ``lookup_col`` equals its value ignoring case (so a repeated lookup name
    repeats the row); rows without a match keep their own value. NULL never
    matches.
    """
    names = lookup.select(quoted(lookup_col).alias("__canonical")).where(F.col("__canonical").isNotNull())
    names = sized_broadcast(names.withColumn("__canonical_key", F.lower("__canonical")), max_broadcast_rows)
    joined = df.join(names, F.lower(quoted(col)) == F.col("__canonical_key"), "left")
    return joined.withColumn(col, F.coalesce(F.col("__canonical"), quoted(col))).drop("__canonical", "__canonical_key")


def lookup_roles(
    df: DataFrame,
    dim: DataFrame,
    dim_key: Column,
    roles: Mapping[str, str],
    take: Mapping[str, str] | None = None,
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``dim`` once per role, matching trimmed upper-cased codes.

    ``roles`` maps a role name to the column of ``df`` holding that role's code.
    ``take`` maps an output suffix to a ``dim`` column copied for every role, as
    ``<suffix>_<role>``. A code on two ``dim`` rows doubles the row; a code on
    none, and NULL, keeps the row with NULL dimension columns.
    """
    take = dict(take or {})
    base = dim.select(F.upper(F.trim(dim_key)).alias("__key"), *[quoted(c).alias(f"__{s}") for s, c in take.items()])
    base = sized_broadcast(base.where(F.col("__key").isNotNull()), max_broadcast_rows)
    out = df
    for role, code_col in roles.items():
        side = base.select(
            F.col("__key").alias(f"__key_{role}"),
            *[F.col(f"__{s}").alias(f"{s}_{role}") for s in take],
        )
        out = out.join(side, F.upper(F.trim(quoted(code_col))) == F.col(f"__key_{role}"), "left").drop(f"__key_{role}")
    return out
