"""Aggregation, share and top-k operators.

All aggregates here are algebraic (count, sum, min, max, min_by) or keep one
entry per distinct value (exact percentile), so Spark computes partial results
before the shuffle. A key holding a third of all rows therefore sends one row
per map task across the network, not a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.operators.clean import quoted


def share_of_total(df: DataFrame, measure: str, out: str = "share") -> DataFrame:
    """Add each row's fraction of the column total; NULL when the total is 0.

    The total is a scalar subquery over the same (already aggregated) input, not
    a cross join or a single-partition window.
    """
    total = df.select(F.sum(quoted(measure))).scalar()
    return df.withColumn(out, F.try_divide(quoted(measure).cast("double"), total.cast("double")))


def _order(measure: str, ascending: bool, ties: Sequence[str]) -> list[Column]:
    first = quoted(measure).asc() if ascending else quoted(measure).desc()
    return [first, *[quoted(t).asc_nulls_last() for t in ties]]


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``ties`` ascending, NULLs last.

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``:
    each task keeps its own k best, so no global sort happens.
    """
    return df.orderBy(*_order(measure, False, ties)).limit(k)


def bottom_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the smallest ``measure``, ties broken by ``ties`` ascending."""
    return df.orderBy(*_order(measure, True, ties)).limit(k)


def count_by(df: DataFrame, *keys: Column | str, out: str = "count") -> DataFrame:
    """Rows per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def total_by(df: DataFrame, key: Column, measure: Column, key_name: str, out: str) -> DataFrame:
    """Sum ``measure`` per ``key`` (NULL measure counts as 0)."""
    return df.groupBy(key.alias(key_name)).agg(F.sum(F.coalesce(measure, F.lit(0))).cast("bigint").alias(out))


def value_histogram(df: DataFrame, keys: Sequence[str], value: Column, value_name: str = "value") -> DataFrame:
    """Compress rows to ``(keys..., value, __n)``: how often each value occurs per group.

    Exact order statistics need only this histogram, whose size is bounded by the
    number of distinct values, not the number of rows.
    """
    return df.groupBy(*[quoted(k) for k in keys], value.alias(value_name)).agg(F.count(F.lit(1)).alias("__n"))


def interpolated_percentiles(hist: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated percentiles per group from a value histogram.

    For fraction p over n values the result sits at position p*(n-1) of the
    ascending values, interpolating between neighbours. Spark's ``percentile``
    with a frequency column keeps one entry per distinct value.
    """
    aggs = [F.sum("__n").alias("rows")]
    aggs += [
        F.percentile(F.col(value).cast("double"), F.lit(p), F.col("__n")).alias(f"p{i}")
        for i, p in enumerate(fractions)
    ]
    return hist.groupBy(*[quoted(k) for k in keys]).agg(*aggs)
