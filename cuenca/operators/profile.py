"""Table profiling as Spark aggregations over any DataFrame.

Every profile computes all columns in one pass. Per-column results are built as
an array of structs and exploded, so a wide table gives one row per column
without one job per column. Profiles that need value frequencies (modes)
first collapse (column, value) pairs with map-side combining, so a frequent
value costs one row per task, and no task ever holds all distinct values of a
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, NumericType, StringType

from cuenca.functions.codes import text_digest
from cuenca.operators.clean import quoted


def _rows(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs)).alias("r")


def profile_shape(df: DataFrame) -> DataFrame:
    """Number of rows (0 on an empty table) and number of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Per column: NULL count, NULL fraction (NULL on an empty table) and whether every value is NULL."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(quoted(c).isNull()).cast("bigint").alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").alias("nulls"),
            F.try_divide(F.col(f"__n{i}").cast("double"), F.col("__rows").cast("double")).alias("null_fraction"),
            ((F.col(f"__n{i}") == F.col("__rows")) & (F.col("__rows") > 0)).alias("all_null"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(_rows(structs)).select("r.*")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of integral columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, IntegralType)]


def profile_ranges(df: DataFrame, numeric: Sequence[str], text: Sequence[str] = ()) -> DataFrame:
    """Smallest and largest value per column, written as text.

    ``numeric`` columns compare as numbers and print as plain decimal digits;
    ``text`` columns compare as text. NULLs are ignored.
    """
    names = [*numeric, *text]
    wide = df.agg(
        *[F.min(quoted(c)).alias(f"__lo{i}") for i, c in enumerate(names)],
        *[F.max(quoted(c)).alias(f"__hi{i}") for i, c in enumerate(names)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__lo{i}").cast("string").alias("min_value"),
            F.col(f"__hi{i}").cast("string").alias("max_value"),
        )
        for i, c in enumerate(names)
    ]
    return wide.select(_rows(structs)).select("r.*")


def _unpivot_typed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, inum, fnum, txt) rows: integral values in ``inum``, fractional in ``fnum``, the rest as text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    structs = []
    for c in cols:
        kind = types[c]
        integral = isinstance(kind, IntegralType)
        fractional = isinstance(kind, NumericType) and not integral
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (quoted(c).cast("bigint") if integral else F.lit(None).cast("bigint")).alias("inum"),
                (quoted(c).cast("double") if fractional else F.lit(None).cast("double")).alias("fnum"),
                (F.lit(None).cast("string") if integral or fractional else quoted(c).cast("string")).alias("txt"),
            )
        )
    return df.select(_rows(structs)).select("r.*")


def profile_modes(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: the most frequent non-NULL value (as text) and its count.

    A tie goes to the smallest value: numbers compared as numbers, text by code
    point. A column without values gives NULL and 0. Values are counted per
    (column, value) with map-side combining; the winner per column is a
    ``min_by`` that is also combined per task, so no task sees all the
    distinct values of a column.
    """
    cols = list(cols or df.columns)
    counted = _unpivot_typed(df, cols).groupBy("column_name", "inum", "fnum", "txt").agg(
        F.count(F.lit(1)).alias("n")
    )
    shown = F.coalesce(F.col("txt"), F.col("inum").cast("string"), F.col("fnum").cast("string"))
    present = shown.isNotNull()
    best = counted.groupBy("column_name").agg(
        F.min_by(shown, F.when(present, F.struct((-F.col("n")).alias("k"), "inum", "fnum", "txt"))).alias(
            "mode_value"
        ),
        F.max(F.when(present, F.col("n"))).alias("mode_count"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name", "mode_value", F.coalesce("mode_count", F.lit(0)).cast("bigint").alias("mode_count")
    )


def profile_histogram(df: DataFrame, col: str, low: int, high: int, bins: int) -> DataFrame:
    """Row counts per equal-width bucket of ``col`` over ``[low, high)``.

    Bucket ``floor((x - low) * bins / (high - low)) + 1`` for ``low <= x < high``,
    0 below ``low`` and ``bins + 1`` at or above ``high``; NULLs are skipped.
    Integer division keeps bucket edges exact.
    """
    x = quoted(col).cast("bigint")
    inside = F.expr(f"(`{col}` - {int(low)}) * {int(bins)} div ({int(high) - int(low)})") + 1
    bucket = F.when(x < low, F.lit(0)).when(x >= high, F.lit(bins + 1)).otherwise(inside).cast("bigint")
    return df.where(x.isNotNull()).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("hits"))


def profile_type_mismatch(df: DataFrame, col: str) -> DataFrame:
    """How many values of a text column read as a 64-bit integer (valid), do not (mismatched), or are NULL."""
    t = F.trim(quoted(col))
    valid = t.rlike(r"^[+-]?[0-9]+\z") & t.try_cast("bigint").isNotNull()
    return df.agg(
        F.count_if(quoted(col).isNotNull() & valid).cast("bigint").alias("valid"),
        F.count_if(quoted(col).isNotNull() & ~F.coalesce(valid, F.lit(False))).cast("bigint").alias("mismatched"),
        F.count_if(quoted(col).isNull()).cast("bigint").alias("missing"),
    )


def profile_domain(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column, as text; NULL is one value when present."""
    return df.select(quoted(col).cast("string").alias("value")).distinct()


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Rows, distinct rows over all columns (NULLs equal) and repeated rows.

    Text, whole-number, date and boolean columns are compared by one digest, so a wide row takes
    few bytes while rows are counted; columns of other types are compared as they are.
    """
    exact = [f.name for f in df.schema.fields if isinstance(f.dataType, (IntegralType, DateType, BooleanType)) or f.dataType == StringType()]
    keys = [quoted(c) for c in df.columns if c not in exact]
    if exact:
        keys.append(text_digest(*[quoted(c) for c in exact]).alias("__digest"))
    distinct = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__copies"))
    return distinct.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def hashed_sample(df: DataFrame, key: Column, fraction: float) -> DataFrame:
    """Keep rows whose key hashes below ``fraction``: reproducible, and identical rows stay together.

    The hash is the first 8 hex digits of the MD5 of the key's UTF-8 text, read as
    an unsigned 32-bit integer; a row is kept when it is below ``fraction * 2^32``.
    """
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return df.where(h < F.lit(fraction * 2**32))


def profile_contents(df: DataFrame) -> DataFrame:
    """Per column: ``rows`` of the table, ``filled`` (non-NULL) values and ``distinct_values`` among them.

    Rows collapse to one per distinct (column, value) before anything is counted, so a
    frequent value costs one row per task. A table without rows still lists its columns.
    """

    def text(name: str, kind: str) -> Column:
        # adding zero makes the two floating-point zeros one value
        return (quoted(name) + 0 if kind in ("float", "double") else quoted(name)).cast("string")

    pairs = [F.struct(F.lit(c).alias("column_name"), text(c, kind).alias("value"), F.lit(1).alias("n")) for c, kind in df.dtypes]
    names = F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name")
    listed = df.sparkSession.range(1).select(names, F.lit(None).cast("string").alias("value"), F.lit(0).alias("n"))
    values = df.select(_rows(pairs)).select("r.*").union(listed).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
    )
