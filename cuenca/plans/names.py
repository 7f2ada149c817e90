"""Names that are probably misspelt: pairs that differ by one or two characters."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.plans.operations import NO_AIRLINE, standard_airline_name
from cuenca.sources.workspace import materialize

# Characters that may differ, and the longest name that is found through its shortened forms.
DISTANCE, SHORT = 2, 24


def _shortened(name: Column) -> Column:
    """The name and all forms of it without one or two of its characters."""

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = F.array_distinct(without_one(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, without_one))))


def _thirds(name: Column, fewer: Iterable[int], shifts: Iterable[int]) -> Column:
    """Thirds of a name as a name that is ``fewer`` characters shorter would cut them, moved by ``shifts`` places."""
    pieces = []
    for length in (F.length(name) - n for n in fewer):
        third = F.floor(length / 3).cast("int")
        for part, shift in itertools.product(range(3), shifts):
            piece = F.substring(name, F.greatest(third * part + 1 + shift, F.lit(1)), third)
            pieces.append(F.concat_ws("\u0000", length.cast("string"), F.lit(str(part)), piece))
    return F.array_distinct(F.array(*pieces))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs ``kind, name_a, name_b, distance`` of different ``name`` of one ``kind`` at distance 1 or 2.

    Two such names share a form with at most two characters left out. Of two long ones, a
    third of the shorter one stands whole in the longer one, at most two places away. So names
    only meet others with a common form instead of all others. Expects every (kind, name) once.
    """
    name, size = F.col("name"), F.length("name")
    short, long = names.where(size <= SHORT + DISTANCE), names.where(size > SHORT)

    def forms(thirds: Column, called: str) -> DataFrame:
        rows = short.select("kind", name.alias(called), F.explode(_shortened(name)).alias("form"))
        return rows.union(long.select("kind", name, F.explode(thirds).alias("form")))

    stored = forms(_thirds(name, [0], [0]), "stored")
    asked = forms(_thirds(name, range(DISTANCE + 1), range(-DISTANCE, DISTANCE + 1)), "asked")
    # A name has up to hundreds of forms, which Spark's size estimates don't see: never broadcast them.
    met = stored.hint("merge").join(asked, ["kind", "form"]).where("stored <> asked")
    pairs = met.select("kind", F.least("stored", "asked").alias("name_a"), F.greatest("stored", "asked").alias("name_b")).distinct()
    return pairs.withColumn("distance", F.levenshtein("name_a", "name_b", DISTANCE)).where("distance > 0")


def misspelt_names(named: DataFrame) -> DataFrame:
    """Close pairs of standard names with the rows of each, from ``kind, name`` rows as delivered.

    The rows are read once and counted by spelling; all that follows works on the stored
    spellings, so a name is put into its standard form once per spelling, not per row.
    """
    spellings = materialize(named.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows")), "misspelt_names", "spellings")
    standard = spellings.select("kind", standard_airline_name(F.col("name")).alias("name"), "rows").where(~F.col("name").isin(*NO_AIRLINE))
    counted = standard.groupBy("kind", "name").agg(F.sum("rows").alias("rows"))
    pairs = close_names(counted.select("kind", "name"))
    for side in ("a", "b"):
        pairs = pairs.join(counted.select("kind", F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}")), ["kind", f"name_{side}"])
    return pairs.select("kind", "name_a", "name_b", "distance", "rows_a", "rows_b")
