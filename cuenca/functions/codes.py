"""Keys, labels and role assignment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the e-commerce action codes that the store's reporting names.
ACTION_LABELS = {
    "0": "Unknown",
    "3": "Add product(s) to cart",
    "6": "Completed purchase",
}


def label_codes(c: Column, mapping: Mapping[str, str] = ACTION_LABELS) -> Column:
    """Map codes to labels; codes missing from ``mapping``, and NULL, give NULL."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr if expr is not None else F.lit(None).cast("string")


def concat_key(*parts: Column, sep: str = "-") -> Column:
    """Join key parts with ``sep``; NULL when any part is NULL.

    ``concat_ws`` is deliberately not used: it skips NULLs and would merge keys
    of unrelated entities.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part.cast("string"))
    return F.concat(*pieces)


def orient_route(kind: Column, here: Column, other: Column, prefix: str = "despeg") -> tuple[Column, Column]:
    """Return ``(departure, arrival)`` codes of a movement reported at ``here``.

    When the lower-cased movement kind starts with ``prefix`` (a take-off) the
    reporting airport is the departure; otherwise, NULL kind included, it is the
    arrival.
    """
    departs = F.coalesce(F.lower(kind).startswith(prefix), F.lit(False))
    departure = F.when(departs, here).otherwise(other)
    arrival = F.when(departs, other).otherwise(here)
    return departure, arrival


def text_digest(*columns: Column) -> Column:
    """SHA-256 of several columns' text taken together, as 32 bytes: equal only for equal columns, NULL apart from empty text.

    Every value is preceded by its length in bytes, so text can't move from one column to the next.
    """
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))
