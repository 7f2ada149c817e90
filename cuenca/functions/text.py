"""Text cleaning expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Airline-name placeholders that mean "no airline" once trimmed (case-sensitive).
AIRLINE_PLACEHOLDERS = ("", "0", "N/A", "NULL")


def is_placeholder(c: Column, tokens: Iterable[str] = AIRLINE_PLACEHOLDERS) -> Column:
    """True when ``c`` is NULL or, with spaces trimmed, equals one of ``tokens``.

    The comparison is case-sensitive, so ``'n/a'`` is a real value.
    """
    return c.isNull() | F.trim(c).isin(list(tokens))


def normalise_code(c: Column) -> Column:
    """Trim spaces and fold to upper case: the join form of airport codes and names."""
    return F.upper(F.trim(c))


def sanitize_name(name: str) -> str:
    """Header clean-up applied on the driver to column *names* (not data).

    Leading and trailing whitespace is removed, then every space and dot becomes
    an underscore; case is kept.
    """
    return re.sub(r"[ .]", "_", name.strip())
