"""Date parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried in order: day-first with one- or two-digit day and month, then ISO
# on the first ten characters (which also accepts 'yyyy-MM-dd 00:00:00').
DEFAULT_DATE_FORMATS = (("d/M/yyyy", None), ("yyyy-MM-dd", 10))


def parse_date_fallback(c: Column, formats: Sequence[tuple[str, int | None]] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse trimmed text as a date, trying each ``(pattern, prefix_length)`` in turn.

    A prefix length of ``None`` uses the whole text. Text no pattern accepts, and
    impossible dates such as ``31/02/2021``, give NULL instead of an error, even
    under ANSI mode. A bare cast is never used, so ``'2021'`` stays NULL.

    A pattern is only tried on text that contains its literal separators (a
    successful parse needs them), which skips the costly failed parses.
    """
    t = F.trim(c)
    attempts = []
    for pattern, prefix in formats:
        source = t if prefix is None else F.substring(t, 1, prefix)
        parsed = F.try_to_date(source, pattern)
        separators = sorted({ch for ch in pattern if not ch.isalnum() and ch not in "'"})
        if separators:
            guard = source.contains(separators[0])
            for sep in separators[1:]:
                guard = guard & source.contains(sep)
            parsed = F.when(guard, parsed)
        attempts.append(parsed)
    return F.coalesce(*attempts)
