"""Column expressions built only from native Spark SQL functions.

Every function takes and returns :class:`pyspark.sql.Column` objects, so the
expressions stay inside whole-stage code generation and can be pushed around by
Catalyst like any other projection.
"""

from cuenca.functions.codes import concat_key, label_codes, orient_route, text_digest
from cuenca.functions.dates import parse_date_fallback
from cuenca.functions.numbers import (
    decimal_comma_to_float,
    digits_to_int,
    is_lenient_int_text,
    lenient_int,
    micros_to_decimal,
    read_number,
    round_half_up_int,
)
from cuenca.functions.text import is_placeholder, normalise_code, sanitize_name

__all__ = [
    "concat_key",
    "decimal_comma_to_float",
    "digits_to_int",
    "is_lenient_int_text",
    "is_placeholder",
    "label_codes",
    "lenient_int",
    "micros_to_decimal",
    "normalise_code",
    "orient_route",
    "parse_date_fallback",
    "read_number",
    "round_half_up_int",
    "sanitize_name",
    "text_digest",
]
