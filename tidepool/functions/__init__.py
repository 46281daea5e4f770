"""Column-level helpers built from Spark's built-in expressions (no Python UDFs)."""

from tidepool.functions.casts import (
    DECIMAL_TEXT,
    decimal_to_float,
    integer_part,
    is_decimal_text,
    markers_to_null,
    parse_day_first_date,
    round_half_up_int,
)
from tidepool.functions.arrays import add, at, dims, flatten, pack, reshape, span
from tidepool.functions.text import concat_label

__all__ = [
    "DECIMAL_TEXT", "decimal_to_float", "integer_part", "is_decimal_text",
    "markers_to_null", "parse_day_first_date", "round_half_up_int",
    "add", "at", "dims", "flatten", "pack", "reshape", "span", "concat_label",
]
