"""Lenient conversions from raw text.

Raw extracts hold numbers and dates as text with padding, stray markers (``N/D``,
``-``, ``abc``) and decimal points where integers are expected. A plain ``cast``
raises on such text under ANSI mode, and ``try_cast`` accepts forms a data file
should not (``1e3``, ``NaN``, ``Infinity``, ``1d``). Every helper here first checks
that the space-trimmed text is a plain signed decimal number and only then converts
it, so results are the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal number: digits with an optional fraction, or a bare fraction.
# It ends with \z because $ would also match before a final line break.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The leading sign and integer digits of a decimal number.
INTEGER_PREFIX = r"^[+-]?[0-9]*"
# Strict day-first date: two-digit day, two-digit month, four-digit year.
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the space-trimmed text is a plain signed decimal number."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT)


def integer_part(c: Column | str) -> Column:
    """Integer part of decimal text as ``int`` (``'12.7'`` -> 12, ``' 12'`` -> 12,
    ``'-3.9'`` -> -3, ``'.5'`` -> 0); NULL for anything else or out of range.

    The digits are cut from the text rather than going through a double, so long
    fractions never round up into the next integer.
    """
    trimmed = F.trim(_col(c))
    digits = F.regexp_extract(trimmed, INTEGER_PREFIX, 0)
    value = F.when(digits.rlike(r"^[+-]?\z"), F.lit(0)).otherwise(digits.try_cast("int"))
    return F.when(trimmed.rlike(DECIMAL_TEXT), value)


def decimal_to_float(c: Column | str, type_name: str = "double") -> Column:
    """Decimal text as ``double`` or ``float``; NULL for empty, markers or other text."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(type_name))


def round_half_up_int(c: Column | str) -> Column:
    """Decimal text rounded half away from zero to ``int`` (``'4.5'`` -> 5)."""
    return F.round(decimal_to_float(c, "double")).try_cast("int")


def parse_day_first_date(c: Column | str, fmt: str = "dd/MM/yyyy",
                         shape: str = DAY_FIRST_DATE) -> Column:
    """Strict day-first date. Unpadded (``7/3/2021``), empty, impossible
    (``31/02/2021``) or differently formatted text gives NULL. Only text of the
    exact shape reaches the parser, so the answer is the same under every
    parser policy (the legacy parser would otherwise accept ``07/3/2021``)."""
    text = _col(c)
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def markers_to_null(c: Column | str, markers: tuple[str, ...] = ("NA", "")) -> Column:
    """Exact marker texts (no trimming, case kept) become NULL."""
    col = _col(c)
    return F.when(~col.isin(*markers), col)
