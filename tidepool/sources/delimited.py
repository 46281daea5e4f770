"""Delimited text: reading raw extracts and writing CSV exports and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Options under which comma-delimited text round-trips exactly: values holding
# commas or quotes are quoted (quotes doubled), leading and trailing spaces are
# kept, empty text is written as a quoted empty field ("", the writer's default)
# and NULL as \N, so the two stay distinct.
TABLE_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


# How characters that would break a line or read as a marker are written.
_ESCAPES = (("\\", "\\b"), ("\r", "\\r"), ("\n", "\\n"))


def escape_lines(text: Column) -> Column:
    """Text on one line and without bare backslashes, for delimited tables."""
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape_lines(text: Column) -> Column:
    """The inverse of :func:`escape_lines`."""
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


# Stands for a missing value while a file is read; no text holds it.
_MISSING = "\x00missing\x00"


def read_delimited(spark: SparkSession, path: str | list[str], sep: str = ",",
                   infer: bool = False, null_value: str | None = None,
                   schema=None, multi_line: bool = False) -> DataFrame:
    """Read delimited files with a header line. Without ``infer`` every column is
    text; with it Spark infers numeric columns. An empty field is NULL and a quoted
    empty one is empty text. ``null_value`` names the text that stands for a missing
    value as well (for example ``NA``). ``multi_line`` reads quoted values that hold
    line breaks; such files can't be split among tasks."""
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
              .option("emptyValue", "").option("nullValue", _MISSING if null_value is None else null_value))
    if infer:
        reader = reader.option("inferSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists",
                    **options: str | int) -> None:
    """Export as delimited text with one header line and no row-number column.
    Values holding the separator or a quote are quoted; NULL is an empty field.
    Spark writes a folder of part files, one per partition. ``options`` are further
    options of Spark's CSV writer, such as ``compression``."""
    (df.write.mode(mode).options(**options).option("header", "true").option("sep", sep)
       .option("quote", '"').option("escape", '"').option("quoteAll", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
