"""Reading numbers out of text columns.

A text parses as a number when, ignoring white space around it, it is an
optionally signed decimal with an optional fraction and exponent. ``' '``,
``'NA'``, ``'1,234.56'``, ``'NaN'``, ``'Infinity'`` and Java-style suffixes
such as ``'1d'`` do not parse. Spark's own cast accepts some of those, so the
text is first matched against the pattern and only the matched part is cast.
Everything stays a JVM expression (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal, optional fraction, optional exponent, white space around.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: str | Column) -> Column:
    """The numeric part of the text, or an empty text when it does not parse."""
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 1)


def is_number(c: str | Column) -> Column:
    """True when the text parses as a number, False otherwise, NULL for NULL."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column, dtype: str = "double") -> Column:
    """The number the text holds as ``dtype`` (nearest value), NULL when it does not parse.

    Casting the matched text straight to ``float`` gives the 32-bit float nearest
    the written decimal, without a detour through double.
    """
    return number_text(c).try_cast(dtype)
