"""String column expressions: delimiter splitting and strict field parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(line: Column, delimiter: str) -> Column:
    """Split at every ``delimiter``, dropping trailing empty tokens.

    Leading and inner empty tokens are kept, an empty string gives one empty
    token and a string made only of delimiters gives none - the rule of
    ``String.split`` on the JVM.  ``\\z`` anchors at the very end of the string
    so a trailing carriage return is data, not a line end.
    """
    d = re.escape(delimiter)
    stripped = F.regexp_replace(line, f"(?:{d})+\\z", "")
    return (F.when(line.isNull(), F.lit(None))
            .when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, d, -1)))


_INTEGER = r"^[+-]?[0-9]+\z"


def strict_long(field: Column) -> Column:
    """An optional sign and ASCII digits within the signed 64-bit range, else null.

    No white space is trimmed, unlike a plain cast.
    """
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def strict_int(field: Column) -> Column:
    """As :func:`strict_long`, within the signed 32-bit range."""
    return F.when(field.rlike(_INTEGER), field.try_cast("int"))


def digits_long(field: Column) -> Column:
    """ASCII digits only (no sign) within the signed 64-bit range, else null."""
    return F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))
