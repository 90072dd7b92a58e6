"""Strict parsing of numeric strings.

Spark's built-in cast also accepts tabs, type suffixes such as ``1d`` and hexadecimal doubles, all of which
are more likely to be corrupt values than valid data in a source file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, when

from beatledger.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

NUMBER_TYPES = ("int", "bigint", "double")


def is_finite(number: ColumnOrName) -> Column:
    """Return true unless the value is NaN or infinite; null for null input."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as an ``int``, ``bigint`` or ``double``; null if malformed or out of range."""
    text = as_column(text)
    number = text.try_cast(data_type)
    if data_type == "double":
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
    return when(text.rlike(_INTEGER_PATTERN), number)


def parse_dollar_amount(text: ColumnOrName = "estimated_median_income") -> Column:
    """Parse an amount like ``$52,300`` as a double; null for non-numeric values such as ``---``."""
    return parse_number(translate(text, "$,", ""), "double")
