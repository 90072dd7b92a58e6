"""Formatting of rows as Python tuple literals, the line format of the text reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from beatledger.functions import exact_column

_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\x00"}


def _string_literal(text: Column) -> Column:
    escaped = text
    for character, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    double_quoted = concat(lit('"'), escaped, lit('"'))
    single_quoted = concat(lit("'"), replace(escaped, lit("'"), lit(r"\'")), lit("'"))
    return when(text.contains("'") & ~text.contains('"'), double_quoted).otherwise(
        single_quoted
    )


def _float_literal(number: Column) -> Column:
    """Format a double as Python does. Spark uses scientific notation sooner and writes ``1.0E-5`` for ``1e-05``."""
    text = number.cast("string")
    magnitude = F.abs(number)
    fixed_point = regexp_replace(
        number.try_cast("decimal(38,21)").cast("string"), r"(?<!\.)0+\z", ""
    )
    mantissa = regexp_replace(text, r"(\.0)?E.*", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    return (
        when(magnitude >= math.inf, lower(replace(text, lit("inity"))))
        .when(~text.contains("E"), text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(concat(mantissa, format_string("e%+03d", exponent)))
    )


def _literal(field: StructField) -> Column:
    value = exact_column(field.name)
    if isinstance(field.dataType, StringType):
        formatted = _string_literal(value)
    elif isinstance(field.dataType, DoubleType):
        formatted = _float_literal(value)
    elif isinstance(field.dataType, BooleanType):
        formatted = initcap(value.cast("string"))
    else:
        formatted = value.cast("string")
    return coalesce(formatted, lit("None"))


def format_row_as_tuple(schema: StructType) -> Column:
    """Format a row of strings, numbers and booleans as one line like ``(2015, 'Larkfen', 0.25, None)``."""
    suffix = ",)" if len(schema) == 1 else ")"
    return concat(lit("("), concat_ws(", ", *map(_literal, schema)), lit(suffix))
