"""Strict RFC 4180 parsing of single-line CSV records.

Spark's CSV reader silently repairs malformed quoting. Ingestion needs to detect malformed lines
instead, so that they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from beatledger.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def split_record(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed."""
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(line.rlike(_RECORD_PATTERN), fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
