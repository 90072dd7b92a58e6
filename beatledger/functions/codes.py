"""Parsing and matching of modus operandi (MO) codes in reports and codebook lines."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    split,
)

from beatledger.functions import ColumnOrName, as_column

# A token is a maximal run of these characters; any other character is a delimiter.
TOKEN_CHARACTER = "[A-Za-z0-9_]"
TOKEN = TOKEN_CHARACTER + "+"


def token_set(codes: ColumnOrName = "mocodes") -> Column:
    """Return the distinct tokens of a code list in code-point order, or an empty array for null input."""
    tokens = regexp_extract_all(coalesce(codes, lit("")), lit(TOKEN), 0)
    return sort_array(array_distinct(tokens))


def is_token(code: ColumnOrName) -> Column:
    """Return true if the code is a single valid token."""
    return as_column(code).rlike(rf"\A{TOKEN}\z")


def has_any_token(codes: ColumnOrName, target_codes: Iterable[str]) -> Column:
    """Return true if a code list contains any of ``target_codes`` as a whole token; never null.

    The regex groups codes by common prefix to reduce the number of comparisons per token.
    """
    valid_codes = sorted({code for code in target_codes if re.fullmatch(TOKEN, code)})
    if not valid_codes:
        return lit(False)
    alternatives = "|".join(
        f"{prefix}(?:{'|'.join(code[len(prefix):] for code in group)})"
        for prefix, group in itertools.groupby(valid_codes, key=lambda code: code[:2])
    )
    pattern = f"(?<!{TOKEN_CHARACTER})(?:{alternatives})(?!{TOKEN_CHARACTER})"
    return coalesce(as_column(codes).rlike(pattern), lit(False))


def split_code_line(line: ColumnOrName) -> tuple[Column, Column]:
    """Split a line on its first space, without trimming. The second part is null if there is no space."""
    parts = split(line, " ", 2)
    return get(parts, 0), get(parts, 1)
