"""Free-text matching and normalization."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, trim, upper

from beatledger.functions import ColumnOrName


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` would remove spaces only."""
    return btrim(text, lit(string.whitespace))


def contains_any_keyword(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return true if the text contains any keyword as a case-insensitive substring; never null."""
    lowered = lower(text)
    has_match = reduce(
        operator.or_,
        (lowered.contains(keyword.lower()) for keyword in keywords),
        lit(False),
    )
    return coalesce(has_match, lit(False))


def normalize_name(text: ColumnOrName) -> Column:
    """Trim and uppercase a name so that variants differing only in case or padding compare equal."""
    return upper(trim(text))
