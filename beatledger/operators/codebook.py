"""Parse the MO codebook and filter reports by code description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from beatledger.functions.codes import (
    has_any_token,
    is_token,
    split_code_line,
    token_set,
)
from beatledger.functions.text import contains_any_keyword, strip_whitespace
from beatledger.operators.joins import lookup_join

# A code is weapon-related if its description contains one of these words.
WEAPON_KEYWORDS = ("gun", "weapon")

# Maximum number of codes inlined into the plan as one pattern, enough for all four-digit codes. Larger sets use a join.
INLINE_CODES = 10_000


def codebook_entries(codebook: DataFrame) -> DataFrame:
    """Return ``mo_code`` and ``description`` for every line that defines a code.

    Accepts either raw lines in ``code_line`` or the two parsed columns written by the conversion job.
    Codes remain strings to preserve leading zeros: ``0100`` is not ``100``.
    """
    if "code_line" in codebook.columns:
        code, description = split_code_line("code_line")
    else:
        code = col("mo_code")
        description = col("description")
    entries = codebook.select(
        strip_whitespace(code).alias("mo_code"), description.alias("description")
    )
    return entries.filter("mo_code != ''")


class CodeSelection:
    """The MO codes whose description contains any of the keywords.

    ``codes`` holds them as a DataFrame, and ``inline`` as a sorted list, or ``None`` if there are too many to inline.
    """

    def __init__(self, codebook: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS):
        matches = codebook_entries(codebook).filter(
            contains_any_keyword("description", keywords) & is_token("mo_code")
        )
        self.codes = matches.select("mo_code").distinct()
        collected_codes = [row.mo_code for row in self.codes.take(INLINE_CODES + 1)]
        self.inline = (
            sorted(collected_codes) if len(collected_codes) <= INLINE_CODES else None
        )

    def flag(self, incidents: DataFrame, name: str) -> DataFrame:
        """Add a non-null boolean column that is true where ``mocodes`` contains a selected code."""
        if self.inline is not None:
            return incidents.withColumn(name, has_any_token("mocodes", self.inline))
        tokens = incidents.select("mocodes").withColumn("mo_code", explode(token_set()))
        matches = (
            lookup_join(tokens, self.codes, ["mo_code"], "left_semi")
            .select("mocodes")
            .distinct()
        )
        flagged = lookup_join(
            incidents, matches.withColumn(name, lit(True)), ["mocodes"]
        )
        return flagged.select(*incidents.columns, col(name).isNotNull().alias(name))

    def filter(self, incidents: DataFrame) -> DataFrame:
        """Return the rows that contain a selected code, without duplicating rows that match several."""
        return self.flag(incidents, "_selected").filter("_selected").drop("_selected")
