"""Victim age validation and bucketing into age bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from beatledger.functions import ColumnOrName, as_column

# An age of 0 is a sentinel for an unknown age or a victim that is not a person.
MIN_VALID_AGE = 1
MAX_VALID_AGE = 110


@dataclass(frozen=True)
class AgeBands:
    """Age band definitions: ``limits`` holds (inclusive upper bound, label) pairs in ascending order.

    Ages above the last bound are labelled ``oldest``. Null ages use ``missing``, falling back to ``oldest``.
    """

    limits: tuple[tuple[int, str], ...]
    oldest: str
    missing: str | None = None

    def column(self, age: ColumnOrName = "vict_age") -> Column:
        """Return an expression that maps each age to its band label."""
        age = as_column(age)
        band = when(age.isNull(), self.missing or self.oldest)
        for max_age, label in self.limits:
            band = band.when(age <= max_age, label)
        return band.otherwise(self.oldest)

    def classifier(self):
        """Return the same mapping as a scalar function, for jobs that take Python classifiers."""
        limits = self.limits
        oldest_label = self.oldest
        missing_label = self.missing

        def classify(age: int | None) -> str:
            if age is None:
                return missing_label or oldest_label
            return next(
                (label for max_age, label in limits if age <= max_age), oldest_label
            )

        return classify


# The four published age bands, with labels exactly as they appear in the reports.
STANDARD_BANDS = AgeBands(
    limits=((17, "Children < 18"), (24, "Young Adults: 18-24"), (64, "Adults: 25-64")),
    oldest="Elderly > 65",
)


def valid_age_or_null(age: ColumnOrName = "vict_age") -> Column:
    """Return the age if it is within the valid range, otherwise null."""
    age = as_column(age)
    return when(age.between(MIN_VALID_AGE, MAX_VALID_AGE), age)
