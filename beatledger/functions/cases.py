"""Predicates and aggregates for case statuses and updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from beatledger.functions import ColumnOrName, as_column

# Status codes of cases still under investigation, and of cases closed by arrest or otherwise.
OPEN_STATUSES = ("IC", "CC")
CLOSED_STATUSES = ("AA", "AO", "JA", "JO")


def is_solved(
    status: ColumnOrName = "status", open_statuses: Sequence[str] = OPEN_STATUSES
) -> Column:
    """Return true if the status is not in ``open_statuses``. A null or unknown status counts as solved."""
    return coalesce(~as_column(status).isin(*open_statuses), lit(True))


def is_withdrawal(change_type: ColumnOrName = "change_type") -> Column:
    """Return true if the update deletes its report rather than setting a status."""
    return as_column(change_type).eqNullSafe("WITHDRAW")


def is_closing_update() -> Column:
    """Return true if the update sets a solved status."""
    return ~is_withdrawal() & is_solved()


def is_applicable_update() -> Column:
    """Return true if the update has a non-null report number and change timestamp."""
    return col("dr_no").isNotNull() & col("changed_at").isNotNull()


def solved_share(open_statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    """Return an aggregate expression for the fraction of solved rows in a group, from 0 to 1."""
    return count_if(is_solved(open_statuses=open_statuses)) / count("*")
