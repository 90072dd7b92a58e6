"""Native column expressions for the library's shared business logic. All run entirely in the JVM.

Results are independent of the session time zone and ANSI mode, and invalid input returns null
instead of raising an error.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, stack
from pyspark.sql.types import ArrayType, DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return col(column) if isinstance(column, str) else column


def exact_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so that it is evaluated only once.

    Catalyst inlines an ordinary expression into every downstream filter that references its column.
    """
    return stack(lit(1), expr)


def literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs from a few rows; ``schema`` is a DDL string like ``a int, b string``."""
    row_type = DataType.fromDDL(schema)
    # Passing one JSON string takes a single JVM call, and Catalyst constant-folds the result.
    return from_json(
        lit(json.dumps([dict(zip(row_type.names, row)) for row in rows])),
        ArrayType(row_type),
    )
