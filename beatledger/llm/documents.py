"""Helpers for keying narrow side tables by document and joining them back to the documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

# Composite key that identifies a document in a side table. It also defines the document sort order.
IDENTITY_COLUMNS = ("doc", "digest")

_MAX_ID = 2**63 - 1


def identity_columns() -> dict[str, Column]:
    """Return the document key expressions: the id (nulls sort last) and a hash of the text.

    The hash distinguishes rows with duplicate or null ids. Rows that match on both are treated as one document.
    """
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)),
        "digest": xxhash64("text"),
    }


def select_identity_and_text(documents: DataFrame) -> DataFrame:
    """Select only the identity columns and ``text``."""
    # Emit the hash from a generator so it is computed once per document, not once per row of a later explode.
    fields = (expr.alias(name) for name, expr in identity_columns().items())
    return documents.select(inline(array(struct(*fields))), "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_as_struct(
    df: DataFrame,
    side_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join a side table as a single struct column, returning the joined DataFrame and that column's name.

    ``join_keys`` maps the side table's key columns to the expressions over ``df`` that they must equal.
    """
    struct_col = unique_column_name(df, "_side")
    conditions = [expr == col(struct_col)[key] for key, expr in join_keys.items()]
    return (
        df.join(side_df.select(struct("*").alias(struct_col)), conditions, how),
        struct_col,
    )
