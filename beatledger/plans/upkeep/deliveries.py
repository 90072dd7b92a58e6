"""Incremental updates to the stored closure ranking, without a full recompute per delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatledger.operators.cases import (
    YEAR_AND_AREA,
    closure_counts,
    rank_areas,
    sum_closure_counts,
)
from beatledger.operators.joins import lookup_join
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import CURRENT_PERIOD, PERIODS
from beatledger.sources.tables import DataLocation, conform_to_schema, table_path
from beatledger.sources.versions import VersionedTables


class IncrementalRanking:
    """Yearly closure ranking, maintained incrementally across deliveries.

    A delivery adds its rows and retracts earlier deliveries' rows with the same report numbers. Both are
    appended to a ledger as deltas, with negative counts for retractions. Only the years affected by
    those deltas are re-ranked and rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = VersionedTables(spark, path)

    def apply(self, delivery: str, incidents: DataFrame) -> None:
        """Apply a delivery atomically, skipping it if one with the same name was already applied."""
        label = f"delivery {delivery}"
        if label in self.tables.labels():
            return
        deltas = closure_counts(incidents, ["dr_no"])
        ledger = self.tables.appended("ledger")
        ranking = self.tables.merged("ranking", ["report_year"])
        if ledger is not None:
            superseded = lookup_join(
                ledger, incidents.select("dr_no").distinct(), ["dr_no"], "left_semi"
            )
            net_counts = sum_closure_counts(superseded, ["dr_no"]).filter("cases > 0")
            deltas = deltas.union(
                net_counts.selectExpr("dr_no", *YEAR_AND_AREA, "-cases", "-solved")
            )
        with self.tables.step(label) as write:
            counts = sum_closure_counts(write("ledger", deltas))
            if ranking is not None:
                affected_years = counts.selectExpr("report_year AS touched").distinct()
                previous = ranking.join(
                    affected_years,
                    ranking.report_year.eqNullSafe(affected_years.touched),
                    "left_semi",
                )
                counts = sum_closure_counts(
                    counts.union(previous.select(*counts.columns))
                )
            # Keep groups with no remaining cases as zero-count rows, so an emptied year still replaces its old rows.
            write("ranking", rank_areas(counts))
        self.tables.compact("ledger")
        self.tables.compact("ranking", ["report_year"])

    def current(self) -> DataFrame:
        """Return ``cases``, ``solved``, ``solved_rate`` and ``rate_rank`` per year and area."""
        ranking = self.tables.merged("ranking", ["report_year"])
        if ranking is None:
            raise LookupError(f"No delivery has been entered in {self.tables.path}.")
        return ranking.filter("cases > 0")


def closure_rate_refresh(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    deliveries: Sequence[str] = tuple(PERIODS),
) -> DataFrame:
    """Refresh the stored yearly closure ranking by applying the named incident tables in order.

    Deliveries applied by an earlier run are skipped.
    """
    ranking = IncrementalRanking(
        spark, output_path(spark, output_dir, "closure_rate_refresh")
    )
    for delivery in deliveries:
        ranking.apply(
            delivery,
            conform_to_schema(
                spark.read.parquet(table_path(data, delivery)), CURRENT_PERIOD
            ),
        )
    return ranking.current()
