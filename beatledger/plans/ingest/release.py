"""A row-level public release of the incidents, k-anonymized on time, location and victim age."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, trunc, when

from beatledger.functions.ages import STANDARD_BANDS
from beatledger.functions.cases import is_solved
from beatledger.functions.dates import filter_and_parse_dates, is_valid_date
from beatledger.functions.geo import has_valid_coordinates, grid_cell
from beatledger.operators.joins import lookup_join
from beatledger.scratch import materialize
from beatledger.session import run_concurrently
from beatledger.sources.folders import output_path
from beatledger.sources.schemas import INCIDENT_COLUMNS
from beatledger.sources.sinks import write_table
from beatledger.sources.tables import DataLocation, read_incidents

# (date truncation unit, grid cells per degree) for each generalization level, finest first.
DETAIL_LEVELS = (("month", 100), ("year", 100), ("year", 10))

_GROUP_KEYS = ["period_start", "cell_y", "cell_x", "age_group"]


def _flag_common(df: DataFrame, keys: list[str], min_reports: int) -> DataFrame:
    """Add a ``common`` column: true if at least ``min_reports`` distinct reports share the keys, otherwise null."""
    group_flags = df.groupBy(*keys).agg(
        (count_distinct("dr_no") >= min_reports).alias("common")
    )
    return lookup_join(df, group_flags.filter("common"), keys)


def public_release(
    spark: SparkSession,
    data: DataLocation,
    output_dir: str | None = None,
    *,
    min_reports: int = 5,
) -> DataFrame:
    """Publish row-level incidents, generalized until they meet the minimum group size, and suppress the rest.

    Each level groups the remaining rows and releases the groups with at least ``min_reports`` distinct reports.
    Offence descriptions shared by fewer reports are set to null. The ``release`` table has only the published columns.
    ``withheld`` is not public: it has all other rows unchanged, including those missing a report number, time or location.
    """
    base_path = output_path(spark, output_dir, "public_release")
    incidents = read_incidents(spark, data).select(*INCIDENT_COLUMNS)
    is_complete = (
        has_valid_coordinates() & is_valid_date() & col("dr_no").isNotNull()
    ).eqNullSafe(True)
    remaining = _flag_common(
        filter_and_parse_dates(incidents.filter(is_complete)),
        ["crm_cd_desc"],
        min_reports,
    ).withColumns(
        {
            "offence": when(col("common"), col("crm_cd_desc")),
            "age_group": STANDARD_BANDS.column(),
        }
    )
    released_by_level = []
    for level, (period, cells_per_degree) in enumerate(DETAIL_LEVELS, 1):
        generalized = remaining.drop("common").withColumns(
            dict(
                zip(
                    _GROUP_KEYS,
                    [trunc("reported_at", period), *grid_cell(cells_per_degree)],
                )
            )
        )
        flagged = materialize(_flag_common(generalized, _GROUP_KEYS, min_reports))
        public_columns = [
            lit(level).alias("detail_level"),
            *_GROUP_KEYS,
            "offence",
            is_solved().alias("solved"),
        ]
        released_by_level.append(flagged.filter("common").select(*public_columns))
        remaining = flagged.filter("common IS NULL")
    withheld = remaining.selectExpr(*INCIDENT_COLUMNS, "'too_rare' AS reason")
    withheld = withheld.union(
        incidents.filter(~is_complete).withColumn("reason", lit("incomplete"))
    )
    release, _ = run_concurrently(
        spark,
        lambda: write_table(
            reduce(DataFrame.union, released_by_level), f"{base_path}/release"
        ),
        lambda: write_table(withheld, f"{base_path}/withheld"),
    )
    return release
