"""Row-level views of the incidents, as filtered and parsed by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, udf

from beatledger.functions.ages import STANDARD_BANDS, AgeBands
from beatledger.functions.cases import OPEN_STATUSES, is_solved
from beatledger.functions.dates import parse_report_time, report_year, year_from_text
from beatledger.functions.geo import haversine_km, has_valid_coordinates
from beatledger.functions.text import contains_any_keyword, normalize_name
from beatledger.operators.cases import applicable_updates, latest_updates
from beatledger.operators.extracts import file_headers, load_incident_lines
from beatledger.operators.joins import lookup_join
from beatledger.plans.inputs import read_located_incidents, read_stations
from beatledger.plans.victims.age_bands import (
    AGGRAVATED_ASSAULT,
    AgeClassifier,
    select_victims_by_offence,
)
from beatledger.sources.schemas import (
    CURRENT_PERIOD,
    COLUMN_TO_HEADER,
    INCIDENT_COLUMNS,
)
from beatledger.sources.tables import (
    DataLocation,
    union_by_name,
    read_incidents,
    read_table,
)

# Columns that could be used to re-identify a person.
IDENTIFYING_COLUMNS = ("dr_no", "date_rptd", "vict_age", "lat", "lon")


def period_incidents(
    spark: SparkSession, data: DataLocation, *, period: str = CURRENT_PERIOD
) -> DataFrame:
    """Read one period's incident table, with normalized column names and declared types."""
    return read_table(spark, data, period)


def all_incidents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Union the incidents of all periods, handling header drift and tagging each row with its source table."""
    return read_incidents(spark, data, with_source=True)


def current_and_delivered_incidents(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Union the current period's incidents with the records from the refresh files, to preview a merge."""
    lines = read_table(spark, data, "extract_lines")
    incoming, _ = load_incident_lines(lines, file_headers(lines))
    existing = read_table(spark, data, CURRENT_PERIOD).selectExpr(
        *INCIDENT_COLUMNS, "string(NULL) AS file_name"
    )
    return union_by_name(
        {CURRENT_PERIOD: existing, "extract_lines": incoming.drop("line_no")}
    )


def incidents_under_source_headers(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Return all incidents with columns renamed to the source headers, for tools that expect the original files."""
    return read_incidents(spark, data).withColumnsRenamed(COLUMN_TO_HEADER)


def case_register(
    spark: SparkSession,
    data: DataLocation,
    *,
    columns: Sequence[str] = ("area_name", "dr_no", "date_rptd", "status"),
) -> DataFrame:
    """Select the given columns from all incidents. Column pruning avoids reading the others."""
    return read_incidents(spark, data).select(*columns)


def incidents_without_identifiers(
    spark: SparkSession,
    data: DataLocation,
    *,
    columns: Sequence[str] = IDENTIFYING_COLUMNS,
) -> DataFrame:
    """Drop identifying columns for wider sharing: by default report number, time, victim age and coordinates."""
    return read_incidents(spark, data).drop(*columns)


def interpreted_incidents(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return all incidents with the reports' derived columns: year, age group, and solved and located flags."""
    derived_columns = {
        "report_year": report_year(),
        "age_group": STANDARD_BANDS.column(),
        "solved": is_solved(),
        "located": has_valid_coordinates(),
    }
    return read_incidents(spark, data).withColumns(derived_columns)


def offence_victims(
    spark: SparkSession, data: DataLocation, *, phrase: str = AGGRAVATED_ASSAULT
) -> DataFrame:
    """Return the incidents counted by the age-group reports: those whose offence description contains ``phrase``."""
    return select_victims_by_offence(read_incidents(spark, data), phrase).select(
        "dr_no", "crm_cd_desc", "vict_age"
    )


def incidents_mentioning(
    spark: SparkSession,
    data: DataLocation,
    *,
    keywords: Sequence[str] = ("school", "minor"),
) -> DataFrame:
    """Return the incidents whose offence description contains any of the keywords (case-insensitive)."""
    return (
        read_incidents(spark, data)
        .filter(contains_any_keyword("crm_cd_desc", keywords))
        .select("dr_no", "crm_cd_desc")
    )


def victims_aged(
    spark: SparkSession, data: DataLocation, *, youngest: int = 18, oldest: int = 24
) -> DataFrame:
    """Return the incidents with a victim age between ``youngest`` and ``oldest``, inclusive."""
    in_range = col("vict_age").between(youngest, oldest)
    return (
        read_incidents(spark, data)
        .filter(in_range)
        .select("dr_no", "crm_cd_desc", "vict_age")
    )


def victim_age_groups(
    spark: SparkSession, data: DataLocation, *, bands: AgeBands = STANDARD_BANDS
) -> DataFrame:
    """Return the victim age group of each incident."""
    return read_incidents(spark, data).select(
        "dr_no", "vict_age", bands.column().alias("age_group")
    )


def classified_victims(
    spark: SparkSession, data: DataLocation, *, classifier: AgeClassifier | None = None
) -> DataFrame:
    """Assign each incident an age group using a Python UDF that is evaluated once per distinct age."""
    classify_udf = udf(
        classifier or STANDARD_BANDS.classifier(), "string", useArrow=True
    )
    # Wrap the join key in a struct so that null ages also match.
    incidents = read_incidents(spark, data).select(
        "dr_no", struct("vict_age").alias("age")
    )
    age_groups = (
        incidents.select("age")
        .distinct()
        .withColumn("age_group", classify_udf("age.vict_age"))
    )
    return lookup_join(incidents, age_groups, ["age"]).select(
        "dr_no", "age.vict_age", "age_group"
    )


def solved_flags(
    spark: SparkSession,
    data: DataLocation,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Flag each incident as solved (1) or unsolved (0) based on its status."""
    solved = is_solved(open_statuses=open_statuses).cast("int").alias("solved")
    return read_incidents(spark, data).select("dr_no", "status", solved)


def report_times(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each incident's raw date string with its parsed timestamp, which is null if the date is invalid."""
    return read_incidents(spark, data).select(
        "dr_no", "date_rptd", parse_report_time().alias("reported_at")
    )


def undated_reports(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the incidents without a valid date, with the year extracted from the raw string where possible."""
    undated = read_incidents(spark, data).filter(report_year().isNull())
    return undated.select("dr_no", "date_rptd", year_from_text().alias("text_year"))


def incident_positions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the location of each incident that has valid coordinates."""
    return read_located_incidents(spark, data).select("dr_no", "lat", "lon")


def distances_to_own_station(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the distance from each geolocated incident to every station matching its normalized area name."""
    stations = read_stations(spark, data).rows.withColumn(
        "name", normalize_name("site")
    )
    incidents = read_located_incidents(spark, data).select(
        "dr_no", "lat", "lon", normalize_name("area_name").alias("name")
    )
    distance = haversine_km("lat", "lon", "site_lat", "site_lon").alias("distance_km")
    return lookup_join(incidents, stations, ["name"], "inner").select(
        "dr_no", col("site").alias("division"), distance
    )


def deciding_updates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the latest applicable update for each report in the update feed."""
    return latest_updates(applicable_updates(read_table(spark, data, "case_updates")))
