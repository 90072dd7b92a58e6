"""Input table schemas and the mapping between file headers and column names."""

from __future__ import annotations

from collections.abc import Mapping

INCIDENT_COLUMNS = {
    "dr_no": "bigint",
    "date_rptd": "string",
    "area": "int",
    "area_name": "string",
    "crm_cd_desc": "string",
    "mocodes": "string",
    "vict_age": "int",
    "status": "string",
    "lat": "double",
    "lon": "double",
}

# The incident file header as documented by the publisher, in column order.
INCIDENT_HEADER = (
    "DR_NO",
    "Date Rptd",
    "AREA",
    "AREA NAME",
    "Crm Cd Desc",
    "Mocodes",
    "Vict Age",
    "Status",
    "LAT",
    "LON",
)
COLUMN_TO_HEADER = dict(zip(INCIDENT_COLUMNS, INCIDENT_HEADER))

# Incidents are published as one table per period; PERIODS maps each table to its first and last year.
EARLIER_PERIOD = "incidents_2010s"
CURRENT_PERIOD = "incidents_2020s"
PERIODS = {EARLIER_PERIOD: (2010, 2019), CURRENT_PERIOD: (2020, 2025)}

TABLE_COLUMNS = {
    EARLIER_PERIOD: INCIDENT_COLUMNS,
    CURRENT_PERIOD: INCIDENT_COLUMNS,
    "desk_reports": INCIDENT_COLUMNS,
    "stations": {"division": "string", "y": "double", "x": "double"},
    "mo_codes": {"code_line": "string"},
    "zip_census": {
        "zip_code": "string",
        "total_population": "int",
        "median_age": "double",
        "average_household_size": "double",
    },
    "zip_income": {
        "zip_code": "string",
        "community": "string",
        "estimated_median_income": "string",
    },
    "zip_centers": {"zip_code": "string", "lat": "double", "lon": "double"},
    "case_updates": {
        "update_id": "bigint",
        "dr_no": "bigint",
        "change_type": "string",
        "status": "string",
        "changed_at": "timestamp_ntz",
        "published_at": "timestamp_ntz",
    },
    "extract_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# A column name has the same type in every table, so a file's schema can be derived from its header alone.
COLUMN_TYPES = {
    name: data_type
    for columns in TABLE_COLUMNS.values()
    for name, data_type in columns.items()
}


def column_name(header: str) -> str:
    """Normalize a header to a column name, e.g. ``'AREA '`` to ``area`` and ``'Zip Code'`` to ``zip_code``."""
    return header.strip().lower().replace(" ", "_")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
