"""Synthetic test tables. No row is a real report, and all malformed text is intentional."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from beatledger.sources.schemas import (
    INCIDENT_COLUMNS,
    INCIDENT_HEADER,
    TABLE_COLUMNS,
    column_name,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

HOT_REPORT_NUMBER = 5_000_000_007
HOT_ADDRESS = (34.0242, -118.4137)

EDGE_CASE_DATES = [
    None,
    "",
    "UNKNOWN",
    "02/29/2020 12:00:00 AM",
    "02/29/2019 01:00:00 AM",
    "02/30/2015 12:00:00 AM",
    "3/4/2015",
    "03/04/15 01:30:00 PM",
    "03/08/2020 02:30:00 am",
    "11/03/2019 01:30:00 Am",
    "01/05/2020 00:10:00 AM",
    "01/05/2020 12:00:00 pm",
    "01/05/2020 01:00:00 PM\n",
    " 01/05/2020 01:00:00 PM",
    "2020-01-05T13:00:00",
    "1/2/99999999999",
]
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (None, -118.4),
    (34.0, None),
    (math.nan, -118.4),
    (34.0, math.inf),
    (0.0, -118.4),
    (-118.41, 34.02),
    (34.03, 118.4),
    (10.0, 179.9995),
    (10.0003, -179.9996),
    (89.9995, 20.0),
    (89.9996, -150.0),
]
EDGE_CASE_CODE_LISTS = [
    None,
    "",
    "-",
    "100",
    "10100",
    "0100_0101",
    "0100,0100;0102",
    "é0100",
    "0101\t0102/0103 0104 0101",
]
EDGE_CASE_NUMBERS = [" 7 ", "+7", "34.5", "99999999999", "1e3", "1d", "\t7"]
CODES = [f"{number:04d}" for number in range(100, 112)]
RARE_CODES = [f"{number:04d}" for number in range(300, 317)]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in TABLE_COLUMNS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return data_dir


def format_report_date(timestamp: datetime) -> str:
    """Format a timestamp in the incident reports' date format."""
    return timestamp.strftime("%m/%d/%Y %I:%M:%S ") + (
        "PM" if timestamp.hour >= 12 else "AM"
    )


def make_records(table_name: str, *rows: tuple) -> list[dict]:
    """Convert tuples in the table's column order to dicts keyed by column name."""
    return [dict(zip(TABLE_COLUMNS[table_name], row)) for row in rows]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a few months of dense, skewed data, with a sixth or more of each table on one hot key."""
    rng = random.Random(seed)
    incidents = [_random_incident(rng) for _ in range(1_200)]
    incidents += rng.sample(incidents, 60)
    rng.shuffle(incidents)
    return {
        "incidents_2010s": incidents[:600],
        "incidents_2020s": incidents[600:],
        "stations": _make_stations(),
        "mo_codes": _make_codebook(),
        "case_updates": _make_updates(rng),
        "extract_lines": _make_extract_lines(rng),
        **_make_postal_tables(rng),
    }


def _random_report_number(rng: random.Random) -> int | None:
    return rng.choices(
        [5_000_000_000 + rng.randrange(2_500), HOT_REPORT_NUMBER, None], [78, 18, 4]
    )[0]


def _random_time(rng: random.Random) -> datetime:
    # Use few distinct times of day so that ties and gaps of exactly 7, 14 or 30 days are common.
    return datetime(2019, 11, 1) + timedelta(
        days=rng.randrange(140), hours=rng.choice([0, 2, 2, 15])
    )


def _random_position(rng: random.Random) -> tuple:
    lat, lon, stddev = rng.choice(
        [(34.02, -118.41, 0.002), (34.035, -118.39, 0.003), (34.03, -118.4, 0.03)]
    )
    sampled_position = round(rng.gauss(lat, stddev), 5), round(
        rng.gauss(lon, stddev), 5
    )
    return rng.choices(
        [sampled_position, HOT_ADDRESS, rng.choice(EDGE_CASE_POSITIONS)], [65, 22, 13]
    )[0]


def _random_incident(rng: random.Random) -> dict:
    def maybe_edge_case(typical_value, edge_cases: list):
        return typical_value if rng.random() < 0.88 else rng.choice(edge_cases)

    codes = (
        rng.sample(CODES, rng.randint(1, 7))
        if rng.random() < 0.96
        else rng.sample(RARE_CODES, rng.randint(11, 15))
    )
    lat, lon = _random_position(rng)
    area = rng.choice([1, 1, 2, 3])
    return {
        "dr_no": _random_report_number(rng),
        "date_rptd": maybe_edge_case(
            format_report_date(_random_time(rng)),
            [*EDGE_CASE_DATES, "06/01/2017 09:00:00 AM"],
        ),
        "area": maybe_edge_case(area, [None, 21]),
        "area_name": maybe_edge_case(
            ["Kilngate", "Tinker's Rise", "Isla Peñosa"][area - 1],
            [None, "", " ", "KILNGATE "],
        ),
        "crm_cd_desc": maybe_edge_case(
            rng.choice(
                [
                    "AGGRAVATED ASSAULT",
                    "AGGRAVATED ASSAULT, OPEN STREET",
                    "THEFT",
                    "SCHOOL GROUNDS - THEFT",
                ]
            ),
            [
                None,
                "",
                "aggravated assault",
                ' "AGGRAVATED ASSAULT" \\',
                "HOLD-UP\nON TRANSIT",
                "theft\t😀",
            ],
        ),
        "mocodes": maybe_edge_case(" ".join(codes), EDGE_CASE_CODE_LISTS),
        "vict_age": maybe_edge_case(
            rng.choice([0, 1, 17, 18, 24, 25, 40, 64, 65, 110]), [None, -1, 111, 999]
        ),
        "status": maybe_edge_case(
            rng.choice(["IC", "IC", "CC", "AA", "JO"]), [None, "", "ic", "IC ", "13"]
        ),
        "lat": lat,
        "lon": lon,
    }


def _make_stations() -> list[dict]:
    return make_records(
        "stations",
        ("KILNGATE", *HOT_ADDRESS),
        ("KILNGATE", 34.0472265, -118.3906055),
        ("TINKER'S RISE", 34.0113371, -118.3712345),
        ("TINKER'S RISE", 34.0113371, -118.3712345),
        ("ANNEX", 34.0113371, -118.3712345),
        ("ISLA PEÑOSA", 34.0654321, -118.4412345),
        (None, 33.9876543, -118.4298765),
        ("OUTPOST", 34.93, -118.02),
        ("MOBILE POST", None, None),
        ("RIVER PATROL", 34.05, math.nan),
    )


def _make_codebook() -> list[dict]:
    lines = [
        "Method codes, by number",
        "",
        " 0111 starts with a space, has a gun",
        "0100 Handgun shown",
        "0100 Handgun shown",
        "0100 Also: waved about",
        "0101\t WEAPON used",
        "0102 Work had begun",
        "0103",
        "0104 ",
        "0105   padded knife  ",
        "01-06 gun under a code that is no token",
        "0300 Shotgun",
        "9999 Never used, no weapon either",
    ]
    return [{"code_line": line} for line in lines]


def _make_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(10**10, 10**10 + 5_000), 1_500):
        changed_at = _random_time(rng) + rng.choice(
            [timedelta(), timedelta(days=30), timedelta(microseconds=250_000)]
        )
        delay = timedelta(
            days=rng.choice([0, 7, 7, 20]), seconds=rng.choice([-0.5, 0, 0.5, 1])
        )
        updates.append(
            {
                "update_id": update_id,
                "dr_no": _random_report_number(rng),
                "change_type": rng.choices(
                    ["STATUS", "WITHDRAW", "withdraw"], [80, 15, 5]
                )[0],
                "status": rng.choice(["IC", "IC", "CC", "AA", "AO", "ic", None]),
                "changed_at": changed_at if rng.random() < 0.97 else None,
                "published_at": changed_at + delay,
            }
        )
    return updates + rng.sample(updates, 100)


def _make_extract_lines(rng: random.Random) -> list[dict]:
    def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue().replace("\n", " ")

    def make_data_line(header: list[str]) -> str:
        incident = _random_incident(rng)
        if rng.random() < 0.1:
            incident[rng.choice(list(INCIDENT_COLUMNS))] = rng.choice(EDGE_CASE_NUMBERS)
        valid_line = format_csv_line(
            [incident.get(column_name(name), "a, b") for name in header],
            rng.choice([0, 0, csv.QUOTE_ALL]),
        )
        malformed_lines = [
            "",
            valid_line[: len(valid_line) // 2],
            valid_line + ",",
            '"' + valid_line,
            valid_line + '"x"',
            format_csv_line(header),
            " ",
        ]
        return valid_line if rng.random() < 0.85 else rng.choice(malformed_lines)

    standard_header = list(INCIDENT_HEADER)
    file_specs = [
        (standard_header, 150),
        (standard_header[::-1], 30),
        ([f"{name.lower()} " for name in standard_header], 30),
        ([name for name in standard_header if name != "Mocodes"], 30),
        (["Remarks", *standard_header, "status", ""], 30),
        (standard_header, 0),
    ]
    files = [
        [format_csv_line(header), *(make_data_line(header) for _ in range(row_count))]
        for header, row_count in file_specs
    ]
    files += [
        ['DR_NO,"AREA', "1,2"],
        ["", "1", "1,2"],
        ["Remarks", '"' + 'long ""quoted"", ' * 3_000 + '"'],
    ]
    rows = [
        {
            "file_name": f"refresh_{file_index}.csv",
            "line_no": 3 * line_index + file_index,
            "line_text": text,
        }
        for file_index, lines in enumerate(files)
        for line_index, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_postal_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_zip_code() -> str | None:
        typical_value = f"{rng.randrange(80):05d}"
        edge_case = rng.choice([None, "", "501", "00501 "])
        return rng.choices([typical_value, "00501", edge_case], [75, 17, 8])[0]

    def random_income() -> str | None:
        edge_cases = [
            None,
            "",
            "$",
            "---",
            "$250,000+",
            " $52,300.50 ",
            "1e3",
            "NaN",
            "5d",
            "-$1,000",
        ]
        return (
            f"${rng.randrange(20, 90) * 1_000:,}"
            if rng.random() < 0.8
            else rng.choice(edge_cases)
        )

    household_sizes = [2.0, 2.5, 3.1, 4.0, 2.0, 2.5, 3.1, None, 0.0, -0.0, -1.0]
    populations = [None, 0, 350, 800, 1_200, 2_000_000_000]
    census = [
        (
            random_zip_code(),
            rng.choice(populations),
            rng.choice([None, 35.5]),
            rng.choice(household_sizes),
        )
        for _ in range(150)
    ]
    return {
        "zip_census": make_records("zip_census", *census),
        "zip_income": make_records(
            "zip_income",
            *(
                (random_zip_code(), rng.choice([None, 'A, "B"']), random_income())
                for _ in range(150)
            ),
        ),
        "zip_centers": make_records(
            "zip_centers",
            *((random_zip_code(), *_random_position(rng)) for _ in range(300)),
        ),
    }
