"""Report times, which arrive as text like ``03/04/2015 01:30:00 PM`` and have no time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    day,
    expr,
    floor,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    nullif,
    regexp_extract,
    second,
    substring,
    try_make_timestamp_ntz,
    when,
)

from beatledger.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# The format MM/dd/yyyy hh:mm:ss a as a pattern that also knows the calendar, so one match decides validity.
_NON_LEAP_DAY_PATTERN = (
    "(?:(?:0[1-9]|1[0-2])/(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])/(?:29|30)"
    "|(?:0[13578]|1[02])/31)/(?!0000)[0-9]{4}"
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY_PATTERN = (
    f"02/29/(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)"
)
_TIME_OF_DAY_PATTERN = "(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
_TIMESTAMP_PATTERN = (
    rf"\A(?:{_NON_LEAP_DAY_PATTERN}|{_LEAP_DAY_PATTERN}) {_TIME_OF_DAY_PATTERN}\z"
)


def is_valid_date(text: ColumnOrName = "date_rptd") -> Column:
    """True for a zero-padded time on a real day; null for null."""
    return as_column(text).rlike(_TIMESTAMP_PATTERN)


def _substring_as_int(text: ColumnOrName, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def _parse_year_unchecked(text: ColumnOrName) -> Column:
    return _substring_as_int(text, 7, 4)


def _parse_date_unchecked(text: ColumnOrName) -> Column:
    parts = substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    return concat_ws("-", *parts).try_cast("date")


def _parse_timestamp_unchecked(text: ColumnOrName) -> Column:
    afternoon = when(substring(text, 21, 1).isin("P", "p"), 12).otherwise(0)
    return try_make_timestamp_ntz(
        _parse_year_unchecked(text),
        _substring_as_int(text, 1, 2),
        _substring_as_int(text, 4, 2),
        _substring_as_int(text, 12, 2) % 12 + afternoon,
        _substring_as_int(text, 15, 2),
        _substring_as_int(text, 18, 2),
    )


def parse_report_time(text: ColumnOrName = "date_rptd") -> Column:
    """The time of a valid date as ``timestamp_ntz``, else null."""
    return when(is_valid_date(text), _parse_timestamp_unchecked(text))


def report_year(text: ColumnOrName = "date_rptd") -> Column:
    """The year of a valid date, else null."""
    return when(is_valid_date(text), _parse_year_unchecked(text))


def format_report_time(time: ColumnOrName) -> Column:
    """A date or timestamp spelled as a report time. ``date_format`` would shift hours that a zone skips."""
    time = as_column(time).cast("timestamp_ntz")
    half = when(hour(time) < 12, "AM").otherwise("PM")
    clock = (hour(time) + 11) % 12 + 1, minute(time), second(time), half
    text = format_string(
        "%02d/%02d/%04d %02d:%02d:%02d %s", month(time), day(time), F.year(time), *clock
    )
    return when(time.isNotNull(), text)


def year_from_text(text: ColumnOrName = "date_rptd") -> Column:
    """The third slash-separated field before the first space, whether or not the date is real."""
    year = regexp_extract(text, r"\A[^/ ]*/[^/ ]*/([+-]?[0-9]+)(?:[/ ]|\z)", 1)
    return nullif(year, lit("")).try_cast("int")


def filter_and_parse_dates(incidents: DataFrame) -> DataFrame:
    """The rows with a valid date, plus ``reported_at``, ``report_date`` and ``report_year``.

    Each is cut from the text on its own, so a job pays only for the ones it uses.
    """
    return incidents.filter(is_valid_date()).withColumns(
        {
            "reported_at": _parse_timestamp_unchecked("date_rptd"),
            "report_date": _parse_date_unchecked("date_rptd"),
            "report_year": _parse_year_unchecked("date_rptd"),
        }
    )


def days_interval(count: int) -> Column:
    """An interval of so many 24-hour days."""
    return make_dt_interval(lit(count))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The exact seconds from one ``timestamp_ntz`` to another, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The seconds from one ``timestamp_ntz`` to another, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def epoch_seconds(time: ColumnOrName = "reported_at") -> Column:
    """A whole-second ``timestamp_ntz`` as seconds since 1970."""
    return (as_column(time) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )
