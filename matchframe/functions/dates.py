"""Date, season and timestamp helpers, all independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPTEMBER = 9
OCTOBER = 10
_SECONDS_PER_DAY = 86_400


def parse_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for invalid dates and other formats."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def is_season_code(season: Column) -> Column:
    """Return true for an eight-digit season code such as ``20232024``, and false for labels like ``unknown``."""
    return season.rlike(r"\A[0-9]{8}\z")


def season_of(day: Column, first_month: int = OCTOBER) -> Column:
    """Return the season code for a date, with seasons starting on the first day of ``first_month``."""
    start_year = F.year(day) - (F.month(day) < first_month).cast("int")
    return F.concat(start_year.cast("string"), (start_year + 1).cast("string"))


def default_season_bounds(season: Column) -> tuple[Column, Column]:
    """Return a season's default start and end dates: 1 October of its first year and 30 June of the next."""
    start_year = F.substring(season, 1, 4).try_cast("int")
    return F.make_date(start_year, F.lit(OCTOBER), F.lit(1)), F.make_date(
        start_year + 1, F.lit(6), F.lit(30)
    )


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def to_utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def exact_stamp(moment: Column) -> Column:
    """Format a timestamp in UTC like ``20250221_060000``, appending fractional seconds if nonzero."""
    utc_timestamp = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.unix_micros(
        moment
    ) * F.expr("interval 1 microsecond")
    return F.translate(utc_timestamp.cast("string"), " -:", "_")


def format_file_timestamp(moment: Column) -> Column:
    """Format a timestamp in UTC like ``20250221_060000``, truncated to seconds."""
    return F.substring_index(exact_stamp(moment), ".", 1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def format_folder_timestamp(moment: datetime) -> str:
    """Format a Python datetime like :func:`exact_stamp`. The resulting strings sort chronologically."""
    return as_utc(moment).strftime("%Y%m%d_%H%M%S.%f").rstrip("0").rstrip(".")


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are interpreted as UTC, not the system time zone."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp")
