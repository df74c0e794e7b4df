"""Helpers for business dates: a delivery's partition date, which may differ from its bar dates."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklake.functions import ColumnOrName, as_column

DateArgument = date | str

# Format of a job's date argument. Leading zeros are optional for the month and day.
_DATE_ARGUMENT_PATTERN = "([1-9][0-9]{3})-([0-9]{1,2})-([0-9]{1,2})"
_PARTITION_PATH_FORMAT = "year=%04d/month=%02d/day=%02d"


def parse_date(argument: DateArgument | None) -> date:
    """Parse a job's date argument. Raises `ValueError` if it is missing or malformed."""
    if isinstance(argument, date) and not isinstance(argument, datetime):
        return argument
    match = (
        re.fullmatch(_DATE_ARGUMENT_PATTERN, argument)
        if isinstance(argument, str)
        else None
    )
    if match is None:
        raise ValueError(f"expected a business date as YYYY-MM-DD, got {argument!r}")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{argument!r} is not a real date: {error}") from None


def date_range(first: DateArgument, last: DateArgument | None = None) -> list[date]:
    """Return the dates from `first` to `last` inclusive, or only `first` if `last` is omitted."""
    start = parse_date(first)
    end = start if last is None else parse_date(last)
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def partition_path(day: date) -> str:
    """Return the partition path for a business date, relative to the table root."""
    return _PARTITION_PATH_FORMAT % (day.year, day.month, day.day)


def month_folder(day: date) -> str:
    """Return the month-level partition path for a business date."""
    return partition_path(day).rpartition("/")[0]


def parse_date_column(argument: ColumnOrName) -> Column:
    """Parse a column like `parse_date`, but return null for invalid values instead of raising."""
    argument = as_column(argument)
    return F.when(
        argument.rlike(rf"\A{_DATE_ARGUMENT_PATTERN}\z"), argument.try_cast("date")
    )


def partition_path_column(day: ColumnOrName) -> Column:
    """Build the `partition_path` for a date column."""
    path = F.format_string(
        _PARTITION_PATH_FORMAT, F.year(day), F.month(day), F.day(day)
    )
    return F.when(F.isnotnull(day), path)


def date_partition_values(day: ColumnOrName) -> dict[str, Column]:
    """Split a date into zero-padded `year`, `month` and `day` partition values."""
    date_str = as_column(day).cast("string")
    return {
        "year": date_str.substr(1, 4),
        "month": date_str.substr(6, 2),
        "day": date_str.substr(9, 2),
    }


def business_date() -> Column:
    """Build the business date from the `year`, `month` and `day` partition columns."""
    return F.make_date("year", "month", "day")


def table_relative_path(path: ColumnOrName) -> Column:
    """Return the path from its last `year=` directory onward, ignoring parent directory names."""
    return F.concat(F.lit("year="), _path_after_year_prefix(path))


def partition_values_from_path(path: ColumnOrName) -> dict[str, Column]:
    """Extract the `year`, `month` and `day` partition values from a file path."""
    # Spark evaluates this for every row, so all three values share one search of the path.
    partition = _path_after_year_prefix(path).substr(1, len("yyyy/month=MM/day=dd"))
    return {
        "year": partition.substr(1, 4),
        "month": partition.substr(12, 2),
        "day": partition.substr(19, 2),
    }


def _path_after_year_prefix(path: ColumnOrName) -> Column:
    return F.substring_index(F.concat(F.lit("/"), path), "/year=", -1)
