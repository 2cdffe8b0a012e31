"""Helpers for day labels, retail weeks, and UTC timestamps independent of the session time zone."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    next_day,
    pmod,
    replace,
    substr,
    unix_micros,
    unix_seconds,
)

from demandflow.functions.text import matches

# Day columns in a wide table can have any day number. Day labels in feeds and files are capped, because the number
# of distinct labels bounds the size of the day lists built from their rows.
DAY_COLUMN_PATTERN = "d_[1-9][0-9]*"
DAY_LABEL_PATTERN = "d_[1-9][0-9]{0,3}"
N_DAY_LABELS = 9_999

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def day_of(label: str) -> int:
    """Parse the day number from a day label."""
    return int(label[2:])


def get_day_columns(sales: DataFrame) -> list[str]:
    """Return the day columns of a wide sales table, lowercased and sorted by day number."""
    return filter_day_columns(sales.columns)


def filter_day_columns(names: Iterable[str]) -> list[str]:
    """Return the names matching the day column pattern (case-insensitive), lowercased and sorted by day number."""
    return sorted(
        (
            name
            for name in map(str.lower, names)
            if re.fullmatch(DAY_COLUMN_PATTERN, name)
        ),
        key=day_of,
    )


def get_last_day(sales: DataFrame) -> int:
    """Return the highest day number in a wide sales table."""
    return day_of(get_day_columns(sales)[-1])


def is_day_label(label: Column) -> Column:
    """Check whether ``label`` is a valid day label: ``d_7`` is; ``D_7``, ``d_07`` and ``d_0`` are not."""
    return matches(label, DAY_LABEL_PATTERN)


def parse_day_number(label: Column | str) -> Column:
    """Parse the day number from a column of valid day labels."""
    return substr(label, lit(3)).try_cast("int")


def week_start(date: Column | str) -> Column:
    """Return the Saturday on or before ``date``. Retail weeks run from Saturday to Friday."""
    return next_day(date_sub(date, 7), "Sat")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of the timestamp ``instant``."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_stamp(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyyMMddHHmmss`` in UTC. Avoids ``date_format``, which uses the session time zone."""
    date = replace(utc_date(instant).cast("string"), lit("-"))
    second_of_day = pmod(unix_seconds(instant), lit(_SECONDS_PER_DAY))
    time_parts = [
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    ]
    return concat(date, format_string("%02d%02d%02d", *time_parts))
