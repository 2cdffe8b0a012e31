"""Calendar helpers for joining date attributes, sorting day columns and grouping them by week."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from demandflow.functions.days import (
    DAY_COLUMN_PATTERN,
    N_DAY_LABELS,
    parse_day_number,
    day_of,
)
from demandflow.functions.text import matches
from demandflow.placement import hint_broadcast_if_small

CalendarIndex = Mapping[str, Row]


class WeekSpan(NamedTuple):
    """An inclusive index range of adjacent days in one week. ``week`` is None for days missing from the calendar."""

    week: int | None
    first: int
    last: int


def join_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join the calendar on ``variable == d``, without validating the join key. Unmatched rows get nulls."""
    return sales.join(
        hint_broadcast_if_small(calendar), col("variable") == col("d"), "left"
    )


def build_calendar_index(
    calendar: DataFrame, last_day_number: int = 0
) -> CalendarIndex:
    """Build a date and week lookup for the days allowed in a feed or in a wide table ending at ``last_day_number``.

    Raises ``ValueError`` if the calendar has duplicate rows for any of these days.
    """
    n_days = max(last_day_number, N_DAY_LABELS)
    days = calendar.where(
        matches(col("d"), DAY_COLUMN_PATTERN) & (parse_day_number("d") <= n_days)
    )
    # Collecting n_days + 1 rows is enough: more rows than days guarantees a duplicate.
    rows = days.select("d", "date", "wm_yr_wk").take(n_days + 1)
    index = {row.d: row for row in rows}
    if len(index) < len(rows):
        raise ValueError("The calendar has more than one row for a day")
    return index


def sort_days_by_date(days: Iterable[str], index: CalendarIndex) -> list[str]:
    """Sort day labels by date, then by day number. Days missing from the calendar sort first."""
    dates = {day: row.date for day, row in index.items()}
    return sorted(days, key=lambda day: (dates.get(day) or date.min, day_of(day)))


def split_into_week_spans(days: Sequence[str], index: CalendarIndex) -> list[WeekSpan]:
    """Group adjacent days that belong to the same week into spans."""
    weeks = [index[day].wm_yr_wk if day in index else None for day in days]
    runs = (
        list(positions)
        for _, positions in groupby(range(len(days)), key=weeks.__getitem__)
    )
    return [
        WeekSpan(weeks[positions[0]], positions[0], positions[-1]) for positions in runs
    ]
