"""Date and date range utilities. Jobs take their dates as arguments, so any run is reproducible."""

import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, greatest, least, lit, sequence, when

from credit_signals.errors import InvalidDateError

WINDOW_DAYS = 30


def parse_date(text: str) -> date:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        with suppress(ValueError):
            return date.fromisoformat(text)
    raise InvalidDateError(f"{text!r} is not a real date in YYYY-MM-DD form")


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise InvalidDateError(
                f"the first date {self.first} lies after the last date {self.last}"
            )

    @classmethod
    def trailing(cls, as_of: date, days: int = WINDOW_DAYS) -> Self:
        """Return the range covering ``as_of`` and the preceding ``days`` dates; a 30-day window spans 31 dates."""
        return cls(as_of - timedelta(days), as_of)

    def with_lookback(self, days: int) -> Self:
        """Extend the range back by ``days`` to cover the trailing window of each of its dates."""
        return type(self)(self.first - timedelta(days), self.last)

    def chunks(self, size: int) -> Iterator[Self]:
        """Split the range into consecutive ranges of at most ``size`` dates."""
        return (type(self)(dates[0], dates[-1]) for dates in batched(self, size))

    def contains(self, column: str) -> Column:
        """Return a predicate for ``column`` being in range, which allows pruning if it is a partition column."""
        return col(column).between(self.first, self.last)

    def as_array(self) -> Column:
        """Return all dates in the range as an array column."""
        return sequence(lit(self.first), lit(self.last))

    def windows_holding(self, column: str, days: int) -> Column:
        """Return the dates in this range whose trailing window of ``days`` contains the date in ``column``."""
        start = greatest(col(column), lit(self.first))
        stop = least(date_add(column, days), lit(self.last))
        return when(start <= stop, sequence(start, stop))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))
