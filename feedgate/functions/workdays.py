"""Workday calculations for a Monday-to-Friday calendar that ignores holidays.

All functions use closed-form date arithmetic, so they need no calendar table join and are not
limited to a fixed range of years.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.errors import ConfigurationError
from feedgate.functions.columns import ColumnOrName, as_column

_FRIDAY, _SATURDAY = 4, 5
_REFERENCE_MONDAY = date(1970, 1, 5)


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= _SATURDAY


def next_weekend_day(day: ColumnOrName) -> Column:
    """Return the first Saturday or Sunday on or after ``day``."""
    return F.date_add(day, F.greatest(_SATURDAY - F.weekday(day), F.lit(0)))


def last_workday(day: ColumnOrName) -> Column:
    """Return the last workday of the month containing ``day``. For a year and month, use ``make_date`` first."""
    month_end = F.last_day(day)
    return F.date_sub(month_end, F.greatest(F.weekday(month_end) - _FRIDAY, F.lit(0)))


def workday_number(day: ColumnOrName) -> Column:
    """Return a sequential workday index. Weekend days share the index of the preceding Friday."""
    weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
    return (weeks * 5 + F.least(F.weekday(day), F.lit(_FRIDAY))).cast("int")


def add_workdays(day: ColumnOrName, num_days: Column | int) -> Column:
    """Return the date ``num_days`` workdays after ``day``, or before it if ``num_days`` is negative."""
    index = workday_number(day) + num_days
    return F.date_add(
        F.lit(_REFERENCE_MONDAY), (index + F.floor(index / 5) * 2).cast("int")
    )


@dataclass(frozen=True)
class MonthEndWindow:
    """An inclusive range from ``before`` workdays before a month's last workday to ``after`` workdays after it.

    The window extends into the next month. If consecutive windows overlap, a date is
    assigned to its own month.
    """

    before: int = 5
    after: int = 2

    def __post_init__(self) -> None:
        if self.before < 0 or self.after < 0:
            raise ConfigurationError(
                "A month-end window cannot have a negative number of workdays."
            )

    def closing_day(self, day: ColumnOrName) -> Column:
        """Return the last workday of the month whose window contains ``day``, or null if no window does."""
        day = as_column(day)
        index = workday_number(day)
        current_close = last_workday(day)
        previous_close = last_workday(F.add_months(day, -1))
        return (
            F.when(is_weekend(day), None)
            .when(workday_number(current_close) - index <= self.before, current_close)
            .when(index - workday_number(previous_close) <= self.after, previous_close)
        )

    def contains(self, day: ColumnOrName) -> Column:
        """Return whether ``day`` falls in any month's window, or null for null input."""
        return F.when(F.isnotnull(day), self.closing_day(day).isNotNull())

    def days(self, closing_day: ColumnOrName) -> Column:
        """Return an ascending array of the workdays in the window around ``closing_day``."""
        offsets = F.sequence(F.lit(-self.before), F.lit(self.after))
        return F.transform(offsets, lambda offset: add_workdays(closing_day, offset))
