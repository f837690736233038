"""Column expressions built from native Spark functions, with no Python UDFs."""

from feedgate.functions.paths import copy_name, feed_name, file_name
from feedgate.functions.values import as_date, as_double, as_int
from feedgate.functions.workdays import (
    MonthEndWindow,
    add_workdays,
    is_weekend,
    last_workday,
    next_weekend_day,
)

__all__ = [
    "MonthEndWindow",
    "add_workdays",
    "as_date",
    "as_double",
    "as_int",
    "copy_name",
    "feed_name",
    "file_name",
    "is_weekend",
    "last_workday",
    "next_weekend_day",
]
