from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgate import ConfigurationError, MonthEndWindow
from feedgate.functions import workdays
from tests.support import create_df, settings

DAYS = np.arange("1960-01-01", "2041-01-01", dtype="datetime64[D]")


def evaluate_for_all_days(spark, expression):
    days_df = create_df(spark, [(day,) for day in DAYS.tolist()], "day date")
    return [value for _, value in sorted(days_df.select("day", expression).collect())]


def reference_last_workdays(days):
    return np.busday_offset(
        (days.astype("datetime64[M]") + 1).astype("datetime64[D]") - 1,
        0,
        roll="backward",
    )


def test_window_excludes_weekend_after_last_workday_of_august_2023(spark):
    closing_day = workdays.last_workday(F.make_date(F.lit(2023), F.lit(8), F.lit(1)))
    weekend_day = workdays.next_weekend_day(closing_day)
    result = (
        spark.range(1)
        .select(closing_day, weekend_day, MonthEndWindow(5, 2).contains(weekend_day))
        .first()
    )
    assert tuple(result) == (date(2023, 8, 31), date(2023, 9, 2), False)


def test_calendar_functions_match_numpy(spark):
    weekend_days = np.busday_offset(DAYS, 0, roll="forward", weekmask="0000011")
    assert (
        evaluate_for_all_days(spark, workdays.last_workday("day"))
        == reference_last_workdays(DAYS).tolist()
    )
    assert (
        evaluate_for_all_days(spark, workdays.next_weekend_day("day"))
        == weekend_days.tolist()
    )
    assert (
        evaluate_for_all_days(spark, workdays.add_workdays("day", -7))
        == np.busday_offset(DAYS, -7, roll="backward").tolist()
    )


@pytest.mark.parametrize(("before", "after"), [(5, 2), (0, 0), (9, 10), (30, 30)])
def test_month_end_windows_match_numpy(spark, before, after):
    closing_days = np.unique(
        reference_last_workdays(np.arange(DAYS[0] - 90, DAYS[-1] + 90))
    )
    in_window = np.isin(
        DAYS, np.busday_offset(closing_days[:, None], np.arange(-before, after + 1))
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert (
            evaluate_for_all_days(spark, MonthEndWindow(before, after).contains("day"))
            == in_window.tolist()
        )


def test_window_spans_year_boundary(spark):
    window = MonthEndWindow()
    day = F.lit(date(2024, 1, 2))
    closing_day, days, contains_null = (
        spark.range(1)
        .select(
            window.closing_day(day),
            window.days(window.closing_day(day)),
            window.contains(F.lit(None).cast("date")),
        )
        .first()
    )
    assert (closing_day, days[0], days[-1], len(days), contains_null) == (
        date(2023, 12, 29),
        date(2023, 12, 22),
        date(2024, 1, 2),
        8,
        None,
    )


def test_negative_window_size_is_rejected():
    with pytest.raises(ConfigurationError):
        MonthEndWindow(before=-1)
