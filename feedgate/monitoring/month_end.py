"""Business calendar reports: due dates, weekends and month-end windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import read_contacts
from feedgate.functions import workdays
from feedgate.functions.workdays import MonthEndWindow
from feedgate.monitoring.daily import with_arrival_date
from feedgate.sources.tables import read_table
from feedgate.workspace import materialize


def compute_window_completeness(
    df: DataFrame, window: MonthEndWindow = MonthEndWindow()
) -> DataFrame:
    """Count the days with data and list the missing days for each dataset and month-end window.

    Only months whose entire window falls within the overall arrival date range are reported. Each
    dataset's daily counts are collected into a map, bounded by the number of days, which avoids a join.
    """
    daily_counts = materialize(
        with_arrival_date(df).groupBy("dataset_name", "landed_on").count()
    )
    date_range = daily_counts.select(
        F.expr("struct(min(landed_on) AS first, max(landed_on) AS last)")
    ).scalar()
    counts_by_dataset = (
        daily_counts.groupBy("dataset_name")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(landed_on, count))) AS rows_on"
            )
        )
        .withColumn("span", date_range)
    )
    months_sql = "explode(sequence(trunc(span.first, 'month'), trunc(span.last, 'month'), INTERVAL 1 MONTH)) AS month"
    return (
        counts_by_dataset.selectExpr("*", months_sql)
        .withColumn("closing_day", workdays.last_workday("month"))
        .withColumn("days", window.days("closing_day"))
        .filter("array_min(days) >= span.first AND array_max(days) <= span.last")
        .selectExpr(
            "dataset_name",
            "closing_day",
            "size(array_intersect(days, map_keys(rows_on))) AS days_delivered",
            "array_except(days, map_keys(rows_on)) AS missing_days",
            "aggregate(days, 0L, (total, day) -> total + coalesce(try_element_at(rows_on, day), 0)) AS row_count",
        )
    )


def month_end_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month-end workdays on which each dataset delivered no rows."""
    return compute_window_completeness(read_contacts(spark, data_dir))


def last_workday_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last workday of each account's opening month and the number of days from opening to that date."""
    accounts = read_table(spark, data_dir, "accounts")
    with_last_workday = accounts.select(
        "account_id",
        "opened_on",
        workdays.last_workday("opened_on").alias("last_workday"),
    )
    return with_last_workday.withColumn(
        "days_to_close", F.datediff("last_workday", "opened_on")
    )


def next_weekend_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contacts updated on a weekend, and roll each date forward to the first weekend day."""
    update_dates = read_contacts(spark, data_dir).selectExpr(
        "row_id", "date(updated_at) AS updated_on"
    )
    return update_dates.withColumns(
        {
            "is_weekend": workdays.is_weekend("updated_on"),
            "next_weekend_day": workdays.next_weekend_day("updated_on"),
        }
    )


def month_end_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts opened in a month-end window, with the window's closing day and the workday offset from it."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.withColumn(
        "closing_day", MonthEndWindow().closing_day("opened_on")
    ).select(
        "account_id",
        F.expr("if(opened_on IS NULL, NULL, closing_day IS NOT NULL) AS in_window"),
        "closing_day",
        (
            workdays.workday_number("opened_on")
            - workdays.workday_number("closing_day")
        ).alias("workday_offset"),
    )
