"""Forecast the daily row count of each dataset.

The forecast is a per-dataset level multiplied by a seasonal factor shared by all datasets. Rows arrive
in whole batches, so a single dataset's history is too sparse to estimate seasonality from.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import read_contacts
from feedgate.monitoring.daily import with_arrival_date
from feedgate.workspace import materialize

# Search grid for the busy period around month end: candidate start days in one month
# (32 means none) and candidate end days in the next (0 means none).
_BUSY_START_DAYS_SQL = "sequence(20, 32)"
_BUSY_END_DAYS_SQL = "sequence(0, 7)"
# Sum of squares that four day types and the busy-period search would explain on pure noise, in units of variance.
_NOISE_FIT_THRESHOLD = 9
_DAY_TYPE_SQL = "2 * int(weekday(landed_on) >= 5) + int(day(landed_on) >= busy_from OR day(landed_on) <= busy_until)"


def forecast_volumes(
    df: DataFrame, training_period: tuple[date, date], horizon: tuple[date, date]
) -> DataFrame:
    """Return actual and expected row counts per day of ``horizon`` for each dataset with rows in ``training_period``.

    Both date ranges are inclusive. The input is aggregated once by dataset and day, and all later steps
    use those counts.
    """
    dated_df = with_arrival_date(df).filter(
        f"{_period_filter_sql(training_period)} OR {_period_filter_sql(horizon)}"
    )
    volumes = materialize(
        dated_df.groupBy("dataset_name", "landed_on").agg(F.expr("count(*) AS volume"))
    )
    training_volumes = volumes.filter(_period_filter_sql(training_period))
    seasonality = _fit_seasonality(training_volumes, training_period).scalar()
    levels = _fit_levels(training_volumes, training_period).withColumn(
        "calendar", seasonality
    )
    forecast_days = levels.selectExpr(
        "dataset_name",
        "level",
        "calendar.*",
        f"explode({_date_sequence_sql(horizon)}) AS landed_on",
    )
    return forecast_days.join(
        volumes, ["dataset_name", "landed_on"], "left"
    ).selectExpr(
        "dataset_name",
        "landed_on",
        "coalesce(volume, 0) AS actual_rows",
        f"round(level * coalesce(try_element_at(factors, {_DAY_TYPE_SQL}), 1), 6) AS expected_rows",
    )


def _fit_levels(volumes: DataFrame, training_period: tuple[date, date]) -> DataFrame:
    """Estimate each dataset's mean daily volume, shrunk toward the global mean as far as noise explains the spread."""
    n_days = _count_days(training_period)
    means = volumes.groupBy("dataset_name").agg(
        F.expr(f"sum(volume) / {n_days} AS mean"),
        F.expr(
            f"(sum(pow(volume, 2)) / {n_days} - pow(sum(volume) / {n_days}, 2)) / {n_days} AS noise"
        ),
    )
    signal_weight_sql = "greatest(1 - try_divide(avg(noise), var_pop(mean)), 0)"
    global_stats = means.select(
        F.expr(f"struct(avg(mean) AS mean, {signal_weight_sql} AS trust)")
    ).scalar()
    return means.withColumn("common", global_stats).selectExpr(
        "dataset_name", "common.mean + common.trust * (mean - common.mean) AS level"
    )


def _fit_seasonality(
    volumes: DataFrame, training_period: tuple[date, date]
) -> DataFrame:
    """Return one row with the busy period that best fits the daily totals and a seasonal factor per day type.

    The factors shrink toward 1 to the extent that noise could explain the fit, so on sparse data the
    forecast falls back to each dataset's level.
    """
    date_spine = volumes.sparkSession.sql(
        f"SELECT explode({_date_sequence_sql(training_period)}) AS landed_on, 0L AS volume"
    )
    day_type_stats = (
        date_spine.union(volumes.select("landed_on", "volume"))
        .groupBy("landed_on")
        .agg(F.expr("double(sum(volume)) AS total"))
        .selectExpr("*", f"explode({_BUSY_START_DAYS_SQL}) AS busy_from")
        .selectExpr("*", f"explode({_BUSY_END_DAYS_SQL}) AS busy_until")
        .groupBy("busy_from", "busy_until", F.expr(f"{_DAY_TYPE_SQL} AS kind"))
        .agg(
            F.expr("count(*) AS days"),
            F.expr("sum(total) AS total"),
            F.expr("sum(total * total) AS squares"),
        )
    )
    n_days = _count_days(training_period)
    candidate_periods = day_type_stats.groupBy("busy_from", "busy_until").agg(
        F.expr(f"sum(total) / {n_days} AS mean"),
        F.expr(
            f"round(sum(total * total / days) - pow(sum(total), 2) / {n_days}, 3) AS explained"
        ),
        # Average the per-day-type variances so that one huge batch on a rare day type is not mistaken for seasonality.
        F.expr(
            "avg((squares - total * total / days) / greatest(days - 1, 1)) AS noise"
        ),
        F.expr("map_from_entries(collect_list(struct(kind, total / days))) AS means"),
    )
    signal_weight_sql = (
        f"greatest(1 - {_NOISE_FIT_THRESHOLD} * try_divide(noise, explained), 0)"
    )
    factors_sql = f"transform_values(means, (kind, own) -> 1 + {signal_weight_sql} * (try_divide(own, mean) - 1)) AS factors"
    return candidate_periods.agg(
        F.expr(
            f"max_by(struct(busy_from, busy_until, {factors_sql}), struct(explained, busy_from, -busy_until))"
        )
    )


def _period_filter_sql(period: tuple[date, date]) -> str:
    return f"landed_on BETWEEN DATE '{period[0]}' AND DATE '{period[1]}'"


def _date_sequence_sql(period: tuple[date, date]) -> str:
    return f"sequence(DATE '{period[0]}', DATE '{period[1]}')"


def _count_days(period: tuple[date, date]) -> int:
    return (period[1] - period[0]).days + 1


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual row counts for August 2023, training on March through July."""
    training_period = (date(2023, 3, 1), date(2023, 7, 31))
    horizon = (date(2023, 8, 1), date(2023, 8, 31))
    return forecast_volumes(read_contacts(spark, data_dir), training_period, horizon)
