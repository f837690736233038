"""Outlier-resistant numeric bounds, computed by iterative sigma clipping."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import NUMERIC_COLUMNS, unpivot_contacts
from feedgate.functions.columns import with_column_no_inline
from feedgate.functions.values import as_finite_double
from feedgate.operators.skew import salted_join
from feedgate.profiling.exact import COLUMN_GROUP_KEYS
from feedgate.workspace import materialize

_RESULT_COLUMNS = (
    "value_count",
    "kept_count",
    "rounds",
    "lower_bound",
    "upper_bound",
    "kept_mean",
)
# Squaring a very large or very small double overflows or underflows. Sums are therefore computed at
# three scales, keyed by the maximum magnitude each supports, and each group uses the first that fits.
_SCALE_FACTORS = {"1e-130": 2.0**600, "1e130": 1.0, "double('inf')": 2.0**-600}
# Bounds are inclusive; this tolerance stops rounding error from dropping a value exactly on a bound.
_TOLERANCE = 1e-12


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    num_stddevs: float = 4.0,
    max_iterations: int = 20,
) -> DataFrame:
    """Iteratively drop each ``number`` more than ``num_stddevs`` standard deviations from its group's mean.

    Runs until convergence or ``max_iterations``. Values are pre-aggregated into counts, and each
    iteration is one aggregation over those counts. A group's retained values always form an
    interval, so the bounds ``low`` and ``high`` fully describe its state.
    """
    sigma_threshold = num_stddevs * (1 + _TOLERANCE)
    value_counts_df = materialize(
        df.filter("number IS NOT NULL")
        .groupBy(*keys, "number")
        .agg(F.expr("count(*) AS weight"))
    )
    # Centring on the median avoids catastrophic cancellation in the one-pass variance.
    initial_stats_df = df.groupBy(*keys).agg(
        F.expr("count(number) AS value_count"),
        F.expr("percentile_approx(number, 0.5, 100) AS centre"),
    )
    initial_stats_df = materialize(initial_stats_df.filter("value_count > 0"))
    state_df = initial_stats_df.selectExpr(
        "*", "double('-inf') AS low", "double('inf') AS high"
    )
    finished_dfs = []
    for iteration in range(max_iterations + 1):
        observation = Observation()
        stats_df = _compute_clipping_stats(
            value_counts_df, state_df, keys, sigma_threshold
        ).selectExpr(
            "*",
            f"{iteration} AS rounds",
            f"{iteration} < {max_iterations} AND (lower_bound < low OR upper_bound > high) AS drops",
        )
        stats_df = materialize(
            stats_df.observe(observation, F.count_if("drops").alias("groups"))
        )
        finished_dfs.append(stats_df.filter("NOT drops"))
        if not observation.get["groups"]:
            break
        state_df = stats_df.filter("drops").selectExpr(
            *keys,
            "value_count",
            "centre",
            "greatest(low, lower_bound) AS low",
            "least(high, upper_bound) AS high",
        )
    return reduce(DataFrame.union, finished_dfs).select(*keys, *_RESULT_COLUMNS)


def _compute_clipping_stats(
    value_counts_df: DataFrame,
    state_df: DataFrame,
    keys: Sequence[str],
    sigma_threshold: float,
) -> DataFrame:
    """Compute statistics for the values within each group's bounds, and derive the next ``low`` and ``high``."""
    moments_sql = " ".join(
        f"""WHEN max(abs(number)) <= {max_magnitude} THEN struct(
            {scale}D AS unit,
            sum(weight * (number * {scale}D - centre * {scale}D)) / sum(weight) AS shift,
            sum(weight * pow(number * {scale}D - centre * {scale}D, 2)) / sum(weight) AS square)"""
        for max_magnitude, scale in _SCALE_FACTORS.items()
    )
    inliers_df = salted_join(value_counts_df, state_df, keys, ["number"]).filter(
        "number BETWEEN low AND high"
    )
    stats_df = inliers_df.groupBy(*keys, "value_count", "centre").agg(
        F.expr("sum(weight) AS kept_count"),
        F.expr("min(number) AS lower_bound"),
        F.expr("max(number) AS upper_bound"),
        F.expr(f"CASE {moments_sql} END AS moments"),
    )
    mean_sql = "(centre * moments.unit + moments.shift)"
    margin_sql = f"{sigma_threshold}D * sqrt(greatest(moments.square - pow(moments.shift, 2), 0))"
    return stats_df.selectExpr(
        "* EXCEPT (moments)",
        f"{mean_sql} / moments.unit AS kept_mean",
        f"({mean_sql} - {margin_sql}) / moments.unit AS low",
        f"({mean_sql} + {margin_sql}) / moments.unit AS high",
    )


def clipped_numeric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped age and balance bounds per dataset."""
    values_df = unpivot_contacts(spark, data_dir, NUMERIC_COLUMNS)
    return clip_outliers(
        with_column_no_inline(values_df, "number", as_finite_double("value")),
        COLUMN_GROUP_KEYS,
    )
