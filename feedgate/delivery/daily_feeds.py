"""Resumable backfill that writes one feed per arrival date."""

import json
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.functions.columns import quoted
from feedgate.functions.paths import date_stamp
from feedgate.sinks.folders import read_feeds, write_feeds
from feedgate.sinks.ledger import Ledger

_ONE_DAY = timedelta(days=1)


class DailyFeeds:
    """Manage the ``<feed_prefix>_YYYYMMDD.csv`` directories in ``destination`` and a ledger of committed feeds.

    A feed is committed once it is recorded in the ledger, and is never rewritten. Uncommitted output
    from an interrupted run is overwritten. The column named by ``day`` must not contain nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        feed_prefix: str,
        columns: Sequence[str],
        day: str = "landed_at",
    ):
        self.spark, self.destination = spark, destination
        self.feed = feed_prefix
        self.columns = list(columns)
        self.day = day
        self._ledger = Ledger(spark, destination, feed_prefix)

    def finished(self) -> dict[str, int]:
        """Return a mapping from each committed feed's name to the number of the run that committed it."""
        return {
            name: entry["run_no"]
            for entry in self._ledger.entries()
            for name in entry["feeds"]
        }

    def deliver(self, df: DataFrame, before: date | None = None) -> list[str]:
        """Write and commit the feeds for all pending dates, and return their names.

        If rows are still arriving, pass today's date as ``before`` to exclude the incomplete day.
        """
        if before is not None:
            df = df.filter(F.col(quoted(self.day)) < self._midnight(df, before))
        feed_names = self.write_unfinished(df)
        self._ledger.append(feeds=feed_names)
        return feed_names

    def write_unfinished(self, df: DataFrame) -> list[str]:
        """Write the feeds for all pending dates in a single pass, without committing them to the ledger."""
        prefix, suffix = f"{self.feed}_", ".csv"
        committed_days = {
            date.fromisoformat(name.removeprefix(prefix).removesuffix(suffix))
            for name in self.finished()
        }
        # Compare the raw column with the bounds of each committed date range so predicate pushdown can skip them.
        time_col = F.col(quoted(self.day))
        range_starts = sorted(
            day for day in committed_days if day - _ONE_DAY not in committed_days
        )
        range_ends = sorted(
            day + _ONE_DAY
            for day in committed_days
            if day + _ONE_DAY not in committed_days
        )
        pending_filters = [
            (time_col < self._midnight(df, start))
            | (time_col >= self._midnight(df, end))
            for start, end in zip(range_starts, range_ends)
        ]
        df = df.filter(_all_of(pending_filters))
        feed_name_col = F.concat(
            F.lit(prefix), date_stamp(quoted(self.day)), F.lit(suffix)
        )
        return write_feeds(
            df, feed_name_col, self.destination, replace=True, columns=self.columns
        )

    def control_totals(self, schema: str | StructType, key: str) -> DataFrame:
        """Return each stored feed's row count, distinct count, min and max of ``key``, and committing run number.

        ``finished_by_run`` is null for an uncommitted feed left by an interrupted run.
        """
        run_no_by_feed = F.from_json(
            F.lit(json.dumps(self.finished())), "map<string, int>"
        )
        totals_df = (
            read_feeds(self.spark, self.destination, schema)
            .groupBy("feed_name")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(quoted(key)).alias("distinct_rows"),
                F.min(quoted(key)).alias(f"min_{key}"),
                F.max(quoted(key)).alias(f"max_{key}"),
            )
        )
        return totals_df.withColumn(
            "finished_by_run", F.try_element_at(run_no_by_feed, "feed_name")
        )

    def _midnight(self, df: DataFrame, day: date) -> Column:
        return F.lit(day).cast(df.schema[self.day].dataType)


def _all_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with AND as a balanced tree.

    A linear chain covering years of weekly date ranges would overflow the query planner's stack.
    """
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(True)
    return _all_of(conditions[::2]) & _all_of(conditions[1::2])
