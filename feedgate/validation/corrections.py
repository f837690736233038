"""Track quarantined contacts until their sender delivers a valid row for the same account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.contacts import ROW_SUITE
from feedgate.operators.evaluate import is_invalid
from feedgate.operators.sequence import running_min
from feedgate.operators.skew import salted_join
from feedgate.plans.suite import Suite
from feedgate.sinks.keyed_table import KeyedTable
from feedgate.storage import join_path
from feedgate.workspace import materialize, scratch_tables

_KEY_COLUMNS = ["dataset_name", "account_no"]
_ROW_COLUMNS = ["row_id", *_KEY_COLUMNS, "landed_at"]
_ROW_SCHEMA = (
    "row_id bigint, dataset_name string, account_no string, landed_at timestamp_ntz"
)
_HAS_KEY = "account_no != ''"


class TrackedQuarantine:
    """Tracks invalid rows across loads, each with its correction: the first later valid row with the same key.

    Loads are idempotent and order-independent, so the result equals a single full load. Each load
    re-matches only the keys it contains and upserts only the rows that change.
    """

    def __init__(self, spark: SparkSession, folder: str, suite: Suite = ROW_SUITE):
        self._spark, self._suite = spark, suite
        self._valid = KeyedTable(
            spark, join_path(folder, "valid"), _ROW_SCHEMA, ["row_id"]
        )
        schema = f"{_ROW_SCHEMA}, correction_row_id bigint, wait_seconds bigint"
        self._quarantine = KeyedTable(
            spark, join_path(folder, "quarantine"), schema, ["row_id"]
        )

    def load(self, contacts_df: DataFrame) -> None:
        with scratch_tables(self._spark):
            batch_df = materialize(
                contacts_df.select(
                    *_ROW_COLUMNS, is_invalid(contacts_df, self._suite).alias("invalid")
                )
            )
            batch_valid_df = batch_df.filter(f"NOT invalid AND {_HAS_KEY}")
            self._valid.upsert(
                batch_valid_df.join(self._valid.read(), "row_id", "left_anti")
            )

            existing_df = self._quarantine.read()
            batch_keys_df = materialize(
                batch_df.filter(_HAS_KEY).select(*_KEY_COLUMNS).distinct()
            )
            new_invalid_df = (
                batch_df.filter("invalid")
                .join(existing_df, "row_id", "left_anti")
                .select(*_ROW_COLUMNS)
            )
            affected_df = salted_join(
                existing_df.select(*_ROW_COLUMNS),
                batch_keys_df,
                _KEY_COLUMNS,
                ["row_id"],
                "left_semi",
            )
            pending_df = materialize(affected_df.unionByName(new_invalid_df))
            pending_keys_df = materialize(
                pending_df.filter(_HAS_KEY).select(*_KEY_COLUMNS).distinct()
            )
            valid_df = salted_join(
                self._valid.read(),
                pending_keys_df,
                _KEY_COLUMNS,
                ["row_id"],
                "left_semi",
            )
            keyless_df = pending_df.filter(f"({_HAS_KEY}) IS NOT TRUE")
            updates_df = _with_corrections(
                pending_df.filter(_HAS_KEY), valid_df
            ).unionByName(keyless_df, allowMissingColumns=True)
            self._quarantine.upsert(
                updates_df.select(*existing_df.columns).subtract(existing_df)
            )

    def read(self) -> DataFrame:
        """Return each quarantined row with its ``status`` (keyless, corrected or open) and whole seconds to correction."""
        status_expr = f"""CASE WHEN ({_HAS_KEY}) IS NOT TRUE THEN 'keyless'
            WHEN correction_row_id IS NULL THEN 'open' ELSE 'corrected' END AS status"""
        return self._quarantine.read().selectExpr(
            "row_id", *_KEY_COLUMNS, status_expr, "correction_row_id", "wait_seconds"
        )


def _with_corrections(invalid_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """As-of join each invalid row to the next valid row for its key, using a running minimum in reverse time order."""
    combined_df = invalid_df.withColumn("is_valid", F.lit(False)).unionByName(
        valid_df.withColumn("is_valid", F.lit(True))
    )
    # Sort invalid rows first on ties, so a valid row with the same timestamp does not count as a correction.
    sort_order = [F.desc("landed_at"), "is_valid", "row_id"]
    with_next_valid_df = running_min(
        combined_df,
        _KEY_COLUMNS,
        sort_order,
        F.expr("if(is_valid, struct(landed_at, row_id), NULL)"),
        "next",
    )
    return with_next_valid_df.filter("NOT is_valid").selectExpr(
        *_ROW_COLUMNS,
        "next.row_id AS correction_row_id",
        "bigint(next.landed_at - landed_at) AS wait_seconds",
    )
