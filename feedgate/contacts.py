"""Column definitions, validation suites and readers for the contacts table, shared by the built-in jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans.checks import MinRows, ValueCheck
from feedgate.plans.rules import MANDATORY_VALUES, NUMERIC_VALUES
from feedgate.plans.suite import Suite
from feedgate.sources.tables import read_table

TEXT_COLUMNS = ("account_no", "name", "age", "address", "balance", "joined_on")
NUMERIC_COLUMNS = ("age", "balance")
BATCH_KEYS = ("dataset_name", "batch_id")

# A row is valid if it has a name and its age parses as a number.
NAME_REQUIRED_CHECK = ValueCheck(MANDATORY_VALUES, "name")
AGE_NUMERIC_CHECK = ValueCheck(NUMERIC_VALUES, "age")
ROW_SUITE = Suite.of(NAME_REQUIRED_CHECK, AGE_NUMERIC_CHECK)

# A batch is valid if it has at least two rows and all of them are valid.
MIN_ROWS_CHECK = MinRows(2)
BATCH_SUITE = Suite.of(MIN_ROWS_CHECK) + ROW_SUITE

# The built-in jobs use a fixed run date instead of the system clock so that their output is reproducible.
RUN_DATE = date(2023, 8, 31)


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contacts")


def unpivot_contacts(
    spark: SparkSession, data_dir: str, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``dataset_name``, the ``id_columns``, ``column_name`` and ``value``."""
    return read_contacts(spark, data_dir).unpivot(
        ["dataset_name", *id_columns], list(columns), "column_name", "value"
    )
