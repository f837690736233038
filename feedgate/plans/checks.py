"""Data quality checks. Each computes one metric for a table and defines its passing range."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.functions.columns import quoted
from feedgate.plans.rules import Rule

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
ERROR = "error"

# Failure message templates. Each takes the expected value followed by the observed value.
TOO_FEW_ROWS_MESSAGE = "Expected at least %s, but got %s rows."
TOO_FEW_PROBED_ROWS_MESSAGE = "Expected at least %s rows but found only %s rows"
WRONG_COLUMN_COUNT_MESSAGE = "Expected %s columns but found %s columns"
VIOLATING_ROWS_MESSAGE = "Expected %s violating rows but found %s"
MISSING_COLUMNS_PREFIX = "Missing columns: "

DEFAULT_MIN_ROW_COUNT = 5


class Check(ABC):
    """Base class for checks. ``column`` is the column the check is reported under, if any."""

    name: str
    column: str | None
    message: str
    expected: int

    @abstractmethod
    def observe(self, schema: StructType) -> Column | int:
        """Return the metric as an aggregate expression, or as an integer if it depends only on the schema."""

    @abstractmethod
    def detail_format(self, schema: StructType) -> str:
        """Return the ``printf`` template for the failure message, which takes the expected and observed values."""

    def passing_range(self) -> tuple[int, int | None]:
        """Return the inclusive minimum and maximum passing values. A maximum of None means no upper bound."""
        return self.expected, self.expected

    @property
    def label(self) -> str:
        """The check's identifier in failure reasons and sample folder names, such as ``age_is_numeric``."""
        return self.name if self.column is None else f"{self.column}_{self.name}"


@dataclass(frozen=True)
class ValueCheck(Check):
    """Check that no value in ``column`` violates ``rule``."""

    rule: Rule
    column: str
    expected = 0

    @property
    def name(self) -> str:
        return self.rule.name

    @property
    def message(self) -> str:
        return self.rule.message

    def violated(self, schema: StructType) -> Column:
        return self.rule.violated(
            F.col(quoted(self.column)), schema[self.column].dataType
        )

    def observe(self, schema: StructType) -> Column:
        return F.count_if(self.violated(schema))

    def detail_format(self, schema: StructType) -> str:
        return VIOLATING_ROWS_MESSAGE


@dataclass(frozen=True)
class MinRows(Check):
    """Check that the exact row count is at least ``expected``."""

    expected: int
    column: str | None = None
    name = "min_rows"
    message = "Too few rows."

    def observe(self, schema: StructType) -> Column:
        return F.count("*")

    def passing_range(self) -> tuple[int, None]:
        return self.expected, None

    def detail_format(self, schema: StructType) -> str:
        return TOO_FEW_ROWS_MESSAGE


@dataclass(frozen=True)
class MinRowCount(Check):
    """Check that the row count exceeds ``expected``, or is at least ``expected`` if ``strict`` is false.

    The count is capped at ``expected + 1``, so this check reads only that many rows when run on its own.
    """

    expected: int = DEFAULT_MIN_ROW_COUNT
    column: str | None = None
    strict: bool = True
    name = "min_row_count"

    @property
    def message(self) -> str:
        return f"Minimum row count ({self.expected}) not satisfied."

    @property
    def rows_needed(self) -> int:
        return max(self.expected + 1, 0)

    def observe(self, schema: StructType) -> Column:
        return F.least(F.count("*"), F.lit(self.rows_needed))

    def passing_range(self) -> tuple[int, None]:
        return self.expected + self.strict, None

    def detail_format(self, schema: StructType) -> str:
        return TOO_FEW_PROBED_ROWS_MESSAGE


@dataclass(frozen=True)
class ExpectedColumns(Check):
    """Check that the schema contains all of ``names`` (case-sensitive). Order and extra columns are ignored."""

    names: tuple[str, ...]
    column = None
    name = "expected_columns"
    message = "Missing columns."
    expected = 0

    def missing(self, schema: StructType) -> list[str]:
        return [name for name in dict.fromkeys(self.names) if name not in schema.names]

    def observe(self, schema: StructType) -> int:
        return len(self.missing(schema))

    def detail_format(self, schema: StructType) -> str:
        return MISSING_COLUMNS_PREFIX + ", ".join(self.missing(schema)).replace(
            "%", "%%"
        )


@dataclass(frozen=True)
class ColumnCount(Check):
    """Check that the table has exactly ``expected`` columns."""

    expected: int
    column: str | None = None
    name = "column_count"
    message = "Incorrect column count."

    def observe(self, schema: StructType) -> int:
        return len(schema)

    def detail_format(self, schema: StructType) -> str:
        return WRONG_COLUMN_COUNT_MESSAGE
