"""Check suites, built in code or parsed from either of the two JSON rule formats."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql.types import StructType

from feedgate.errors import ConfigurationError
from feedgate.plans.checks import (
    ERROR,
    SKIPPED,
    Check,
    ColumnCount,
    ExpectedColumns,
    MinRowCount,
    MinRows,
    ValueCheck,
)
from feedgate.plans.rules import Rule, RuleBook


@dataclass(frozen=True)
class Suite:
    """Checks that run together. If ``gated``, all other checks are skipped when an expected column is missing."""

    checks: tuple[Check, ...]
    gated: bool = False

    @classmethod
    def of(cls, *checks: Check, gated: bool = False) -> Self:
        """Build a suite from the given checks, removing duplicates."""
        return cls(tuple(dict.fromkeys(checks)), gated)

    @classmethod
    def on_columns(cls, rule: Rule, columns: Iterable[str]) -> Self:
        """Build a suite that applies ``rule`` to each of ``columns``."""
        return cls.of(*[ValueCheck(rule, column) for column in columns])

    @classmethod
    def from_entry(
        cls,
        entry: Mapping[str, Any],
        rules: RuleBook | None = None,
        gated: bool = False,
    ) -> Self:
        """Build a suite from one entry of a rule file, preserving key order.

        ``min_rows``, ``min_row_count`` and ``column_count`` take an integer. ``expected_columns``
        and all value rules take a list of column names. Nulls are treated as not configured.
        """
        rules = rules or RuleBook()
        count_check_types = {
            check_type.name: check_type
            for check_type in (MinRows, MinRowCount, ColumnCount)
        }
        checks: list[Check] = []
        for key, value in entry.items():
            if key in ("dataset_name", "s3_path") or value is None:
                continue
            if key in count_check_types:
                checks.append(count_check_types[key](_parse_int(key, value)))
            elif key == ExpectedColumns.name:
                checks.append(ExpectedColumns(_parse_names(key, value)))
            else:
                checks += cls.on_columns(rules[key], _parse_names(key, value)).checks
        return cls.of(*checks, gated=gated)

    @classmethod
    def from_column_rules(
        cls,
        validations: str | Mapping[str, list[str]],
        expected_count: int | str | None = None,
        rules: RuleBook | None = None,
    ) -> Self:
        """Build a suite from ``{"column": ["rule", ...]}``, given as a mapping or a JSON string.

        ``column_count`` (which requires ``expected_count``) and ``min_row_count`` are table-level
        checks; the column they are listed under is used only for reporting.
        """
        rules = rules or RuleBook()
        if isinstance(validations, str):
            validations = parse_json(validations, "The validations argument")
        if not isinstance(validations, Mapping):
            raise ConfigurationError(
                "The validations must be a JSON object from column names to lists of rules."
            )
        checks: list[Check] = []
        for column, rule_names in validations.items():
            for rule_name in _parse_names(column, rule_names):
                if rule_name == ColumnCount.name:
                    checks.append(
                        ColumnCount(
                            _parse_int("expected_count", expected_count), column
                        )
                    )
                elif rule_name == MinRowCount.name:
                    checks.append(MinRowCount(column=column))
                else:
                    checks.append(ValueCheck(rules[rule_name], column))
        return cls.of(*checks)

    def __add__(self, other: Self) -> Self:
        return self.of(*self.checks, *other.checks, gated=self.gated or other.gated)

    def blocked(self, schema: StructType) -> dict[Check, str]:
        """Map each check that cannot run against ``schema`` to the status to report for it."""
        schema_checks = [
            check for check in self.checks if isinstance(check, ExpectedColumns)
        ]
        if self.gated and any(check.missing(schema) for check in schema_checks):
            return {
                check: SKIPPED for check in self.checks if check not in schema_checks
            }
        return {
            check: ERROR
            for check in self.value_checks
            if check.column not in schema.names
        }

    @property
    def value_checks(self) -> list[ValueCheck]:
        return [check for check in self.checks if isinstance(check, ValueCheck)]


def parse_json(text: str, source_name: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError as error:
        raise ConfigurationError(f"{source_name} is not valid JSON: {error}") from error


def _parse_names(key: str, value: Any) -> tuple[str, ...]:
    if not isinstance(value, list | tuple) or not all(
        name is None or isinstance(name, str) for name in value
    ):
        raise ConfigurationError(f"{key!r} needs a list of names, not {value!r}.")
    return tuple(name for name in value if name is not None)


def _parse_int(key: str, value: Any) -> int:
    try:
        return int(str(value))
    except ValueError:
        raise ConfigurationError(
            f"{key!r} needs a whole number, not {value!r}."
        ) from None
