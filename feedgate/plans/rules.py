"""Value rules: predicates on a single column, registered by name so that rule sets can reference them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from feedgate.errors import ConfigurationError
from feedgate.functions.values import is_finite, is_plain_number, is_castable_to_double

ValuePredicate = Callable[[Column], Column]

# Rule set keys reserved for table-level checks and entry metadata.
RESERVED_NAMES = (
    "min_rows",
    "min_row_count",
    "expected_columns",
    "column_count",
    "dataset_name",
    "s3_path",
)


@dataclass(frozen=True)
class Rule:
    """A named value rule. ``test`` evaluates to true for a violation; false and null both pass.

    ``number_test``, if set, replaces ``test`` on numeric columns, whose string representation is irrelevant.
    """

    name: str
    test: ValuePredicate
    message: str
    number_test: ValuePredicate | None = None

    def violated(self, value: Column, data_type: DataType | None = None) -> Column:
        """Return a violation flag that is never null, so valid and violating rows always add up to the input."""
        predicate = (
            self.number_test
            if self.number_test and isinstance(data_type, NumericType)
            else self.test
        )
        return predicate(value).eqNullSafe(True)


NOT_NULL = Rule("not_null", F.isnull, "Null values.")
MANDATORY_VALUES = Rule(
    "mandatory_values",
    lambda value: value.isNull() | (value.cast("string") == ""),
    "Null or empty values.",
    number_test=F.isnull,
)
NUMERIC_VALUES = Rule(
    "numeric_values",
    lambda value: value.isNull() | ~is_castable_to_double(value.cast("string")),
    "Values that cannot be read as a number.",
    number_test=F.isnull,
)
IS_NUMERIC = Rule(
    "is_numeric",
    lambda value: ~is_plain_number(value.cast("string")),
    "Non-numeric values.",
    number_test=lambda value: ~is_finite(value.cast("double")),
)
BUILT_IN_RULES = (NOT_NULL, MANDATORY_VALUES, NUMERIC_VALUES, IS_NUMERIC)


class RuleBook:
    """Registry of the rules that a rule set can reference. Defaults to the four built-in rules."""

    def __init__(self, rules: Iterable[Rule] = BUILT_IN_RULES):
        self._rules = {rule.name: rule for rule in rules}

    def register(self, name: str, predicate: ValuePredicate, message: str) -> Rule:
        """Register a custom rule. It runs in the same single pass over the data as the built-in rules."""
        if name in self._rules or name in RESERVED_NAMES:
            raise ConfigurationError(f"The rule name {name!r} is already taken.")
        self._rules[name] = Rule(name, predicate, message)
        return self._rules[name]

    def __getitem__(self, name: str) -> Rule:
        if name not in self._rules:
            raise ConfigurationError(
                f"Unknown rule {name!r}; the value rules are {', '.join(self._rules)}."
            )
        return self._rules[name]

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules.values())

    def violated(self, rule_name: Column, value: Column) -> Column:
        """Return whether each row's ``value`` violates the rule in ``rule_name``, or null if the rule is unknown."""
        return F.coalesce(
            *[F.when(rule_name == rule.name, rule.violated(value)) for rule in self]
        )
