"""Validate tabular data on Spark and deliver it as feeds. Importing the package does not start a SparkSession."""

from feedgate.delivery.redelimit import redelimit_csv
from feedgate.delivery.snapshots import (
    audit_snapshot,
    read_manifest,
    restore_snapshot,
    snapshot_source,
)
from feedgate.dialects import FEED, LOSSLESS_FEED, Dialect
from feedgate.errors import (
    ChecksFailed,
    ConfigurationError,
    CopyMismatch,
    DestinationExists,
    FeedgateError,
)
from feedgate.functions.workdays import MonthEndWindow
from feedgate.operators.evaluate import (
    failure_samples,
    probe,
    report,
    require_passed,
    violations,
)
from feedgate.plans.checks import (
    ColumnCount,
    ExpectedColumns,
    MinRowCount,
    MinRows,
    ValueCheck,
)
from feedgate.plans.rules import (
    IS_NUMERIC,
    MANDATORY_VALUES,
    NOT_NULL,
    NUMERIC_VALUES,
    RuleBook,
)
from feedgate.plans.suite import Suite
from feedgate.sources.csv import read_csv, read_numbered_csv, read_typed_csv
from feedgate.sources.landing import LandingArea
from feedgate.validation.csv_inputs import validate_columns, validate_dataset

__all__ = [
    "FEED",
    "IS_NUMERIC",
    "LOSSLESS_FEED",
    "MANDATORY_VALUES",
    "NOT_NULL",
    "NUMERIC_VALUES",
    "ChecksFailed",
    "ColumnCount",
    "ConfigurationError",
    "CopyMismatch",
    "DestinationExists",
    "Dialect",
    "ExpectedColumns",
    "FeedgateError",
    "LandingArea",
    "MinRowCount",
    "MinRows",
    "MonthEndWindow",
    "RuleBook",
    "Suite",
    "ValueCheck",
    "audit_snapshot",
    "failure_samples",
    "probe",
    "read_csv",
    "read_manifest",
    "read_numbered_csv",
    "read_typed_csv",
    "redelimit_csv",
    "report",
    "require_passed",
    "restore_snapshot",
    "snapshot_source",
    "validate_columns",
    "validate_dataset",
    "violations",
]
