"""Every job with an exact result returns what its SQL definition says."""

import importlib
from pathlib import Path

import pytest

import feedgate
from feedgate.operators import skew
from feedgate.operators.skew import find_hot_keys
from tests.support import assert_matches_definition, data_folder, settings

_PACKAGE_DIR = Path(feedgate.__file__).parent


def _find_job(definition: Path):
    package = definition.parent.parent
    for file in sorted(package.glob("*.py")):
        module = importlib.import_module(f"feedgate.{package.name}.{file.stem}")
        job = getattr(module, definition.stem, None)
        if getattr(job, "__module__", None) == module.__name__:
            return job
    raise LookupError(f"No job is named after {definition}")


# The corpus jobs read other tables and are tested with their own subpackage.
JOBS = [
    _find_job(file)
    for file in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    if file.parent.parent.name != "llm"
]
SALTED_JOBS = {
    "clipped_numeric_bounds",
    "configured_dataset_suites",
    "copy_lineage",
    "database_reference_check",
    "dated_copy_retention",
    "dated_file_copies",
    "dated_file_names",
    "file_header_checks",
    "gated_file_verdicts",
    "header_drift",
    "redelimit_landed_files",
    "requested_column_suites",
    "resent_batches",
    "resent_files",
    "validated_feed_delivery",
}
parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


@parametrize_jobs
def test_on_sample_data(spark, job):
    assert_matches_definition(spark, job, data_folder("sf0.01"))


@parametrize_jobs
def test_on_odd_rows(spark, odd_folder, job):
    assert_matches_definition(spark, job, odd_folder)


@parametrize_jobs
def test_on_empty_tables(spark, empty_folder, job):
    assert_matches_definition(spark, job, empty_folder)


@pytest.mark.parametrize(
    "job",
    [job for job in JOBS if job.__name__ in SALTED_JOBS],
    ids=lambda job: job.__name__,
)
def test_with_every_repeated_key_salted(spark, odd_folder, job, monkeypatch):
    found = []

    def find_even_lukewarm_keys(rows, keys):
        found.append(find_hot_keys(rows, keys, min_slice_rows=1))
        return found[-1]

    monkeypatch.setattr(skew, "find_hot_keys", find_even_lukewarm_keys)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_definition(spark, job, odd_folder)
    assert any(found)
