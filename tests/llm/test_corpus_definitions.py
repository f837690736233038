"""Check that corpus jobs with a SQL definition return the same rows as that SQL."""

import duckdb
import pytest

from feedgate.definitions import get_sql_definition
from feedgate.llm.corpus import SCHEMAS
from feedgate.llm.decontamination import benchmark_overlap
from feedgate.llm.jaccard_join import near_duplicate_groups
from feedgate.llm.line_dedup import deduplicated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import assert_same_rows, data_folder

parametrize_jobs = pytest.mark.parametrize(
    "job",
    [benchmark_overlap, deduplicated_lines, near_duplicate_groups],
    ids=lambda job: job.__name__,
)


def assert_matches_definition(spark, job, folder):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    result = job(spark, folder)
    expected = connection.sql(get_sql_definition(job))
    assert result.columns == expected.columns
    assert_same_rows(map(tuple, result.collect()), expected.fetchall())


@parametrize_jobs
def test_job_matches_sql_on_sample_data(spark, job):
    assert_matches_definition(spark, job, data_folder("sf0.01"))


@parametrize_jobs
def test_job_matches_sql_on_edge_cases_and_threshold_boundaries(spark, tmp_path, job):
    # Synthetic texts on either side of each threshold: 5% contamination, 0.9 Jaccard similarity, 10-character lines.
    passage = generate_text(1, 13)
    words = generate_text(2, 102).split()
    contamination_cases = [
        f"{passage.upper()}, {generate_text(3, n_words)}" for n_words in (247, 248)
    ]
    similarity_cases = [" ".join(words[:n_words]) for n_words in (102, 92, 83, 74)]
    line_length_cases = [
        "ten letter\nnine ones\nten letter",
        "\tTEN LETTER \r\nnine ones\n",
        "ten letter",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *contamination_cases,
        *similarity_cases,
        *line_length_cases,
    ]
    items = [
        (9, passage),
        (10, f"before {passage}"),
        (11, "Text, twice!"),
        (12, None),
        (13, "..."),
        (None, "x"),
    ]
    assert_matches_definition(
        spark, job, write_corpus(tmp_path, list(enumerate(texts)), benchmark=items)
    )
