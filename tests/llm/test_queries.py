"""Compare jobs with their DuckDB reference SQL and run every job on empty tables."""

import re

import pytest

from cinelake.cli import discover_jobs
from cinelake.llm import queries
from tests.llm.corpora import run_sql
from tests.support import assert_same_table
from tests.test_lost_outputs import losing_shuffle_outputs

JOBS = discover_jobs([queries])
JOBS_WITH_SQL = [
    "exact_duplicates",
    "warc_round_trip",
    "backoff_scores",
    "near_duplicate_classes",
]


def make_job_params(names, data_fixture):
    return [
        pytest.param(name, marks=pytest.mark.job(JOBS[name], data_fixture))
        for name in names
    ]


@pytest.mark.parametrize("name", make_job_params(JOBS_WITH_SQL, "odd_corpus"))
def test_job_matches_reference_sql(run, odd_corpus, name):
    assert_same_table(run.table, run_sql(odd_corpus, queries.get_reference_sql(name)))


@pytest.mark.parametrize("name", make_job_params(JOBS, "empty_corpus"))
def test_empty_input_returns_no_rows(run, name):
    assert not run.table


@pytest.mark.parametrize("name", ["backoff_scores", "warc_round_trip"])
def test_job_recovers_from_lost_shuffle_outputs(spark, odd_corpus, name):
    with losing_shuffle_outputs(spark, every_seconds=0.5):
        result = JOBS[name](spark, odd_corpus).toArrow()
    assert_same_table(result, run_sql(odd_corpus, queries.get_reference_sql(name)))
