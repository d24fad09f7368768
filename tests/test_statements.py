"""Compare jobs with exact results to their DuckDB statements, and run every job on empty tables."""

import pytest

from cinelake.cli import discover_jobs
from cinelake.statements import load_statement
from tests.support import assert_same_table, run_sql


def has_statement(name):
    try:
        return bool(load_statement(name))
    except KeyError:
        return False


JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


def make_job_params(names, data_fixture):
    return [
        pytest.param(name, marks=pytest.mark.job(JOBS[name], data_fixture))
        for name in names
    ]


@pytest.mark.parametrize("name", make_job_params(JOBS_WITH_SQL, "awkward_dir"))
def test_job_matches_reference_sql(run, awkward_dir, name):
    assert_same_table(run.table, run_sql(awkward_dir, load_statement(name)))


@pytest.mark.parametrize("name", make_job_params(JOBS, "empty_dir"))
def test_job_accepts_empty_tables(run, empty_dir, name):
    if name in JOBS_WITH_SQL:
        assert_same_table(run.table, run_sql(empty_dir, load_statement(name)))
    else:
        assert all(row["rmse"] is None for row in run.dicts)
