"""Tests that long-running jobs keep only the intermediate data that later steps need on disk."""

import time
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from cinelake.operators import biases, factors
from cinelake.plans import inputs, models
from cinelake.sources import storage
from tests.support import write_tables

SINGLE_ITERATION_SETTINGS = factors.FactorSettings(n_factors=2, n_iterations=1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic movies and ratings. Every third user appears only in the later export."""
    movies = [
        {
            "record_no": movie_id,
            "id": str(movie_id),
            "title": f"Movie {movie_id}",
            "genres": "[]",
            "tagline": f"word{movie_id % 3} term{movie_id % 4}",
            "release_date": "2000-01-01",
            "vote_average": "6",
            "vote_count": str(movie_id),
        }
        for movie_id in range(1, 21)
    ]
    ratings = [
        {
            "user_id": user_id,
            "movie_id": movie_id,
            "rating": 1.0 + user_id * movie_id % 5,
            "rated_at": movie_id,
            "export_date": date(2022, 9 if user_id % 3 else 10, 1),
        }
        for user_id in range(12)
        for movie_id in range(1 + user_id % 2, 21, 2)
    ]
    links = [
        {"movie_id": movie_id, "catalog_id": str(movie_id)} for movie_id in range(1, 21)
    ]
    tables = {"movies_raw": movies, "ratings": ratings, "movie_links": links}
    return write_tables(tmp_path_factory.mktemp("disk_use"), tables)


@pytest.fixture
def overlaps(monkeypatch):
    """Limit training concurrency to one and record the number of open training sets as each opens."""
    training_set_cls = factors.TrainingSet
    open_sets = set()
    open_counts = []
    original_init = training_set_cls.__init__
    original_exit = training_set_cls.__exit__

    def tracking_init(self, *args):
        open_sets.add(self)
        open_counts.append(len(open_sets))
        original_init(self, *args)

    def tracking_exit(self, *exc_info):
        original_exit(self, *exc_info)
        open_sets.remove(self)

    monkeypatch.setattr(factors, "_CORE_RATINGS", 1)
    monkeypatch.setattr(training_set_cls, "__init__", tracking_init)
    monkeypatch.setattr(training_set_cls, "__exit__", tracking_exit)
    return open_counts


def list_materialized_tables(spark):
    return set(storage.list_names(spark, storage.get_app_checkpoint_dir(spark)))


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    original_setting = spark.conf.get(storage.SHUFFLE_CLEANUP_KEY)
    df = storage.materialize(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - files_before
    assert (
        df.count() == 1000
        and spark.conf.get(storage.SHUFFLE_CLEANUP_KEY) == original_setting
    )


def test_failed_write_restores_cleanup_setting(spark):
    original_setting = spark.conf.get(storage.SHUFFLE_CLEANUP_KEY)
    with pytest.raises(Exception, match="broken"):
        storage.materialize(
            spark.range(1).selectExpr("string(raise_error('broken')) AS text")
        )
    assert spark.conf.get(storage.SHUFFLE_CLEANUP_KEY) == original_setting


def test_large_final_fit_waits_for_cross_validation(
    spark, data_dir, overlaps, tmp_path
):
    tables_before = list_materialized_tables(spark)
    report_df = models.rating_model_run(
        spark, data_dir, str(tmp_path), settings=SINGLE_ITERATION_SETTINGS
    )
    assert (
        overlaps == [1] * 5
        and len(list_materialized_tables(spark) - tables_before) == 2
    )
    assert {row.label for row in report_df.collect()} == {
        *"0123",
        "mean",
        "std",
        "final",
    }


def test_large_training_materializes_iterations_with_identical_results(
    spark, data_dir, monkeypatch
):
    settings = factors.FactorSettings(n_factors=2, n_iterations=3)
    with factors.TrainingSet(
        inputs.usable_ratings(spark, data_dir), settings
    ) as training_set:
        expected = sorted(training_set.fit(settings).users.collect())
        monkeypatch.setattr(factors, "_PLAN_RATINGS", 1)
        tables_before = list_materialized_tables(spark)
        with patch.object(
            factors, "materialize", wraps=storage.materialize
        ) as materialize_spy:
            assert sorted(training_set.fit(settings).users.collect()) == expected
        assert (
            materialize_spy.call_count == 2
            and len(list_materialized_tables(spark) - tables_before) == 2
        )


def test_large_trainings_with_few_blocks_use_all_cores(spark):
    concurrency = factors.max_concurrent_trainings(
        spark, 15_000_000, factors.FactorSettings(n_blocks=1)
    )
    assert concurrency == spark.sparkContext.defaultParallelism


def test_identifies_new_users_without_shuffling_timestamps(spark, data_dir, shuffles):
    estimates = models.mf_fold_in_users(spark, data_dir).collect()
    assert estimates and all(row.user_id % 3 == 0 for row in estimates)
    assert not any("rated_at" in columns for columns in shuffles())
