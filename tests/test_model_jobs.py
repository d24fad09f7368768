"""Evaluate the trained models on held-out ratings."""

from collections import defaultdict

import numpy as np
import pytest

from cinelake.operators.factors import FactorSettings
from cinelake.operators.rating_model import RatingModel
from cinelake.plans import models
from cinelake.statements import load_statement
from tests.brute_force import fit_bias_model, rmse
from tests.support import run_sql


def run_statement(data_dir, name):
    return run_sql(data_dir, load_statement(name)).to_pylist()


def group_movies_by_user(rows, column="movie_id"):
    movies_by_user = defaultdict(set)
    for row in rows:
        movies_by_user[row["user_id"]].add(row[column])
    return movies_by_user


def assert_baseline(predictions, train_rows):
    expected = map(fit_bias_model(train_rows), predictions)
    np.testing.assert_allclose([row["baseline"] for row in predictions], list(expected))


@pytest.fixture(scope="module")
def baseline(small_dir):
    return {row["fold"]: row for row in run_statement(small_dir, "rating_errors")}


@pytest.mark.job(models.mf_time_holdout, "small_dir")
def test_model_beats_baseline_on_time_holdout(run, small_dir):
    ratings = [
        row
        for row in run_statement(small_dir, "usable_ratings")
        if row["rated_at"] is not None
    ]
    cutoff = np.quantile(
        [row["rated_at"] for row in ratings], 0.9, method="inverted_cdf"
    )
    known_users = {row["user_id"] for row in ratings if row["rated_at"] <= cutoff}
    predictions = run.dicts
    assert len(predictions) == sum(row["rated_at"] > cutoff for row in ratings)
    assert all(row["rated_at"] > cutoff for row in predictions)
    assert all(
        row["known_user"] == (row["user_id"] in known_users) for row in predictions
    )
    assert_baseline(predictions, [row for row in ratings if row["rated_at"] <= cutoff])
    assert rmse(predictions) < 0.97 * rmse(predictions, "baseline")


@pytest.mark.job(models.mf_tune, "awkward_dir")
def test_tuning_saves_hyperparameters_with_lowest_rmse(run, spark, awkward_dir):
    trials = sorted(run.rows)
    (fold,) = (
        row for row in run_statement(awkward_dir, "rating_errors") if row["fold"] == "0"
    )
    (best_trial,) = (trial for trial in trials if trial.chosen)
    assert [trial[1:3] for trial in trials] == [
        (n, r) for n in (5, 20, 100) for r in (0.02, 0.2)
    ]
    assert (
        best_trial.rmse
        == min(trial.rmse for trial in trials)
        < best_trial.baseline_rmse
    )
    assert (best_trial.n_test, best_trial.baseline_rmse) == pytest.approx(
        (fold["n_ratings"], fold["rmse"])
    )
    settings = RatingModel.load(spark, f"{run.output_dir}/rating_model").settings
    assert (settings["n_factors"], settings["regularization"]) == best_trial[1:3]
    assert settings["n_iterations"] == FactorSettings.n_iterations


@pytest.mark.job(models.mf_predict, "awkward_dir")
def test_predictions_add_affinity_to_bias_baseline(run, awkward_dir):
    predictions = sorted(run.rows)
    baseline_rows = sorted(
        tuple(row.values())
        for row in run_statement(awkward_dir, "stream_score_requests")
    )
    assert [prediction[:5] for prediction in predictions] == [
        row[:5] for row in baseline_rows
    ]
    assert [np.clip(sum(p[5:8]), 1, 5) for p in predictions] == pytest.approx(
        [row[5] for row in baseline_rows]
    )
    assert [np.clip(sum(p[5:9]), 1, 5) for p in predictions] == pytest.approx(
        [p[9] for p in predictions]
    )
    assert any(prediction.affinity for prediction in predictions)
