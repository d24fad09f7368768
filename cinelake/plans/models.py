"""Training, validation and prediction jobs for the rating models."""

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from cinelake.functions.scores import clip
from cinelake.operators import biases, evaluation, factors
from cinelake.operators.factors import FactorSettings
from cinelake.operators.rating_model import (
    PREDICTION_RANGE,
    FACTOR_COLUMNS,
    RatingModel,
)
from cinelake.operators.ratings import N_FOLDS
from cinelake.plans import inputs
from cinelake.session import run_in_parallel
from cinelake.sources.storage import (
    materialize_and_release_intermediates,
    materialize,
    resolve_output_path,
    release,
    scratch,
    store,
)
from cinelake.sources.tables import read_table

log = logging.getLogger(__name__)

# Hyperparameter grid of (n_factors, regularization) pairs.
TUNING_GRID = tuple(product((5, 20, 100), (0.02, 0.2)))


@scratch()
def fit_and_save(
    ratings: DataFrame, output_dir: str | None, settings: FactorSettings
) -> RatingModel:
    """Fit the factor model, save it as ``rating_model`` and return the reloaded model."""
    path = resolve_output_path(ratings.sparkSession, output_dir, "rating_model")
    return factors.fit_factors(ratings, settings).save(path)


def load_or_fit_model(ratings: DataFrame, model_path: str | None) -> RatingModel:
    """Load the factor model from ``model_path`` if given, otherwise fit one without saving it."""
    if model_path:
        return RatingModel.load(ratings.sparkSession, model_path)
    return factors.fit_factors(ratings)


def cross_validate(
    ratings: DataFrame, settings: FactorSettings | None = None
) -> DataFrame:
    """Return per-fold errors of the factor model, or the bias-only model without ``settings``."""
    return evaluation.fold_errors(evaluation.out_of_fold_estimates(ratings, settings))


def validate_and_save(
    ratings: DataFrame,
    output_dir: str | None,
    user_id: int,
    movie_id: int,
    settings: FactorSettings,
) -> DataFrame:
    """Cross-validate the factor model and save a model fitted on all ratings.

    Return the per-fold errors plus a ``final`` row with the saved model's prediction for the given
    user and movie.
    """
    max_concurrency = factors.max_concurrent_trainings(
        ratings.sparkSession, ratings.count(), settings
    )
    fold_metrics, model = run_in_parallel(
        ratings.sparkSession,
        lambda: materialize_and_release_intermediates(
            lambda: cross_validate(ratings, settings)
        ),
        lambda: fit_and_save(ratings, output_dir, settings),
        at_once=2 if max_concurrency > N_FOLDS else 1,
    )
    request = materialize(
        model.movies.selectExpr(
            f"{user_id:d}L AS user_id",
            f"{movie_id:d}L AS movie_id",
            "coalesce(sum(n_ratings), 0) AS n_ratings",
        )
    )
    prediction = model.for_pair(user_id, movie_id).estimate(request)
    final_row = prediction.selectExpr("'final' AS label", "n_ratings", "estimate")
    return fold_metrics.withColumnRenamed("fold", "label").unionByName(
        final_row, allowMissingColumns=True
    )


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie and user biases relative to the global mean rating."""
    return biases.fit_biases(inputs.usable_ratings(spark, data_dir)).as_table()


def converged_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases jointly, so that low-rating users do not skew a movie's bias."""
    model = biases.fit_joint_biases(inputs.usable_ratings(spark, data_dir))
    return model.as_table().selectExpr(
        "kind", "id", "n_ratings", "global_mean + bias AS level"
    )


def rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation errors of the bias-only model, the baseline for the factor model."""
    return cross_validate(inputs.usable_ratings(spark, data_dir))


def mf_cross_validate(
    spark: SparkSession, data_dir: str, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Return cross-validation errors of the factor model."""
    return cross_validate(inputs.usable_ratings(spark, data_dir), settings)


def rating_model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_id: int = 1,
    movie_id: int = 32,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Cross-validate the factor model, fit and save it on all ratings, and predict one rating."""
    ratings = inputs.usable_ratings(spark, data_dir)
    return validate_and_save(ratings, output_dir, user_id, movie_id, settings)


def mf_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fit the factor model on all ratings and save it as user and movie tables."""
    model = fit_and_save(inputs.usable_ratings(spark, data_dir), output_dir, settings)
    return model.as_table().select(*FACTOR_COLUMNS)


def mf_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write a prediction for each requested user-movie pair, using a saved or newly fit model."""
    if model_path:
        model = RatingModel.load(spark, model_path)
    else:
        model = fit_and_save(
            inputs.usable_ratings(spark, data_dir), output_dir, FactorSettings()
        )
    predictions = model.explain(
        read_table(spark, data_dir, "prediction_requests")
    ).select(
        "request_id",
        "user_id",
        "movie_id",
        "known_user",
        "known_movie",
        "global_mean",
        "user_bias",
        "movie_bias",
        "affinity",
        "estimate",
    )
    return store(predictions, resolve_output_path(spark, output_dir, "estimates"))


def mf_out_of_fold_estimates(
    spark: SparkSession, data_dir: str, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Return each rating with its out-of-fold prediction from the factor model."""
    ratings = inputs.usable_ratings(spark, data_dir)
    predictions = evaluation.out_of_fold_estimates(ratings, settings)
    for metrics in sorted(
        predictions.groupBy("fold").agg(*evaluation.error_measures()).collect()
    ):
        log.info("fold %d: RMSE %s, MAE %s", metrics.fold, metrics.rmse, metrics.mae)
    return predictions


def mf_time_holdout(
    spark: SparkSession,
    data_dir: str,
    training_share: float = 0.9,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Backtest the baseline and factor models: train on older ratings and predict the latest."""
    ratings = inputs.usable_ratings(spark, data_dir).drop("export_date")
    train_df, test_df = evaluation.split_by_time(ratings, training_share)
    with factors.TrainingSet(train_df, settings) as training_set:
        predictions = training_set.fit(settings).explain(test_df)
    # The factor model includes the baseline's biases, so one user and one movie lookup serve both.
    baseline = clip("global_mean + user_bias + movie_bias", *PREDICTION_RANGE).alias(
        "baseline"
    )
    return predictions.select(
        *test_df.columns, "known_user", "known_movie", baseline, "estimate"
    )


@scratch()
def mf_tune(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_iterations: int = FactorSettings.n_iterations,
    n_blocks: int = FactorSettings.n_blocks,
) -> DataFrame:
    """Grid search the factor count and regularization by holdout RMSE, and save the best model."""
    folds = evaluation.stored_folds(inputs.usable_ratings(spark, data_dir))
    train_df, test_df = evaluation.split_fold(folds, 0)
    grid = [
        FactorSettings(*params, n_iterations, n_blocks=n_blocks)
        for params in TUNING_GRID
    ]
    training_set = factors.TrainingSet(
        train_df, max(grid, key=lambda settings: settings.n_factors)
    )
    baseline_metrics = evaluation.score_model(training_set.baseline, test_df)

    rows = []
    if baseline_metrics.rmse is not None:
        trials = evaluation.try_settings(training_set, test_df, grid)
        best_trial = min(trials, key=lambda trial: trial.rmse)
        best_trial.model.save(resolve_output_path(spark, output_dir, "rating_model"))
        common_values = (
            training_set.n_ratings,
            baseline_metrics.n_ratings,
            baseline_metrics.rmse,
        )
        rows = [
            (trial_no, settings.n_factors, settings.regularization, *common_values)
            + (trial.rmse, trial.mae, trial is best_trial)
            for trial_no, (settings, trial) in enumerate(zip(grid, trials), start=1)
        ]
    schema = (
        "setting int, n_factors int, regularization double, n_train bigint, n_test bigint, "
        "baseline_rmse double, rmse double, mae double, chosen boolean"
    )
    return spark.createDataFrame(rows, schema)


def mf_fold_in_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrived_since: str = "2022-10-01",
) -> DataFrame:
    """Fold new users into a saved model without retraining it.

    One fold of the new users' ratings is held out and returned with its predictions, along with
    baseline predictions that use only the movie biases.
    """
    ratings = inputs.usable_ratings(spark, data_dir)
    first_seen = ratings.groupBy("user_id").agg(F.min("export_date").alias("arrived"))
    new_users = materialize(
        first_seen.filter(col("arrived") >= to_date(lit(arrived_since)))
    )
    flagged_ratings = materialize(
        ratings.join(new_users, "user_id", "left").selectExpr(
            "user_id", "movie_id", "rating", "arrived IS NOT NULL AS is_new"
        )
    )
    training_set, folds = run_in_parallel(
        spark,
        lambda: factors.TrainingSet(flagged_ratings.filter("NOT is_new")),
        lambda: evaluation.stored_folds(flagged_ratings.filter("is_new")),
    )
    release(new_users, flagged_ratings)
    fold_in_df, test_df = evaluation.split_fold(folds, 0)

    path = resolve_output_path(spark, output_dir, "rating_model")
    with training_set:
        model = training_set.fit(FactorSettings()).save(path)
    updated_model = RatingModel.add_users(
        path, factors.fold_in(model, fold_in_df, "user")
    )
    return updated_model.explain(
        training_set.baseline.estimate(test_df, "baseline")
    ).selectExpr(
        "user_id",
        "movie_id",
        "rating",
        "coalesce(user_n_ratings, 0) AS n_known",
        "baseline",
        "estimate",
    )
