"""Test that model validation on input files limits shuffling and matches join-based predictions."""

import numpy as np
import pytest
from cinelake.operators.factors import FactorSettings
from cinelake.operators.rating_model import RatingModel
from cinelake.plans import models
from cinelake.sources import csv_files
from cinelake.sources.tables import FILE_BUNDLE_SCHEMA

SINGLE_ITERATION_SETTINGS = FactorSettings(n_factors=2, n_iterations=1, n_blocks=2)


@pytest.fixture(scope="module")
def ratings(spark):
    """Return synthetic ratings of ten movies by twelve users."""
    return spark.range(120).selectExpr(
        "id DIV 10 AS user_id",
        "id % 10 AS movie_id",
        "double(1 + id * id % 7 % 5) AS rating",
    )


def test_final_prediction_pushes_down_id_filters(spark, ratings, tmp_path):
    report = models.validate_and_save(
        ratings, str(tmp_path), 11, 7, SINGLE_ITERATION_SETTINGS
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(id,11)" in plan and "EqualTo(id,7)" in plan
    saved_model = RatingModel.load(spark, f"{tmp_path}/rating_model")
    expected = (
        saved_model.estimate(ratings.filter("user_id = 11 AND movie_id = 7"))
        .first()
        .estimate
    )
    final_row = report.filter("label = 'final'").first()
    assert (final_row.n_ratings, final_row.estimate) == (120, expected)


def test_large_csv_file_is_partitioned_in_contiguous_chunks(spark):
    session = spark.newSession()
    text = "\n".join(map(str, range(20_001)))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files_df = session.createDataFrame([("large.csv", text)], FILE_BUNDLE_SCHEMA)
    records = csv_files.parse_csv_records(files_df, ["number"])
    with_partition_ids = records.selectExpr("int(number)", "spark_partition_id()")
    numbers, partition_ids = zip(*sorted(with_partition_ids.collect()))
    assert numbers == tuple(range(1, 20_001))
    assert (
        np.bincount(partition_ids).max() < 5000
        and np.count_nonzero(np.diff(partition_ids)) < 100
    )
