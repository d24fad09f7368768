"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from cinelake.plans import catalog, inputs, models, rankings
from cinelake.streaming.daily_totals import stream_daily_genre_ratings


@pytest.fixture
def like_large_data(spark):
    """Return a session with automatic broadcast joins disabled and a 4 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return session


@pytest.fixture(scope="module")
def hot_dir(spark, small_dir, tmp_path_factory):
    """Write multi-file tables, skewed so that one movie has a third of the ratings."""
    data_dir = tmp_path_factory.mktemp("hot")
    for name in ("movies_raw", "movie_links", "ratings"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "ratings":
            skewed_key_expr = "if(rated_at % 3 = 0, 1, movie_id) AS movie_id"
            df = df.selectExpr(
                "user_id", skewed_key_expr, "rating", "rated_at", "export_date"
            )
        df.repartition(4).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_cleaning_plan_has_no_shuffle_and_one_python_eval(spark, small_dir, new_plans):
    inputs.movies(spark, small_dir).write.format("noop").save(mode="append")
    (plan,) = new_plans()
    assert re.findall(r"\(\d+\) (\w*(?:Exchange|Python))", plan) == ["ArrowEvalPython"]


def test_ranking_prunes_unused_columns(spark, small_dir, new_plans):
    rankings.movie_ranking(spark, small_dir)
    schemas = "".join(re.findall("ReadSchema: .*", "".join(new_plans())))
    assert "vote_count" in schemas and not re.search(
        "overview|genres|tagline|collection", schemas
    )


def test_word_counts_use_partial_aggregation(spark, small_dir, new_plans):
    catalog.tagline_word_counts(spark, small_dir).collect()
    assert "partial_count" in new_plans()[-1]


@pytest.mark.parametrize(
    "job",
    [
        models.rating_biases,
    ],
)
def test_hot_key_triggers_skew_join_without_broadcast(
    like_large_data, hot_dir, new_plans, job
):
    job(like_large_data, hot_dir).write.format("noop").save(mode="append")
    assert "skew=true" in "".join(new_plans())


def test_hot_key_triggers_skew_join_in_micro_batches(
    like_large_data, hot_dir, new_plans
):
    stream_daily_genre_ratings(like_large_data, hot_dir)
    assert "skew=true" in "".join(new_plans())
