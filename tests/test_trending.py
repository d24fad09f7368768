import re

from cinelake.streaming import daily_totals


def test_aggregation_partition_count_scales_with_daily_totals(
    spark, tmp_path, new_plans, monkeypatch
):
    monkeypatch.setattr(daily_totals, "_TASK_ENTRIES", 63)
    batch_df = spark.range(120).selectExpr(
        "id user_id", "id movie_id", "4D rating", "id rated_at"
    )
    job = daily_totals.TrendingMovies(spark, str(tmp_path), k=1)
    job.apply(batch_df, 1)
    assert [row[1:] for row in job.read().collect()] == [(1, 0, 1, 4)] * 7
    assert re.search(r"hashpartitioning\(movie_id#\w+, 13\)", "".join(new_plans()))
