import math

import pyarrow.parquet as pq
import pytest

from cinelake.plans import rankings
from cinelake.statements import load_statement
from tests.awkward_rows import make_raw_movie
from tests.support import collect_rows, run_sql, write_tables


def write_catalog_with_votes(data_dir, votes):
    raw = [
        make_raw_movie(movie_id, vote_average=str(average), vote_count=str(count))
        for movie_id, (average, count) in enumerate(votes, start=1)
    ]
    return write_tables(data_dir, {"movies_raw": raw})


@pytest.mark.parametrize(
    ("quantile", "scores"),
    [(0.9, {5: 8.190476}), (0.5, {5: 8.886792, 3: 7.0, 4: 5.461538})],
)
def test_ranking_matches_hand_computed_scores(spark, tmp_path, quantile, scores):
    data_dir = write_catalog_with_votes(
        tmp_path, [(8, 1), (6, 2), (7, 3), (5, 10), (9, 50)]
    )
    ranking = (
        rankings.movie_ranking(spark, data_dir, quantile=quantile)
        .orderBy("place")
        .collect()
    )
    assert [(row.id, round(row.score, 6)) for row in ranking] == list(scores.items())


def test_ranks_all_movies_with_null_scores_when_no_votes(spark, tmp_path):
    ranking = rankings.movie_ranking(
        spark, write_catalog_with_votes(tmp_path, [(0, 0)] * 3)
    )
    expected = [(n, n, None) for n in (1, 2, 3)]
    assert sorted(ranking.select("place", "id", "score").collect()) == expected


def test_ranking_is_written_in_rank_order(spark, small_dir, tmp_path):
    ranking = rankings.movie_ranking(spark, small_dir, str(tmp_path)).orderBy("place")
    stored = pq.read_table(tmp_path / "movie_ranking").to_pylist()
    assert stored == collect_rows(ranking.select("id", "title", "score"))


def test_approx_ranking_has_threshold_within_tolerance_and_exact_scores(
    spark, small_dir
):
    movies = run_sql(small_dir, load_statement("votes_beside_prior")).to_pylist()
    ranking = collect_rows(rankings.approx_movie_ranking(spark, small_dir))
    (m,) = {row["min_votes"] for row in ranking}
    vote_counts = sorted(movie["vote_count"] for movie in movies)
    last_index = len(movies) - 1
    assert (
        vote_counts[math.floor(0.899 * last_index)]
        <= m
        <= vote_counts[math.ceil(0.901 * last_index)]
    )
    expected = {
        movie["record_no"]: (v * movie["vote_average"] + m * movie["mean_vote"])
        / (v + m)
        for movie in movies
        if (v := movie["vote_count"]) >= m
    }
    assert {row["record_no"]: row["score"] for row in ranking} == pytest.approx(
        expected
    )
