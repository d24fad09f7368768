"""Tests that run reports on small inputs and compare them with manually computed results."""

from datetime import date

import pytest

from cinelake.plans import audits, catalog, rankings, steps
from cinelake.streaming.sessions import stream_rating_sessions
from tests.awkward_rows import NOON_TIMESTAMP, rating, make_raw_movie, update
from tests.support import write_tables

MIDNIGHT_TIMESTAMP = NOON_TIMESTAMP - 12 * 3600


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: sorted(
        job(spark, write_tables(tmp_path, tables)).collect()
    )


def test_genre_shares_by_year(result):
    movies = [
        make_raw_movie(1, "A", "A", "B", release_date="2000"),
        make_raw_movie(2, "A", release_date="2000"),
        make_raw_movie(3, "A", "C", release_date="2001"),
        make_raw_movie(4, release_date="2002"),
        make_raw_movie(5, "A", release_date="2003"),
    ]
    assert result(catalog.genre_share_by_year, movies_raw=movies) == [
        (2000, "A", 3, 0.75, None),
        (2000, "B", 1, 0.25, None),
        (2001, "A", 1, 0.5, 0.75),
        (2001, "C", 1, 0.5, 0),
        (2003, "A", 1, 1, None),
    ]


def test_ranking_changes(result):
    # With equal vote counts, each score is midway between the movie's vote average and the global mean of 6.
    movies = [
        make_raw_movie(n, vote_average=str(vote))
        for n, vote in enumerate([9, 7, 5, 3], start=1)
    ]
    updates = [
        update(3, 1, "3", vote_average="8"),
        update(4, 1, "4", withdrawn=True),
        update(5, 1, "5", vote_average="0"),
    ]
    assert result(
        rankings.ranking_changes, movies_raw=movies, movie_updates=updates
    ) == [
        (1, "Movie 1", 1, 1, 7.5, 7.5, "same"),
        (2, "Movie 2", 2, 3, 6.5, 6.5, "down"),
        (3, "Movie 3", 3, 2, 5.5, 7, "up"),
        (4, "Movie 4", 4, None, 4.5, None, "left"),
        (5, "Movie 5", None, 4, None, 3, "entered"),
    ]


def test_link_coverage(result):
    links = {2: "two", 3: "30", 4: "40", 5: "1.0", 6: "1", 7: "1"}
    assert result(
        audits.link_coverage,
        movies_raw=[
            make_raw_movie(1),
            make_raw_movie(2, id="1", vote_count=""),
            make_raw_movie(40, vote_count="x"),
        ],
        movie_links=[
            {"movie_id": movie_id, "catalog_id": catalog_id}
            for movie_id, catalog_id in links.items()
        ],
        ratings=[rating(1, movie_id, 99.0) for movie_id in (None, 1, 2, 3, 4, 5, 5, 6)],
    ) == [
        (1, None, 1, "no_link"),
        (2, None, 1, "bad_link"),
        (3, 30, 1, "not_in_export"),
        (4, 40, 1, "rejected"),
        (5, 1, 2, "linked"),
        (6, 1, 1, "linked"),
    ]


def test_rating_quality(result):
    saturday = date(2022, 4, 16)
    sunday = date(2022, 4, 17)
    ratings = [
        rating(1, 1, 5.0, MIDNIGHT_TIMESTAMP, saturday),
        rating(1, 2, 5.5, MIDNIGHT_TIMESTAMP - 1, saturday),
        *[rating(None, 1, 9.0, None, saturday)] * 2,
        rating(1, 1, 5.0, MIDNIGHT_TIMESTAMP, sunday),
        rating(2, 1, float("nan"), MIDNIGHT_TIMESTAMP + 86_400, sunday),
    ]
    assert result(audits.rating_quality_report, ratings=ratings) == [
        (saturday, 4, 2, 1, 1, 2, 1, 1),
        (sunday, 2, 0, 1, 1, 0, 1, 1),
    ]


def test_late_arriving_rating_merges_two_sessions_across_midnight(result):
    on_time_events = [(1, 1.0, -1800), (2, 2.0, 1800), (3, 5.0, 3601)]
    ratings = [
        rating(1, movie_id, value, MIDNIGHT_TIMESTAMP + offset)
        for movie_id, value, offset in on_time_events
    ]
    ratings += [
        rating(user_id, 1, 3.0, MIDNIGHT_TIMESTAMP, date(2022, 8, user_id))
        for user_id in (1, 2)
    ]
    assert result(stream_rating_sessions, ratings=ratings) == [
        (1, MIDNIGHT_TIMESTAMP - 1800, MIDNIGHT_TIMESTAMP + 1800, 3, 2, 2),
        (1, MIDNIGHT_TIMESTAMP + 3601, MIDNIGHT_TIMESTAMP + 3601, 1, 1, 5),
        (2, MIDNIGHT_TIMESTAMP, MIDNIGHT_TIMESTAMP, 1, 1, 3),
    ]


def test_words_are_sorted_by_count_and_then_by_code_point(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"movies_raw": [make_raw_movie(1, tagline="é b z a Z z b z")]}
    )
    words = steps.words_by_frequency(spark, data_dir).select("word").collect()
    assert [row.word for row in words] == ["z", "b", "Z", "a", "é"]
