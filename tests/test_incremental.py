"""Test merges and streams under replays, reordering and crashes. SQL tests cover the basic results."""

import os

import pytest
from cinelake.operators.cleaning import MOVIE_FIELDS
from cinelake.operators.factors import fit_factors
from cinelake.operators.upserts import CatalogTable, RatingsTable
from cinelake.plans import inputs
from cinelake.sources import storage
from cinelake.sources.tables import read_table
from cinelake.statements import load_statement
from cinelake.streaming.daily_totals import DailyGenreRatings, TrendingMovies
from cinelake.streaming.genres import GenreCounts
from cinelake.streaming.rating_files import RatingFileIngest
from cinelake.streaming.runner import split_into_micro_batches
from cinelake.streaming.scoring import stream_mf_updates, stream_score_requests
from cinelake.streaming.sessions import RatingSessions
from cinelake.streaming.votes import MovieVotes, stream_movie_votes
from tests.support import assert_matches_sql, load_rows, write_tables


def split_into_shuffled_batches(df):
    """Split rows into two batches by hash, ignoring event-time order."""
    return [df.filter(f"pmod(xxhash64(*), 2) = {bucket}") for bucket in (0, 1)]


def replay_with_crash(monkeypatch, batches, job, table):
    """Replay the batches, crashing once between writing ``table``'s version 2 and committing it."""
    write_note = storage.write_note

    def crash_before_commit(spark, folder, name, content):
        if folder.startswith(table.path) and content["version"] == 2:
            raise OSError("crash")
        write_note(spark, folder, name, content)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "write_note", crash_before_commit)
        with pytest.raises(Exception, match="crash"):
            job.backfill(batches)
    assert table.next_version() == 2
    job.backfill(batches)
    assert table.next_version() == 3


def test_catalog_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    catalog = CatalogTable(spark, str(tmp_path))
    catalog.start(inputs.movies(spark, awkward_dir))
    updates = read_table(spark, awkward_dir, "movie_updates")
    first, second, third = split_into_micro_batches(updates, "movie_updates")
    for batch in (third, first, second, third):
        catalog.merge(batch)
    merged = catalog.read().select(*MOVIE_FIELDS, "update_no")
    assert_matches_sql(merged, awkward_dir, load_statement("merge_movie_updates"))
    rejected = (
        catalog.quarantine.read()
        .filter("update_no > 9000")
        .select("update_no", "vote_count")
    )
    assert sorted(rejected.collect()) == [(30002, "NaN"), (30003, None)]


def test_rating_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    table = RatingsTable(spark, str(tmp_path))
    first, second, third = split_into_micro_batches(
        read_table(spark, awkward_dir, "ratings"), "ratings"
    )
    for batch in (third, first, second, third):
        table.merge(batch)
    assert_matches_sql(
        table.read(), awkward_dir, load_statement("merge_rating_exports")
    )
    n_rejected = table.quarantine.read().groupBy().sum("count").first()[0]
    n_valid = inputs.usable_ratings(spark, awkward_dir).count()
    assert n_rejected + n_valid == len(load_rows(awkward_dir, "ratings"))


@pytest.mark.parametrize(
    ("kind", "last_table", "expected"),
    [
        (MovieVotes, "votes", "stream_movie_votes"),
        (DailyGenreRatings, "days", "stream_daily_genre_ratings"),
        (TrendingMovies, "charts", "stream_trending_movies"),
        (RatingSessions, "sessions", "stream_rating_sessions"),
    ],
)
def test_rating_streams_handle_out_of_order_data_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, kind, last_table, expected
):
    static_inputs = (
        [inputs.film_genres(spark, awkward_dir)] if kind is DailyGenreRatings else []
    )
    job = kind(spark, str(tmp_path), *static_inputs)
    batches = split_into_shuffled_batches(read_table(spark, awkward_dir, "ratings"))
    replay_with_crash(monkeypatch, batches, job, getattr(job, last_table))
    assert_matches_sql(job.read(), awkward_dir, load_statement(expected))


def test_genre_counts_handle_out_of_order_data_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = GenreCounts(spark, str(tmp_path))
    job.start(inputs.movies(spark, awkward_dir))
    batches = split_into_shuffled_batches(
        read_table(spark, awkward_dir, "movie_updates")
    )
    replay_with_crash(monkeypatch, batches, job, job.counts)
    counts_sql = f"SELECT genre, final_count AS count FROM ({load_statement('stream_genre_counts')})"
    assert_matches_sql(job.read(), awkward_dir, f"{counts_sql} WHERE count > 0")


def test_csv_files_are_ingested_incrementally(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    job = RatingFileIngest(spark, str(tmp_path / "state"))
    input_dir.mkdir()
    files = load_rows(awkward_dir, "rating_files")
    for new_files in (files[:2], [], files[2:]):
        for file in new_files:
            (input_dir / file["file_name"]).write_bytes(file["csv_text"].encode())
        job.catch_up(str(input_dir))
    assert_matches_sql(job.read(), awkward_dir, load_statement("stream_rating_files"))
    rejected = job.quarantine.read().filter("file_name = 'odd.csv'").collect()
    assert sorted(str(record.rating) for record in rejected) == [
        "3,5",
        "NaN",
        "None",
        "None",
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = RatingFileIngest(spark, str(tmp_path / "state"))
    input_dir.mkdir()
    for user_id, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        (input_dir / f"{user_id}.csv").write_text(
            f"userId,movieId,rating,timestamp\n{user_id},2,3,4\r\n"
        )
        os.utime(input_dir / f"{user_id}.csv", (mtime, mtime))
        job.catch_up(str(input_dir))
    assert sorted(job.read().collect()) == [(0, 2, 3, 4), (1, 2, 3, 4)]


def test_backfill_raises_if_source_table_has_grown(spark, awkward_dir, tmp_path):
    subset_dir = write_tables(
        tmp_path / "half", {"ratings": load_rows(awkward_dir, "ratings")[::2]}
    )
    stream_movie_votes(spark, subset_dir, str(tmp_path))
    with pytest.raises(ValueError, match="has changed"):
        stream_movie_votes(spark, awkward_dir, str(tmp_path))


def test_predictions_are_stable_after_restart_with_different_ratings(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    pair = {"user_id": 1, "movie_id": 32}
    for request_id, rating in enumerate([2.0, 5.0]):
        tables = {
            "ratings": [pair | {"rating": rating}],
            "prediction_requests": [pair | {"request_id": request_id}],
        }
        data_dir = write_tables(tmp_path / str(request_id), tables)
        read_table(spark, data_dir, "prediction_requests").write.parquet(
            input_dir, mode="append"
        )
        predictions = stream_score_requests(spark, data_dir, str(tmp_path), input_dir)
    assert [prediction.estimate for prediction in predictions.collect()] == [2.0, 2.0]


def test_streamed_requests_are_scored_exactly_once(spark, awkward_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    for requests in split_into_shuffled_batches(
        read_table(spark, awkward_dir, "prediction_requests")
    ):
        requests.write.parquet(input_dir, mode="append")
        predictions = stream_score_requests(spark, awkward_dir, state_dir, input_dir)
    assert_matches_sql(
        predictions, awkward_dir, load_statement("stream_score_requests")
    )


def test_streaming_model_covers_all_users_and_movies(spark, awkward_dir):
    rating_counts = stream_mf_updates(spark, awkward_dir).select(
        "kind", "id", "n_ratings"
    )
    expected_sql = (
        f"SELECT kind, id, n_ratings FROM ({load_statement('rating_biases')})"
    )
    assert_matches_sql(rating_counts, awkward_dir, expected_sql)
