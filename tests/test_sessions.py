import pytest

from cinelake.streaming.sessions import RatingSessions


@pytest.mark.parametrize("n_users", [1, 40], ids=["a hot user", "ordinary users"])
def test_only_hot_users_are_reshuffled_by_session(spark, tmp_path, shuffles, n_users):
    events = [(1, 0), (2, 0), (2, 10), (1, 1700), (3, 3500), (3, 5301)]
    rows = [
        (user, movie, 4.0, rated_at)
        for user in range(n_users)
        for movie, rated_at in events
    ]
    schema = "user_id long, movie_id long, rating double, rated_at long"
    job = RatingSessions(spark, str(tmp_path))
    job.apply(spark.createDataFrame(rows, schema), 1)
    sessions = [(0, 3500, 5, 3, 4), (5301, 5301, 1, 1, 4)]
    expected = [(user, *session) for user in range(n_users) for session in sessions]
    assert sorted(job.read().collect()) == expected
    assert any({"started_at", "movie_id"} <= columns for columns in shuffles()) == (
        n_users == 1
    )
