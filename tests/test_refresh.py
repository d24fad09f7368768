import pytest

from cinelake.cli import main
from cinelake.operators.rating_model import RatingModel
from cinelake.plans.analysis import analyze_clean_tables, delivery_to_analysis
from cinelake.plans.refresh import DailyRefresh, read_published
from cinelake.plans.republish import refresh_from_updates
from cinelake.statements import load_statement
from tests.awkward_rows import make_movie_csv, make_raw_movie, update
from tests.support import assert_matches_sql, run_sql, write_tables


class SimulatedCrash(BaseException):
    pass


class RefreshFailingInSimilarity(DailyRefresh):
    def similarity(self):
        self.spark.range(3).write.parquet(self.path("similarity"))
        raise SimulatedCrash


class RefreshFailingInCleaning(DailyRefresh):
    failures_left = 0

    def land_ratings(self):
        self.failures_left -= 1
        if self.failures_left >= 0:
            raise OSError("storage hiccup")
        return super().land_ratings()

    def clean_movies(self):
        raise SimulatedCrash


@pytest.fixture
def csv_dir(tmp_path):
    """Write input CSV files for two movies, with the higher ID in the file that sorts first."""
    files = {
        "movie_files/b.csv": make_movie_csv(
            [make_raw_movie(1, "Farce", vote_count="1")]
        ),
        "movie_files/a.csv": make_movie_csv(
            [make_raw_movie(2, "Farce", title='Two,\n"too"')]
        ),
        "rating_files/r.csv": "userId,movieId,rating,timestamp\n1,2,3.5,4\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    return str(tmp_path / "in")


def test_crashed_run_keeps_previous_output_and_resumes(
    spark, csv_dir, awkward_dir, tmp_path
):
    work_dir = str(tmp_path / "work")
    publish_dir = str(tmp_path / "public")
    dir_args = ["--work-dir", work_dir, "--publish-dir", publish_dir]
    main(["daily_refresh", csv_dir, *dir_args, "--run-id", "monday"])
    monday_rows = [
        ("movies_processing2", 1, "Movie 1", None, 2, 'Two,\n"too"'),
        ("movies_processing2", 2, 'Two,\n"too"', None, 1, "Movie 1"),
        ("movies_ranking", 2, 'Two,\n"too"', pytest.approx(6), None, None),
    ]

    with pytest.raises(SimulatedCrash):
        RefreshFailingInSimilarity(
            spark, awkward_dir, work_dir, publish_dir, "tuesday"
        ).run()
    assert sorted(read_published(spark, publish_dir).collect()) == monday_rows
    ranking_files = sorted((tmp_path / "work/tuesday/ranking").iterdir())

    resumed = DailyRefresh(spark, awkward_dir, work_dir, publish_dir, "tuesday")
    resumed.run()
    assert_matches_sql(
        read_published(spark, publish_dir), awkward_dir, load_statement("daily_refresh")
    )
    assert sorted((tmp_path / "work/tuesday/ranking").iterdir()) == ranking_files
    resumed_stages = {
        row.stage for row in resumed.progress().collect() if row.attempt == 2
    }
    assert resumed_stages == {"similarity", "publish"}


@pytest.mark.parametrize(("failures", "outcome"), [(1, SimulatedCrash), (2, OSError)])
def test_failed_stage_is_retried_once(spark, csv_dir, failures, outcome):
    refresh = RefreshFailingInCleaning(spark, csv_dir)
    refresh.failures_left = failures
    with pytest.raises(outcome):
        refresh.run()
    completed_stages = {row.stage for row in refresh.progress().collect()}
    assert ("land_ratings" in completed_stages) == (failures == 1)


def test_analysis_builds_report_and_model_from_refresh_output(spark, csv_dir, tmp_path):
    DailyRefresh(spark, csv_dir, work_dir=str(tmp_path)).run()
    report = analyze_clean_tables(
        spark, str(tmp_path), model_dir=str(tmp_path)
    ).collect()
    rows = {(row.section, row.label): row for row in report}
    assert (
        rows["size", "movies"].n,
        rows["size", "ratings"].n,
        rows["genre", "Farce"].n,
    ) == (2, 1, 2)
    assert (rows["model", "final"].n, rows["model", "final"].estimate) == (1, 3.5)
    assert RatingModel.load(spark, f"{tmp_path}/rating_model").global_mean == 3.5


@pytest.mark.job(delivery_to_analysis, "small_dir")
def test_end_to_end_model_beats_baseline(run, small_dir):
    rows = {(row.section, row.label): row for row in run.rows}
    stats_by_stage = {
        row["stage"]: row
        for row in run_sql(small_dir, load_statement("refresh_report")).to_pylist()
    }
    for table in ("movies", "ratings"):
        assert rows["size", table].n == stats_by_stage[f"clean_{table}"]["n_rows"]
    assert rows["model", "mean"].rmse < rows["model", "mean"].baseline_rmse


def test_updates_are_applied_to_published_neighbors_idempotently(spark, tmp_path):
    taglines = {1: "red fox", 2: "red hen", 3: "blue sea", 4: "blue sky"}
    tables = {
        "movies_raw": [
            make_raw_movie(movie_id, tagline=text)
            for movie_id, text in taglines.items()
        ],
        "movie_updates": [
            update(1, 1, "2", withdrawn=True),
            update(2, 1, "0", tagline="sly fox"),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    dir_kwargs = {
        "catalog_dir": f"{tmp_path}/catalog",
        "publish_dir": f"{tmp_path}/public",
    }
    for _ in range(2):
        changes = refresh_from_updates(spark, data_dir, **dir_kwargs).orderBy("id")
        assert changes.drop("title", "score", "similar_movie_name").collect() == [
            (0, 1, None, "added"),
            (1, 0, 2, "rematched"),
            (2, None, 1, "removed"),
            (3, 4, 4, "kept"),
            (4, 3, 3, "kept"),
        ]
