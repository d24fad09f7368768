"""Movie and collection rankings by weighted rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cinelake.functions.scores import desc_rounded
from cinelake.functions.sql import double
from cinelake.operators import films, ranking, upserts
from cinelake.operators.ordering import number_rows, top_per_group
from cinelake.operators.ratings import get_latest_ratings
from cinelake.plans import inputs
from cinelake.session import run_in_parallel
from cinelake.sources.storage import materialize, resolve_output_path, store
from cinelake.sources.tables import read_table

THRESHOLD_PERCENTS = (50, 75, 90, 95, 99)


def movie_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quantile: float = ranking.VOTE_QUANTILE,
) -> DataFrame:
    """Rank the most-voted movies (the top 10% by default) and write them in rank order."""
    ranked_movies = ranking.build_ranking_table(
        inputs.movies(spark, data_dir), quantile=quantile
    )
    sorted_movies = ranked_movies.orderBy("place").select("id", "title", "score")
    store(sorted_movies, resolve_output_path(spark, output_dir, "movie_ranking"))
    return ranked_movies


def approx_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the movies above an approximate vote threshold, using two scans and no sort."""
    movies = inputs.movies(spark, data_dir)
    prior = ranking.compute_approx_vote_prior(movies)
    return prior.contenders(movies).selectExpr(
        "record_no",
        "id",
        "title",
        "vote_count",
        f"{double(prior.min_votes)} AS min_votes",
        "score",
    )


def ranking_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranking parameters and size across vote quantiles to help choose a threshold."""
    return ranking.compare_thresholds(
        inputs.movies(spark, data_dir), THRESHOLD_PERCENTS
    )


def genre_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies within each genre, using a per-genre mean and vote threshold."""
    return ranking.rank_within_genres(inputs.movies(spark, data_dir))


def best_movies_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` ranked movies for each release year."""
    ranked_movies = ranking.build_ranking_table(
        inputs.movies(spark, data_dir), "year(release_date) AS release_year"
    )
    top_movies = top_per_group(
        ranked_movies, ["release_year"], ["place"], k, "year_place"
    )
    return top_movies.selectExpr(
        "release_year", "year_place", "id", "title", "score", "place AS overall_place"
    )


def collection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank collections by the aggregated votes of their movies."""
    return ranking.rank_collections(inputs.movies(spark, data_dir))


def ranking_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by the weighted score of users' latest ratings, and join the catalog average."""
    votes, movie_metadata = run_in_parallel(
        spark,
        lambda: materialize(
            get_latest_ratings(inputs.usable_ratings(spark, data_dir))
            .groupBy("movie_id")
            .agg(expr("count(*) AS vote_count"), expr("avg(rating) AS vote_average"))
        ),
        lambda: films.linked_films(
            read_table(spark, data_dir, "movie_links"),
            inputs.movies(spark, data_dir),
            "title",
            "vote_average AS catalog_average",
        ),
    )
    eligible_movies = ranking.compute_vote_prior(votes).contenders(votes)
    return (
        number_rows(eligible_movies, [desc_rounded("score"), "movie_id"])
        .join(movie_metadata, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "title",
            "vote_count AS n_users",
            "vote_average AS mean_rating",
            "score",
            "place",
            "catalog_average AS vote_average",
        )
    )


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the movies that entered, left or moved in the ranking after the catalog updates."""
    movies = inputs.movies(spark, data_dir)
    updates = read_table(spark, data_dir, "movie_updates")

    def rank_catalog(catalog: DataFrame) -> DataFrame:
        votes = materialize(catalog.select("id", "title", "vote_average", "vote_count"))
        return ranking.rank_movies(votes, ties=["id"])

    old_ranking, new_ranking = run_in_parallel(
        spark,
        lambda: rank_catalog(films.first_records(movies)),
        lambda: rank_catalog(upserts.apply_catalog_updates(movies, updates)),
    )
    return ranking.compare_rankings(old_ranking, new_ranking)
