"""Rating validation filters and basic views of the user-movie matrix."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from cinelake.operators.ordering import number_rows
from cinelake.operators.quantiles import compute_group_quantile
from cinelake.session import run_in_parallel
from cinelake.sources.storage import materialize, release

COMPLETE_RATING_FILTER = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
)
VALID_RATING_FILTER = f"{COMPLETE_RATING_FILTER} AND rating BETWEEN 0.5 AND 5"
N_FOLDS = 4
# A rating of four stars or more counts as a like.
LIKE_THRESHOLD = 4

_START_OF_2100 = 4_102_444_800


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a rating between 0.5 and 5. Does not deduplicate."""
    return ratings.filter(VALID_RATING_FILTER)


def filter_valid_timestamps(ratings: DataFrame) -> DataFrame:
    """Keep rows whose ``rated_at`` timestamp falls in the years 1970 to 2099."""
    return ratings.filter(f"rated_at >= 0 AND rated_at < {_START_OF_2100}")


def get_latest_ratings(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest rating for each user-movie pair, plus any additional ``aggregates``.

    Null timestamps are treated as the oldest, and ties go to the higher rating.
    """
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(expr("max(struct(rated_at, rating)) AS latest"), *aggregates)
        .select("*", "latest.rating", "latest.rated_at")
        .drop("latest")
    )


def assign_folds(ratings: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` by hashing the user-movie pair, independent of other rows and of row order."""
    digest = "md5(concat_ws(':', user_id, movie_id))"
    return ratings.withColumn(
        "fold", expr(f"int(bigint(conv(left({digest}, 8), 16, 10)) % {n_folds})")
    )


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings with contiguous ``user_index`` and ``movie_index``, and index-to-id lookup tables."""

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame


def index_ratings(ratings: DataFrame) -> RatingMatrix:
    """Assign zero-based indices to the users and movies of valid ratings, ordered by id."""

    def build_index(id_col: str, index_col: str) -> DataFrame:
        numbered = number_rows(ratings.select(id_col).distinct(), [id_col])
        return numbered.selectExpr(f"place - 1 AS {index_col}", id_col)

    users, movies = run_in_parallel(
        ratings.sparkSession,
        lambda: build_index("user_id", "user_index"),
        lambda: build_index("movie_id", "movie_index"),
    )
    indexed = ratings.join(movies, "movie_id").join(users, "user_id")
    return RatingMatrix(
        indexed.select("user_index", "movie_index", "rating"), users, movies
    )


def compute_movie_statistics(ratings: DataFrame) -> DataFrame:
    """Compute summary statistics of each movie's valid ratings.

    Returns rating and user counts, mean, exact median, standard deviation and half-star histogram.
    """
    bin_counts = ", ".join(
        f"count_if(ceil(rating * 2) = {bin_index})" for bin_index in range(1, 11)
    )
    moments = ratings.groupBy("movie_id").agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS mean_rating"),
        expr("stddev_pop(rating) AS std_rating"),
        expr(f"array({bin_counts}) AS histogram"),
    )
    user_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    medians = compute_group_quantile(
        ratings, ["movie_id"], "rating", 0.5, "median_rating"
    )
    return (
        moments.join(user_counts, "movie_id")
        .join(medians, "movie_id")
        .select(
            "movie_id",
            "n_ratings",
            "n_users",
            "mean_rating",
            "median_rating",
            "std_rating",
            "histogram",
        )
    )


def compute_k_core(ratings: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the largest set of distinct pairs where every user and movie meets ``min_degree``.

    Users and movies are pruned alternately until convergence. Each pass materializes only the
    remaining ids of one side; the pairs are materialized once.
    """
    pairs = materialize(ratings.select("user_id", "movie_id").distinct())

    def filter_by_degree(
        remaining_pairs: DataFrame, id_col: str, degree_col: str
    ) -> DataFrame:
        degrees = remaining_pairs.groupBy(id_col).agg(count("*").alias(degree_col))
        return materialize(degrees.filter(f"{degree_col} >= {min_degree}"))

    movies = filter_by_degree(pairs, "movie_id", "movie_users")
    prev_n_movies = None
    n_movies = movies.count()
    prev_dfs = [movies]
    while n_movies != prev_n_movies:
        users = filter_by_degree(
            pairs.join(movies, "movie_id", "left_semi"), "user_id", "user_movies"
        )
        movies = filter_by_degree(
            pairs.join(users, "user_id", "left_semi"), "movie_id", "movie_users"
        )
        release(*prev_dfs)
        prev_n_movies = n_movies
        n_movies = movies.count()
        prev_dfs = [users, movies]
    core = pairs.join(movies, "movie_id").join(users, "user_id")
    return core.select("user_id", "movie_id", "user_movies", "movie_users")
