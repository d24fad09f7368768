"""Bayesian weighted rankings, which shrink ratings with few votes toward the global mean."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    desc,
    expr,
    percentile_approx,
    when,
)

from cinelake.functions.scores import desc_rounded, weighted_rating
from cinelake.functions.sql import double
from cinelake.operators.ordering import number_rows, number_rows_per_group
from cinelake.operators.quantiles import HistogramQuantiles, compute_group_quantile
from cinelake.session import run_in_parallel
from cinelake.sources.storage import materialize

# Only the top 10% of movies by vote count are ranked.
VOTE_QUANTILE = 0.9


@dataclass(frozen=True)
class VotePrior:
    """Bayesian prior that adds ``min_votes`` pseudo-votes of ``mean_vote`` to every movie.

    ``min_votes`` is also the minimum vote count required to be ranked. Both fields are ``None``
    for an empty catalog.
    """

    mean_vote: float | None
    min_votes: float | None

    def score(self, rating: str = "vote_average", votes: str = "vote_count") -> Column:
        """Return the weighted rating under this prior."""
        return weighted_rating(
            rating, votes, double(self.mean_vote), double(self.min_votes)
        )

    def contenders(self, movies: DataFrame) -> DataFrame:
        """Filter to movies with at least ``min_votes`` votes and add their ``score``."""
        eligible_movies = movies.filter(f"vote_count >= {double(self.min_votes)}")
        return eligible_movies.withColumn("score", self.score())


def compute_vote_priors(
    movies: DataFrame, quantiles: Sequence[float]
) -> list[VotePrior]:
    """Compute one prior per exact ``vote_count`` quantile, each with the mean ``vote_average``."""
    mean_vote, vote_histogram = run_in_parallel(
        movies.sparkSession,
        lambda: movies.agg(avg("vote_average")).first()[0],
        lambda: HistogramQuantiles(movies, "vote_count"),
    )
    return [
        VotePrior(mean_vote, vote_histogram.quantile(quantile))
        for quantile in quantiles
    ]


def compute_vote_prior(movies: DataFrame, quantile: float = VOTE_QUANTILE) -> VotePrior:
    """Compute the prior for a single exact ``vote_count`` quantile."""
    return compute_vote_priors(movies, [quantile])[0]


def compute_approx_vote_prior(
    movies: DataFrame, quantile: float = VOTE_QUANTILE, accuracy: int = 10_000
) -> VotePrior:
    """Approximate the prior in one pass, with a relative rank error of at most ``1 / accuracy``."""
    threshold = percentile_approx("vote_count", quantile, accuracy).cast("double")
    return VotePrior(*movies.agg(avg("vote_average"), threshold).first())


def rank_movies(
    movies: DataFrame,
    quantile: float = VOTE_QUANTILE,
    ties: Sequence[str] = ("id", "record_no"),
) -> DataFrame:
    """Rank the movies at or above the vote count quantile, adding ``score`` and ``place``."""
    return number_rows(
        compute_vote_prior(movies, quantile).contenders(movies), [desc("score"), *ties]
    )


def build_ranking_table(
    movies: DataFrame, *extra_columns: str, quantile: float = VOTE_QUANTILE
) -> DataFrame:
    """Rank clean movies and return ``(record_no, id, title, *extra_columns, score, place)``."""
    vote_columns = ("vote_average", "vote_count")
    projected_df = movies.selectExpr(
        "record_no", "id", "title", *extra_columns, *vote_columns
    )
    return rank_movies(projected_df, quantile).drop(*vote_columns)


def rank_within_genres(movies: DataFrame, quantile: float = VOTE_QUANTILE) -> DataFrame:
    """Rank movies within each genre, using a separate prior per genre."""
    movie_genres = materialize(
        movies.selectExpr(
            "explode(array_distinct(genres)) AS genre",
            "record_no",
            "id",
            "title",
            "vote_average",
            "vote_count",
        )
    )
    mean_votes = movie_genres.groupBy("genre").agg(
        avg("vote_average").alias("mean_vote")
    )
    thresholds = compute_group_quantile(
        movie_genres, ["genre"], "vote_count", quantile, "min_votes"
    )
    score = weighted_rating("vote_average", "vote_count", "mean_vote", "min_votes")
    eligible_movies = (
        movie_genres.join(materialize(mean_votes.join(thresholds, "genre")), "genre")
        .filter("vote_count >= min_votes")
        .withColumn("score", score)
        .select("genre", "record_no", "id", "title", "score")
    )
    return number_rows_per_group(
        eligible_movies, ["genre"], [desc_rounded("score"), "id", "record_no"]
    )


def rank_collections(movies: DataFrame, quantile: float = VOTE_QUANTILE) -> DataFrame:
    """Rank all collections by their movies' pooled votes, using the catalog-wide prior."""
    prior = compute_vote_prior(movies, quantile)
    mean_vote = double(prior.mean_vote)
    min_votes = double(prior.min_votes)
    weighted_sum = f"sum(vote_count * vote_average) + {min_votes} * {mean_vote}"
    collections = (
        movies.filter("belongs_to_collection IS NOT NULL")
        .groupBy("belongs_to_collection")
        .agg(
            expr("count(*) AS n_movies"),
            expr("try_sum(vote_count) AS total_votes"),
            expr("min(release_date) AS first_release"),
            expr("max(release_date) AS last_release"),
            expr(
                f"try_divide({weighted_sum}, sum(double(vote_count)) + {min_votes}) AS score"
            ),
        )
    )
    return number_rows(collections, [desc_rounded("score"), "belongs_to_collection"])


def compare_thresholds(movies: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Report the prior, ranked movie count and top score at each vote count percentile."""
    priors = compute_vote_priors(
        movies, [percentile / 100 for percentile in percentiles]
    )
    stack_args = ", ".join(
        f"{percentile}, {double(prior.mean_vote)}, {double(prior.min_votes)}"
        for percentile, prior in zip(percentiles, priors)
    )
    is_eligible = expr("vote_count >= min_votes")
    score = weighted_rating("vote_average", "vote_count", "mean_vote", "min_votes")
    return (
        movies.selectExpr(
            "vote_average",
            "vote_count",
            f"stack({len(priors)}, {stack_args}) AS (quantile_pct, mean_vote, min_votes)",
        )
        .groupBy("quantile_pct", "mean_vote", "min_votes")
        .agg(
            count("*").alias("n_movies"),
            count_if(is_eligible).alias("n_ranked"),
            F.max(when(is_eligible, score)).alias("top_score"),
        )
        .select(
            "quantile_pct",
            "n_movies",
            "mean_vote",
            "min_votes",
            "n_ranked",
            "top_score",
        )
    )


def compare_rankings(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Report each id's rank change between two rankings. Ids must be unique in each ranking."""
    old_df, new_df = (
        ranking.selectExpr(
            "id",
            f"title AS {prefix}_title",
            f"place AS {prefix}_place",
            f"score AS {prefix}_score",
        )
        for prefix, ranking in (("old", old_ranking), ("new", new_ranking))
    )
    return old_df.join(new_df, "id", "full").selectExpr(
        "id",
        "if(new_place IS NULL, old_title, new_title) AS title",
        "old_place",
        "new_place",
        "old_score",
        "new_score",
        """CASE
            WHEN old_place IS NULL THEN 'entered'
            WHEN new_place IS NULL THEN 'left'
            WHEN new_place < old_place THEN 'up'
            WHEN new_place > old_place THEN 'down'
            ELSE 'same'
        END AS movement""",
    )
