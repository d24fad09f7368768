"""Profiling statistics for a clean catalog: genres, tagline words, collections and years."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, when

from cinelake.functions import text
from cinelake.operators.ordering import number_rows, number_rows_per_group
from cinelake.sources.storage import materialize

# Maximum number of bars in the word and collection charts.
CHART_LENGTH = 30


def _explode_genres(movies: DataFrame, *extra_columns: str) -> DataFrame:
    # A plain explode makes Spark infer a non-empty filter, which would decode every value twice.
    return movies.selectExpr(*extra_columns, "explode_outer(genres) AS genre").filter(
        "genre IS NOT NULL"
    )


def _explode_tagline_words(movies: DataFrame) -> DataFrame:
    return movies.select(explode(text.words("tagline")).alias("word"))


def count_genres(movies: DataFrame) -> DataFrame:
    """Return ``(genre, count)``. A genre listed twice on a movie is counted twice."""
    return _explode_genres(movies).groupBy("genre").count()


def compute_genre_shares(movies: DataFrame) -> DataFrame:
    """Extend :func:`count_genres` with each genre's ``share`` of all occurrences and its rank."""
    counts = number_rows(count_genres(movies), [desc("count"), "genre"])
    share = col("count") / counts.agg(F.sum("count")).scalar()
    return counts.select(
        "genre", "count", share.alias("share"), expr("int(place) AS place")
    )


def count_tagline_words(movies: DataFrame) -> DataFrame:
    """Return ``(word, count)`` over all taglines, preserving case and punctuation."""
    return _explode_tagline_words(movies).groupBy("word").count()


def find_frequent_words(movies: DataFrame, support: float = 0.002) -> DataFrame:
    """Return all tagline words with relative frequency >= ``support``, and none below half of it.

    Uses a fixed-size frequent-items sketch built in a single pass. Its frequency error is at most
    3.5 / sketch size, which is less than a quarter of ``support``.
    """
    n_reported = math.ceil(2 / support)
    n_tracked = math.ceil(16 / support)
    return (
        _explode_tagline_words(movies)
        .selectExpr(
            f"approx_top_k(word, {n_reported}, {n_tracked}) AS top",
            "count(*) AS total_words",
        )
        .selectExpr("inline(top) AS (word, estimate)", "total_words")
        .filter(f"estimate >= {0.75 * support} * total_words")
    )


def count_movies_by_collection(movies: DataFrame) -> DataFrame:
    """Return ``(belongs_to_collection, counts)``, excluding movies without a collection."""
    collection_movies = movies.filter("belongs_to_collection IS NOT NULL")
    return collection_movies.groupBy("belongs_to_collection").agg(
        count("*").alias("counts")
    )


def count_movies_by_year(movies: DataFrame) -> DataFrame:
    """Return ``(release_year, movie_counts)`` for each year with at least one movie."""
    year = F.year("release_date").alias("release_year")
    return movies.groupBy(year).agg(count("*").alias("movie_counts"))


def compute_yearly_genre_shares(movies: DataFrame) -> DataFrame:
    """Compute each genre's share of occurrences per year, along with its previous year's share."""
    occurrences = _explode_genres(movies, "year(release_date) AS release_year")
    counts = materialize(occurrences.groupBy("release_year", "genre").count())
    totals = counts.groupBy("release_year").agg(F.sum("count").alias("total"))
    next_year = "release_year + 1 AS release_year"
    return (
        counts.join(totals, "release_year")
        .join(
            totals.selectExpr(next_year, "total AS last_total"), "release_year", "left"
        )
        .join(
            counts.selectExpr(next_year, "genre", "count AS last_count"),
            ["release_year", "genre"],
            "left",
        )
        .selectExpr(
            "release_year",
            "genre",
            "count",
            "count / total AS share",
            "coalesce(last_count, 0) / last_total AS previous_share",
        )
    )


def compute_genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Compute the movie count and ``lift`` of each pair of co-occurring genres.

    Movies are pre-aggregated by genre set, so each distinct set is exploded only once.
    """
    genre_sets = materialize(
        movies.groupBy(expr("sort_array(array_distinct(genres)) AS genres")).count()
    ).filter("size(genres) > 0")
    genre_totals = (
        genre_sets.selectExpr("explode(genres) AS genre", "count")
        .groupBy("genre")
        .agg(F.sum("count").alias("n"))
    )
    n_with_genre = genre_sets.agg(F.sum("count")).scalar()
    return (
        genre_sets.selectExpr(
            "genres", "count", "posexplode(genres) AS (position, genre_a)"
        )
        .selectExpr(
            "genre_a",
            "explode(slice(genres, position + 2, size(genres))) AS genre_b",
            "count",
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("count").alias("n_movies"))
        .join(genre_totals.toDF("genre_a", "n_a"), "genre_a")
        .join(genre_totals.toDF("genre_b", "n_b"), "genre_b")
        .withColumn("lift", expr("n_movies / n_a / n_b") * n_with_genre)
        .select("genre_a", "genre_b", "n_movies", "lift")
    )


def build_catalog_report(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return row counts and data for all four charts as ``(section, label, n, share, place)``."""
    chart_columns = ("genres", "tagline", "belongs_to_collection", "release_date")
    movies = materialize(movies.select(*chart_columns))

    def build_section(name: str, counts: DataFrame, sort_key: str) -> DataFrame:
        return counts.toDF("label", "n").selectExpr(
            f"'{name}' AS section",
            "string(label) AS label",
            "n",
            f"bigint({sort_key}) AS sort_key",
        )

    def build_top_n_section(name: str, counts: DataFrame) -> DataFrame:
        return (
            build_section(name, counts, "-n")
            .orderBy("sort_key", "label")
            .limit(CHART_LENGTH)
        )

    sections = [
        build_section("size", movies.selectExpr("'movies'", "count(*)"), "0"),
        build_section("size", ratings.selectExpr("'ratings'", "count(*)"), "0"),
        build_section("genre", count_genres(movies), "-n"),
        build_top_n_section("word", count_tagline_words(movies)),
        build_top_n_section("collection", count_movies_by_collection(movies)),
        build_section("year", count_movies_by_year(movies), "label"),
    ]
    n_genre_occurrences = movies.selectExpr("sum(size(genres))").scalar()
    return (
        number_rows_per_group(
            reduce(DataFrame.union, sections), ["section"], ["sort_key", "label"]
        )
        .withColumn(
            "share", when(expr("section = 'genre'"), col("n") / n_genre_occurrences)
        )
        .selectExpr("section", "label", "n", "share", "int(place) AS place")
    )
