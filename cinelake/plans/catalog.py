"""Catalog statistics by genre, tagline word, collection and release year."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import profiles
from cinelake.plans import inputs
from cinelake.sources.storage import resolve_output_path, scratch, store


@scratch()
def catalog_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of table sizes and the data for the genre, word, collection and year charts."""
    ratings = inputs.load_all_ratings(spark, data_dir)
    report = profiles.build_catalog_report(inputs.movies(spark, data_dir), ratings)
    return store(report, resolve_output_path(spark, output_dir, "catalog_report"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre."""
    return profiles.count_genres(inputs.movies(spark, data_dir))


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of all genre occurrences, in descending order."""
    return profiles.compute_genre_shares(inputs.movies(spark, data_dir))


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of releases per year, along with its previous-year share."""
    return profiles.compute_yearly_genre_shares(inputs.movies(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for genre pairs."""
    return profiles.compute_genre_cooccurrence(inputs.movies(spark, data_dir))


def tagline_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the taglines."""
    return profiles.count_tagline_words(inputs.movies(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tagline words using bounded memory."""
    return profiles.find_frequent_words(inputs.movies(spark, data_dir))


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each collection."""
    return profiles.count_movies_by_collection(inputs.movies(spark, data_dir))


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies released in each year."""
    return profiles.count_movies_by_year(inputs.movies(spark, data_dir))
