"""Individual steps of the daily pipeline, run over the full input for debugging and tracing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, desc, sort_array

from cinelake.functions import lists, literals, text
from cinelake.functions.sql import double
from cinelake.operators import cleaning, neighbors, profiles, ranking, tfidf
from cinelake.operators.ordering import cyclic_successors
from cinelake.operators.quantiles import HistogramQuantiles
from cinelake.plans import ingest, inputs
from cinelake.sources.csv_files import write_and_reload_csv
from cinelake.sources.storage import resolve_output_path
from cinelake.sources.tables import read_table


def _read_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw")


def delivered_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source movie files with all 24 columns as strings."""
    return ingest.read_movie_records(spark, data_dir)


def first_records(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` records of the catalog export."""
    return _read_raw_movies(spark, data_dir).orderBy("record_no").limit(n_rows)


def kept_movie_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight raw string columns used by the cleaning step."""
    return _read_raw_movies(spark, data_dir).select("record_no", *cleaning.MOVIE_FIELDS)


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings without the timestamp and export date columns."""
    return read_table(spark, data_dir, "ratings").drop("rated_at", "export_date")


def ratings_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating triples as CSV with a header, and read them back."""
    path = resolve_output_path(spark, output_dir, "rating_triples")
    return write_and_reload_csv(rating_triples(spark, data_dir), path)


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the id and vote columns as numbers, returning null for invalid values."""
    parsed_df = cleaning.parse_required(_read_raw_movies(spark, data_dir))
    return parsed_df.select("record_no", "id", "vote_average", "vote_count")


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's release date, returning null for invalid values."""
    return cleaning.parse_required(_read_raw_movies(spark, data_dir)).select(
        "record_no", "release_date"
    )


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns for records in which all of them parse successfully."""
    valid_df = cleaning.valid_records(_read_raw_movies(spark, data_dir))
    return valid_df.select("record_no", *cleaning.REQUIRED_COLUMN_PARSERS)


def genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's parsed genre names."""
    return inputs.movies(spark, data_dir).select("record_no", "genres")


def collection_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's parsed collection name."""
    return inputs.movies(spark, data_dir).select("record_no", "belongs_to_collection")


def tagline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's tokenized tagline."""
    return inputs.movies(spark, data_dir).select("record_no", "tagline_tokens")


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release year."""
    movies = inputs.movies(spark, data_dir)
    return movies.selectExpr("record_no", "year(release_date) AS release_year")


def nested_cells_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the five nested columns to JSON strings, regardless of their structure."""
    json_cols = (literals.to_json(name).alias(name) for name in cleaning.NESTED_COLUMNS)
    return _read_raw_movies(spark, data_dir).select("record_no", *json_cols)


def encoded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each movie's genres and tagline tokens to the string format used in CSV exports."""
    return inputs.movies(spark, data_dir).select(
        "record_no",
        lists.encode("genres").alias("genres_text"),
        lists.encode("tagline_tokens").alias("tokens_text"),
    )


def mean_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean vote, used as the prior for the weighted rating."""
    return inputs.movies(spark, data_dir).selectExpr("avg(vote_average) AS mean_vote")


def vote_threshold(
    spark: SparkSession, data_dir: str, quantile: float = ranking.VOTE_QUANTILE
) -> DataFrame:
    """Compute the exact vote count threshold for ranking and the number of movies that meet it."""
    movies = inputs.movies(spark, data_dir)
    min_votes = double(HistogramQuantiles(movies, "vote_count").quantile(quantile))
    return movies.selectExpr(
        f"{min_votes} AS min_votes", f"count_if(vote_count >= {min_votes}) AS n_ranked"
    )


def votes_beside_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's vote columns with the global mean vote and vote threshold."""
    movies = inputs.movies(spark, data_dir)
    prior = ranking.compute_vote_prior(movies)
    return movies.selectExpr(
        "record_no",
        "vote_average",
        "vote_count",
        f"{double(prior.mean_vote)} AS mean_vote",
        f"{double(prior.min_votes)} AS min_votes",
    )


def most_voted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies at or above the vote threshold."""
    movies = inputs.movies(spark, data_dir)
    eligible_df = ranking.compute_vote_prior(movies).contenders(movies)
    return eligible_df.select("record_no", "id", "title", "vote_count")


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted rating of every movie, including those below the vote threshold."""
    movies = inputs.movies(spark, data_dir)
    return movies.select(
        "record_no", "id", ranking.compute_vote_prior(movies).score().alias("score")
    )


def feature_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's feature text, used to compute similarity."""
    return inputs.movies(spark, data_dir).select(
        "record_no", text.feature_text().alias("text")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each movie's feature text."""
    counts_df = tfidf.count_terms(
        tfidf.build_movie_documents(inputs.movies(spark, data_dir))
    )
    return counts_df.selectExpr("key AS record_no", "term", "term_count")


def fallback_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's successor in the catalog, its neighbor unless another is more similar."""
    return cyclic_successors(inputs.movies(spark, data_dir), "record_no")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's nearest neighbor and their cosine similarity."""
    return neighbors.find_nearest_neighbors(
        inputs.load_materialized_movies(spark, data_dir)
    )


def explained_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie with its nearest neighbor's id and title, and their shared terms."""
    movies = inputs.load_materialized_movies(spark, data_dir).withColumn(
        "text", text.feature_text()
    )
    shared_terms = sort_array(
        array_intersect(text.terms("text"), text.terms("similar_text"))
    )
    return (
        neighbors.find_nearest_neighbors(movies)
        .join(movies, "record_no")
        .join(
            neighbors.alias_as_neighbors(movies, "text AS similar_text"),
            "similar_record_no",
        )
        .withColumn("shared_terms", shared_terms)
        .select(
            "record_no",
            "id",
            "title",
            "similar_movie_id",
            "similar_movie_name",
            "shared_terms",
        )
    )


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tagline word counts, sorted by descending frequency."""
    return profiles.count_tagline_words(inputs.movies(spark, data_dir)).orderBy(
        desc("count"), "word"
    )


def commonest_words(
    spark: SparkSession, data_dir: str, k: int = profiles.CHART_LENGTH
) -> DataFrame:
    """Return the ``k`` most frequent tagline words, as shown in the word chart."""
    return words_by_frequency(spark, data_dir).limit(k)
