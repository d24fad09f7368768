"""Movie similarity search on genres and taglines, and reports derived from it.

These functions scan ``movies`` several times, so pass them a materialized clean table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from cinelake.functions import text
from cinelake.functions.scores import TIE_DECIMALS, desc_rounded
from cinelake.functions.vectors import sparse_dot
from cinelake.operators import tfidf
from cinelake.operators.components import label_components
from cinelake.operators.cosine_search import (
    find_approximate_matches,
    find_pairs_above_threshold,
    find_top_matches,
)
from cinelake.operators.ordering import cyclic_successors, top_per_group
from cinelake.session import run_in_parallel
from cinelake.sources.storage import with_join_hint, materialize


def alias_as_neighbors(movies: DataFrame, *extra_columns: str) -> DataFrame:
    """Alias movie columns to their ``similar_*`` names for a join on ``similar_record_no``."""
    return movies.selectExpr(
        "record_no AS similar_record_no",
        "id AS similar_movie_id",
        "title AS similar_movie_name",
        *extra_columns,
    )


def find_similar_records(documents: DataFrame, k: int, exact: bool = True) -> DataFrame:
    """Return the top ``k`` matches for each document, keyed by ``record_no``.

    The output columns are ``(record_no, similar_record_no, cosine, place)``.
    """
    vectors = tfidf.build_corpus_vectors(documents)
    matches = (
        find_top_matches(vectors, vectors, k)
        if exact
        else find_approximate_matches(vectors, k)
    )
    return matches.toDF("record_no", "similar_record_no", "cosine", "place")


def find_nearest_neighbors(movies: DataFrame) -> DataFrame:
    """Return exactly one nearest neighbor per movie as ``(record_no, similar_record_no, cosine)``.

    Ties prefer the next movie in the catalog, then the earliest. A movie with no shared terms
    therefore falls back to the next movie at cosine 0, and the only movie in a catalog matches
    itself.
    """
    vectors, successors = run_in_parallel(
        movies.sparkSession,
        lambda: tfidf.build_corpus_vectors(
            tfidf.build_movie_documents(movies, owner="record_no")
        ),
        lambda: cyclic_successors(movies.selectExpr("record_no AS key"), "key"),
    )
    self_match_cosine = expr("if(key = successor AND entries IS NOT NULL, 1D, NULL)")
    prefer_successor = f"round(successor_cosine, {TIE_DECIMALS}) >= round(coalesce(cosine, 0), {TIE_DECIMALS})"
    weights = vectors.selectExpr(
        "key",
        "named_struct('term_id', entries.term_id, 'weight', entries.weight) AS entries",
    )
    return (
        successors.join(weights.toDF("successor", "next_entries"), "successor", "left")
        .join(weights, "key", "left")
        .withColumn(
            "successor_cosine",
            coalesce(
                self_match_cosine, sparse_dot("entries", "next_entries"), lit(0.0)
            ),
        )
        .join(find_top_matches(vectors, vectors, k=1), "key", "left")
        .selectExpr(
            "key AS record_no",
            f"if({prefer_successor}, successor, other_key) AS similar_record_no",
            "greatest(successor_cosine, cosine) AS cosine",
        )
    )


def find_similar_movies(movies: DataFrame) -> DataFrame:
    """Return each movie with the id and title of its nearest neighbor."""
    return (
        find_nearest_neighbors(movies)
        .join(movies, "record_no")
        .join(alias_as_neighbors(movies), "similar_record_no")
        .select("record_no", "id", "title", "similar_movie_id", "similar_movie_name")
    )


def find_similar_descriptions(movies: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of distinct descriptions with cosine similarity of at least ``threshold``.

    Movies with identical term counts are deduplicated into one description, keyed by its first
    record.
    """
    documents = tfidf.build_movie_documents(movies)
    sorted_terms = array_join(sort_array(text.terms("text")), " ")
    vocabulary, groups = run_in_parallel(
        movies.sparkSession,
        lambda: tfidf.fit_vocabulary(documents),
        lambda: materialize(
            documents.groupBy(sorted_terms.alias("text")).agg(
                expr("min(key) AS key"),
                expr("min_by(owner, key) AS id"),
                expr("count(*) AS n_movies"),
            )
        ),
    )
    descriptions = groups.selectExpr("key", "key AS owner", "text")
    vectors = materialize(tfidf.vectorize(descriptions, vocabulary, min_doc_freq=2))
    group_sizes = groups.select("key", "id", "n_movies")
    return (
        find_pairs_above_threshold(vectors, threshold)
        .join(group_sizes, "key")
        .join(group_sizes.toDF("other_key", "other_id", "other_n_movies"), "other_key")
        .selectExpr(
            "key AS record_no",
            "other_key AS other_record_no",
            "id",
            "other_id",
            "n_movies",
            "other_n_movies",
            "cosine",
        )
    )


def find_nearest_ranked_movies(movies: DataFrame, ranking: DataFrame) -> DataFrame:
    """Match each movie to the most similar ranked movie with a different id.

    Ties go to the higher-ranked movie.
    """
    vectors = tfidf.build_corpus_vectors(tfidf.build_movie_documents(movies))
    ranked_vectors = vectors.join(
        ranking.selectExpr("record_no AS key", "place"), "key"
    ).selectExpr("place AS key", "owner", "entries")
    matches = find_top_matches(vectors, materialize(ranked_vectors), k=1).join(
        alias_as_neighbors(ranking, "place AS other_key", "score AS similar_score"),
        "other_key",
    )
    return movies.join(
        matches.withColumnRenamed("key", "record_no"), "record_no", "left"
    ).select(
        "record_no",
        "id",
        "similar_movie_id",
        "similar_movie_name",
        "similar_score",
        "cosine",
    )


def match_new_titles(
    titles: DataFrame, catalog: DataFrame, vocabulary: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Match each new title to its most similar catalog movie using the catalog's TF-IDF weights."""
    documents = tfidf.build_movie_documents(titles, key="id")
    queries = materialize(tfidf.vectorize(documents, vocabulary))
    matches = (
        find_top_matches(queries, vectors, k=1)
        .toDF("id", "similar_record_no", "cosine", "place")
        .join(queries.selectExpr("key AS id", "size(entries) AS n_terms"), "id")
        .join(alias_as_neighbors(catalog), "similar_record_no")
    )
    return titles.join(matches, "id", "left").selectExpr(
        "id",
        "title",
        "coalesce(n_terms, 0) AS n_known_terms",
        "similar_movie_id",
        "similar_movie_name",
        "cosine",
    )


def summarize_neighbor_quality(movies: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Count fallback, identical-vector, same-id and same-collection neighbors per main genre."""
    neighbor_movies = alias_as_neighbors(
        movies, "belongs_to_collection AS similar_collection"
    )
    return (
        neighbors.withColumn("cosine", F.round("cosine", TIE_DECIMALS))
        .join(movies, "record_no")
        .join(neighbor_movies, "similar_record_no")
        .groupBy(expr("coalesce(get(genres, 0), '') AS main_genre"))
        .agg(
            expr("count(*) AS n_movies"),
            expr("count_if(cosine = 0) AS n_fallback"),
            expr("count_if(cosine = 1) AS n_identical"),
            expr("count_if(id = similar_movie_id) AS n_same_id"),
            expr("count(belongs_to_collection) AS n_in_collection"),
            expr(
                "count_if(belongs_to_collection = similar_collection) AS n_same_collection"
            ),
            expr("count(DISTINCT similar_record_no) AS n_neighbors"),
            expr("avg(cosine) AS mean_cosine"),
        )
    )


def find_neighbor_components(neighbors: DataFrame) -> DataFrame:
    """Return the neighbor graph's connected components as ``(record_no, family, family_size)``.

    Only neighbors that share a term are connected.
    """
    labels = label_components(
        neighbors.selectExpr(
            "record_no AS node",
            "if(cosine > 0, similar_record_no, record_no) AS target",
        )
    )
    component_sizes = labels.groupBy("label").agg(
        expr("min(node) AS family"), expr("count(*) AS family_size")
    )
    labeled_nodes = labels.join(materialize(component_sizes), "label")
    return labeled_nodes.selectExpr("node AS record_no", "family", "family_size")


def get_top_terms_by_genre(movies: DataFrame, k: int) -> DataFrame:
    """Return each genre's top ``k`` terms by mean TF-IDF weight, excluding genre names."""
    documents = tfidf.build_movie_documents(movies)
    movie_genres = movies.selectExpr(
        "record_no AS key", "explode(array_distinct(genres)) AS genre"
    )
    genre_sizes = materialize(
        movie_genres.groupBy("genre").agg(count("*").alias("genre_size"))
    )
    genre_terms = genre_sizes.select(explode(text.terms("genre")).alias("term"))
    mean_weights = (
        tfidf.compute_term_weights(documents, tfidf.fit_vocabulary(documents))
        .join(movie_genres.join(with_join_hint(genre_sizes), "genre"), "key")
        .groupBy("genre", "term")
        .agg(
            expr("count(*) AS n_movies"),
            expr("sum(weight) / max(genre_size) AS mean_weight"),
        )
        .join(genre_terms, "term", "left_anti")
    )
    top_terms = top_per_group(
        mean_weights, ["genre"], [desc_rounded("mean_weight"), "term"], k
    )
    return top_terms.select("genre", "place", "term", "n_movies", "mean_weight")
