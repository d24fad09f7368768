"""TF-IDF with smoothed document frequencies and L2-normalized vectors.

*Documents* are DataFrames with a unique bigint ``key``, a bigint ``owner`` and a ``text`` column.
Similarity searches never match two documents with the same owner. MLlib's ``IDF`` is not used
because it omits the ``+ 1`` term and requires the whole vocabulary to fit in one vector.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    count,
    explode,
    expr,
    monotonically_increasing_id,
)

from cinelake.functions import text
from cinelake.sources.storage import with_join_hint, materialize


def build_movie_documents(
    movies: DataFrame, key: str = "record_no", owner: str = "id"
) -> DataFrame:
    """Build a document from the genres and tagline of each cleaned movie."""
    return movies.select(
        expr(f"{key} AS key"),
        expr(f"{owner} AS owner"),
        text.feature_text().alias("text"),
    )


def _explode_terms(documents: DataFrame) -> DataFrame:
    return documents.select("key", "owner", explode(text.terms("text")).alias("term"))


def _counted(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(occurrences.columns).agg(count("*").alias("term_count"))


def count_terms(documents: DataFrame) -> DataFrame:
    """Return per-document term frequencies as ``(key, owner, term, term_count)``."""
    return _counted(_explode_terms(documents))


def build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return the vocabulary as ``(term, term_id, doc_freq, n_documents)``.

    ``n_documents`` includes documents with no terms. Term ids are stable only once the result is
    materialized.
    """
    return (
        documents.select(explode(array_distinct(text.terms("text"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("doc_freq"))
        .sortWithinPartitions("term")
        .select(
            "term",
            monotonically_increasing_id().alias("term_id"),
            "doc_freq",
            documents.selectExpr("count(*)").scalar().alias("n_documents"),
        )
    )


def fit_vocabulary(documents: DataFrame) -> DataFrame:
    """Build a vocabulary and materialize it for the current run only."""
    return materialize(build_vocabulary(documents))


def compute_term_weights(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per document and in-vocabulary term, with its L2-normalized ``weight``.

    With a document's terms ordered by ascending document frequency, a term's *suffix* is the part
    of the vector from that term onward. ``reach`` is the suffix's L2 norm, and ``tail_hash`` is a
    hash of its terms and their counts.
    """
    suffix_window = """OVER (PARTITION BY key ORDER BY doc_freq DESC, term_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    # Repartition by document so the term counts, both windows and vector assembly share a shuffle.
    known_terms = (
        _explode_terms(documents)
        .join(with_join_hint(vocabulary), "term")
        .repartition("key")
    )
    return (
        _counted(known_terms)
        .selectExpr(
            "*", "term_count * (ln((1 + n_documents) / (1 + doc_freq)) + 1) AS raw"
        )
        .selectExpr(
            "*",
            f"sqrt(sum(raw * raw) {suffix_window}) AS tail",
            f"bit_xor(xxhash64(term_id, term_count)) {suffix_window} AS tail_hash",
        )
        .selectExpr("*", "max(tail) OVER (PARTITION BY key) AS norm")
        .selectExpr(
            "key",
            "owner",
            "term",
            "term_id",
            "term_count",
            "doc_freq",
            "raw / norm AS weight",
            "tail / norm AS reach",
            "tail_hash",
        )
    )


def vectorize(
    documents: DataFrame, vocabulary: DataFrame, min_doc_freq: int = 1
) -> DataFrame:
    """Return ``(key, owner, entries)`` for each document with an in-vocabulary term.

    Entries are sorted by ascending document frequency. Terms below ``min_doc_freq`` contribute to
    the vector's norm but are omitted from ``entries``.
    """
    fields = "doc_freq, term_id, weight, reach, tail_hash"
    entry_expr = f"if(doc_freq >= {min_doc_freq}, struct({fields}), NULL)"
    return (
        compute_term_weights(documents, vocabulary)
        .groupBy("key", "owner")
        .agg(expr(f"sort_array(collect_list({entry_expr})) AS entries"))
    )


def build_corpus_vectors(documents: DataFrame) -> DataFrame:
    """Materialize vectors for a similarity self-join.

    Terms that occur in only one document are omitted because they cannot produce a match.
    """
    return materialize(vectorize(documents, fit_vocabulary(documents), min_doc_freq=2))
