"""Cross-fitted naive Bayes text classification.

The model is a table of term-label counts, so neither the vocabulary nor the label set has to fit in
memory, and all folds are trained in a single pass over the texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, desc, lit

from cinelake.functions import text
from cinelake.functions.scores import desc_rounded
from cinelake.functions.sql import double
from cinelake.operators.ordering import top_per_group
from cinelake.session import run_in_parallel, ensure_min_parallelism
from cinelake.sources.storage import with_join_hint, materialize

# Approximate number of document terms and of labels scored per task.
_GROUP_TERMS, _GROUP_LABELS = 1_000_000, 64


def predict_out_of_fold(
    documents: DataFrame, n_folds: int, label_weight: float = 0.2
) -> DataFrame:
    """Return ``(key, predicted)`` for ``(key, fold, label, text)`` rows; ``label`` may be null.

    Each document is classified by a model trained on the labelled documents of the other folds, and
    is omitted if there are none. A label's term distribution interpolates its own term frequencies,
    weighted by ``label_weight``, with the corpus frequencies (Jelinek-Mercer smoothing). A term
    never seen with a label therefore adds no evidence for it, so only the labels that share a term
    with the document, plus the most frequent label, need to be scored.
    """
    spark = documents.sparkSession
    documents = materialize(
        ensure_min_parallelism(documents).select(
            "key", "fold", "label", array_distinct(text.terms("text")).alias("terms")
        )
    )
    occurrences = documents.selectExpr("key", "fold", "label", "explode(terms) AS term")
    priors, counts = run_in_parallel(
        spark,
        lambda: _training_counts(documents, ["label"], n_folds),
        lambda: _training_counts(occurrences, ["label", "term"], n_folds),
    )
    top_labels = broadcast(top_per_group(priors, ["fold"], [desc("n"), "label"], k=1))

    columns = ("key", "fold", "label", "evidence")
    n_labels = priors.select("label").distinct().count()
    matched = _sum_evidence(
        documents, _compute_term_evidence(counts, label_weight), n_folds, n_labels
    )
    fallback = (
        documents.drop("label")
        .join(top_labels, "fold")
        .withColumn("evidence", lit(0.0))
    )
    # Evidence is non-negative, so a fallback row never outscores the same label's matched row.
    candidates = matched.select(*columns).union(fallback.select(*columns))
    scores = candidates.join(with_join_hint(priors), ["fold", "label"])
    best = top_per_group(
        scores, ["key"], [desc_rounded("ln(n) + evidence"), "label"], 1
    )
    return best.selectExpr("key", "label AS predicted")


def _sum_evidence(
    documents: DataFrame, evidence: DataFrame, n_folds: int, n_labels: int
) -> DataFrame:
    """Return ``(key, fold, label, evidence)`` for each label that shares a term with a document.

    Documents are hashed into buckets, and a term's evidence is joined once per bucket rather than
    once per document.
    """
    n_terms = documents.selectExpr(
        "coalesce(sum(greatest(size(terms), 1)), 0)"
    ).first()[0]
    n_buckets = 1 + n_terms // (n_folds * _GROUP_TERMS)
    n_parts = 1 + n_labels // _GROUP_LABELS
    docs = documents.selectExpr(
        "key", "fold", "terms", f"pmod(xxhash64(key), {n_buckets}) AS lot"
    )
    bucket_terms = docs.selectExpr("fold", "lot", "explode(terms) AS term").distinct()
    bucket_evidence = bucket_terms.join(with_join_hint(evidence), ["fold", "term"])
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_cols = ("fold", "lot", "part")
    docs, bucket_evidence = (
        df.selectExpr("*", part_expr)
        .toDF(*df.columns, "part")
        .repartition(
            max(shuffle_partitions, n_folds * n_buckets * n_parts), *group_cols
        )
        .groupBy(*group_cols)
        for df, part_expr in (
            (docs, f"explode(sequence(0L, {n_parts - 1}))"),
            (bucket_evidence, f"pmod(xxhash64(label), {n_parts})"),
        )
    )
    schema = documents.selectExpr(
        "key", "fold", "label", "double(NULL) AS evidence"
    ).schema
    return docs.cogroup(bucket_evidence).applyInArrow(
        lambda left, right: _sum_group_evidence(left, right), schema
    )


def _sum_group_evidence(documents: pa.Table, evidence: pa.Table) -> pa.Table:
    terms, labels = (
        evidence[c].combine_chunks().dictionary_encode() for c in ("term", "label")
    )
    docs = documents["terms"].combine_chunks()
    oov_idx = len(terms.dictionary)
    term_idx = (
        pc.index_in(docs.flatten(), terms.dictionary).fill_null(oov_idx).to_numpy()
    )
    doc_idx = np.repeat(
        np.arange(len(docs)), docs.value_lengths().fill_null(0).to_numpy()
    )
    values = evidence["evidence"].to_numpy()
    sums = np.zeros((len(docs), len(labels.dictionary)))
    for label in range(sums.shape[1]):
        rows = labels.indices.to_numpy() == label
        term_evidence = np.bincount(
            terms.indices.to_numpy()[rows], values[rows], oov_idx + 1
        )
        sums[:, label] = np.bincount(doc_idx, term_evidence[term_idx], len(docs))
    rows, columns = np.nonzero(sums)
    scored = documents.select(["key", "fold"]).take(rows)
    scored = scored.append_column("label", labels.dictionary.take(columns))
    return scored.append_column("evidence", pa.array(sums[rows, columns]))


def _training_counts(df: DataFrame, group_cols: list[str], n_folds: int) -> DataFrame:
    """For each fold, count the other folds' labelled rows by ``group_cols``, as column ``n``."""
    other_folds = f"explode(array_remove(sequence(0, {n_folds - 1}), fold)) AS fold"
    return materialize(
        df.filter("label IS NOT NULL")
        .groupBy("fold", *group_cols)
        .count()
        .selectExpr(other_folds, *group_cols, "count")
        .groupBy("fold", *group_cols)
        .agg(F.sum("count").alias("n"))
    )


def _compute_term_evidence(counts: DataFrame, label_weight: float) -> DataFrame:
    """Compute each term's log-likelihood gain for a label, relative to a label without the term."""

    def sum_counts(alias: str, *group_cols: str) -> DataFrame:
        return counts.groupBy("fold", *group_cols).agg(F.sum("n").alias(alias))

    odds = double(label_weight / (1 - label_weight))
    return materialize(
        counts.join(sum_counts("n_term", "term"), ["fold", "term"])
        .join(
            materialize(
                sum_counts("n_label", "label").join(sum_counts("n_all"), "fold")
            ),
            ["fold", "label"],
        )
        .selectExpr(
            "fold",
            "term",
            "label",
            f"log1p({odds} * (n / n_label) / (n_term / n_all)) AS evidence",
        )
    )
