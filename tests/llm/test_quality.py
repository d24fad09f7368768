from collections import Counter

import numpy as np
import pytest

from cinelake.llm import queries
from cinelake.llm.boosted_trees import fit_forest, sigmoid
from cinelake.llm.corpus import read_table
from cinelake.llm.quality import fit_quality_model, score_quality
from tests.llm.corpora import make_df, generate_text, words_of
from tests.support import assert_same_rows, load_rows


def base_statistics(doc):
    text = doc["text"] or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@pytest.fixture(scope="module")
def wavy():
    """Return non-monotonic data whose labels trend up with feature 0 and down with feature 1."""
    features = np.random.default_rng(0).random((2_000, 3))
    trend = features[:, 0] - features[:, 1] + 0.3 * np.sin(15 * features).sum(axis=1)
    return features, (trend > 0).astype(int)


@pytest.mark.job(queries.quality_verdicts, "odd_corpus")
def test_statistics_match_python_reference(run, odd_documents):
    rows = run.dicts
    for row in rows:
        assert row.pop("kept") == (row.pop("score") >= 0.5 and not row["base_failed"])
    assert_same_rows(rows, map(base_statistics, odd_documents))


def test_model_rejects_held_out_low_quality_docs_that_pass_rules(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    predictions = dict(
        scored_df.filter("doc_id % 2 = 1 AND NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    held_out = [
        label
        for label in load_rows(small_dir, "labels")
        if label["doc_id"] in predictions
    ]
    confusion = Counter(
        (label["quality"], predictions[label["doc_id"]]) for label in held_out
    )
    assert confusion[0, False] > 5 and confusion[0, True] + confusion[
        1, False
    ] <= 0.01 * len(held_out)


def test_falls_back_to_rules_with_single_label(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(1, 15)} {generate_text(2, 30)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    docs_df = make_df(spark, enumerate(texts)).selectExpr(
        "*", "'mine' AS KEPT", "'mine' AS doc"
    )
    forest = fit_quality_model(
        docs_df, make_df(spark, [(1, 0)], "doc_id bigint, quality int")
    )
    scored_rows = (
        score_quality(docs_df, forest).orderBy("doc_id").select("kept", "doc").collect()
    )
    assert scored_rows == [(is_kept, "mine") for is_kept in (False, True, True, False)]


@pytest.mark.parametrize(
    ("directions", "monotonic"), [([1, -1, 0], True), ([0, 0, 0], False)]
)
def test_constraints_make_scores_monotonic(wavy, directions, monotonic):
    features, labels = wavy
    forest = fit_forest(features, labels, directions)
    scores = forest.probabilities(features)
    assert ((scores > 0.5) == labels).mean() > 0.8
    for step in ([0.1, 0, 0], [0, -0.1, 0]):
        assert (
            forest.probabilities(features + step) >= scores - 1e-12
        ).all() == monotonic


def test_vectorized_scoring_matches_tree_traversal(wavy):
    features, labels = wavy
    forest = fit_forest(features, labels, [1, 0, 0])

    def get_leaf_value(row, node):
        while forest.child[node] != node:
            node = forest.child[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    margins = [
        sum(get_leaf_value(row, root) for root in forest.roots) for row in features[:50]
    ]
    assert forest.probabilities(features[:50]) == pytest.approx(
        sigmoid(forest.prior + np.array(margins))
    )
