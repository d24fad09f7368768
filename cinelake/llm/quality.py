"""Quality filtering with two heuristic rules and gradient-boosted trees over document statistics.

The model is trained on a bounded sample of labelled documents. Scoring is a single pass with no
shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from cinelake.llm.arrays import (
    lengths_to_offsets,
    byte_view,
    factorize,
    to_string_array,
)
from cinelake.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from cinelake.llm.corpus import select_id_and_text, sample_labels, with_text_results
from cinelake.llm.words import Words

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "top_word_count",
    "n_short_words",
    "n_digits",
    "n_capitals",
)
# (numerator, denominator, monotonic constraint). With -1, a higher ratio never raises the score.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("top_word_count", "n_words", -1),
    ("n_digits", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
SYMBOLS = "#*$%&|<>"

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the exact ``STATISTICS`` for each text.

    Blank lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    words = Words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    vocab_bytes, vocab_offsets = byte_view(words.vocabulary)

    def sum_over_words(vocab_values: np.ndarray) -> np.ndarray:
        return words.sum_per_text(vocab_values[words.codes])

    def count_chars(charset: str) -> np.ndarray:
        in_charset = np.isin(np.arange(256), list(charset.encode()))
        return sum_over_words(
            np.diff(lengths_to_offsets(in_charset[vocab_bytes])[vocab_offsets])
        )

    # Assign one code per (text, word) pair, so codes are never shared across texts.
    codes = factorize(words.rows << 32 | words.codes)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, words.rows, np.bincount(codes)[codes])
    n_lines, n_distinct_lines = _line_counts(to_string_array(texts))
    statistics = {
        "n_words": words.counts,
        "word_chars": sum_over_words(word_lengths),
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.sum_per_text(_in_repeated_window(codes)),
        "n_lines": n_lines,
        "n_distinct_words": words.sum_per_text(_is_first_occurrence(codes)),
        "top_word_count": top_word_count,
        "n_short_words": sum_over_words(word_lengths <= 3),
        "n_digits": count_chars(string.digits),
        "n_capitals": count_chars(string.ascii_uppercase),
    }
    return {name: values.astype(np.int64) for name, values in statistics.items()}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 5_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train a ``labels.quality`` classifier on up to ``max_rows_per_label`` documents per class.

    If either class is missing from the training data, the model scores every document 0.5.
    """
    sampled_labels = broadcast(sample_labels(labels, "quality", max_rows_per_label))
    labelled_df = select_id_and_text(docs).join(sampled_labels, "doc_id")
    stats_df = with_text_results(labelled_df, text_statistics, _STATISTICS_SCHEMA)
    examples_df = stats_df.groupBy("doc_id").agg(
        F.max(struct("label", *STATISTICS)).alias("example")
    )
    table = examples_df.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    if len(table["label"].unique()) < 2:
        table = table[:0]
    features = _build_features({name: table[name].to_numpy() for name in STATISTICS})
    monotonic_constraints = [constraint for *_, constraint in FEATURES]
    return fit_forest(
        features, table["label"].to_numpy(), monotonic_constraints, settings
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the model's ``score``, ``base_failed`` and ``kept``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated trigrams. Otherwise it is kept if its
    score is at least ``min_score``.

    Null or empty texts get all-zero statistics and fail. Rows are scored independently, so null or
    duplicate ids have no effect. Input columns are preserved unless an output column has the same
    name. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        stats = text_statistics(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < min_words) | is_repetitive
        score = model.probabilities(_build_features(stats))
        is_kept = ~base_failed & (score >= min_score)
        return stats | {"score": score, "base_failed": base_failed, "kept": is_kept}

    schema = f"{_STATISTICS_SCHEMA}, score double, base_failed boolean, kept boolean"
    return with_text_results(docs, score_batch, schema)


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        statistics[num] / np.maximum(statistics[denom], 1) for num, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be assigned in order of appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Flag words covered by a repeated trigram.

    Codes are specific to a text, so a trigram that spans two texts can never repeat.
    """
    bigrams = factorize(codes[:-2] << 32 | codes[1:-1])
    trigrams = factorize(bigrams << 32 | codes[2:])
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    covered = np.zeros(len(codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return covered


def _line_counts(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct = rows[_is_first_occurrence(factorize(rows << 32 | line_codes))]
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )
