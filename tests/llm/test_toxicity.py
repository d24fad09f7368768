import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import queries, string_kernel
from cinelake.llm.string_kernel import KernelSVM, SubsequenceKernel
from cinelake.llm.toxicity import (
    ToxicityModel,
    fit_sentences,
    fit_toxicity_model,
    score_toxicity,
)
from cinelake.llm.word_runs import iter_word_runs
from cinelake.llm.words import Words
from tests.llm.corpora import make_df, generate_text, words_of, write_corpus
from tests.support import assert_same_rows, load_rows, collect_rows

# Synthetic insults used as test data.
INSULTS = ["blockhead", "nincompoop", "dunderpate", "clodhopper"]
SAMPLE_STRINGS = [
    "",
    "ab",
    "cat",
    "cart",
    "carrot",
    "aaaaaaa",
    "c-a-r-r-o-t",
    "é🎬ca🎬rt",
]


def reference_features(kernel, text):
    features = Counter()
    for length in kernel.lengths:
        for indices in combinations(range(len(text)), length):
            if (skipped := indices[-1] - indices[0] + 1 - length) <= kernel.max_skipped:
                features[tuple(text[index] for index in indices)] += (
                    kernel.decay**skipped
                )
    return features


def test_kernel_sums_over_all_shared_subsequences():
    kernel = SubsequenceKernel()
    features = [reference_features(kernel, text) for text in SAMPLE_STRINGS]
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    )
    assert kernel.gram(
        pa.array(SAMPLE_STRINGS), pa.array(SAMPLE_STRINGS)
    ) == pytest.approx(expected)
    coefficients = np.linspace(-1, 2, len(SAMPLE_STRINGS))
    svm = KernelSVM(kernel, pa.array(SAMPLE_STRINGS), coefficients, bias=0.5)
    assert svm.margins(pa.array(SAMPLE_STRINGS)) == pytest.approx(
        expected @ coefficients + 0.5
    )


@pytest.mark.parametrize("dense_slots", [0, 1 << 21])
def test_overlapping_span_margins_match_substring_margins(monkeypatch, dense_slots):
    monkeypatch.setattr(string_kernel, "_MAX_DENSE_SLOTS", dense_slots)
    text = "".join(SAMPLE_STRINGS)
    landmarks = pa.array([f"^{string}$" for string in SAMPLE_STRINGS])
    svm = KernelSVM(
        SubsequenceKernel(), landmarks, np.linspace(-1, 2, len(SAMPLE_STRINGS)), 0.5
    )
    spans = list(combinations(range(len(text) + 1), 2))
    expected = svm.margins(pa.array([f"^{text[start:stop]}$" for start, stop in spans]))
    actual = svm.span_margins(np.array([*map(ord, text)]), *np.array(spans).T, "^$")
    assert actual == pytest.approx(expected, abs=1e-6)


def test_word_runs_cross_word_boundaries_but_not_document_boundaries():
    words = generate_text(3, 15_000).split()
    texts = [
        "A, b -- c",
        None,
        "alone",
        "x" * 99_000 + "st upid" + "y" * 9,
        " ".join(words),
    ]
    batches = iter_word_runs(Words(pa.array(texts)), width=16)
    ngrams = (
        "".join(words[n:m])
        for n in range(15_000)
        for m in range(n + 2, min(n + 9, 15_001))
    )
    expected = [
        "ab",
        "abc",
        "bc",
        "xxxxxxstupidyyyy",
        *(run for run in ngrams if len(run) <= 16),
    ]
    assert [run for runs in batches for run in runs.spell(slice(None))] == expected


@pytest.fixture(scope="module")
def short_insult_model():
    # Synthetic toxic sentences used as training data.
    insults = ["stupid", "moron", "idiot", *INSULTS] * 25
    toxic = [
        f"{generate_text(-n, 6)} {insult} {generate_text(n, 3)}"
        for n, insult in enumerate(insults, 600)
    ]
    sentences = [generate_text(seed, 12) for seed in range(600)] + toxic
    return ToxicityModel(
        fit_sentences(pa.array(sentences), np.arange(len(sentences)) >= 600)
    )


def score_texts(spark, texts, model):
    scored_df = score_toxicity(make_df(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    return [row.score for row in scored_df.collect()]


def test_detects_insults_split_by_whitespace(spark, short_insult_model):
    # Synthetic obfuscated insults.
    obfuscated = [
        "st up id",
        "mo ron",
        "id iot",
        "block head",
        "Nin com\npo op!",
        "s tu - p. id",
    ]
    obfuscated += ["x" * 70 + "clodh opper" + "x" * 70]
    benign = ["", "st up", "block", f"id {generate_text(5, 9)} iot"]
    texts = [
        f"{generate_text(1, 500)} {passage} {generate_text(2, 500)}"
        for passage in obfuscated + benign
    ]
    flagged = [score >= 0.7 for score in score_texts(spark, texts, short_insult_model)]
    assert flagged == [True] * len(obfuscated) + [False] * len(benign)


def test_insult_counts_once_across_overlapping_word_runs(spark, short_insult_model):
    # Synthetic toxic texts.
    texts = ["blockhead", "ba de blockhead fi go", "ba blockhead de blockhead fi"]
    isolated_score, embedded_score, repeated_score = score_texts(
        spark, texts, short_insult_model
    )
    assert isolated_score == embedded_score < repeated_score


def test_learns_toxic_phrase_composed_of_benign_words(spark):
    # A synthetic insult. Each of its words is equally frequent in non-toxic texts.
    passages = ["soggy", "turnip", "soggy turnip"]
    docs = [
        (n, f"{generate_text(n, 9)}. {passages[n % 3]} {generate_text(n + 900, 5)}")
        for n in range(600)
    ]
    labels_df = make_df(
        spark, [(n, int(n % 3 == 2)) for n in range(600)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(make_df(spark, docs), labels_df)
    texts = [
        f"{generate_text(2_000, 50)} {passage} {generate_text(2_001, 50)}"
        for passage in passages
    ]
    assert [score >= 0.7 for score in score_texts(spark, texts, model)] == [
        False,
        False,
        True,
    ]


def test_detects_obfuscated_insults_in_long_texts(spark):
    rng = random.Random(0)
    clean = [generate_text(seed, 12) for seed in range(600)]
    toxic = [
        f"{generate_text(-seed, 6)} {rng.choice(INSULTS)} {generate_text(seed, 3)}"
        for seed in range(600, 700)
    ]
    model = ToxicityModel(fit_sentences(pa.array(clean + toxic), np.arange(700) >= 600))
    obfuscated = [
        "BLOCKHEAD!",
        "b.l.o.c.k.h.e.a.d",
        "d u n d e r p a t e",
        "nincomzpoop",
    ]
    obfuscated += ["clod7hoppper", "x" * 70 + "clodhopper" + "x" * 70]
    texts = [
        f"{generate_text(1_000, 20_000)} {passage}"
        for passage in ["", "block", *obfuscated]
    ]
    scored_rows = (
        score_toxicity(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.7 for row in scored_rows] == [False, False] + [True] * len(
        obfuscated
    )


@pytest.mark.job(queries.toxicity_scores, "large_corpus")
def test_held_out_precision_and_recall_exceed_thresholds(run, large_corpus):
    predictions = {row.doc_id: row.predicted for row in run.rows if row.held_out}
    held_out_labels = [
        label
        for label in load_rows(large_corpus, "labels")
        if label["doc_id"] in predictions
    ]
    confusion = Counter(
        (label["toxic"], predictions[label["doc_id"]]) for label in held_out_labels
    )
    recall, precision = (
        confusion[1, 1] / (confusion[1, 1] + confusion[e]) for e in [(1, 0), (0, 1)]
    )
    assert recall > 0.9 and precision > 0.95


@pytest.mark.job(queries.toxicity_scores, "odd_corpus")
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    run, spark, odd_corpus, odd_documents, tmp_path
):
    rows = run.dicts
    assert Counter(row["doc_id"] for row in rows) == Counter(
        d["doc_id"] for d in odd_documents
    )
    empty_doc_ids = {
        doc["doc_id"] for doc in odd_documents if not words_of(doc["text"])
    } - {None}
    assert all(
        0 <= row["score"] <= (row["doc_id"] not in empty_doc_ids) for row in rows
    )

    held_out_ids = {row["doc_id"] for row in rows if row["held_out"]}
    labels = [
        label
        for label in load_rows(odd_corpus, "labels")
        if label["doc_id"] not in held_out_ids
    ]
    labels += [{"doc_id": doc_id, "toxic": 1} for doc_id in held_out_ids]
    minimal_docs = [
        {"doc_id": doc["doc_id"], "text": doc["text"]}
        for doc in reversed(odd_documents)
    ]
    modified_corpus = write_corpus(tmp_path, documents=minimal_docs, labels=labels)
    assert_same_rows(
        collect_rows(queries.toxicity_scores(spark, modified_corpus)), rows
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(1, 1), (0, 0)]])
def test_predicts_non_toxic_when_either_class_has_no_training_text(spark, labels):
    docs_df = make_df(spark, [(0, "some words"), (1, None)])
    model = fit_toxicity_model(
        docs_df, make_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert all(row.score < 0.02 for row in score_toxicity(docs_df, model).collect())
