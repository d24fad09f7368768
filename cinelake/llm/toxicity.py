"""Toxicity scoring with a string-kernel support vector machine trained on labelled sentences.

A sentence or text is scored by its three highest-scoring spans, so benign text cannot dilute toxic
content. A span is a word or a run of adjacent words, lowercased and stripped of whitespace and
punctuation. A toxic term is therefore matched wherever it was split, and the kernel tolerates any
other inserted characters.

Training uses multiple-instance learning (Andrews et al., 2002): every span of a clean sentence
must fall below the margin, and at least one *witness* of a toxic sentence above it.
"""

import string
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from cinelake.llm.arrays import lengths_to_offsets, concat_ranges, to_string_array
from cinelake.llm.boosted_trees import sigmoid
from cinelake.llm.corpus import select_id_and_text, sample_labels, with_text_results
from cinelake.llm.minhash import hash_shingles
from cinelake.llm.string_kernel import KernelSVM, SubsequenceKernel, fit_kernel_svm
from cinelake.llm.word_runs import normalize_words, iter_word_runs
from cinelake.llm.words import WordCache, Words, cache_per_worker

_SENTENCE_END_PATTERN = r"[.!?]+\s+|\n"
_WINDOW_WIDTH = 24
_BOUNDARY_MARKERS = "^$"
_RUN_WIDTH = _WINDOW_WIDTH - len(_BOUNDARY_MARKERS)
_N_TOP_PASSAGES = 3
_MIN_SPELLED_LETTERS = 4
# Minimum evidence score at which a word is treated as toxic anywhere in a toxic text.
_DECISIVE_EVIDENCE = 12
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# A margin of 1 above the threshold scores 0.99.
_LOG_ODDS_PER_MARGIN = 4.6


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling limits and hyperparameters for training the toxicity model.

    Training uses at most ``max_rows_per_label`` rows and ``max_bytes_per_label`` of text per label.
    Each of ``n_passes`` fits on at most ``n_landmarks`` landmarks, then adds as many hard negatives
    (the highest-scoring clean spans). ``cost`` trades off margin violations against margin width.
    """

    max_rows_per_label: int = 4_000
    max_bytes_per_label: int = 6 << 20
    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 512
    n_passes: int = 3
    cost: float = 1.0


@dataclass(frozen=True)
class ToxicityClassifiers:
    """The SVMs for single words and for word runs.

    Runs need their own classifier, since benign words often resemble a toxic term once joined.
    """

    words: KernelSVM
    runs: KernelSVM


@dataclass(frozen=True)
class ToxicityModel:
    """Trained classifiers and their decision threshold.

    A text scores 0.5 when its top margins, each capped at 1, sum to ``threshold``.
    """

    machines: ToxicityClassifiers
    threshold: float = 0.0


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on a bounded sample of the labelled documents.

    Texts larger than a tenth of the per-label byte budget are excluded.
    """
    sampled_labels = broadcast(
        sample_labels(labels, "toxic", settings.max_rows_per_label)
    )
    text_bytes = octet_length("text")
    max_bytes = settings.max_bytes_per_label
    labelled = (
        select_id_and_text(docs)
        .where(text_bytes <= max_bytes // 10)
        .join(sampled_labels, "doc_id")
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    running_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    )
    sample = (
        deduplicated.withColumn("so_far", running_bytes)
        .where(col("so_far") <= max_bytes)
        .toArrow()
    )
    examples = sample.sort_by("doc_id")
    return fit_texts(
        to_string_array(examples["text"]), examples["label"].to_numpy() == 1, settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1 that depends only on the text. Requires no shuffle.

    Null texts and texts without words score 0. Rows are scored independently, so null ids and
    duplicates have no effect. Other columns are preserved, but an existing ``score`` is replaced.
    Empty input returns an empty DataFrame.
    """
    word_margins = partial(_word_margins, model.machines.words)
    get_cache = cache_per_worker(docs.sparkSession, partial(WordCache, word_margins))

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        decision_values = (
            _text_margins(texts, get_cache(), model.machines.runs) - model.threshold
        )
        return {"score": sigmoid(_LOG_ODDS_PER_MARGIN * decision_values)}

    return with_text_results(docs, score_batch, "score double", slice_bytes=4 << 20)


def fit_texts(
    texts: pa.Array, is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit the classifiers on the texts' sentences, then tune the threshold on whole texts.

    A third of the clean texts is held out to measure how high unseen benign words can score.
    The lowest threshold within half a percentage point of the best accuracy is selected.
    """
    is_holdout = ~is_toxic & (np.cumsum(~is_toxic) % 3 == 0)
    classifiers = fit_sentences(
        *label_sentences(texts.filter(~is_holdout), is_toxic[~is_holdout]), settings
    )
    tuning_mask = is_holdout | is_toxic
    word_margins = partial(_word_margins, classifiers.words)
    margins = _text_margins(texts.filter(tuning_mask), word_margins, classifiers.runs)
    thresholds = np.arange(0, _N_TOP_PASSAGES - 1, 0.1)
    errors = ((margins > thresholds[:, None]) != is_toxic[tuning_mask]).sum(axis=1)
    within_tolerance = errors <= errors.min() + 0.005 * len(margins)
    return ToxicityModel(classifiers, float(thresholds[within_tolerance][0]))


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Derive sentence-level labels from text-level labels.

    All sentences of a clean text are labelled clean. In a toxic text, those with the strongest
    evidence are labelled toxic; the rest are ambiguous and are dropped. Exact duplicates and most
    near duplicates are removed first, or every rare word of a heavily duplicated text would be
    mistaken for evidence.
    """
    hashes, offsets = hash_shingles(texts, n_words=5)
    _, unique_indices = np.unique(
        np.minimum.reduceat(hashes, offsets[:-1]) + is_toxic, return_index=True
    )
    texts = texts.take(unique_indices)
    is_toxic = is_toxic[unique_indices]
    split = pc.split_pattern_regex(texts, _SENTENCE_END_PATTERN)
    sentences = split.flatten()
    parents = pc.list_parent_indices(split).to_numpy()
    spellings, codes, rows = _encode_spellings(sentences)
    evidence = _estimate_evidence(spellings, codes, parents[rows], is_toxic)[codes]
    evidence = _group_max(evidence, rows, len(sentences))
    has_toxic_word = _group_max(evidence, parents, len(texts)) >= _DECISIVE_EVIDENCE
    _, phrase_rows = _mine_toxic_phrases(
        sentences, parents, is_toxic & ~has_toxic_word, ~is_toxic
    )
    evidence[phrase_rows] = _DECISIVE_EVIDENCE
    is_candidate = _is_group_max(evidence, parents, len(texts)) | (
        evidence >= _DECISIVE_EVIDENCE
    )
    is_positive = is_toxic[parents] & is_candidate
    is_labelled = is_positive | ~is_toxic[parents]
    return sentences.filter(is_labelled), is_positive[is_labelled]


def fit_sentences(
    sentences: pa.Array,
    is_toxic: np.ndarray,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityClassifiers:
    """Fit the classifiers on labelled sentences. If either class is missing, they flag nothing."""
    sentences = to_string_array(sentences)
    spellings, codes, rows = _encode_spellings(sentences)
    evidence = _estimate_evidence(spellings, codes, rows, is_toxic)
    is_decisive = evidence[codes] >= _DECISIVE_EVIDENCE
    n_clean = np.bincount(codes[~is_toxic[rows]], minlength=len(spellings))
    n_landmarks = settings.n_landmarks
    word_svm = KernelSVM(settings.kernel, spellings[:0], np.zeros(0), bias=-1.0)
    negatives = _top_k_indices(n_clean, np.flatnonzero(n_clean), n_landmarks)
    toxic_terms = spellings[:0]
    confidence = np.zeros(0)
    for pass_index in range(settings.n_passes):
        scores = word_svm.margins(spellings) if pass_index else evidence
        is_candidate = _is_group_max(scores[codes], rows, len(is_toxic)) | is_decisive
        n_flagged = np.bincount(
            codes[is_toxic[rows] & is_candidate], minlength=len(spellings)
        )
        witnesses = _top_k_indices(
            n_flagged, np.flatnonzero(n_flagged > n_clean), n_landmarks
        )
        negative_pool = np.flatnonzero((n_clean > 0) & (n_flagged <= n_clean))
        if not len(witnesses) or not len(negative_pool):
            break
        hard_negatives = _top_k_indices(scores, negative_pool, n_landmarks)
        negatives = np.union1d(np.intersect1d(negatives, negative_pool), hard_negatives)
        toxic_terms = spellings.take(witnesses)
        confidence = np.minimum(evidence[witnesses] / _DECISIVE_EVIDENCE, 1) ** 4
        negative_weights = dict.fromkeys(spellings.take(negatives).to_pylist(), 1)
        word_svm = _fit_classifier(
            toxic_terms,
            confidence,
            negative_weights,
            spellings.take(hard_negatives),
            settings,
        )

    has_toxic_word = (
        _group_max(evidence[codes], rows, len(is_toxic)) >= _DECISIVE_EVIDENCE
    )
    phrases, _ = _mine_toxic_phrases(
        sentences, np.arange(len(is_toxic)), is_toxic & ~has_toxic_word, ~is_toxic
    )
    toxic_terms = pa.concat_arrays([phrases, toxic_terms])
    confidence = np.append(np.ones(len(phrases)), confidence)
    negative_weights = dict.fromkeys(spellings.take(negatives).to_pylist(), 1)
    run_svm = word_svm
    clean_words = Words(sentences.filter(~is_toxic))
    for _ in range(settings.n_passes if len(toxic_terms) and negative_weights else 0):
        top_runs = _find_top_scoring_runs(run_svm, clean_words, n_landmarks)
        negative_weights |= top_runs
        run_svm = _fit_classifier(
            toxic_terms,
            confidence,
            negative_weights,
            _to_string_array(top_runs),
            settings,
        )
    return ToxicityClassifiers(word_svm, run_svm)


def _fit_classifier(
    toxic_terms: pa.Array,
    confidence: np.ndarray,
    negative_weights: dict[str, int],
    hard_negatives: pa.Array,
    settings: ToxicitySettings,
) -> KernelSVM:
    """Fit an SVM that separates toxic terms, weighted by ``confidence``, from weighted negatives."""
    positives, source_indices, variant_weights = _augment_with_obfuscations(toxic_terms)
    n_landmarks = settings.n_landmarks
    return fit_kernel_svm(
        settings.kernel,
        pa.concat_arrays([positives, _to_string_array(negative_weights)]),
        signs=np.repeat([1, -1], [len(positives), len(negative_weights)]),
        costs=settings.cost
        * np.append(
            confidence[source_indices] * variant_weights,
            list(negative_weights.values()),
        ),
        landmarks=pa.concat_arrays([toxic_terms[: n_landmarks // 2], hard_negatives])[
            :n_landmarks
        ],
    )


def _find_top_scoring_runs(machine: KernelSVM, words: Words, k: int) -> dict[str, int]:
    """Return the top ``k`` runs in descending order of margin, with their occurrence counts."""
    top_runs, min_margin = Counter(), -np.inf
    for runs in iter_word_runs(words, _RUN_WIDTH):
        margins = machine.span_margins(
            runs.characters, runs.starts, runs.stops, _BOUNDARY_MARKERS
        )
        candidates = np.flatnonzero(margins >= min_margin)
        top_runs.update(zip(margins[candidates].tolist(), runs.spell(candidates)))
        top_runs = Counter(dict(sorted(top_runs.items(), reverse=True)[:k]))
        if len(top_runs) == k:
            min_margin, _ = min(top_runs)
    return {
        spelling.join(_BOUNDARY_MARKERS): n for (_, spelling), n in top_runs.items()
    }


def _mine_toxic_phrases(
    sentences: pa.Array,
    groups: np.ndarray,
    is_candidate: np.ndarray,
    is_clean: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Find toxic phrases made up of individually benign words.

    These are runs that are far more likely in candidate sentence groups than in clean ones. Returns
    the phrases, most frequent first, and the indices of the candidate sentences that contain them.
    """

    def count_groups_per_run(
        words: Words, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = [np.zeros((2, 0), np.uint64)]
        for runs in iter_word_runs(words, _RUN_WIDTH):
            pairs.append(
                [runs.hashes(), group_ids[words.rows[runs.firsts]].astype(np.uint64)]
            )
        hashes, run_groups = np.concatenate(pairs, axis=1)
        return np.unique(
            hashes[~pd.Index(hashes + run_groups).duplicated()], return_counts=True
        )

    candidate_rows = np.flatnonzero(is_candidate[groups])
    clean_rows = np.flatnonzero(is_clean[groups])
    words = Words(sentences.take(candidate_rows))
    keys, observed = count_groups_per_run(words, groups[candidate_rows])
    if observed.max(initial=0) < _DECISIVE_EVIDENCE / 2:
        return _to_string_array([]), candidate_rows[:0]
    clean_keys, n_clean = count_groups_per_run(
        Words(sentences.take(clean_rows)), groups[clean_rows]
    )
    odds = (observed.sum() + 1) / (n_clean.sum() + 1)
    begin, end = (np.searchsorted(clean_keys, keys, side) for side in ("left", "right"))
    expected = odds * np.append(n_clean, 0)[begin] * (end > begin)
    toxic_keys = keys[observed >= _DECISIVE_EVIDENCE * (expected + odds + 0.5)]
    phrases, phrase_rows = Counter(), []
    for runs in iter_word_runs(words, _RUN_WIDTH):
        matches = np.flatnonzero(np.isin(runs.hashes(), toxic_keys))
        # Keep only minimal matches, so longer runs are not flagged just for containing a phrase.
        spans = set(zip(runs.firsts[matches], runs.lasts[matches]))
        minimal_runs = [
            run
            for run, first, last in zip(
                matches, runs.firsts[matches], runs.lasts[matches]
            )
            if spans.isdisjoint([(first + 1, last), (first, last - 1)])
        ]
        phrases.update(
            spelling.join(_BOUNDARY_MARKERS) for spelling in runs.spell(minimal_runs)
        )
        phrase_rows.extend(candidate_rows[words.rows[runs.firsts[matches]]])
    return _to_string_array(dict(phrases.most_common())), np.array(
        phrase_rows, np.int64
    )


def _encode_words_and_letter_runs(
    words: Words,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the words and the runs of single letters (spelled-out words).

    Returns the vocabulary, and the code and first and last word index of each occurrence.
    """
    is_letter = (
        pc.utf8_length(pc.ascii_trim(words.vocabulary, string.punctuation)).to_numpy()
        == 1
    )
    letters = np.flatnonzero(is_letter[words.codes])
    starts = np.flatnonzero(np.diff(letters + words.rows[letters], prepend=-2) > 1)
    lengths = np.diff(starts, append=len(letters))
    starts, lengths = (
        values[lengths >= _MIN_SPELLED_LETTERS] for values in (letters[starts], lengths)
    )
    runs = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), runs),
        _to_string_scalar(" "),
    )
    encoded = joined.dictionary_encode()
    return (
        pa.concat_arrays([words.vocabulary, encoded.dictionary]),
        np.concatenate(
            [words.codes, len(words.vocabulary) + encoded.indices.to_numpy()]
        ),
        np.concatenate([np.arange(len(words.codes)), starts]),
        np.concatenate([np.arange(len(words.codes)), starts + lengths - 1]),
    )


def _to_string_scalar(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _to_string_array(values: Iterable[str]) -> pa.Array:
    return pa.array(list(values), pa.large_string())


def _build_kernel_inputs(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalized kernel inputs (spellings) and the source word index of each.

    Long words are split into overlapping windows.
    """
    prefix, suffix = map(_to_string_scalar, _BOUNDARY_MARKERS)
    marked = pc.binary_join_element_wise(
        prefix, normalize_words(words), suffix, _to_string_scalar("")
    )
    long_words = np.flatnonzero(pc.utf8_length(marked).to_numpy() > _WINDOW_WIDTH)
    extra_windows = [
        (word_index, word[start : start + _WINDOW_WIDTH])
        for word_index, word in zip(long_words, marked.take(long_words).to_pylist())
        for start in range(
            _WINDOW_WIDTH // 2, len(word) - _WINDOW_WIDTH // 2, _WINDOW_WIDTH // 2
        )
    ]
    windows = pa.array([window for _, window in extra_windows], pa.large_string())
    word_indices = np.array([word_index for word_index, _ in extra_windows], np.int64)
    first_windows = pc.utf8_slice_codeunits(marked, 0, _WINDOW_WIDTH)
    return pa.concat_arrays([first_windows, windows]), np.concatenate(
        [np.arange(len(words)), word_indices]
    )


def _word_margins(machine: KernelSVM, words: pa.Array) -> pa.Array:
    spellings, word_indices = _build_kernel_inputs(words)
    encoded = spellings.dictionary_encode()
    margins = machine.margins(encoded.dictionary)[encoded.indices.to_numpy()]
    return pa.array(_group_max(margins, word_indices, len(words)))


def _text_margins(
    texts: pa.Array, word_margins: Callable[[pa.Array], pa.Array], run_svm: KernelSVM
) -> np.ndarray:
    """Sum each text's top positive span margins, or return its max margin if none is positive."""
    words = Words(texts)
    max_margins = np.full(len(texts), -np.inf)
    positive_spans = []

    def record_margins(
        margins: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
    ) -> None:
        np.maximum.at(max_margins, words.rows[firsts], margins)
        positive = np.flatnonzero(margins > 0)
        positive_spans.append(
            (np.minimum(margins[positive], 1), firsts[positive], lasts[positive])
        )

    vocabulary, codes, firsts, lasts = _encode_words_and_letter_runs(words)
    record_margins(word_margins(vocabulary).to_numpy()[codes], firsts, lasts)
    for characters, starts, stops, firsts, lasts in iter_word_runs(words, _RUN_WIDTH):
        record_margins(
            run_svm.span_margins(characters, starts, stops, _BOUNDARY_MARKERS),
            firsts,
            lasts,
        )
    return np.minimum(max_margins, 0) + _max_disjoint_sums(
        words, *map(np.concatenate, zip(*positive_spans))
    )


def _max_disjoint_sums(
    words: Words, margins: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
) -> np.ndarray:
    """Return each text's max margin sum over non-overlapping spans, to avoid double counting."""
    order = np.argsort(lasts)
    margins = margins[order]
    firsts = firsts[order]
    lasts = lasts[order]
    rows = words.rows[firsts]
    predecessors = np.searchsorted(lasts, firsts) - 1
    has_predecessor = (predecessors >= 0) & (rows[predecessors] == rows)
    sums = margins
    for _ in range(_N_TOP_PASSAGES - 1):
        sums = (
            margins
            + has_predecessor
            * pd.Series(sums).groupby(rows).cummax().to_numpy()[predecessors]
        )
    return np.maximum(_group_max(sums, rows, len(words.counts)), 0)


def _encode_spellings(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct spellings in the texts, and the code and row of each occurrence."""
    words = Words(texts)
    vocabulary, codes, firsts, _ = _encode_words_and_letter_runs(words)
    rows = words.rows[firsts]
    spellings, word_indices = _build_kernel_inputs(vocabulary)
    encoded = spellings.take(
        np.argsort(word_indices, kind="stable")
    ).dictionary_encode()
    counts = np.bincount(word_indices)
    occurrences = concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])
    codes, rows = encoded.indices.to_numpy()[occurrences], np.repeat(
        rows, counts[codes]
    )
    return encoded.dictionary, codes, rows


def _estimate_evidence(
    spellings: pa.Array, codes: np.ndarray, rows: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Compute initial scores: the toxic-to-clean likelihood ratio of each spelling or its prefix."""
    row_code_pairs = pc.unique(rows << 32 | codes).to_numpy()
    n_toxic, n_clean = (
        np.bincount(
            row_code_pairs[is_toxic[row_code_pairs >> 32] == label] & 0xFFFFFFFF,
            minlength=len(spellings),
        )
        for label in (True, False)
    )
    odds = (n_toxic.sum() + 1) / (n_clean.sum() + 1)
    evidence = np.zeros(len(spellings))
    for length in (*_STEM_LENGTHS, _WINDOW_WIDTH):
        stems = (
            pc.utf8_slice_codeunits(spellings, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        observed = np.bincount(stems, n_toxic)
        expected = odds * np.bincount(stems, n_clean)
        # Exclude each stem's most frequent toxic word, so that one word cannot flag the whole stem.
        # A longer stem with weak evidence resets the score inherited from a shorter one.
        adjusted = observed - (length < _WINDOW_WIDTH) * _group_max(
            n_toxic, stems, len(observed)
        )
        evidence[(observed < _DECISIVE_EVIDENCE * expected)[stems]] = 0
        evidence = np.maximum(evidence, (adjusted / (expected + odds + 0.5))[stems])
    return evidence


def _group_max(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    maxima = np.full(n_groups, -np.inf)
    np.maximum.at(maxima, groups, values)
    return maxima


def _is_group_max(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    return values == _group_max(values, groups, n_groups)[groups]


def _top_k_indices(values: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _augment_with_obfuscations(
    spellings: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Augment the spellings with variants that have ``*`` inserted at each interior position.

    Returns the originals and variants, the source index of each, and their sample weights.
    """
    variants = [
        (spelling, index, 1.0) for index, spelling in enumerate(spellings.to_pylist())
    ]
    variants += [
        (f"{spelling[:position]}*{spelling[position:]}", index, 1 / len(spelling))
        for spelling, index, _ in variants
        for position in range(2, len(spelling) - 1)
    ]
    texts, source_indices, weights = zip(*variants)
    return (
        pa.array(texts, pa.large_string()),
        np.array(source_indices),
        np.array(weights),
    )
