import random

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import queries
from cinelake.llm.connected import find_connected_components
from cinelake.llm.corpus import read_table
from cinelake.llm.crowded_buckets import split_skewed_buckets
from cinelake.llm.jaccard_join import jaccard_classes
from cinelake.llm.jaccard_tiles import TILE_KEY, generate_candidate_pairs
from cinelake.llm.minhash import (
    JoinSettings,
    count_mismatches,
    posterior,
    compute_signatures,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_table


def make_sliding_window_texts(seed, n_words, step, count):
    """Return ``count`` sliding windows over a sequence of unique words, ``step`` words apart."""
    words = [f"{seed}.{index}" for index in range(n_words + step * count)]
    return [" ".join(words[step * index :][:n_words]) for index in range(count)]


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for n_matches, probability in enumerate(posterior(20, 0.8)):
        likelihood = similarity**n_matches * (1 - similarity) ** (20 - n_matches)
        assert probability == pytest.approx(
            likelihood[80_000:].sum() / likelihood.sum(), rel=1e-4
        )


def test_signature_mismatches_have_binomial_mean_and_variance():
    texts = [
        text
        for seed in range(1_500)
        for text in make_sliding_window_texts(seed, 94, 10, 2)
    ]
    signatures = compute_signatures(pa.array(texts), JoinSettings())
    mismatches = count_mismatches(signatures[::2] ^ signatures[1::2]).sum(axis=1)
    assert mismatches.mean() == pytest.approx(160 * 0.2, rel=0.02)
    assert mismatches.var() == pytest.approx(160 * 0.2 * 0.8, rel=0.15)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    texts = make_sliding_window_texts(0, 94, 10, 300)
    columns = dict.fromkeys([*TILE_KEY, "block"], [0] * len(texts)) | {
        "clique": range(len(texts)),
        "signature": compute_signatures(pa.array(texts), JoinSettings()).tolist(),
    }
    ((left, right),) = generate_candidate_pairs(
        pa.record_batch(columns), JoinSettings()
    )
    assert (right - left == 1).sum() == len(texts) - 1 and (right - left).max() <= 3


def test_clusters_match_reference_sql_with_skewed_buckets(spark, tmp_path):
    rng = random.Random(0)
    original = generate_text(0, 150)
    passage = generate_text(1, 70)
    texts = [
        *(
            apply_random_edits(original, seed, rng.choice([0, 1, 1, 1, 2, 3, 5]))
            for seed in range(200)
        ),
        *(
            f"{passage} {generate_text(seed, rng.choice([3, 8, 12, 40]))}"
            for seed in range(100, 220)
        ),
        *make_sliding_window_texts(2, 94, 10, 12),
        *make_sliding_window_texts(3, 94, 11, 3),
        *(generate_text(seed, 60) for seed in range(300, 350)),
    ]
    rng.shuffle(texts)
    documents = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(texts + texts[:40])
    ]
    data_dir = write_corpus(tmp_path, documents=documents)
    clusters_df = jaccard_classes(
        read_table(spark, data_dir, "documents"), JoinSettings(block_rows=16)
    )
    expected = run_sql(data_dir, queries.get_reference_sql("near_duplicate_classes"))
    assert_same_table(clusters_df.toArrow(), expected)


def test_near_duplicates_and_shared_passage_skip_pairwise_comparison(spark):
    near_duplicates = [
        apply_random_edits(generate_text(0, 300), seed, 1) for seed in range(100)
    ]
    partial_overlaps = [
        f"{generate_text(1, 50)} {generate_text(seed, 50)}" for seed in range(100, 200)
    ]
    texts_df = make_df(
        spark, enumerate(near_duplicates + partial_overlaps), "node bigint, text string"
    )
    members_df = texts_df.selectExpr(
        "0 AS band", "0L AS key", "node", "1 AS weight", "200L AS load"
    )
    candidates_df, cliques_df = split_skewed_buckets(
        members_df, texts_df, JoinSettings(block_bytes=1 << 14)
    )
    assert candidates_df.isEmpty() and sorted(cliques_df.collect()) == [
        (node, 99) for node in range(100)
    ]


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(120))
    random.Random(0).shuffle(nodes)
    chains = [nodes[:100], nodes[100:119], nodes[119:]]
    edges = [
        (src, dst)
        for chain in chains
        for src, dst in zip(chain, chain[1:] + chain[-1:])
    ]
    components_df = find_connected_components(
        make_df(spark, edges, "node bigint, other bigint")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_rejects_threshold_too_low_for_band_count():
    with pytest.raises(ValueError, match="more bands"):
        JoinSettings(threshold=0.5)
