import random

import numpy as np
import pytest

from cinelake.operators import tfidf, tiles
from cinelake.operators.cosine_search import (
    find_approximate_matches,
    find_pairs_above_threshold,
    find_top_matches,
)
from tests.brute_force import cross_owner_cosine_matrix
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def corpus():
    """Return texts and their owners, covering frequent terms, ties and empty texts.

    About a third of the texts are duplicates, and about a third share a single owner.
    """
    rng = random.Random(6)
    words = [f"w{rank}" for rank in range(400)]
    zipf_weights = [1 / (1 + rank) for rank in range(400)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.choice([1, 2, 4, 8, 60])))
        for _ in range(700)
    ]
    texts += ["w0 w3"] * 400 + [f"w0 w1 twin{n // 2}" for n in range(90)]
    texts += [f"w2 only{n}" for n in range(50)] + [None, "", "a", "unshared"]
    rng.shuffle(texts)
    owners = [rng.choice([-1, key, key // 3]) for key in range(len(texts))]
    return texts, owners


@pytest.fixture(scope="module")
def cosines(corpus):
    return cross_owner_cosine_matrix(*corpus)


@pytest.fixture(scope="module")
def vectors(spark, corpus):
    rows = [(key, owner, text) for key, (text, owner) in enumerate(zip(*corpus))]
    return tfidf.build_corpus_vectors(
        spark.createDataFrame(rows, "key long, owner long, text string")
    )


@pytest.mark.parametrize(("k", "tile_size"), [(1, 1024), (10, 1024), (3, 16)])
def test_top_matches_equal_brute_force(vectors, cosines, k, tile_size):
    expected = [
        {
            "key": key,
            "other_key": int(other_key),
            "cosine": float(row[other_key]),
            "place": rank,
        }
        for key, row in enumerate(cosines)
        for rank, other_key in enumerate(
            np.argsort(-row.round(9), kind="stable")[:k], start=1
        )
        if row[other_key] > 0
    ]
    assert_same_rows(
        collect_rows(find_top_matches(vectors, vectors, k, tile_size=tile_size)),
        expected,
    )


@pytest.mark.parametrize(("k", "quality"), [(1, 0.9), (5, 0.8)])
def test_top_matches_meet_requested_quality_for_every_query(
    vectors, cosines, k, quality
):
    cosine_sums = np.zeros(len(cosines))
    for key, other_key, cosine, _ in find_top_matches(
        vectors, vectors, k, quality
    ).collect():
        assert cosine == pytest.approx(cosines[key, other_key])
        cosine_sums[key] += cosine
    assert (cosine_sums >= quality * np.sort(cosines)[:, -k:].sum(axis=1) - 1e-9).all()


def collect_approx_neighbors(spark, texts, k, **search_options):
    rows = [(key, key, text) for key, text in enumerate(texts)]
    vectors = tfidf.build_corpus_vectors(
        spark.createDataFrame(rows, "key long, owner long, text string")
    )
    neighbors = [[] for _ in texts]
    for match in (
        find_approximate_matches(vectors, k, **search_options)
        .orderBy("place")
        .collect()
    ):
        neighbors[match.key].append(match.other_key)
    return neighbors


def test_duplicates_share_one_posting_and_still_fill_top_k(spark):
    texts = ["red"] * 40 + ["fox"] * 40 + ["red fox"] * 40
    texts += ["red " * 30 + "fox " * 10 + unique_term for unique_term in ("den", "cub")]
    exact_cosines = cross_owner_cosine_matrix(texts, list(range(len(texts)))).round(9)
    assert (
        collect_approx_neighbors(spark, texts, k=3)
        == np.argsort(-exact_cosines, kind="stable")[:, :3].tolist()
    )


def test_documents_pruned_from_posting_lists_match_via_common_neighbor(spark):
    texts = ["red " * 90 + f"left{n} " * (n + 1) for n in range(4)]
    texts += ["fox " * 90 + f"right{n} " * (n + 1) for n in range(4)]
    texts += [
        "red fox",
        *("red " * 30 + "fox " * 10 + unique_term for unique_term in ("den", "cub")),
    ]
    assert collect_approx_neighbors(spark, texts, k=1, n_holders=4)[9:] == [[10], [9]]


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_pairs_above_threshold_equal_brute_force(vectors, cosines, threshold):
    keys, other_keys = np.nonzero(np.triu(cosines.round(9) >= threshold))
    actual = find_pairs_above_threshold(vectors, threshold, tile_size=100).toArrow()
    actual = actual.sort_by([("key", "ascending"), ("other_key", "ascending")])
    assert (actual["key"].to_pylist(), actual["other_key"].to_pylist()) == (
        list(keys),
        list(other_keys),
    )
    np.testing.assert_allclose(actual["cosine"], cosines[keys, other_keys])


def test_skewed_cell_is_split_into_bounded_tiles(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 1000, 0, id DIV 10) AS cell", "id AS key"
    )
    probes_df, members_df = tiles.assign_tiles(
        skewed_df, skewed_df.filter("cell != 100"), tile_size=100
    )
    tile_sizes = [
        {
            (cell, piece): n
            for cell, piece, n in df.groupBy("cell", "piece").count().collect()
        }
        for df in (probes_df, members_df)
    ]
    assert max(*tile_sizes[0].values(), *tile_sizes[1].values()) < 150
    assert (
        sum(n * tile_sizes[1][tile] for tile, n in tile_sizes[0].items())
        == 1000**2 + 199 * 10**2
    )


def test_top_k_per_row_breaks_ties_by_lowest_column_index():
    scores = np.array([[1.0, 3, 1, 1, 9], [5, 4, 3, 2, 1]])
    mask = np.array(
        [[False, True, True, True, False], [False, False, False, False, True]]
    )
    assert list(zip(*tiles.select_top_k_per_row(scores, mask, 2))) == [
        (0, 1),
        (0, 2),
        (1, 4),
    ]


def test_comparisons_per_query_stay_bounded_with_many_near_duplicates(
    spark, monkeypatch
):
    original_assign_tiles = tiles.assign_tiles
    comparison_counts = []

    def assign_tiles_spy(probes, members, tile_size):
        comparison_counts.append(probes.join(members, "cell").count())
        return original_assign_tiles(probes, members, tile_size)

    monkeypatch.setattr(tiles, "assign_tiles", assign_tiles_spy)
    documents_df = spark.range(5000).selectExpr(
        "id AS key", "id AS owner", "'night in the old town part' || (id DIV 2) AS text"
    )
    vectors = tfidf.build_corpus_vectors(documents_df)
    last_doc_matches_df = (
        find_top_matches(vectors, vectors, 3).filter("key = 4999").orderBy("place")
    )
    assert [match.other_key for match in last_doc_matches_df.collect()] == [4998, 0, 1]
    assert sum(comparison_counts) < 50 * 5000
