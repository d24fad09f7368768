from unittest.mock import patch

from cinelake.operators import cosine_search, tfidf, tiles
from tests.support import assert_same_rows, collect_rows


def test_tile_assignment_has_no_duplicates_or_single_vector_tiles(spark):
    texts = [(0, 0, "aa bb"), (1, 1, "bb cc"), (2, 2, "cc aa")]
    vectors = tfidf.build_corpus_vectors(
        spark.createDataFrame(texts, ["key", "owner", "text"])
    )
    with patch.object(tiles, "map_tiles", wraps=tiles.map_tiles) as map_tiles_spy:
        assert cosine_search.find_approximate_matches(vectors, 2).count() == 6
    assignments = (
        map_tiles_spy.call_args_list[0].args[0].select("cell", "key").collect()
    )
    assert len(assignments) == len(set(assignments)) == 6


def test_exact_search_shuffles_tail_hashes_only_for_comparison(spark, shuffles):
    texts = [(key, key, f"aa b{key % 3} c{key % 5}") for key in range(60)]
    vectors = tfidf.build_corpus_vectors(
        spark.createDataFrame(texts, ["key", "owner", "text"])
    )
    matches = (
        cosine_search.find_top_matches(vectors, vectors, 1)
        .select("key", "other_key")
        .collect()
    )
    assert dict(matches) == {
        key: key % 15 if key >= 15 else key + 15 for key in range(60)
    }
    assert not any(
        "entries" in columns or {"tail_hash", "owner"} <= columns
        for columns in shuffles()
    )


def test_task_count_scales_with_search_size(spark, monkeypatch):
    texts = [(key, key, f"a{key % 2} b{key % 3} c{key % 49}") for key in range(200)]
    vectors = tfidf.build_corpus_vectors(
        spark.createDataFrame(texts, ["key", "owner", "text"])
    )
    expected = collect_rows(cosine_search.find_top_matches(vectors, vectors, 10))
    monkeypatch.setattr(cosine_search, "_TASK_VISITS", 20)
    monkeypatch.setattr(cosine_search, "_TASK_MATCHES", 200)
    with patch.object(tiles, "map_tiles", wraps=tiles.map_tiles) as map_tiles_spy:
        matches_df = cosine_search.find_top_matches(vectors, vectors, 10)
    assert_same_rows(collect_rows(matches_df), expected)
    task_counts = [call.kwargs["min_tasks"] for call in map_tiles_spy.call_args_list]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(task_counts) == 2
        and min(*task_counts, matches_df.rdd.getNumPartitions()) > shuffle_partitions
    )


def test_bucket_assignment_does_not_shuffle_owner_or_content(spark, shuffles):
    texts = [(key, key, f"aa b{key % 3} c{key % 5}") for key in range(30)]
    vectors = tfidf.build_corpus_vectors(
        spark.createDataFrame(texts, ["key", "owner", "text"])
    )
    matches = (
        cosine_search.find_approximate_matches(vectors, 1)
        .select("key", "other_key")
        .collect()
    )
    assert dict(matches) == {key: (key + 15) % 30 for key in range(30)}
    assert not any(
        "room" in columns and columns & {"owner", "content"} for columns in shuffles()
    )
