from collections import Counter

from cinelake.llm import corpus
from cinelake.llm.blocks import partition_into_blocks
from cinelake.sources.storage import materialize
from tests.llm.corpora import make_df, generate_text


def test_blocks_stay_balanced_with_skewed_ids_texts_and_rows(spark):
    rows = [(7, generate_text(seed, 20)) for seed in range(2_000)]
    rows += [(doc_id, generate_text(0, 20)) for doc_id in range(2_000)]
    rows += [(1, generate_text(1, 20))] * 2_001 + [(None, None)] * 3_000
    blocks = partition_into_blocks(make_df(spark, rows), block_bytes=30_000)
    assigned_rows = blocks.rows.collect()
    block_sizes = Counter()
    for row in assigned_rows:
        block_sizes[row.block] += len(row.text) + 64
    assert Counter(row[:2] for row in assigned_rows) == Counter(
        (key, text or "") for key, text in rows
    )
    assert (
        len(block_sizes) == blocks.n_blocks and max(block_sizes.values()) < 2.5 * 30_000
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    keys_df = materialize(spark.range(0, 3_000, 7))
    for n_words in (1, 1 << 20):
        monkeypatch.setattr(corpus, "_MAX_FILTER_WORDS", n_words)
        joined_df = corpus.bloom_filter_join(spark.range(2_000), keys_df, "id")
        assert sorted(row.id for row in joined_df.collect()) == list(range(0, 2_000, 7))
