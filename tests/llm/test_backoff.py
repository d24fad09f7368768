import math
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest

from cinelake.llm import queries
from cinelake.llm.backoff import (
    _bundle_documents,
    _count_and_join,
    _BackoffModel,
    score_documents,
)
from cinelake.llm.corpus import read_table
from cinelake.llm.words import Words
from tests.llm.corpora import make_df, generate_text, run_sql, words_of
from tests.support import assert_same_table


def reference_log_score(words, counts, order, backoff):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else backoff * score(ngram[1:])
        )

    ngrams = (
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    )
    return sum(math.log(score(ngram)) for ngram in ngrams)


def test_score_matches_hand_computed_value(spark):
    corpus_df = make_df(spark, [(1, "a b c"), (2, "a b d"), (3, "c a")])
    (row,) = score_documents(make_df(spark, [(9, "a b c a d z")]), corpus_df).collect()
    word_scores = [3 / 8, 2 / 3, 1 / 2, 0.4 / 2, 0.4**2 / 8, 0.4**3 / 8]
    assert row[:-1] == (9, 6, pytest.approx(math.log(math.prod(word_scores))), 6, 1)


def test_ngrams_with_same_hash_prefix_are_counted_separately(spark):
    seen, unseen = "w1093 w1701", "w4962 w6519"
    *_, hashes = Words(pa.array([seen, unseen])).ngram_hashes(2)
    assert hashes[1] >> 16 == hashes[3] >> 16
    corpus_df = make_df(spark, enumerate([seen, *unseen.split()]))
    (row,) = score_documents(make_df(spark, [(9, unseen)]), corpus_df).collect()
    assert (row.n_backoffs, row.log_score) == (
        1,
        pytest.approx(math.log(1 / 4 * 0.4 / 4)),
    )


@pytest.mark.parametrize(("order", "n_texts"), [(1, 200), (4, 200), (2, 0)])
def test_scores_with_separate_corpus_match_recursive_reference(spark, order, n_texts):
    corpus = [generate_text(seed, seed % 90) for seed in range(n_texts)]
    texts = [None, "", *(generate_text(seed, 100) for seed in range(150, 250))]
    counts = Counter(
        tuple(words[start : start + n])
        for words in map(words_of, corpus)
        for n in range(order + 1)
        for start in range(len(words) - max(n, 1) + 1)
    )
    docs_df = make_df(spark, enumerate(texts))
    corpus_df = make_df(spark, enumerate(corpus))
    scores_df = score_documents(
        docs_df, corpus_df, order, backoff=0.3, block_bytes=9_000
    )
    expected = [
        reference_log_score(words_of(text), counts, order, 0.3) for text in texts
    ]
    assert [row.log_score for row in sorted(scores_df.collect())] == pytest.approx(
        expected
    )


def test_scores_match_reference_sql_with_many_blocks_and_partitions(spark, odd_corpus):
    scores_df = score_documents(
        read_table(spark, odd_corpus, "documents"), block_bytes=15_000
    )
    assert_same_table(
        scores_df.toArrow(),
        run_sql(odd_corpus, queries.get_reference_sql("backoff_scores")),
    )


def test_large_block_is_tokenized_in_bounded_slices():
    texts = [f"{'a' * 2000} {'b' * 2000}"] * 1000
    docs = pa.record_batch({"doc_id": range(1000), "text": texts, "block": [0] * 1000})
    block = pa.Table.from_batches(_bundle_documents([docs]))
    model = _BackoffModel(3, 0.4, 1, leave_own_out=True)
    with patch("cinelake.llm.backoff.Words", wraps=Words) as words_spy:
        cells = model.explode(block)
        cells = cells.append_column("counted", [[True]]).append_column(
            "asking", [[True]]
        )
        scores = model.score(block, _count_and_join(cells))
    assert scores["log_score"].to_pylist() == pytest.approx([math.log(0.5)] * 1000)
    assert max(call.args[0].nbytes for call in words_spy.call_args_list) < 1.1 * 2**20
    assert block.nbytes < docs.nbytes / 10
