import zlib
from itertools import accumulate

import numpy as np
import pytest

from cinelake.llm import queries
from cinelake.llm.corpus import read_table
from cinelake.llm.token_shards import TokenShards, write_token_shards
from cinelake.llm.tokenizing import resolve_tokenizer_path
from cinelake.llm.wavelet import WaveletMatrix
from tests.llm.corpora import make_df, reference_token_ids

TOKENIZER = queries.SHARD_TOKENIZER


@pytest.fixture(scope="module")
def in_order(odd_documents):
    """Return ``(doc_id, start, ids)`` for each document in storage order."""
    docs = sorted(
        odd_documents, key=lambda doc: zlib.crc32((doc["text"] or "").encode())
    )
    docs.sort(key=lambda doc: (doc["doc_id"] is None, doc["doc_id"]))
    ids = reference_token_ids(TOKENIZER, [doc["text"] for doc in docs])
    return list(
        zip((doc["doc_id"] for doc in docs), accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize(
    ("size", "n_ids"),
    [(1, 1), (700, 1), (512, 2), (1024, 256), (5_001, 257), (400_000, 70_000)],
)
def test_wavelet_matrix_queries_match_source_array(size, n_ids):
    rng = np.random.default_rng(size)
    ids = (rng.integers(n_ids, size=size) * (rng.random(size) < 0.7) + 3).astype("<u4")
    matrix = WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all()
    positions = np.append(rng.integers(size, size=500), [0, size - 1])
    assert (matrix.access(positions) == ids[positions]).all()
    for token in (0, 3, ids[-1], ids.max(), 10**6):
        occurrences = [
            position for batch in matrix.occurrences(token) for position in batch
        ]
        assert occurrences == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(occurrences)
        assert (
            matrix.count(token, size // 3, size // 2)
            == (ids[size // 3 : size // 2] == token).sum()
        )


@pytest.mark.job(queries.stored_token_ids, "odd_corpus")
def test_stored_token_ids_match_reference_tokenizer(run, in_order):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in in_order
    ]
    assert sorted(run.rows, key=lambda row: row.start) == expected


def test_lookups_span_multiple_compressed_shards(spark, odd_corpus, in_order, tmp_path):
    docs_df, output_dir = read_table(spark, odd_corpus, "documents"), str(
        tmp_path / "50% of #1"
    )
    write_token_shards(
        docs_df, output_dir, resolve_tokenizer_path(TOKENIZER), shard_tokens=30_000
    )
    shards = TokenShards(spark, output_dir)
    all_tokens = [token for *_, ids in in_order for token in ids]
    n_shards, n_bytes = shards.manifest.selectExpr("count(*)", "sum(n_bytes)").first()
    assert n_shards > 4 and n_bytes < 1.5 * len(all_tokens)

    positions = [0, 1, 54_321, len(all_tokens) - 1]
    lookup_df = shards.tokens_at([-1, *positions, len(all_tokens)])
    assert dict(lookup_df.collect()) == {
        position: all_tokens[position] for position in positions
    }
    tokens = [2, all_tokens[0], 50_256]
    assert dict(shards.count_tokens(tokens).collect()) == {
        t: all_tokens.count(t) for t in tokens
    }
    assert shards.occurrences(2).orderBy("position").collect() == [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in in_order
        for offset, token in enumerate(ids)
        if token == 2
    ]


def test_rejects_non_empty_output_dir(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_df(spark, [(1, "a")]), str(tmp_path), resolve_tokenizer_path(TOKENIZER)
        )
