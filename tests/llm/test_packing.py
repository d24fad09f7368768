import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from cinelake.llm import queries
from cinelake.llm.corpus import read_table
from cinelake.llm.packing import (
    assemble_sequences,
    fill_windows,
    solve_bounded_subset_sum,
    pack_documents,
)
from cinelake.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_df, reference_token_ids, generate_text
from tests.support import assert_same_rows, load_rows, collect_rows

TOKENIZER = queries.PACKING_TOKENIZER


def group_rows(rows, key_cols, sort_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_col]):
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def make_single_turn(lengths):
    return [list(zip(accumulate(lengths, initial=0), lengths))]


def check_contiguous_length(pieces, offset_col):
    *starts, total = accumulate((piece["length"] for piece in pieces), initial=0)
    assert [piece[offset_col] for piece in pieces] == starts
    return total


def test_bounded_subset_sum_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        available = {
            length: rng.randint(1, 5)
            for length in rng.sample(range(1, 40), rng.randrange(5))
        }
        capacity = rng.randrange(120)
        sums = map(
            sum,
            product(*(range(0, (n + 1) * size, size) for size, n in available.items())),
        )
        selected = solve_bounded_subset_sum(available.items(), capacity)
        assert all(count <= available[length] for length, count in selected.items())
        assert sum(size * n for size, n in selected.items()) == max(
            s for s in sums if s <= capacity
        )


def test_fills_windows_where_greedy_longest_first_fails():
    windows = fill_windows(
        make_single_turn([5, 4, 4, 3, 2, 2]), capacity=10, max_slack=10
    )
    assert [sorted(length for _, length in window) for window in windows] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_splits_documents_only_when_padding_exceeds_max_slack():
    batches = make_single_turn([51] * 100)
    assert len(list(fill_windows(batches, capacity=100, max_slack=49))) == 100
    assert len(list(fill_windows(batches, capacity=100, max_slack=0))) == 51


def test_packs_each_token_exactly_once_regardless_of_partitioning(
    spark, odd_corpus, odd_documents
):
    docs_df = read_table(spark, odd_corpus, "documents")
    pieces, repartitioned_pieces = (
        collect_rows(
            pack_documents(
                df, resolve_tokenizer_path(TOKENIZER), capacity=512, pool_bytes=200_000
            )
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_same_rows(repartitioned_pieces, pieces)
    reassembled = Counter()
    for (doc_id, _), parts in group_rows(pieces, ["doc_id", "row_id"], "start").items():
        assert {part["doc_tokens"] for part in parts} == {
            check_contiguous_length(parts, "start")
        }
        reassembled[doc_id, b"".join(part["ids"] for part in parts)] += 1
    expected_ids = reference_token_ids(
        TOKENIZER, [doc["text"] for doc in odd_documents]
    )
    assert reassembled == Counter(
        (doc["doc_id"], np.array(token_ids, "<u4").tobytes())
        for doc, token_ids in zip(odd_documents, expected_ids)
    )
    sequences = group_rows(pieces, ["sequence_id"], "offset").values()
    assert max(check_contiguous_length(parts, "offset") for parts in sequences) == 512


def test_duplicate_documents_rarely_share_a_sequence(spark):
    docs_df = make_df(
        spark, [(seed, generate_text(seed, 20 + seed % 50)) for seed in range(300)] * 3
    )
    pieces = pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER), capacity=1024
    ).collect()
    assert len({(piece.doc_id, piece.sequence_id) for piece in pieces}) > 0.99 * len(
        pieces
    )


@pytest.mark.job(queries.packed_pieces, "small_dir")
def test_job_checksums_match_and_total_padding_is_under_one_window(run, small_dir):
    docs = load_rows(small_dir, "documents")
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(TOKENIZER, [d["text"] for d in docs]),
        )
    )
    pieces = run.rows
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    n_sequences = len({piece.sequence_id for piece in pieces})
    assert 0 <= 4096 * n_sequences - sum(map(len, tokens_by_doc.values())) < 4096


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    pieces = [
        (0, 2, 8, 1, to_bytes(5)),
        (0, 0, 7, 2, to_bytes(3, 4)),
        (1, 0, 9, 2, to_bytes(6, 2)),
    ]
    schema = (
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary"
    )
    sequences_df = assemble_sequences(
        make_df(spark, pieces, schema), capacity=5, pad_id=258
    )
    assert sorted(sequences_df.collect()) == [
        (0, 3, [7, 8], [0, 2], to_bytes(3, 4, 5, 258, 258)),
        (1, 2, [9], [0], to_bytes(6, 2)),
    ]
