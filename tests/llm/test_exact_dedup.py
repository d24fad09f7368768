import random
from collections import defaultdict

import pytest

from cinelake.llm.corpus import read_table
from cinelake.llm.exact_dedup import (
    HASH_BASE,
    HASH_PRIMES,
    compute_fingerprints,
    mark_duplicates,
)
from tests.llm.corpora import make_df, generate_text


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_combined_chunk_hashes_equal_full_body_hash(spark, chunk_bytes):
    bodies = [
        text.encode()
        for text in ("", "\0", "1234567", "é🎬" * 9, generate_text(0, 300))
    ]
    bodies_df = make_df(spark, [*enumerate(bodies)] * 2, "row bigint, body binary")

    def polynomial_hash(body, prime):
        return (
            sum(
                byte * pow(HASH_BASE, offset, prime) for offset, byte in enumerate(body)
            )
            % prime
        )

    assert sorted(compute_fingerprints(bodies_df, chunk_bytes).collect()) == [
        (
            row_id,
            2,
            [len(body), *(polynomial_hash(body, prime) for prime in HASH_PRIMES)],
        )
        for row_id, body in enumerate(bodies)
    ]


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.choice([1, 6, 7]))) for _ in range(300)]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    marked_df = mark_duplicates(
        make_df(spark, enumerate(texts)), chunk_bytes=2, primes=[3]
    )
    assert sorted(marked_df.collect()) == [
        (
            doc_id,
            text,
            max(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == max(ids_by_text[text]),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_extra_columns_are_preserved_or_overwritten(spark, odd_corpus, odd_documents):
    deduped_rows = (
        mark_duplicates(read_table(spark, odd_corpus, "documents"))
        .filter("kept")
        .collect()
    )
    assert sorted(row.text or "" for row in deduped_rows) == sorted(
        {doc["text"] or "" for doc in odd_documents}
    )
    assert {(row["row"], row["doc"], row["a.b`c"]) for row in deduped_rows} == {
        ("row", "doc", "a.b`c")
    }
