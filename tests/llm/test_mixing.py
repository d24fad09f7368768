import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cinelake.llm import queries
from cinelake.llm.corpus import read_table
from cinelake.llm.mixing import cyclic_weights, mix_corpus, plan_mix
from tests.llm.corpora import make_df, words_of

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes, weights):
    """Allocate targets by weight, capping each at 3x its source size and redistributing excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, odd_corpus, odd_documents):
    sizes = Counter()
    for doc in odd_documents:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    assert (
        1 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )

    rows = queries.source_mix(spark, odd_corpus).collect()
    rows_by_source = defaultdict(list)
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc["doc_id"], len(words_of(doc["text"]))) for doc in odd_documents
    )
    for row in rows:
        sampling_rate = targets[row.source] / max(sizes[row.source], 1)
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
        assert row.taken == row.size * row.copies
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )

    docs_df = read_table(spark, odd_corpus, "documents").repartition(7)
    mixed_df = mix_corpus(docs_df, cyclic_weights(docs_df))
    assert mixed_df.columns == docs_df.columns
    output_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert output_counts == Counter(
        row.doc_id for row in rows for _ in range(row.copies)
    )


def test_samples_duplicate_rows_individually_and_skips_unweighted_sources(spark):
    rows = [
        *[(1, "same", "hot")] * 300,
        *((n, "w", "cold") for n in range(100)),
        (0, "w", "none"),
    ]
    weights_df = make_df(
        spark, [("hot", 1), ("cold", 2), ("absent", 5)], "source string, weight int"
    )
    plan_df = plan_mix(
        make_df(spark, rows, DOCUMENT_SCHEMA),
        weights_df,
        share=0.5,
        max_copies=2,
        seed=3,
    )
    copies_by_source = dict(plan_df.groupBy("source").sum("copies").collect())
    assert copies_by_source == pytest.approx(
        {"hot": 401 / 6, "cold": 401 / 3, "none": 0}, abs=0.99
    )
