from collections import Counter

import corpus_pipeline
from cinelake.llm import queries
from tests.llm.corpora import run_sql, write_corpus
from tests.support import collect_rows


def test_each_stage_consumes_previous_stage_output(
    spark, odd_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "fresh_folder", lambda _: str(tmp_path))
    pieces = corpus_pipeline.run(spark, odd_corpus).collect()
    filtered, exact_deduped, near_deduped, mixed = (
        collect_rows(spark.read.parquet(f"{tmp_path}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    def count_ids(docs):
        return Counter(doc["doc_id"] for doc in docs)

    assert (
        list(mixed[0]) == spark.read.parquet(f"{odd_corpus}/documents.parquet").columns
    )
    assert count_ids(filtered) == count_ids(
        queries.quality_verdicts(spark, odd_corpus).filter("kept").collect()
    )
    assert sorted(doc["text"] for doc in exact_deduped) == sorted(
        {doc["text"] for doc in filtered}
    )
    clusters = run_sql(
        write_corpus(tmp_path, documents=exact_deduped),
        queries.get_reference_sql("near_duplicate_classes"),
    )
    assert count_ids(near_deduped) == count_ids(
        doc for doc in clusters.to_pylist() if doc["doc_id"] == doc["class_id"]
    )
    assert (
        len(filtered) > len(exact_deduped) > len(near_deduped) > len(count_ids(mixed))
    )
    assert set(Counter(doc["text"] for doc in mixed).values()) == {1, 2, 3}
    assert count_ids(piece for piece in pieces if piece.start == 0) == count_ids(mixed)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
