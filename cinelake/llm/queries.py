"""Jobs that run each corpus operator on a data directory with production settings.

Each job returns a report in which large outputs, such as token ids, spans and payloads, are
replaced by their digests.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from cinelake.llm import (
    backoff,
    exact_dedup,
    jaccard_join,
    mixing,
    packing,
    quality,
    token_shards,
    toxicity,
    warc,
)
from cinelake.llm.corpus import select_id_and_text, read_table
from cinelake.llm.tokenizing import resolve_tokenizer_path
from cinelake.sources.storage import resolve_output_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SHARD_TOKENIZER = "byte_bpe_50k.json"


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB query used to validate a job on small datasets."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    capacity: int = 4096,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, capacity
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.score_quality(docs, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "score"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as wavelet matrix shards, then read back and summarize each document."""
    shards = token_shards.write_token_shards(
        read_table(spark, data_dir, "documents"),
        resolve_output_path(spark, output_dir, "token_shards"),
        resolve_tokenizer_path(SHARD_TOKENIZER, tokenizer_dir),
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    marked_df = exact_dedup.mark_duplicates(
        docs.withColumn("text_sha256", sha2("text", 256))
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    held_out = expr("crc32(string(doc_id)) % 3 = 1")
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= min_score).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the words sampled per document for a mix with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs), seed=seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read back and summarize each record."""
    archive_dir = resolve_output_path(spark, output_dir, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.extract_pages(warc.read_archives(spark, archive_dir)).drop(
        "url", "payload"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return jaccard_join.jaccard_classes(read_table(spark, data_dir, "documents"))
