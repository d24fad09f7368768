"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage is checkpointed to Parquet and read back by the next, so executor loss only recomputes
the current stage. All stages except the last return rows of the ``documents`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cinelake.llm import exact_dedup, jaccard_join, mixing, packing, quality
from cinelake.llm.corpus import read_table, wrap_original_row
from cinelake.llm.queries import PACKING_TOKENIZER
from cinelake.llm.tokenizing import resolve_tokenizer_path
from cinelake.sources.storage import fresh_folder, store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base quality rules and the boosted-tree classifier."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(wrap_original_row(docs, "text"), model)
        .filter("kept")
        .select("original.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    flagged = exact_dedup.mark_duplicates(wrap_original_row(docs, "doc_id", "text"))
    return flagged.filter("kept").select("original.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one document per cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus by source weight, emitting each document zero to three times."""
    return mixing.mix_corpus(docs, mixing.cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the chunks with their token ids and positions."""
    chunks = packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = fresh_folder(spark)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
    return docs
