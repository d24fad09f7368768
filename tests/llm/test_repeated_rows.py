"""Test that a heavily duplicated row produces exact results without causing task skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cinelake.llm.exact_dedup import mark_duplicates
from cinelake.llm.jaccard_join import drop_near_duplicates
from cinelake.llm.mixing import plan_mix
from tests.llm.corpora import make_df

N_REPEATS, N_OTHERS = 3_000, 600


@pytest.fixture
def flooded(spark):
    """Yield unique rows plus many copies of one null-ID row, with AQE coalescing disabled."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, False)
    yield spark.range(N_OTHERS + N_REPEATS, numPartitions=8).selectExpr(
        f"if(id < {N_OTHERS}, id, NULL) AS doc_id",
        f"if(id < {N_OTHERS}, concat('text ', id), 'the same') AS text",
        "'web' AS source",
    )
    spark.conf.set(conf_key, original_value)


def collect_duplicates(result_df):
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == N_OTHERS + N_REPEATS
    duplicates = [row for row in rows if row.doc_id is None]
    assert max(Counter(row.task for row in duplicates).values()) < 0.7 * N_REPEATS
    return duplicates


def test_exact_dedup_keeps_one_duplicate(flooded):
    counts = Counter(
        (row.kept, row.group_size)
        for row in collect_duplicates(mark_duplicates(flooded))
    )
    assert counts == {(True, N_REPEATS): 1, (False, N_REPEATS): N_REPEATS - 1}


def test_duplicates_are_sampled_individually(spark, flooded):
    weights_df = make_df(spark, [("web", 1.0)], "source string, weight double")
    copy_counts = Counter(
        row.copies
        for row in collect_duplicates(plan_mix(flooded, weights_df, share=1.5))
    )
    assert copy_counts == {1: N_REPEATS // 2, 2: N_REPEATS // 2}


def test_near_dedup_keeps_one_representative_per_cluster(flooded):
    id_counts = Counter(row.doc_id for row in drop_near_duplicates(flooded).collect())
    assert id_counts == Counter([None, *range(N_OTHERS)])
