import random
from collections import Counter
from statistics import quantiles

import pytest
from pyspark.sql.functions import desc

from cinelake.operators import ordering
from cinelake.operators.components import label_components
from cinelake.operators.quantiles import (
    HistogramQuantiles,
    split_into_range_batches,
    compute_group_quantile,
)


@pytest.fixture(scope="module")
def sliced(spark):
    """Return a session with shuffle partition coalescing disabled, to simulate large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = rng.sample(range(-(10**15), 10**15), 900)
    groups = ["hot"] * 500 + [f"g{rng.randrange(40)}" for _ in range(399)] + ["lone"]
    return [
        (key, group, rng.choice([0, 0, rng.randrange(50)]))
        for key, group in zip(keys, groups)
    ]


@pytest.fixture(scope="module")
def frame(sliced, rows):
    return sliced.createDataFrame(rows, "key bigint, group string, value bigint")


def test_global_row_numbers_span_partitions(frame, rows):
    numbered = ordering.number_rows(frame, [desc("value"), "key"])
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = {
        key: row_number for row_number, (key, _, _) in enumerate(sorted_rows, start=1)
    }
    assert dict(numbered.select("key", "place").collect()) == expected


def test_group_row_numbers_span_partitions(frame, rows):
    numbered = ordering.number_rows_per_group(frame, ["group"], [desc("value"), "key"])
    group_counts, expected = Counter(), {}
    for key, group, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        group_counts[group] += 1
        expected[key] = group_counts[group]
    assert dict(numbered.select("key", "place").collect()) == expected


def test_successors_wrap_around(frame, rows):
    keys = sorted(key for key, _, _ in rows)
    successors = dict(ordering.cyclic_successors(frame, "key").collect())
    assert successors == dict(zip(keys, keys[1:] + keys[:1]))


def test_range_batches_contain_each_row_once_in_order(spark):
    keys = [-(2**63), -1, 0, 5, 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    batches = split_into_range_batches(df, "key", 4)
    assert [key for batch in batches for (key,) in sorted(batch.collect())] == keys


@pytest.mark.parametrize("tenths", [5, 9])
def test_group_quantiles_match_python(frame, rows, tenths):
    actual = dict(
        compute_group_quantile(
            frame, ["group"], "value", tenths / 10, "quantile"
        ).collect()
    )
    for name in {group for _, group, _ in rows}:
        values = [value for _, group, value in rows if group == name]
        deciles = (
            quantiles(values, n=10, method="inclusive") if values[1:] else values * 9
        )
        expected = deciles[tenths - 1]
        assert actual[name] == pytest.approx(expected)


def test_order_statistics_refine_wide_buckets(spark):
    rng = random.Random(4)
    values = [2**62 + rng.randrange(10**7) for _ in range(300)] + [
        2**62 + 5 * 10**6
    ] * 200
    values += [-(2**63), 2**63 - 1, *(-(10**9) - n for n in range(50)), *range(20)]
    histogram = HistogramQuantiles(
        spark.createDataFrame([(v,) for v in [*values, None]], "v bigint"), "v"
    )
    assert histogram.size == len(values)
    for position in (0, 17, 60, 100, 101, 320, len(values) - 1):
        assert histogram.value_at(position) == sorted(values)[position]


def test_quantile_at_integer_position_is_exact(spark):
    df = spark.range(71).selectExpr("1 AS group", "id * 1000 AS value")
    assert HistogramQuantiles(df, "value").quantile(0.9) == 63_000
    assert (
        compute_group_quantile(df, ["group"], "value", 0.9, "quantile").first().quantile
        == 63_000
    )


def test_connected_components_of_long_chains_cycles_and_stars(spark):
    nodes = random.Random(5).sample(range(10**12), 700)
    chain = nodes[:300]
    cycle = nodes[300:500]
    star = nodes[500:699]
    singleton = nodes[699:]
    edges = [
        *zip(chain, chain[1:] + [chain[-2]]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((node, star[0]) for node in star),
        *zip(singleton, singleton),
    ]
    df = spark.createDataFrame(edges, "node long, target long")
    labels = dict(label_components(df).collect())
    for component in (chain, cycle, star, singleton):
        (label,) = {labels[node] for node in component}
        assert label in component
