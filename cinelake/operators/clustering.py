"""K-means over sparse unit vectors.

MLlib's ``KMeans`` broadcasts dense centers that grow with the vocabulary. This implementation
stores the centers in a table with one row per term and joins it to the document terms.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cinelake.functions.scores import TIE_DECIMALS, desc_rounded
from cinelake.functions.sql import double
from cinelake.sources.storage import materialize, release

log = logging.getLogger(__name__)


def cluster_documents(weights: DataFrame, k: int, tolerance: float = 0.03) -> DataFrame:
    """Cluster the output of ``tfidf.compute_term_weights`` into ``(key, cluster, distance)`` rows.

    ``distance`` is the squared distance to the cluster's center. Lloyd's algorithm stops once the
    fraction of documents that would be reassigned to a nearer center is at most ``tolerance``.
    """
    weights = materialize(weights.select("key", "term_id", "weight"))
    assignment = distances = _initial_assignment(weights, k)
    sizes = dict(assignment.groupBy("cluster").count().collect())
    if not sizes:
        return assignment.withColumn("distance", lit(0.0))
    while True:
        previous = distances
        distances = _compute_center_distances(weights.join(assignment, "key"), sizes)
        release(previous)
        cluster_stats = (
            distances.groupBy("nearest")
            .agg(
                expr("count(*) AS size"),
                expr("count_if(nearest != cluster) AS arrivals"),
            )
            .collect()
        )
        sizes = {row.nearest: row.size for row in cluster_stats}
        reassigned_fraction = sum(row.arrivals for row in cluster_stats) / sum(
            sizes.values()
        )
        log.info(
            "k-means: %.1f%% of the documents have a nearer center",
            100 * reassigned_fraction,
        )
        if reassigned_fraction <= tolerance:
            release(weights)
            return distances.select("key", "cluster", "distance")
        assignment = distances.selectExpr("key", "nearest AS cluster")


def _initial_assignment(weights: DataFrame, k: int) -> DataFrame:
    """Assign each document to its highest-weighted seed, from the top ``k`` terms by weight."""
    totals = weights.groupBy("term_id").agg(F.sum("weight").alias("total"))
    seeds = totals.orderBy(desc_rounded("total"), "term_id").limit(k).collect()
    seed_ids = f"cast(array({', '.join(str(seed.term_id) for seed in seeds)}) AS array<bigint>)"
    sort_key = f"struct(seed > 0, round(weight, {TIE_DECIMALS}), -seed)"
    return materialize(
        weights.withColumn("seed", expr(f"int(array_position({seed_ids}, term_id))"))
        .groupBy("key")
        .agg(expr(f"greatest(max_by(seed, {sort_key}) - 1, 0) AS cluster"))
    )


def _compute_center_distances(assigned: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Compute each document's squared ``distance`` to its own center and its ``nearest`` center."""
    clusters = sorted(sizes)
    centers = materialize(
        assigned.groupBy("term_id").agg(
            *(
                expr(f"sum(if(cluster = {c}, weight, 0)) / {sizes[c]} AS c{c}")
                for c in clusters
            )
        )
    )
    sq_norms = centers.selectExpr(*(f"sum(c{c} * c{c})" for c in clusters)).first()
    distance_exprs = ", ".join(
        f"struct(greatest({double(1 + sq_norm)} - 2 * sum(weight * c{c}), 0) AS gap, {c} AS center)"
        for c, sq_norm in zip(clusters, sq_norms)
    )
    # Break ties in favor of the current cluster so that assignments cannot oscillate.
    sort_key = (
        f"struct(round(o.gap, {TIE_DECIMALS}), o.center != cluster, o.center AS center)"
    )
    distances = materialize(
        assigned.join(centers, "term_id")
        .groupBy("key", "cluster")
        .agg(expr(f"array({distance_exprs}) AS options"))
        .selectExpr(
            "key",
            "cluster",
            "filter(options, o -> o.center = cluster)[0].gap AS distance",
            f"array_min(transform(options, o -> {sort_key})).center AS nearest",
        )
    )
    release(centers)
    return distances
