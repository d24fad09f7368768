"""Connected components of a functional graph, in which every node has exactly one outgoing edge."""

from pyspark.sql import DataFrame

from cinelake.sources.storage import materialize, release


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for ``(node, target)`` edges, with a unique label per component.

    A node with no other target must have a self-loop. All paths in a component end in the same
    cycle, whose minimum node becomes the label. Pointer jumping doubles the path length covered in
    each iteration, so a chain of ``n`` edges takes about ``log2(n)`` iterations.
    """
    paths = materialize(
        edges.selectExpr("node", "target", "target AS ahead", "node AS lowest")
    )
    while True:
        next_hops = paths.selectExpr(
            "node AS ahead", "ahead AS beyond", "least(lowest, ahead) AS label"
        )
        prev_paths = paths
        extended_paths = paths.drop("label").join(next_hops, "ahead")
        paths = materialize(
            extended_paths.selectExpr(
                "node",
                "target",
                "beyond AS ahead",
                "least(lowest, label) AS lowest",
                "label",
            )
        )
        release(prev_paths)
        labels = paths.select("node", "label")
        labelled_edges = paths.join(labels.toDF("target", "target_label"), "target")
        if labelled_edges.filter("label != target_label").isEmpty():
            return labels
