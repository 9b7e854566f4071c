"""Connected components by randomized contraction.

Each iteration assigns every node to the node with the lowest seeded hash among itself and its neighbours,
then rewrites the edges between the resulting clusters. The graph shrinks by a constant factor each time,
so even a long chain needs only a logarithmic number of iterations.
See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.

Overhead would dominate the final iterations, so once at most `rows_per_task` edges remain,
a single task computes their components.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.operators.joins import lookup_join
from swipelake.session import rows_per_task
from swipelake.workspace import materialize, materialize_if_large


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a `component`. Ids are strings or integers.

    The label is an arbitrary node of the component. Nodes with only self-loops are omitted.
    """
    cluster_mappings = []
    edges = _simplify_edges(edges)
    while edges.count() > rows_per_task(edges.sparkSession):
        clusters = materialize(_choose_clusters(edges, seed=len(cluster_mappings)))
        cluster_mappings.append(clusters)
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", clusters), "b", clusters)
        )

    # Propagate labels from the smallest graph back to the original, so each mapping is read only once.
    labels = _label_components_in_one_task(edges)
    for clusters in reversed(cluster_mappings):
        labels = _relabel_nodes(clusters, "component", materialize(labels))
    return labels


def with_component_totals(
    nodes: DataFrame, id_column: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to each row of `nodes`, identified by `id_column`.

    An isolated node forms its own component.
    """
    labelled = nodes.join(
        connected_components(edges).toDF(id_column, "_component"), id_column, "left"
    )
    labelled = materialize(
        labelled.withColumn("_component", F.coalesce("_component", id_column))
    )
    components = materialize_if_large(labelled.groupBy("_component").agg(*aggregates))
    return lookup_join(labelled, components, ["_component"]).drop("_component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialize the result."""
    non_loops = edges.where(F.col("a") != F.col("b"))
    return materialize(
        non_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_clusters(edges: DataFrame, seed: int) -> DataFrame:
    priorities = (
        F.struct(F.xxhash64(F.lit(seed), end).alias("draw"), F.col(end).alias("id"))
        for end in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*priorities).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _label_components_in_one_task(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (frames := list(batches)):
            return
        endpoints, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
        a, b = endpoints[0::2], endpoints[1::2]
        parents = np.arange(len(nodes))
        while (a != b).any():
            # Union-find: link each root to its smallest adjacent root, then apply path compression.
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            a, b = parents[a], parents[b]
        yield pd.DataFrame({"a": nodes, "b": nodes[parents]})

    return (
        edges.coalesce(1)
        .mapInPandas(label_partition, edges.schema)
        .toDF("node", "component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
