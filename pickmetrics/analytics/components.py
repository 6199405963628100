"""Connected components by iterative contraction, for graphs of any size and diameter.

Each iteration labels every node with the node of lowest random priority that it is known to be
connected to, then merges nodes with the same label. Direct neighbours are always considered,
which shrinks the graph by a constant factor in expectation (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018). So are all nodes reachable within
one chunk of edges, so graphs whose edges connect nearby ids converge in a few iterations.
"""

import sys
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from pickmetrics.operators.skew import skew_join
from pickmetrics.workspace import materialize, rolling_table, temporary_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With Spark's default batch size, a task holds a million edges at a time.
BATCHES_PER_CHUNK = 100


def connected_components(
    graph: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return each connected ``node`` with its ``component``, labelled by one of its member nodes.

    ``graph`` is an edge list with two string columns, one per endpoint. Self-loops are ignored.
    """
    with ExitStack() as stack:
        checkpoint = stack.enter_context(rolling_table("graph"))
        label_maps = []
        edges = checkpoint(graph.toDF("a", "b").filter("a != b"))
        while not edges.isEmpty():
            labels = _compute_component_labels(
                edges, len(label_maps), batches_per_chunk
            )
            label_maps.append(stack.enter_context(temporary_table(labels, "names")))
            edges = checkpoint(_contract_edges(edges, label_maps[-1]))

        # Resolve labels in reverse order so each join is only as large as that iteration's graph.
        components = label_maps.pop() if label_maps else edges.toDF("node", "component")
        while label_maps:
            final_labels = components.toDF("component", "final")
            resolved = skew_join(label_maps.pop(), final_labels, ["component"], "left")
            component = coalesce("final", "component").alias("component")
            components = resolved.select("node", component)
            if label_maps:
                components = checkpoint(components)
        return materialize(components, "components")


def _compute_component_labels(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield _label_chunk_components(pa.Table.from_batches(chunk))

    priorities = {f"{side}_priority": xxhash64(side, lit(seed)) for side in ("a", "b")}
    ordered = edges.orderBy("a", "b").withColumns(priorities)
    candidates = ordered.mapInArrow(
        label_chunks, "node string, component string, priority long"
    )
    best_label = F.min(struct("priority", "component"))["component"]
    return candidates.groupBy("node").agg(best_label.alias("component"))


def _label_chunk_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-priority node reachable within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), dtype=np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])

    by_priority = np.argsort(priority, kind="stable")
    rank = np.argsort(by_priority)
    roots = by_priority[
        find_component_roots(len(nodes), *np.split(rank[codes], 2))[rank]
    ]
    return pa.record_batch(
        {"node": nodes, "component": nodes.take(roots), "priority": priority[roots]}
    )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges from ``a`` to ``b``.

    Vectorized union-find: links each edge's higher root to its lower root until the two are equal.
    """
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = skew_join(edges, labels.toDF(side, f"new_{side}"), [side])
    cols = ("new_a", "new_b")
    cross_edges = edges.filter("new_a != new_b")
    return cross_edges.select(
        least(*cols).alias("a"), greatest(*cols).alias("b")
    ).distinct()
