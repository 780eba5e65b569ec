"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects the lowest-hash node among itself and its neighbors as its
representative, and nodes with the same representative are merged. The graph shrinks by a constant
factor per iteration regardless of its shape, and converged components need no further work.

Before each iteration, every task rewires its edges into stars centered on the lowest-hash node, so
paths within one partition contract in a single iteration. The partition count shrinks with the
graph, which avoids a long tail of small iterations.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lauter.operators.joins import join_groups
from lauter.sources.scratch import checkpoint, materialize

_ENDS = ("a", "b")

# Arrow batches a task holds in memory at once: one million edges at the default batch size.
_BATCHES_IN_MEMORY = 100

# Target edges per task. In smaller partitions, too few edges share a node to contract locally.
_EDGES_PER_TASK = 250_000

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to another node to its ``component`` representative.

    ``edges`` must have two non-null columns of the same type. Edge direction, duplicates and
    self-loops are ignored.
    """
    edges = _rewire_edges(_normalize_edges(edges.toDF(*_ENDS)), seed=0)
    label_history: list[DataFrame] = []
    while (edge_count := edges.count()) or not label_history:
        representatives = checkpoint(
            _select_representatives(edges, seed=len(label_history))
        )
        label_history.append(representatives)
        for endpoint in _ENDS:
            edges = _relabel(edges, endpoint, representatives)
        num_tasks = edge_count // _EDGES_PER_TASK + 1
        edges = _rewire_edges(
            _normalize_edges(edges).coalesce(num_tasks), seed=len(label_history)
        )

    components = label_history.pop()
    for representatives in reversed(label_history):
        components = _relabel(representatives, "component", components)
    return components


def build_edges_by_key(
    rows: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges connecting all values of ``node_column`` that share the same ``keys``.

    Each node is linked to the minimum node in its group. This gives the same connectivity as
    linking all pairs, with only one edge per row.
    """
    shared_keys = (
        rows.groupBy(*keys)
        .agg(F.min(node_column).alias("_first"), F.max(node_column).alias("_last"))
        .filter(col("_first") != col("_last"))
    )
    return (
        join_groups(rows, shared_keys, keys)
        .select(node_column, "_first")
        .toDF("a", "b")
    )


def _endpoint_hashes(seed: int) -> list[Column]:
    return [xxhash64(lit(seed), endpoint) for endpoint in _ENDS]


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = _endpoint_hashes(seed)
    candidates = edges.select(
        explode(array(*_ENDS)).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("offer", "hash").alias("component"))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = join_groups(rows, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Sort each edge's endpoints, then drop self-loops and duplicates."""
    ordered = edges.select(least(*_ENDS), greatest(*_ENDS)).toDF(*_ENDS)
    return ordered.filter(col("a") != col("b")).distinct()


def _rewire_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Materialize star edges that preserve connectivity without increasing the edge count."""
    return materialize(
        edges.select("*", *_endpoint_hashes(seed)).mapInArrow(
            _build_star_edges, edges.schema
        )
    )


def _build_star_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the lowest-hash node reachable within its chunk of the partition."""
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        a, b, hash_a, hash_b = pa.Table.from_batches(chunk).columns
        hash_order = np.argsort(np.concatenate([hash_a, hash_b]))
        nodes = (
            pa.concat_arrays(a.chunks + b.chunks).take(hash_order).dictionary_encode()
        )
        node_indices = np.empty_like(hash_order)
        node_indices[hash_order] = nodes.indices
        roots = _find_min_reachable(*np.split(node_indices, 2), len(nodes.dictionary))
        leaves = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            [nodes.dictionary.take(n) for n in (roots[leaves], leaves)], _ENDS
        )


def _find_min_reachable(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum node reachable from each zero-indexed node via the edges ``a``-``b``."""
    parents = np.arange(size)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        unmerged = parents[a] != parents[b]
        a, b = parents[a[unmerged]], parents[b[unmerged]]
    return parents
