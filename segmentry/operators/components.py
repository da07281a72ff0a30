"""Connected components by iterative graph contraction.

Every task contracts the components of its local edges to their roots. A node that appears in several tasks
connects their roots, and these edges form the much smaller graph of the next level. Roots are chosen by a
new random order on each level, so that even a long chain shrinks by a constant factor every time.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from segmentry.functions.arrays import flat
from segmentry.functions.graphs import find_component_roots
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import skew_join
from segmentry.sources.storage import materialize_to_parquet

EDGES_PER_TASK = 2_000_000


def iter_edge_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Concatenate batches until their ``neighbours`` lists hold more than ``chunk_size`` edges."""
    buffered, n_edges = [], 0
    for batch in batches:
        buffered.append(batch)
        n_edges += len(flat(batch["neighbours"]))
        if n_edges > chunk_size:
            yield pa.Table.from_batches(buffered)
            buffered, n_edges = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _random_node_order(nodes: np.ndarray, level: int) -> np.ndarray:
    """Return a pseudo-random ordering of the nodes that is consistent across all tasks of a level."""
    hashes = nodes.astype(np.uint64)
    for multiplier in np.random.default_rng(level).integers(
        2**63, size=2, dtype=np.uint64
    ):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * (2 * multiplier + 1)
    return np.argsort(hashes)


def _find_local_components(edges: DataFrame, level: int) -> DataFrame:
    chunk_size = EDGES_PER_TASK

    def contract(batches):
        for chunk in iter_edge_chunks(batches, chunk_size):
            endpoints = pa.concat_arrays(
                [*chunk["id"].chunks, flat(chunk["neighbours"])]
            ).dictionary_encode()
            order = _random_node_order(np.asarray(endpoints.dictionary), level)
            nodes = np.asarray(endpoints.dictionary)[order]
            src, dst = np.split(
                np.argsort(order)[np.asarray(endpoints.indices)], [chunk.num_rows]
            )
            roots = find_component_roots(
                len(nodes),
                np.repeat(src, pc.list_value_length(chunk["neighbours"])),
                dst,
            )
            yield pa.record_batch({"id": nodes, "component": nodes[roots]})

    return edges.select("id", "neighbours").mapInArrow(
        contract, "id bigint, component bigint"
    )


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Return ``id`` and ``component`` for all nodes of the adjacency lists ``(id, neighbours)``.

    A component is labelled with the id of one of its nodes. ``n_edges`` is an upper bound on the edge count. Without
    it, ``edges`` must be checkpointed, and the first level reuses the existing partitioning, which is efficient if
    neighbouring edges are co-located.
    """
    levels = []
    while n_edges is None or n_edges > EDGES_PER_TASK:
        if n_edges is not None:
            # Sort so that a retried task forms the same chunks and picks the same roots.
            partitioned = edges.repartitionByRange(
                math.ceil(n_edges / EDGES_PER_TASK), "id", "neighbours"
            )
            edges = partitioned.sortWithinPartitions("id", "neighbours")
        local_labels = _find_local_components(edges, len(levels))
        # A node has at most one root per chunk of edges.
        roots = materialize_to_parquet(
            aggregate(
                local_labels, ["id"], {"roots": "sort_array(collect_set(component))"}
            )
        )
        levels.append(roots.selectExpr("id", "roots[0] AS parent"))
        edges = roots.selectExpr(
            "roots[0] AS id", "explode(slice(roots, 2, size(roots))) AS other"
        ).distinct()
        edges = edges.selectExpr("id", "array(other) AS neighbours")
        n_edges = edges.count()

    labels = _find_local_components(edges.repartition(1), len(levels))
    for level in reversed(levels):
        parent_labels = labels.withColumnRenamed("id", "parent")
        labels = skew_join(level, parent_labels, "parent", "left").selectExpr(
            "id", "coalesce(component, parent) AS component"
        )
    return labels
