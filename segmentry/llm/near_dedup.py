"""Near-duplicate clustering using locality-sensitive hashing (LSH) on banded DartMinHash signatures.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold, and a cluster is a
connected component of the resulting graph. Candidates are texts that share an LSH bucket, i.e. a signature band.
Every edge is verified on the full texts. Buckets are never capped or expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared with the bucket's pivot, its most central member. This resolves a large group of
   near duplicates in linear time.
3. A bucket whose non-pivot members still span several components may contain a missed edge. Its members go through a
   prefix filter, which keeps every cross-component pair that can meet the threshold.
4. If a dense group (the ``crowd`` column) remains, e.g. texts that are all close to the threshold, its pairs are not
   materialised. Blocks of its texts are compared by matrix multiplication, and each task emits only a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, monotonically_increasing_id

from segmentry.functions.arrays import to_list_array, to_vector_array
from segmentry.functions.graphs import find_component_roots
from segmentry.llm.corpus import KEY_TYPE, filter_by_decisions, select_keyed_texts
from segmentry.llm.dart_minhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from segmentry.llm.words import split_batches
from segmentry.operators.aggregates import aggregate
from segmentry.operators.components import connected_components
from segmentry.operators.joins import lookup_join, skew_join
from segmentry.sources.storage import Workspace

# Maximum candidates a text is paired with per prefix shingle. Above this, the texts are handled as a dense group.
MAX_CANDIDATES_PER_SHINGLE = 32
TEXTS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. With the defaults, the false negative rate at the threshold is 1 in 14,000."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5

    @property
    def least_share(self) -> float:
        """Minimum ratio of overlap to combined size for a match, with a tolerance so that rounding drops no edge."""
        return self.threshold / (1 + self.threshold) - 1e-9


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``place`` (document key and row id), text ``digest`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(
                    shingle_sets, similarity.n_bands * similarity.band_size
                ),
                similarity.n_bands,
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "digest": batch["digest"],
                    "buckets": to_vector_array(band_keys),
                }
            )

    texts = select_keyed_texts(docs).selectExpr(
        "doc", "unhex(sha2(text, 256)) AS digest", "text"
    )
    sketches = texts.mapInArrow(
        sketch_batches, f"doc {KEY_TYPE}, digest binary, buckets array<bigint>"
    )
    return sketches.selectExpr(
        "struct(doc, monotonically_increasing_id() AS row) AS place",
        "digest",
        "buckets",
    )


def _find_bucket_members(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``bucket``, ``size``, ``node`` and ``pivot`` for each member of a bucket with more than one member.

    The pivot is the member whose shared buckets have the largest total size. Among edited copies, that is the original.
    """
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes = workspace.store(
        aggregate(members, ["bucket"], {"size": "count(*)"}).filter("size > 1")
    )
    members = workspace.store(
        lookup_join(members, bucket_sizes, "bucket", row_bytes="48")
    )
    centrality = aggregate(
        members, ["node"], {"company": "sum(size)", "buckets": "collect_list(bucket)"}
    )
    pivot_candidates = centrality.selectExpr(
        "struct(company, node) AS offer", "explode(buckets) AS bucket"
    )
    pivots = workspace.store(
        aggregate(pivot_candidates, ["bucket"], {"pivot": "max(offer).node"})
    )
    return lookup_join(members, pivots, "bucket", row_bytes="48")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialised ``(node, other)`` pairs to those whose full texts meet the similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(split_batches(batches), "other_text"):
            left, right = (
                build_shingle_sets(batch[column], similarity.shingle_words)
                for column in ("text", "other_text")
            )
            yield batch.select(["node", "other"]).filter(
                left.similarities(right) >= similarity.threshold
            )

    n_pairs = pairs.count()
    with_left_text = skew_join(pairs, texts, "node", n_rows=n_pairs)
    with_both_texts = skew_join(
        with_left_text,
        texts.selectExpr("node AS other", "text AS other_text"),
        "other",
        n_rows=n_pairs,
    )
    return with_both_texts.mapInArrow(verify_batches, "node bigint, other bigint")


def _compute_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(
        edges.selectExpr("node AS id", "array(other) AS neighbours"), edges.count()
    )
    return labels.selectExpr("id AS node", "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node's own id if it has no edges."""
    joined = lookup_join(df, components, "node", "left", row_bytes="48")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return nodes that share a bucket with a node of another component and were not compared with it there."""
    non_pivots = _with_component(
        members.filter("size > 2 AND node != pivot"), components
    )
    bucket_flags = aggregate(
        non_pivots, ["bucket"], {"mixed": "min(component) != max(component)"}
    )
    mixed_buckets = workspace.store(bucket_flags.filter("mixed").select("bucket"))
    return workspace.store(
        lookup_join(non_pivots, mixed_buckets, "bucket", row_bytes="48")
        .select("node", "component")
        .distinct()
    )


def _extract_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            counts = np.bincount(shingle_sets.owners)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "component": batch["component"],
                    "size": shingle_sets.sizes().astype(np.int64),
                    "shingle": to_list_array(
                        shingle_sets.elements.view(np.int64), counts
                    ),
                    "weight": to_list_array(shingle_sets.weights, counts),
                }
            )

    schema = "node bigint, component bigint, size bigint, shingle array<bigint>, weight array<bigint>"
    return texts.mapInArrow(shingle_batches, schema)


def _positional_filter_sql(similarity: SimilarityConfig) -> str:
    """Return a SQL predicate for whether two prefix entries on a shingle can match, with ``other`` the smaller text."""
    return f"other_size <= size AND least(rest, other_rest) >= {similarity.least_share} * (size + other_size)"


def _build_prefix_index(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Index each text by the shingles that could be its first in common with a matching text of another component.

    Shingles are ordered by the number of components that contain them. The overlap of two texts is bounded by either
    text's suffix weight (``rest``) from their first common shingle, so boilerplate generates no candidates for a text
    with enough unique content. The smaller text of a pair must match within a shorter prefix, and ``n_early`` counts
    the entries of a shingle that fall within that prefix.
    """
    min_overlap_ratio = similarity.least_share
    shingle_sets = workspace.store(_extract_shingles(texts, similarity))
    postings = shingle_sets.selectExpr(
        "node", "component", "size", "inline(arrays_zip(shingle, weight))"
    )
    frequencies = aggregate(
        postings, ["shingle"], {"holders": "count(DISTINCT component)"}
    )
    shared_postings = lookup_join(
        postings,
        workspace.store(frequencies.filter("holders > 1")),
        "shingle",
        row_bytes="48",
    )
    suffix_weight_sql = "sum(weight) OVER (PARTITION BY node ORDER BY holders DESC, shingle DESC) AS rest"
    entries = shared_postings.selectExpr(
        "shingle", "node", "component", "size", suffix_weight_sql
    ).filter(f"rest >= {min_overlap_ratio} * (size + rest)")
    entries = workspace.store(
        entries.selectExpr("*", f"rest >= {2 * min_overlap_ratio} * size AS is_early")
    )

    bound_aggs = {
        "is_mixed": "min(component) != max(component)",
        "n_early": "count_if(is_early)",
        "other_size": "min(size) FILTER (WHERE is_early)",
        "other_rest": "max(rest) FILTER (WHERE is_early)",
    }
    shingle_bounds = workspace.store(
        aggregate(entries, ["shingle"], bound_aggs).filter("is_mixed AND n_early > 0")
    )
    return (
        lookup_join(entries, shingle_bounds, "shingle")
        .filter(_positional_filter_sql(similarity))
        .select(*entries.columns, "n_early")
    )


def _find_candidate_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs, excluding those in the same component or in one dense group (compared separately)."""
    other_columns = (
        f"{name} AS other_{name}" for name in ("component", "crowd", "size", "rest")
    )
    other_entries = prefixes.filter("is_early").selectExpr(
        "shingle", "node AS other", *other_columns
    )
    different_groups_sql = (
        "component != other_component AND (crowd = other_crowd) IS NOT TRUE"
    )
    pairs = skew_join(prefixes, other_entries, "shingle").filter(
        f"{different_groups_sql} AND {_positional_filter_sql(similarity)}"
    )
    return pairs.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    ).distinct()


def _assign_dense_group_blocks(prefixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Hash-partition nodes connected by prefix entries into blocks: ``node``, ``crowd``, ``block`` and ``n_partners``.

    The blocks of a dense group's largest component are numbered last and need not be compared with each other.
    """
    anchors = workspace.store(aggregate(prefixes, ["shingle"], {"other": "min(node)"}))
    anchor_edges = workspace.store(
        lookup_join(prefixes, anchors, "shingle")
        .select("node", "other", "component", "size")
        .distinct()
    )
    dense_groups = _compute_components(anchor_edges).withColumnRenamed(
        "component", "crowd"
    )
    members = workspace.store(
        anchor_edges.drop("other").distinct().join(dense_groups, "node")
    )

    load_sql = f"sum(greatest(1D / {TEXTS_PER_BLOCK}, size / {SHINGLES_PER_BLOCK}))"
    layout_aggs = {
        "largest": "max(struct(load, component)).component",
        "n_last": "ceil(max(load))",
        "n_first": "ceil(sum(load) - max(load))",
    }
    layouts = aggregate(
        aggregate(members, ["crowd", "component"], {"load": load_sql}),
        ["crowd"],
        layout_aggs,
    )
    return lookup_join(
        members, workspace.store(layouts.filter("n_first > 0")), "crowd"
    ).selectExpr(
        "node",
        "crowd",
        "if(component = largest, n_first + pmod(hash(node), n_last), pmod(hash(node), n_first)) AS block",
        "if(component = largest, n_first, n_first + n_last) AS n_partners",
    )


def _compare_block_pairs(
    blocks: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        nodes = np.asarray(tile["node"])
        block_ids = np.asarray(tile["block"])
        block_indices = [
            np.flatnonzero(block_ids == block_id)
            for block_id in (block_ids.min(), block_ids.max())
        ]
        left, right = (
            build_shingle_sets(
                tile["text"].take(indices).combine_chunks(), similarity.shingle_words
            )
            for indices in block_indices
        )
        rows, columns = np.nonzero(
            left.similarity_matrix(right) >= similarity.threshold
        )
        roots = nodes[
            find_component_roots(
                len(nodes), block_indices[0][rows], block_indices[1][columns]
            )
        ]
        return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)

    replicated = blocks.join(texts, "node").selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) AS partner"
    )
    tiles = replicated.selectExpr(
        "node",
        "text",
        "block",
        "array(crowd, least(block, partner), greatest(block, partner)) AS tile",
    )
    return tiles.groupBy("tile").applyInArrow(
        find_spanning_edges, "node bigint, other bigint"
    )


def _find_missed_edges(
    unresolved_nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return enough edges to merge all components that are connected by a matching pair of unresolved nodes."""
    prefixes = _build_prefix_index(
        lookup_join(texts, unresolved_nodes, "node", row_bytes="48"),
        similarity,
        workspace,
    )
    sparse, dense = (
        prefixes.filter(f"n_early {op} {MAX_CANDIDATES_PER_SHINGLE}")
        for op in ("<=", ">")
    )

    def find_pairwise_edges(entries: DataFrame) -> DataFrame:
        return _verify_pairs(
            workspace.store(_find_candidate_pairs(entries, similarity)),
            texts,
            similarity,
        )

    if dense.isEmpty():
        return find_pairwise_edges(sparse.selectExpr("*", "bigint(NULL) AS crowd"))
    blocks = workspace.store(_assign_dense_group_blocks(dense, workspace))
    edges = find_pairwise_edges(
        lookup_join(
            sparse, blocks.select("node", "crowd"), "node", "left", row_bytes="48"
        )
    )
    return edges.union(_compare_block_pairs(blocks, texts, similarity))


def _cluster_near_duplicates(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    members = _find_bucket_members(nodes, workspace)
    pivot_pairs = workspace.store(
        members.filter("node != pivot").selectExpr("node", "pivot AS other").distinct()
    )
    candidate_nodes = pivot_pairs.selectExpr(
        "explode(array(node, other)) AS node"
    ).distinct()
    candidate_keys = workspace.store(
        nodes.select("node", "first_place.doc").join(candidate_nodes, "node")
    )
    texts = workspace.store(
        lookup_join(select_keyed_texts(docs), candidate_keys, "doc")
        .select("node", "text")
        .distinct()
    )

    edges = workspace.store(_verify_pairs(pivot_pairs, texts, similarity))
    components = workspace.store(_compute_components(edges))
    unresolved_nodes = _find_unresolved_nodes(members, components, workspace)
    if unresolved_nodes.isEmpty():
        return components
    missed_edges = workspace.store(
        _find_missed_edges(unresolved_nodes, texts, similarity, workspace)
    )
    return (
        components
        if missed_edges.isEmpty()
        else workspace.store(_compute_components(edges.union(missed_edges)))
    )


def _build_dedup_decisions(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(_compute_sketches(docs, similarity))
        distinct_texts = aggregate(
            sketches,
            ["digest"],
            {
                "first_place": "min(place)",
                "copies": "count(*)",
                "buckets": "first(buckets)",
            },
        )
        nodes = workspace.store(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )
        nodes = _with_component(
            nodes.drop("buckets"),
            _cluster_near_duplicates(docs, nodes, similarity, workspace),
        )
        clusters = aggregate(
            nodes,
            ["component"],
            {"keeper": "min(first_place)", "class_size": "sum(copies)"},
        )
        clusters_by_digest = skew_join(
            nodes.select("digest", "component"), clusters, "component"
        )
        clustered_rows = skew_join(
            sketches.select("place", "digest"), clusters_by_digest, "digest"
        )
        return workspace.keep(
            clustered_rows.selectExpr(
                "place.doc",
                "place.doc.doc_id",
                "keeper.doc.doc_id AS class_id",
                "class_size",
                "place = keeper AS kept",
            )
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster), ``class_size`` and ``kept`` for every row.

    Words are split on ASCII whitespace and compared in lower case. A text shorter than one shingle matches only texts
    with the same words, so null, empty and blank texts form one cluster. Exactly one row per cluster is kept, even if
    that row is duplicated. ``class_id`` is null only if all ids in the cluster are null.
    """
    return _build_dedup_decisions(docs, similarity).drop("doc")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their original columns."""
    return filter_by_decisions(docs, _build_dedup_decisions(docs, similarity))
