"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts the digests of its texts into runs, with one entry per distinct text. The runs are then merged in
a binomial tree of radix ``fan_in``: after round r, all partitions whose ids differ only in the last r digits have been
merged. Each round also splits the digest ranges ``fan_in`` ways, so every range has its own tree and merges near the
roots are no larger than those near the leaves. Duplicates do not cause skew: even a text that makes up a third of the
corpus is a single entry per run.

To guard against hash collisions, entries are combined at every level only if the SHA-256 digest, the text length and
a second, independent hash all match. The texts themselves are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from segmentry.functions.arrays import find_run_starts
from segmentry.llm.corpus import filter_by_decisions, select_keyed_texts
from segmentry.operators.joins import lookup_join
from segmentry.sources.storage import Workspace

ENTRIES_PER_MERGE = 500_000

# Fields are big-endian so that a bytewise sort orders entries by fingerprint, then id with nulls last, then row.
_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "V44"),
        ("unnamed", "?"),
        ("doc_id", ">u8"),
        ("row", ">i8"),
        ("count", ">i8"),
    ]
)
_SIGN_BIT = np.uint64(2**63)
_RUNS_SCHEMA = "node bigint, digest_range bigint, run binary"


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Assign each row a row id and a fingerprint: the digest, xxHash64 and byte length of its normalized text."""
    # Skip single spaces, which are by far the most common whitespace and are already normalized.
    normalized = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    checksum = format_string("%016x%08x", xxhash64("text"), octet_length("text"))
    texts = select_keyed_texts(docs).select(
        "doc", monotonically_increasing_id().alias("row"), normalized.alias("text")
    )
    return texts.select(
        "doc", "row", unhex(concat(_digest(col("text")), checksum)).alias("fingerprint")
    )


def _merge_runs(runs: list[bytes]) -> np.ndarray:
    """Merge runs into one sorted run with the smallest id and total count for each fingerprint."""
    # NumPy's stable sort of byte strings is a natural merge sort, so it only has to merge already sorted runs.
    entries = np.sort(
        np.frombuffer(b"".join(runs), f"S{_ENTRY_DTYPE.itemsize}"), kind="stable"
    ).view(_ENTRY_DTYPE)
    group_starts = find_run_starts(entries["fingerprint"])
    merged = entries[group_starts]
    merged["count"] = np.add.reduceat(entries["count"], group_starts)
    return merged


def _cut(run: np.ndarray, node: int, n_ranges: int) -> pa.Table:
    """Partition a run by digest range and assign each part to the given merge tree node."""
    digest_prefixes = np.ndarray(len(run), ">u4", run, strides=_ENTRY_DTYPE.itemsize)
    ranges = digest_prefixes.astype(np.int64) * n_ranges >> 32
    range_starts = find_run_starts(ranges)
    parts = [part.tobytes() for part in np.split(run, range_starts[1:])]
    return pa.table(
        {
            "node": np.full(len(parts), node),
            "digest_range": ranges[range_starts],
            "run": parts,
        }
    )


def _build_leaf_runs(fingerprints: DataFrame, fan_in: int, n_ranges: int) -> DataFrame:
    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["fingerprint"] = np.frombuffer(
                b"".join(batch["fingerprint"].to_pylist()), _ENTRY_DTYPE["fingerprint"]
            )
            entries["unnamed"] = batch["unnamed"]
            entries["doc_id"] = (
                np.asarray(batch["doc_id"].fill_null(0)).view(np.uint64) ^ _SIGN_BIT
            )
            entries["row"] = batch["row"]
            yield from _cut(
                _merge_runs([entries.tobytes()]),
                batch["leaf"][0].as_py() // fan_in,
                n_ranges,
            ).to_batches()

    rows = fingerprints.selectExpr(
        "fingerprint",
        "doc.unnamed",
        "doc.doc_id",
        "row",
        "spark_partition_id() AS leaf",
    )
    return rows.mapInArrow(sort_batches, _RUNS_SCHEMA)


def _run_merge_round(runs: DataFrame, fan_in: int, n_ranges: int) -> DataFrame:
    def merge_group(held: pa.Table) -> pa.Table:
        return _cut(
            _merge_runs(held["run"].to_pylist()),
            held["node"][0].as_py() // fan_in,
            n_ranges,
        )

    return runs.groupBy("node", "digest_range").applyInArrow(merge_group, _RUNS_SCHEMA)


def _finalize_groups(held: pa.Table) -> pa.Table:
    merged = _merge_runs(held["run"].to_pylist())
    groups = merged[merged["count"] > 1]
    return pa.table(
        {
            "fingerprint": pa.array(groups["fingerprint"].tolist(), pa.binary()),
            "keep_id": pa.array(
                (groups["doc_id"] ^ _SIGN_BIT).astype(np.int64),
                mask=groups["unnamed"].copy(),
            ),
            "keep_row": groups["row"].astype(np.int64),
            "group_size": groups["count"].astype(np.int64),
        }
    )


def _find_duplicate_groups(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Return the fingerprints that occur more than once, each with its count and the row to keep."""
    n_rows, n_leaves = (
        fingerprints.selectExpr("spark_partition_id() AS leaf")
        .selectExpr("count(*)", "coalesce(max(leaf), 0) + 1")
        .first()
    )
    n_ranges = fan_in * max(math.ceil(n_rows / n_leaves / ENTRIES_PER_MERGE), 1)
    runs = _build_leaf_runs(fingerprints, fan_in, n_ranges)
    n_nodes = math.ceil(n_leaves / fan_in)
    while n_nodes > 1:
        n_ranges = n_ranges * fan_in
        n_nodes = math.ceil(n_nodes / fan_in)
        runs = _run_merge_round(runs, fan_in, n_ranges)
    return runs.groupBy("digest_range").applyInArrow(
        _finalize_groups,
        "fingerprint binary, keep_id bigint, keep_row bigint, group_size bigint",
    )


def _build_dedup_decisions(docs: DataFrame, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    workspace = Workspace(docs.sparkSession)
    fingerprints = workspace.keep(_compute_fingerprints(docs))
    groups = workspace.keep(_find_duplicate_groups(fingerprints, fan_in))
    return lookup_join(
        fingerprints, groups, "fingerprint", "left", row_bytes="192"
    ).selectExpr(
        "doc",
        "doc.doc_id",
        "if(group_size IS NULL, doc.doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(row = keep_row, true) AS kept",
        "lower(hex(substring(fingerprint, 1, 32))) AS text_sha256",
    )


def find_exact_duplicates(docs: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. Null
    and empty texts form one group. Exactly one row per group is kept: the one with the smallest id, or a single
    instance if that row is duplicated. ``keep_id`` is null only if every id in the group is null.
    """
    return _build_dedup_decisions(docs, fan_in).drop("doc")


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return filter_by_decisions(docs, _build_dedup_decisions(docs, fan_in))
