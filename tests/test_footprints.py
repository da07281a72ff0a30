"""Tests for the disk, memory and shuffle usage that limits jobs at scale, measured on small inputs."""

import hashlib

import numpy as np

from segmentry.functions.arrays import to_matrix
from segmentry.functions.graphs import Links, merge_ward
from segmentry.operators.cells import apply_per_cell
from segmentry.operators.points import Points, repeated_passes
from segmentry.session import run_concurrently
from segmentry.sources import storage
from segmentry.sources.shop import Shop
from tests.footprints import (
    list_intermediate_tables,
    measure_peak_memory,
    shuffled_bytes,
)


def uniform(n: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng(0).uniform(size=(n, dimensions))


def test_checkpoint_cleanup_removes_only_its_own_intermediate_tables(spark):
    existing_df = storage.checkpoint(spark.range(5))
    tables_before = list_intermediate_tables(spark)

    def materialize_twice():
        checkpointed_df, parquet_df = run_concurrently(
            spark,
            lambda: storage.checkpoint(existing_df),
            lambda: storage.materialize_to_parquet(existing_df),
        )
        return checkpointed_df.union(parquet_df)

    result_df = storage.checkpoint_and_clean_up(spark, materialize_twice)
    assert len(list_intermediate_tables(spark) - tables_before) == 1
    assert (existing_df.count(), result_df.count()) == (5, 10)


def test_apply_per_cell_preserves_rows_and_shuffles_less_than_repartition(spark):
    n_rows, n_cells = 120_000, 16
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        f"int(id % {n_cells}) AS cell", "id", "array(id % 7, id % 5) AS vec"
    )

    def sum_cell(cell_rows, query_batches):
        query_id_sum = sum(np.asarray(batch["id"]).sum() for batch in query_batches)
        yield {
            "cell": cell_rows["cell"][:1],
            "own": to_matrix(cell_rows["vec"]).sum(),
            "seen": query_id_sum,
        }

    with shuffled_bytes(spark) as baseline_bytes:
        df.unionByName(df.drop("vec"), True).repartition(n_cells, "cell").write.save(
            format="noop", mode="append"
        )
    with shuffled_bytes(spark) as packed_bytes:
        actual = apply_per_cell(
            df, df.drop("vec"), sum_cell, "cell int, own bigint, seen bigint", n_cells
        ).collect()
    ids = np.arange(n_rows).reshape(-1, n_cells)
    assert sorted(actual) == list(
        zip(range(n_cells), (ids % 7 + ids % 5).sum(axis=0), ids.sum(axis=0))
    )
    assert sum(packed_bytes) < sum(baseline_bytes) * 0.6


def test_interleaved_point_sets_are_scanned_in_large_blocks(spark):
    df = spark.range(0, 13 * 5000, 1, 1).selectExpr(
        "int(id % 13) AS set_id", "id", "array(double(id % 13)) AS vec"
    )
    with repeated_passes(Points(df, dict.fromkeys(range(13), 5000), 1)) as scan:
        actual = scan(
            [(set_id, None) for set_id in range(13)],
            lambda _, vectors, __: [np.array([1, vectors.sum()])],
        )
    assert np.array(actual).tolist() == [[1, 5000 * set_id] for set_id in range(13)]


def test_merge_ward_does_not_materialize_coordinates_per_edge():
    n, vectors = 3000, uniform(3000, 11)
    src = np.repeat(np.arange(n), 60)
    dst = np.random.default_rng(0).integers(n, size=60 * n)
    (merges, _), peak_bytes = measure_peak_memory(
        lambda: merge_ward(
            vectors.copy(),
            np.ones(n, int),
            np.ones(n, bool),
            Links(src, dst, np.empty(0)),
            1,
        )
    )
    np.testing.assert_allclose(
        sum(merge.height**2 / 2 for merge in merges), n * vectors.var(axis=0).sum()
    )
    assert peak_bytes < len(src) * 2 * vectors[0].nbytes
