"""The input to all models: one or more independent point sets in a single DataFrame.

Each variant or snapshot is a set. Every operator processes all sets in the same Spark jobs, so thirteen
snapshots take the same number of stages as one.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from segmentry.functions.arrays import iter_group_indices, to_matrix
from segmentry.functions.literals import is_in_sql
from segmentry.sources.storage import checkpoint

# Above this many partitions, partial sums are combined on the executors before being collected to the driver.
_DIRECT_PARTITIONS = 64
# Target number of points per cached single-set block, regardless of how the sets are interleaved in the input.
_POINTS_PER_BLOCK = 8192
_SUMS_SCHEMA = "key int, total binary"


@dataclass(frozen=True)
class Points:
    """A DataFrame of ``set_id int``, ``id`` and ``vec array<double>``, with the number of points in each set."""

    frame: DataFrame
    sizes: Mapping[int, int]
    dimensions: int

    @property
    def total(self) -> int:
        return sum(self.sizes.values())

    @classmethod
    def of(cls, frame: DataFrame, dimensions: int) -> "Points":
        """Wrap a DataFrame, counting the points in each set."""
        return cls(frame, dict(frame.groupBy("set_id").count().collect()), dimensions)

    def stored(self) -> "Points":
        """Checkpoint the points, for jobs that read them many times."""
        return Points(checkpoint(self.frame), self.sizes, self.dimensions)

    def only(self, set_id: int) -> "Points":
        return Points(
            self.frame.filter(f"set_id = {set_id}"),
            {set_id: self.sizes.get(set_id, 0)},
            self.dimensions,
        )

    def among(self, set_ids: Sequence[int]) -> "Points":
        """Filter to the given sets, ignoring those with no points."""
        sizes = {
            set_id: size for set_id, size in self.sizes.items() if set_id in set_ids
        }
        return Points(
            self.frame.filter(is_in_sql("set_id", sizes)), sizes, self.dimensions
        )

    def repeated(self, set_ids: Sequence[int]) -> "Points":
        """Replicate a single set under each of the ids, to evaluate several parameter values at once."""
        replicated_df = self.frame.selectExpr(
            f"explode(array({', '.join(map(str, set_ids))})) AS set_id", "id", "vec"
        )
        return Points(
            replicated_df, dict.fromkeys(set_ids, self.total), self.dimensions
        )


def hash_uniform_sql(*keys: str | int) -> str:
    """Return SQL for a deterministic uniform value between 0 and 1 that depends only on the keys."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) / {2.0**53}D)"
    )


def _split_batches_by_set(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for set_id, indices in iter_group_indices(np.asarray(batch["set_id"])):
            yield set_id, (
                batch if len(indices) == batch.num_rows else batch.take(indices)
            )


def with_computed_columns(
    frame: DataFrame, columns: str, compute_fn: Callable[[int, np.ndarray], Sequence]
) -> DataFrame:
    """Append columns, given as DDL, that ``compute_fn(set_id, vectors)`` derives from batches of ``vec``."""
    schema = StructType(frame.schema.fields + StructType.fromDDL(columns).fields)
    names = schema.names

    def append_columns(batches):
        for set_id, batch in _split_batches_by_set(batches):
            yield pa.record_batch(
                [*batch.columns, *compute_fn(set_id, to_matrix(batch["vec"]))],
                names=names,
            )

    return frame.mapInArrow(append_columns, schema)


def _sum_by_key(
    partials: Iterable[tuple[int, np.ndarray]], reduce_fn: Callable
) -> dict[int, np.ndarray]:
    sums = {}
    for key, values in partials:
        values = np.ravel(values).astype(float, copy=False)
        sums[key] = reduce_fn(sums[key], values) if key in sums else values
    return sums


def _serialize_sums(sums: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for key, total in sums.items():
        yield pa.record_batch(
            {"key": pa.array([key], pa.int32()), "total": [total.tobytes()]}
        )


def _deserialize_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for key, serialized in zip(*batch.columns):
            yield key.as_py(), np.frombuffer(serialized.as_py())


def sum_arrays(
    frame: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]],
    n_partitions: int,
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> dict[int, np.ndarray]:
    """Sum by key the small arrays that ``map_fn`` yields from the DataFrame's batches. Results are flattened."""
    partial_sums = frame.mapInArrow(
        lambda batches: _serialize_sums(_sum_by_key(map_fn(batches), reduce_fn)),
        _SUMS_SCHEMA,
    )
    if n_partitions > _DIRECT_PARTITIONS:
        partial_sums = partial_sums.repartition(math.isqrt(n_partitions))
        partial_sums = partial_sums.mapInArrow(
            lambda batches: _serialize_sums(
                _sum_by_key(_deserialize_sums(batches), reduce_fn)
            ),
            _SUMS_SCHEMA,
        )
    return _sum_by_key(
        ((key, np.frombuffer(total)) for key, total in partial_sums.collect()),
        reduce_fn,
    )


@contextmanager
def repeated_passes(points: Points) -> Iterator[Callable]:
    """Cache the coordinates as packed matrices for an iterative fit.

    Yields a function ``scan(models, summarise_fn, reduce_fn)`` that makes one pass over all points. ``models`` is a
    list of (set id, model) pairs. For each model, the result holds the sum over its set of the arrays that
    ``summarise_fn(set_models, vectors, id_hashes)`` yields for it. Each point's id hash serves as its random
    integer, so sampling is independent of row order and partitioning.
    """
    dimensions = points.dimensions

    def serialize_block(
        set_id: int, set_batches: list[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(set_batches)
        return _serialize_sums(
            {
                set_id: np.r_[
                    to_matrix(rows["vec"]).ravel(), np.asarray(rows["lot"]).view(float)
                ]
            }
        )

    def pack_blocks(batches):
        buffers = defaultdict(list)
        for set_id, batch in _split_batches_by_set(batches):
            buffers[set_id].append(batch)
            if sum(map(len, buffers[set_id])) >= _POINTS_PER_BLOCK:
                yield from serialize_block(set_id, buffers.pop(set_id))
        for set_id, set_batches in buffers.items():
            yield from serialize_block(set_id, set_batches)

    blocks = (
        points.frame.selectExpr("set_id", "vec", "xxhash64(id) AS lot")
        .mapInArrow(pack_blocks, _SUMS_SCHEMA)
        .persist()
    )
    n_partitions = blocks.rdd.getNumPartitions()

    def scan(
        models: Sequence[tuple[int, object]],
        summarise_fn: Callable,
        reduce_fn: Callable = np.add,
    ) -> list[np.ndarray]:
        def summarise_blocks(batches):
            for set_id, values in _deserialize_sums(batches):
                model_indices = [
                    i
                    for i, (model_set_id, _) in enumerate(models)
                    if model_set_id == set_id
                ]
                if model_indices:
                    coords, id_hashes = np.split(
                        values, [len(values) // (dimensions + 1) * dimensions]
                    )
                    set_models = [models[i][1] for i in model_indices]
                    yield from zip(
                        model_indices,
                        summarise_fn(
                            set_models,
                            coords.reshape(-1, dimensions),
                            id_hashes.view(np.uint64),
                        ),
                    )

        sums = (
            sum_arrays(blocks, summarise_blocks, n_partitions, reduce_fn)
            if models
            else {}
        )
        return [sums[i] for i in range(len(models))]

    try:
        yield scan
    finally:
        blocks.unpersist()
