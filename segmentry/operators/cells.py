"""Spatial partitioning of points, which turns distance joins into equi-joins on a cell id.

Each set is partitioned into cells of similar size. A task holds one cell's points in memory (the *local* rows). Other
points (the *remote* rows) are sent to it only if the cell's bounding box is within their search radius. Remote rows are
streamed, and a task retains only what it needs: nothing for counts, and for neighbour searches a few distinct points
from each adjacent cell per local row.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentry.functions.arrays import iter_group_indices, to_matrix
from segmentry.functions.geometry import TOLERANCE, SplitTree, min_box_distance
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import skew_join
from segmentry.operators.points import Points, hash_uniform_sql, with_computed_columns
from segmentry.sources.storage import checkpoint

MIN_CELL_SIZE = 2048
MAX_CELL_SIZE = 32_768
# Approximate cap on the cell count, which bounds the splits and bounding boxes sent to every task. Beyond it, cells grow.
MAX_CELLS = 131_072
_SAMPLE_PER_CELL = 256
_MAX_SAMPLE_SIZE = 2_000_000
_POINTS_PER_TASK = 16_384
# Every task has a fixed overhead. Once there are _TASKS_PER_CORE per core, tasks grow by up to a factor of _TASK_GROWTH.
_TASKS_PER_CORE = 4
_TASK_GROWTH = 4
# With at least this many tasks, rows are shuffled as compressed Arrow blobs. With fewer, packing costs more than it saves.
MIN_TASKS_FOR_PACKING = 16
# A task packs about this many bytes at a time, and unpacks batches of about this many bytes or rows.
_PACKED_BATCH_BYTES = 16 * 2**20
_BATCH_ROWS = 10_000

# Duplicate points are identified by a 128-bit fingerprint, which sorts and joins much faster than an array of floats.
SITE_KEY = ("fingerprint_high", "fingerprint_low")


@dataclass(frozen=True)
class CellBounds:
    """The bounding boxes of all non-empty cells."""

    cell: np.ndarray
    set_id: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def near(
        self, set_id: int, low: np.ndarray, high: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return the indices of the set's bounding boxes that are within ``radius`` of the given box."""
        return np.flatnonzero(
            (self.set_id == set_id)
            & (min_box_distance(low, high, self.low, self.high) <= radius + TOLERANCE)
        )

    def reached(
        self, set_id: int, spots: np.ndarray, radius: np.ndarray | float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (box index, indices of points within ``radius`` of it). Boxes may repeat; a negative radius matches none."""
        radius = np.broadcast_to(radius, len(spots)) + TOLERANCE
        active_indices = np.flatnonzero(radius > 0)
        # Group radii by order of magnitude, so that one large outlier does not cause all points to be tested against all boxes.
        for _, group_indices in iter_group_indices(
            np.floor(np.log10(radius[active_indices]).clip(max=300))
        ):
            rows = active_indices[group_indices]
            group, radii = spots[rows], radius[rows]
            columns = np.ascontiguousarray(group.T)
            centroid = group.mean(axis=0)
            for box_index in self.near(
                set_id, group.min(axis=0), group.max(axis=0), radii.max()
            ):
                low = self.low[box_index]
                high = self.high[box_index]
                # Prefilter on the axis along which the box is farthest away, which prunes most of the points.
                axis = np.maximum(low - centroid, centroid - high).argmax()
                candidate_indices = np.flatnonzero(
                    np.maximum(low[axis] - columns[axis], columns[axis] - high[axis])
                    <= radii
                )
                candidates = group.take(candidate_indices, axis=0)
                matches = rows[
                    candidate_indices[
                        min_box_distance(candidates, candidates, low, high)
                        <= radii[candidate_indices]
                    ]
                ]
                if len(matches):
                    yield box_index, matches


def with_site_key(frame: DataFrame) -> DataFrame:
    return frame.selectExpr(
        "*",
        *(
            f"xxhash64({salt}, set_id, vec) AS {name}"
            for salt, name in enumerate(SITE_KEY)
        ),
    )


@dataclass(frozen=True)
class Cells:
    """Checkpointed ``rows`` with a ``cell`` id that is unique across sets, and the number of partitions to use."""

    points: Points
    rows: DataFrame
    partitions: int

    @classmethod
    def split(
        cls,
        points: Points,
        rows: DataFrame,
        size: int | None = None,
        seed: int | None = None,
    ) -> "Cells":
        """Build cells of up to about ``size`` points from a sample, and assign each of ``rows`` to a cell.

        Duplicates fall into the same cell, so ``rows`` should hold each distinct point only once or a few times.
        """
        size = size or min(max(points.total // 12, MIN_CELL_SIZE), MAX_CELL_SIZE)
        size = max(size, points.total // MAX_CELLS)
        fraction = min(
            _SAMPLE_PER_CELL / size, _MAX_SAMPLE_SIZE / max(points.total, 1), 1.0
        )
        sample = (
            points.frame.where(f"{hash_uniform_sql('id', seed or 0)} < {fraction}")
            .select("set_id", "vec")
            .toArrow()
        )
        sample_vectors = (
            to_matrix(sample["vec"])
            if sample.num_rows
            else np.empty((0, points.dimensions))
        )

        trees, cell_offsets, n_cells = {}, {}, 0
        for set_id in sorted(points.sizes):
            set_vectors = np.unique(
                sample_vectors[np.asarray(sample["set_id"]) == set_id], axis=0
            )
            trees[set_id], cell_offsets[set_id] = (
                SplitTree(set_vectors, round(fraction * size), seed),
                n_cells,
            )
            n_cells += trees[set_id].n_leaves

        def assign_cells(set_id, vectors):
            return [
                (cell_offsets[set_id] + trees[set_id].locate(vectors)).astype(np.int32)
            ]

        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_base_tasks = math.ceil(points.total / _POINTS_PER_TASK)
        max_tasks = max(
            _TASKS_PER_CORE * cores,
            MIN_TASKS_FOR_PACKING,
            math.ceil(n_base_tasks / _TASK_GROWTH),
        )
        partitions = max(min(n_cells, max(cores, n_base_tasks), max_tasks), 1)
        return cls(
            points,
            checkpoint(with_computed_columns(rows, "cell int", assign_cells)),
            partitions,
        )

    @classmethod
    def of_distinct(cls, points: Points) -> "Cells":
        """Deduplicate the points and split them into cells. Rows have ``SITE_KEY``, a ``site`` id, ``weight`` and ``first_id``."""
        aggregates = {
            "set_id": "min(set_id)",
            "vec": "first(vec)",
            "weight": "count(*)",
            "first_id": "min(id)",
        }
        sites = aggregate(with_site_key(points.frame), SITE_KEY, aggregates)
        return cls.split(
            points, sites.selectExpr("*", "monotonically_increasing_id() AS site")
        )

    def to_points(self, site_results: DataFrame) -> DataFrame:
        """Join results keyed by ``SITE_KEY`` back to the ``set_id`` and ``id`` of all the original points."""
        keyed_points = with_site_key(self.points.frame).select(
            "set_id", "id", *SITE_KEY
        )
        return skew_join(
            keyed_points, site_results, SITE_KEY, n_rows=self.points.total
        ).drop(*SITE_KEY)

    @cached_property
    def _summary(self) -> pa.Table:
        corners = {
            name: f"array({', '.join(f'{agg_func}(vec[{axis}])' for axis in range(self.points.dimensions))})"
            for name, agg_func in (("low", "min"), ("high", "max"))
        }
        weight = "sum(weight)" if "weight" in self.rows.columns else "count(*)"
        return aggregate(
            self.rows, ["cell", "set_id"], {**corners, "weight": weight}
        ).toArrow()

    @property
    def boxes(self) -> CellBounds:
        summary = self._summary
        empty = np.empty((0, self.points.dimensions))
        corners = (
            to_matrix(summary[name]) if summary.num_rows else empty
            for name in ("low", "high")
        )
        return CellBounds(
            np.asarray(summary["cell"]), np.asarray(summary["set_id"]), *corners
        )

    @property
    def weights(self) -> np.ndarray:
        """The number of points in each of ``boxes``."""
        return np.asarray(self._summary["weight"])


def _split_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Slice sorted batches at each cell boundary and between a cell's local and remote rows."""
    for batch in batches:
        for key, rows in iter_group_indices(
            2 * np.asarray(batch["cell"]).astype(np.int64)
            + np.asarray(batch["visiting"])
        ):
            yield key // 2, bool(key % 2), batch.slice(rows[0], len(rows))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``max_rows`` or ``_PACKED_BATCH_BYTES``."""
    buffered, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffered.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.get_total_buffer_size()
        if n_rows >= max_rows or n_bytes >= _PACKED_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered, n_rows, n_bytes = [], 0, 0
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each cell's rows into compressed Arrow IPC blobs, keeping local and remote rows separate."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in _coalesce_batches(batches):
        packed_rows = []
        for key, rows in iter_group_indices(
            2 * np.asarray(batch["cell"]).astype(np.int64)
            + np.asarray(batch["visiting"])
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                for start in range(0, len(rows), _BATCH_ROWS):
                    writer.write_batch(batch.take(rows[start : start + _BATCH_ROWS]))
            packed_rows.append(
                {
                    "cell": key // 2,
                    "visiting": key % 2,
                    "parcel": sink.getvalue().to_pybytes(),
                }
            )
        if packed_rows:
            yield pa.RecordBatch.from_pylist(packed_rows)


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    buffers = (blob.as_buffer() for batch in batches for blob in batch["parcel"])
    return _coalesce_batches(
        (
            batch
            for buffer in buffers
            for batch in pa.ipc.open_stream(buffer, options=options)
        ),
        _BATCH_ROWS,
    )


def _union_by_name(base: DataFrame, other: DataFrame) -> DataFrame:
    """Union by name, filling missing array columns with empty arrays, as Arrow takes quadratic time on consecutive null lists."""

    def add_missing_arrays(frame: DataFrame, reference: DataFrame) -> DataFrame:
        missing = (
            name
            for name, dtype in reference.dtypes
            if dtype.startswith("array") and name not in frame.columns
        )
        return frame.selectExpr("*", *(f"array() AS {name}" for name in missing))

    return add_missing_arrays(base, other).unionByName(
        add_missing_arrays(other, base), allowMissingColumns=True
    )


def schema_to_ddl(frame: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string, with all columns nullable."""
    return frame.schema.toNullable().toDDL()


def apply_per_cell(
    local_df: DataFrame,
    remote_df: DataFrame | None,
    func: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[dict]],
    columns: str,
    partitions: int,
    in_place: bool = False,
) -> DataFrame:
    """Call ``func(local_rows, remote_batches)`` for every cell that has local rows.

    ``func`` yields dictionaries of arrays matching the output schema ``columns``, given as DDL. Scalars are repeated
    for every row and omitted columns are null. ``in_place`` skips the shuffle; it requires that there are no remote
    rows and that ``local_df`` retains the partitioning and sort order of an earlier ``apply_per_cell``.
    """
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)
    use_packing = partitions >= MIN_TASKS_FOR_PACKING and not in_place

    def to_table(output: dict) -> pa.Table:
        n_rows = next(
            len(values) for values in output.values() if not np.isscalar(values)
        )
        arrays = {
            name: np.full(n_rows, values) if np.isscalar(values) else values
            for name, values in output.items()
        }
        return pa.table(
            [
                arrays.get(field.name, pa.nulls(n_rows, field.type))
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    def process_partition(batches):
        batches = _unpack_batches(batches) if use_packing else batches
        for _, cell_slices in itertools.groupby(
            _split_by_cell(batches), key=lambda cell_slice: cell_slice[0]
        ):
            local_batches, first_remote = [], []
            for _, is_remote, batch in cell_slices:
                (first_remote if is_remote else local_batches).append(batch)
                if is_remote:
                    break
            if local_batches:
                remote_batches = itertools.chain(
                    first_remote, (batch for _, _, batch in cell_slices)
                )
                for output in func(
                    pa.Table.from_batches(local_batches).combine_chunks(),
                    remote_batches,
                ):
                    yield from to_table(output).to_batches()

    rows = local_df.selectExpr("*", "0 AS visiting")
    if in_place:
        return rows.mapInArrow(process_partition, schema)
    if remote_df is not None:
        rows = _union_by_name(rows, remote_df.selectExpr("*", "1 AS visiting"))
    if use_packing:
        rows = rows.mapInArrow(
            _pack_batches, "cell bigint, visiting bigint, parcel binary"
        )
    partitioned = rows.repartitionById(
        partitions, expr(f"CAST(pmod(cell, {partitions}) AS int)")
    )
    return partitioned.sortWithinPartitions("cell", "visiting").mapInArrow(
        process_partition, schema
    )
