"""Aggregations and lookups over many small records, shuffled as compressed columns rather than individual rows.

An n-gram is only a few small integers, so storing it as a Spark row would take ten times the size of its data. Instead,
a packed DataFrame has rows ``(part, payload)``, where ``part`` is a logical partition id and ``payload`` holds
serialised NumPy columns. Spark groups the rows by ``part``, and a task processes one partition of bounded size at a
time. A sharded table is a packed DataFrame that is hash-partitioned by key.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmentry.functions.arrays import iter_group_indices, find_run_starts
from segmentry.functions.hashing import GOLDEN_GAMMA, mix

PARTITION_SCHEMA = "part bigint, payload binary"
# Maximum targets per partition in one shuffle, which keeps payloads large. More targets require a multi-stage shuffle.
FAN_OUT = 1024

Columns = list[np.ndarray]


def pack_columns(columns: Columns) -> bytes:
    """Serialise and compress columns of 64-bit integers or floats, grouping bytes by significance (byte shuffling).

    High-order bytes that are constant across a column are stored once, as part of its first value.
    """
    header, byte_planes = [len(columns)], []
    for column in columns:
        bits = np.ascontiguousarray(column).view(np.uint64)
        width = (
            ((int(bits.min()) ^ int(bits.max())).bit_length() + 7) // 8
            if len(bits)
            else 0
        )
        header += [len(bits), column.dtype.kind == "f", width, int(bits[:1].sum())]
        byte_planes.append(bits.view(np.uint8).reshape(-1, 8).T[:width].copy())
    return np.array(header, np.uint64).tobytes() + pa.compress(
        b"".join(byte_planes), "zstd", asbytes=True
    )


def unpack(payload: bytes) -> Columns:
    header = np.frombuffer(
        payload, np.uint64, 4 * int.from_bytes(payload[:8], "little"), 8
    ).reshape(-1, 4)
    byte_planes = pa.decompress(
        memoryview(payload)[8 + header.nbytes :],
        int(header[:, 0] @ header[:, 2]),
        "zstd",
    )
    byte_planes = np.frombuffer(byte_planes, np.uint8)
    columns = []
    for length, is_float, width, first_value in header.tolist():
        bits = np.full(length, first_value, np.uint64)
        for byte in range(width):
            bits.view(np.uint8)[byte::8], byte_planes = (
                byte_planes[:length],
                byte_planes[length:],
            )
        columns.append(bits.view(np.float64 if is_float else np.int64))
    return columns


def _downcast_ids(ids: np.ndarray) -> np.ndarray:
    """Cast partition ids to the smallest dtype that fits, so that a stable sort runs in linear time."""
    return ids.astype(np.min_scalar_type(ids.max(initial=0)))


def pack_partition(part: int, columns: Columns) -> pa.Table:
    return pa.table({"part": [part], "payload": [pack_columns(columns)]})


def map_packed_partitions(
    packed_df: DataFrame,
    func: Callable[[int, Columns], pa.Table],
    schema: str = PARTITION_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each row's partition id and unpacked columns, without a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, payload in zip(batch["part"], batch["payload"]):
                yield from func(part.as_py(), unpack(payload.as_py())).to_batches()

    return packed_df.select("part", "payload").mapInArrow(map_batches, schema)


def _cogroup_partitions(
    dfs: Sequence[DataFrame],
    func: Callable[..., pa.Table],
    schema: str = PARTITION_SCHEMA,
) -> DataFrame:
    """Cogroup by ``part`` and apply ``func`` to the partition id and each DataFrame's concatenated columns."""
    n_inputs = len(dfs)

    def apply_to_group(group: pa.Table) -> pa.Table:
        payloads_by_input = [[] for _ in range(n_inputs)]
        for input_index, payload in zip(
            group["slot"].to_pylist(), group["payload"].to_pylist()
        ):
            payloads_by_input[input_index].append(payload)
        columns_by_input = [
            [np.concatenate(chunks) for chunks in zip(*map(unpack, payloads))]
            for payloads in payloads_by_input
        ]
        return func(group["part"][0].as_py(), *columns_by_input)

    tagged_dfs = (
        df.selectExpr("part", f"{input_index} AS slot", "payload")
        for input_index, df in enumerate(dfs)
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("part")
        .applyInArrow(apply_to_group, schema)
    )


class _ShuffleRouter:
    """Routes records to target partitions. Records with the same source and target stay contiguous and in order."""

    def __init__(self, n_targets: int):
        self.strides = [1]
        while self.strides[0] * FAN_OUT < n_targets:
            self.strides.insert(0, self.strides[0] * FAN_OUT)

    @staticmethod
    def _split(columns: Columns, stride: int) -> pa.Table:
        targets, sources = columns[:2]
        groups = list(iter_group_indices(_downcast_ids(targets // stride)))
        next_hops = [group_id * stride + sources[0] % stride for group_id, _ in groups]
        payloads = [
            pack_columns([column[indices] for column in columns])
            for _, indices in groups
        ]
        return pa.table(
            {
                "part": pa.array(next_hops, pa.int64()),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def send(self, source: int, targets: np.ndarray, columns: Columns) -> pa.Table:
        """Pack records for the first shuffle stage, prepending their target and source ids as the first two columns."""
        return self._split(
            [targets, np.full(len(targets), source), *columns], self.strides[0]
        )

    def relayed(self, packed_df: DataFrame) -> DataFrame:
        for stride in self.strides[1:]:
            packed_df = _cogroup_partitions(
                [packed_df],
                lambda _, columns, stride=stride: self._split(columns, stride),
            )
        return packed_df


def _encode_keys(keys: Columns) -> np.ndarray:
    """Encode each key as a single integer, preserving sort order. Composite keys must be non-negative."""
    codes = keys[0]
    for column in keys[1:]:
        if (int(codes.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >= 2**63:
            codes, column = (
                np.unique(values, return_inverse=True)[1] for values in (codes, column)
            )
        codes = codes * (column.max(initial=0) + 1) + column
    return codes


def distinct(keys: Columns) -> tuple[Columns, np.ndarray]:
    """Return the distinct keys in ascending order and the index of each input key among them."""
    codes = _encode_keys(keys)
    if (
        len(keys) == 1
        and len(codes)
        and 0 <= codes.min() <= codes.max() < 8 * len(codes)
    ):
        is_present = np.zeros(codes.max() + 1, bool)
        is_present[codes] = True
        unique_codes = np.flatnonzero(is_present)
        inverse = np.empty(len(is_present), np.int32)
        inverse[unique_codes] = np.arange(len(unique_codes))
        return [unique_codes], inverse[codes]
    order = np.argsort(codes)
    run_starts = find_run_starts(codes[order])
    inverse = np.empty(len(codes), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(codes))
    )
    return [column[order[run_starts]] for column in keys], inverse


def _sum_by_key(keys: Columns, values: Columns) -> tuple[Columns, Columns]:
    keys, inverse = distinct(keys)
    return keys, [
        np.bincount(inverse, column).astype(column.dtype) for column in values
    ]


def _assign_shards(keys: Columns, n_shards: int) -> np.ndarray:
    hashes = reduce(
        lambda acc, column: mix(acc + column.view(np.uint64)), keys, GOLDEN_GAMMA
    )
    return (hashes % np.uint64(n_shards)).view(np.int64)


class ShardedAggregator:
    """Sums values by key, with a map-side combine in each partition and a final aggregation in the key's shard."""

    def __init__(self, n_shards: int, n_keys: int):
        self.n_shards = n_shards
        self.n_keys = n_keys
        self.route = _ShuffleRouter(n_shards)

    def send(self, part: int, keys: Columns, values: Columns) -> pa.Table:
        keys, sums = _sum_by_key(keys, values)
        return self.route.send(
            part, _assign_shards(keys, self.n_shards), [*keys, *sums]
        )

    def shards(
        self,
        partial_sums: DataFrame,
        finalise: Callable[[int, Columns], Columns] = lambda _, sums: sums,
    ) -> DataFrame:
        """Merge partial sums into table shards. ``finalise`` computes the value columns from a shard's id and sums."""

        def merge_partial_sums(shard: int, columns: Columns) -> pa.Table:
            keys, sums = _sum_by_key(
                columns[2 : 2 + self.n_keys], columns[2 + self.n_keys :]
            )
            return pack_partition(shard, [*keys, *finalise(shard, sums)])

        return _cogroup_partitions(
            [self.route.relayed(partial_sums)], merge_partial_sums
        )


@dataclass(frozen=True)
class ShardedTable:
    """Materialised shards, each holding key columns in ascending order followed by value columns of the given types."""

    shards: DataFrame
    n_shards: int
    value_types: Sequence[type]


def _fetch_lookup_values(
    packed_df: DataFrame,
    n_partitions: int,
    table: ShardedTable,
    key_func: Callable[[Columns], Columns],
) -> DataFrame:
    """Look up each partition's keys in the table, deduplicating them first so that hot keys cause no shard skew."""
    n_shards = table.n_shards
    value_types = table.value_types
    request_router = _ShuffleRouter(table.n_shards)
    response_router = _ShuffleRouter(n_partitions)

    def send_requests(part: int, columns: Columns) -> pa.Table:
        keys, _ = distinct(key_func(columns))
        return request_router.send(part, _assign_shards(keys, n_shards), keys)

    def handle_requests(
        shard: int, shard_columns: Columns, requests: Columns
    ) -> pa.Table:
        _, sources, *keys = requests or [np.empty(0, np.int64)] * 2
        values = [np.zeros(len(sources), dtype) for dtype in value_types]
        if shard_columns and keys:
            stored_codes, requested_codes = np.split(
                _encode_keys(
                    [np.concatenate(pair) for pair in zip(shard_columns, keys)]
                ),
                [len(shard_columns[0])],
            )
            indices = np.minimum(
                np.searchsorted(stored_codes, requested_codes), len(stored_codes) - 1
            )
            values = [
                np.where(stored_codes[indices] == requested_codes, column[indices], 0)
                for column in shard_columns[len(keys) :]
            ]
        return response_router.send(shard, sources, values)

    return response_router.relayed(
        _cogroup_partitions(
            [
                table.shards,
                request_router.relayed(map_packed_partitions(packed_df, send_requests)),
            ],
            handle_requests,
        )
    )


def join_sharded_tables(
    packed_df: DataFrame,
    n_partitions: int,
    lookups: Sequence[tuple[ShardedTable, Callable[[Columns], Columns]]],
    func: Callable[[int, Columns, Iterator[Columns]], pa.Table],
    schema: str = PARTITION_SCHEMA,
) -> DataFrame:
    """Left-join materialised partitions with sharded tables.

    Each lookup is a table and a function that extracts join keys from a partition's columns. ``func`` receives the
    partition id, its columns and an iterator that yields, for each lookup in order, the table's values for those keys.
    Values default to 0 for keys missing from the table.
    """
    lookup_specs = [
        (table.n_shards, table.value_types, key_func) for table, key_func in lookups
    ]

    def align_responses(
        columns: Columns, responses: Sequence[Columns]
    ) -> Iterator[Columns]:
        for (n_shards, value_types, key_func), response in zip(lookup_specs, responses):
            _, shards, *values = response or [
                np.empty(0, dtype) for dtype in (int, int, *value_types)
            ]
            keys, inverse = distinct(key_func(columns))
            # Responses omit the keys, so match by position: each shard returns its values in request order.
            request_order, response_order = (
                np.argsort(_downcast_ids(shard_ids), kind="stable")
                for shard_ids in (_assign_shards(keys, n_shards), shards)
            )
            response_indices = np.empty(len(shards), np.int64)
            response_indices[request_order] = response_order
            yield [column[response_indices][inverse] for column in values]

    def process_partition(part: int, columns: Columns, *responses: Columns) -> pa.Table:
        return func(part, columns, align_responses(columns, responses))

    return _cogroup_partitions(
        [
            packed_df,
            *(
                _fetch_lookup_values(packed_df, n_partitions, *lookup)
                for lookup in lookups
            ),
        ],
        process_partition,
        schema,
    )
