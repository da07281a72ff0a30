"""Skew-resistant equi-joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from segmentry.sources.storage import materialize_to_parquet

# A key with more rows than this is salted across several tasks.
ROWS_PER_TASK = 500_000
# Inputs below this size cannot overload a task, regardless of key skew.
BYTES_PER_TASK = 64 * 2**20
# Bounds the broadcast list of hot keys. Any key beyond the limit holds less than a millionth of the rows.
MAX_HOT_KEYS = 1_000_000
# A table is broadcast only if its measured size does not exceed this.
BROADCAST_BYTES = 64 * 2**20

# Hot keys are detected from a sample, in which a key with ROWS_PER_TASK rows appears about this many times.
_SAMPLES_PER_TASK = 100
# Salt buckets hash to arbitrary partitions, so many small buckets balance better than a few large ones.
_SALTS_PER_TASK = 16


def _estimate_input_bytes(frame: DataFrame) -> int:
    """Return Spark's estimate of the total size of the DataFrame's inputs."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame | None:
    """Return the keys too frequent for one task with their salt bucket counts (``lanes``), or None if there are none.

    Small inputs, judged by ``n_rows`` if given and otherwise by file size, are not scanned.
    """
    is_small = (
        _estimate_input_bytes(frame) <= BYTES_PER_TASK
        if n_rows is None
        else n_rows <= ROWS_PER_TASK
    )
    if is_small:
        return None
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    counts = frame.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    salt_counts = counts.selectExpr(
        *keys,
        f"int(ceil({_SALTS_PER_TASK} * count / {fraction * ROWS_PER_TASK})) AS lanes",
    )
    hot_keys = materialize_to_parquet(
        salt_counts.filter(f"lanes > {_SALTS_PER_TASK}")
        .orderBy(desc("lanes"))
        .limit(MAX_HOT_KEYS)
    )
    return None if hot_keys.isEmpty() else hot_keys


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: list[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join by salting the ``hot_keys`` of ``skewed`` and replicating the matching rows of ``other`` for each salt."""
    if hot_keys is None:
        return skewed.join(other, keys, how)
    # The salt is a hash of the row's content and partition id. This spreads even exact duplicates and, unlike a random
    # number, is deterministic across task retries. Null keys match nothing, so they can take any salt.
    hashed = skewed.selectExpr(
        "*", f"hash(spark_partition_id(), {', '.join(skewed.columns)}) AS draw"
    )
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    salted = hashed.join(broadcast(hot_keys), keys, "left").selectExpr(
        *skewed.columns,
        f"if({has_null}, draw, pmod(draw, coalesce(lanes, 1))) AS lane",
        "true AS dealt",
    )
    replicated = other.join(broadcast(hot_keys), keys, "left")
    replicated = replicated.selectExpr(
        "*", "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane"
    )
    joined = salted.join(replicated, [*keys, "lane"], how)
    # A hot key always has matches, so a replica whose salt bucket is empty must not be kept as an unmatched row.
    return joined.filter("dealt OR lanes IS NULL").drop("lane", "lanes", "dealt")


def skew_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Run ``skewed.join(other, keys, how)`` for 'inner', 'left' or 'right', salting any hot keys of ``skewed``.

    Without hot keys this is a plain join. Unlike adaptive query execution, it also handles skew on the nullable side
    of an outer join, and in joins whose other side is an aggregate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return salted_join(skewed, other, keys, find_hot_keys(skewed, keys, n_rows), how)


def fits_broadcast(table: DataFrame, row_bytes: str = "128") -> bool:
    """Check whether a materialized table is small enough to broadcast, given a SQL upper bound on its row size."""
    return (
        table.selectExpr(f"sum(bigint({row_bytes}))").first()[0] or 0
    ) <= BROADCAST_BYTES


def lookup_join(
    skewed: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    row_bytes: str = "128",
) -> DataFrame:
    """Run an 'inner' or 'left' join with a materialized table, broadcasting it if it fits and using ``skew_join`` if not."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(table, row_bytes):
        return skewed.join(broadcast(table), keys, how)
    return skew_join(skewed, table, keys, how)


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a table to the keys of a materialized batch before joining them, using a broadcast semi-join.

    If the keys are too large to broadcast, the table is returned unfiltered: the later join has to shuffle it anyway,
    and handles hot keys.
    """
    keys = batch.select(key)
    if fits_broadcast(keys, f"64 + coalesce(octet_length(string({key})), 0)"):
        return table.join(broadcast(keys), key, "left_semi")
    return table
