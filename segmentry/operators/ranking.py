"""Global row numbering and exact order statistics, without a single-partition sort."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from segmentry.functions.literals import literal, create_local_df, stack
from segmentry.operators.aggregates import aggregate, collect_statistics
from segmentry.sources.storage import checkpoint

# monotonically_increasing_id stores the partition id above this many low-order bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a zero-based row number in the given order within each of a small number of groups.

    Rows are range-partitioned and sorted across all tasks, so ``order_by`` should end with a unique column.
    Only one count per group and partition is collected and broadcast.
    """
    sorted_df = checkpoint(
        df.orderBy(*by, *order_by).selectExpr(
            "*", "monotonically_increasing_id() AS row_id"
        )
    )
    sorted_df = sorted_df.selectExpr("*", f"shiftright(row_id, {_ROW_BITS}) AS run")
    partition_stats = aggregate(
        sorted_df, ["run", *by], {"first_id": "min(row_id)", "n_rows": "count(*)"}
    ).collect()

    rows_before, offsets = Counter(), []
    for partition_id, *group, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, *group, rows_before[tuple(group)] - first_id))
        rows_before[tuple(group)] += n_rows
    dtypes = dict(df.dtypes)
    schema = ", ".join(
        ["run bigint", *(f"{name} {dtypes[name]}" for name in by), "shift bigint"]
    )
    joined_df = sorted_df.join(
        broadcast(create_local_df(df.sparkSession, offsets, schema)), ["run", *by]
    )
    return joined_df.selectExpr(*df.columns, "row_id + shift AS position")


def get_values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[int], n_rows: int
) -> Mapping[tuple[str, int], float]:
    """Return each column's exact values at the given zero-based ranks, in ascending order. Nulls are not allowed.

    An approximate percentile sketch first bounds the value at each rank. Values are then clamped to those bounds,
    which leaves only O(sqrt(n)) distinct values to sort per rank.
    """
    accuracy = max(math.isqrt(n_rows), 100)
    margin = 2 / accuracy + 2 / n_rows
    probabilities = [
        min(max(rank / n_rows + offset, 0.0), 1.0)
        for rank in ranks
        for offset in (-margin, margin)
    ]
    sketch_exprs = {
        name: f"percentile_approx({name}, {literal(probabilities)}, {accuracy})"
        for name in columns
    }
    bounds = collect_statistics(df, None, sketch_exprs)[None]

    clamped_exprs = [
        (
            literal(name),
            f"{rank}L",
            f"least(greatest({name}, {literal(low)}), {literal(high)})",
        )
        for name in columns
        for rank, low, high in zip(ranks, bounds[name][::2], bounds[name][1::2])
    ]
    cumulative_counts = (
        df.selectExpr(stack(clamped_exprs, "name, place, value"))
        .groupBy("name", "place", "value")
        .count()
        .withColumn(
            "through",
            F.sum("count").over(Window.partitionBy("name", "place").orderBy("value")),
        )
    )
    matched_rows = cumulative_counts.filter(
        "place >= through - count AND place < through"
    ).collect()
    return {(row.name, row.place): row.value for row in matched_rows}


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], n_rows: int
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column, interpolating linearly between adjacent values."""
    positions = [probability * (n_rows - 1) for probability in probabilities]
    ranks = sorted(
        {
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        }
    )
    values = get_values_at_ranks(df, columns, ranks, n_rows)

    def interpolate(name: str, position: float) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(name, position) for position in positions]
        for name in columns
    }
