"""Aggregation helpers based on named SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, a mapping from output column name to SQL expression."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def collect_statistics(
    df: DataFrame, group_col: str | None, agg_exprs: Mapping[str, str]
) -> dict[int | None, Row]:
    """Collect aggregates to the driver, either globally or by a low-cardinality column such as snapshot or variant."""
    rows = aggregate(df, [group_col] if group_col else [], agg_exprs).collect()
    return {row[group_col] if group_col else None: row for row in sorted(rows)}


def stddev_pop_sql(column: str) -> str:
    """Return SQL for the population standard deviation: exactly 0 for a constant column, with no rounding error."""
    return f"if(min({column}) = max({column}), 0D, stddev_pop({column}))"
