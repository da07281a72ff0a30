"""SQL expressions for RFM scores and feature buckets, both ranging from 1 to 5."""

from collections.abc import Sequence

# Lower bounds of each feature's five buckets. The top bucket has no upper bound.
AMOUNT_EDGES = (0, 50, 100, 500, 1000)
BASKET_EDGES = (0, 1, 3, 5, 10)
DESCRIPTION_EDGES = (0, 100, 500, 1000, 2000)
FREIGHT_EDGES = (0, 5, 10, 20, 50)


def bucketize_sql(value: str, edges: Sequence[int]) -> str:
    """Return the value's one-based bucket index, or null below the first edge. Lower bounds are inclusive."""
    buckets_desc = reversed(list(enumerate(edges, start=1)))
    return f"CASE {' '.join(f'WHEN {value} >= {edge} THEN {bucket}' for bucket, edge in buckets_desc)} END"


def recency_score(months: str) -> str:
    """Score recency as 5 minus one for every three full months since the last purchase, with a minimum of 1."""
    return f"CAST(greatest(5 - floor({months} / 3), 1) AS int)"


def frequency_score(order_count: str) -> str:
    """Score frequency as 1 plus the number of recent orders, capped at 5."""
    return f"CAST(least({order_count} + 1, 5) AS int)"


def monetary_score(amount: str) -> str:
    """Score the amount by its bucket. Negative amounts, caused by refunds, get the lowest score."""
    return f"coalesce({bucketize_sql(amount, AMOUNT_EDGES)}, 1)"
