"""Derive the eleven customer features from order facts.

Orders are first aggregated into per-customer *totals*. Partial aggregation keeps this robust to skew, such as a
guest account with a third of all orders. Each feature is then an expression over those totals.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segmentry.functions import scores
from segmentry.functions.literals import map_lookup_sql
from segmentry.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MONTH,
    SECONDS_PER_YEAR,
)
from segmentry.operators.aggregates import aggregate, collect_statistics
from segmentry.operators.order_facts import (
    ALL_MEASURES,
    PAYMENT_KINDS,
    PAYMENT_MEASURES,
    MAX_PRICE_COLUMN,
)
from segmentry.sources.schemas import CUSTOMER_KEY

RFM_FEATURES = ("recency", "frequency", "monetary_value")
FEATURES = (
    *RFM_FEATURES,
    "order_n_products",
    "price",
    "product_description_length",
    "freight_value",
    "review",
    *PAYMENT_KINDS,
)

# Lookback window for the frequency feature, in seconds before the latest purchase.
FREQUENCY_WINDOW = SECONDS_PER_YEAR


def _safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields 0 when the divisor is 0. Adding 0 normalizes negative zero."""
    return f"(coalesce(try_divide({dividend}, {divisor}), 0D) + 0D)"


def _mean_over_customers(value: str) -> str:
    """Return SQL for the mean over known customers, using decimals so the result does not depend on partitioning."""
    return f"avg(CAST({value} AS decimal(30, 18))) FILTER (WHERE {CUSTOMER_KEY} IS NOT NULL)"


MONETARY_FORMS = {
    "mean": _safe_divide("price_cents", "100 * n_orders"),
    "max": _safe_divide(MAX_PRICE_COLUMN, "100"),
}
BASKET_SIZE_SQL = _safe_divide("n_products", "n_orders")
PAYMENT_SHARES = {
    kind: _safe_divide(f"{kind}_cents", " + ".join(PAYMENT_MEASURES))
    for kind in PAYMENT_KINDS
}
RECENCY_SQL = (
    f"coalesce((now - coalesce(last_purchase, longest_idle)) / {SECONDS_PER_MONTH}, 0D)"
)

_MEAN_DESCRIPTION_LENGTH_SQL = "try_divide(description_chars, n_descriptions)"
MEAN_PRODUCT_FEATURES = {
    "price": _safe_divide("price_cents", "100 * n_prices"),
    "product_description_length": f"coalesce({_MEAN_DESCRIPTION_LENGTH_SQL}, usual_description)",
    "freight_value": _safe_divide("freight_cents", "100 * n_freights"),
}

_MEAN_RATING_SQL = "try_divide(marks, n_marks)"
MEAN_DELAY_SQL = f"try_divide(delay_seconds, {SECONDS_PER_DAY} * n_delays)"
REVIEW_SCORES = {
    "delay_score": f"greatest(rint(5 - {MEAN_DELAY_SQL}), 1)",
    "count_score": "if(n_reviews > 0, least(ceil(n_reviews / n_orders), 5), NULL)",
    "mark_score": f"rint(coalesce({_MEAN_RATING_SQL}, usual_mark))",
}
REVIEW_SQL = " + ".join(REVIEW_SCORES.values())

# Statistics over all customers that the expressions above use, as name -> (source column, aggregate expression).
_GLOBAL_STATS = {
    "now": ("last_purchase", "max(last_purchase)"),
    "longest_idle": (
        "last_purchase",
        f"min(last_purchase) FILTER (WHERE {CUSTOMER_KEY} IS NOT NULL)",
    ),
    "usual_description": (
        "description_chars",
        f"CAST({_mean_over_customers(_MEAN_DESCRIPTION_LENGTH_SQL)} AS double)",
    ),
    "usual_mark": (
        "marks",
        f"CAST(round({_mean_over_customers(_MEAN_RATING_SQL)}, 13) AS double)",
    ),
}


def build_measure_aggregates(frame: DataFrame) -> dict[str, str]:
    """Return the aggregate expression for each measure column in the DataFrame."""
    measures = [name for name in ALL_MEASURES if name in frame.columns]
    return {
        name: f"{'max' if name == MAX_PRICE_COLUMN else 'sum'}({name})"
        for name in measures
    }


def aggregate_customer_totals(
    facts: DataFrame, now: int | str, by: str | None = None
) -> DataFrame:
    """Aggregate order facts per customer. Orders with a null customer key form an extra row, as they can determine ``now``."""
    aggregates = {
        "first_purchase": "min(purchased)",
        "last_purchase": "max(purchased)",
        "n_orders": "count(ordered)",
        "frequency": f"count_if(purchased >= {now} - {FREQUENCY_WINDOW}L)",
        **build_measure_aggregates(facts),
    }
    return aggregate(facts, [by, CUSTOMER_KEY] if by else [CUSTOMER_KEY], aggregates)


def with_global_stats(totals: DataFrame, by: str | None = None) -> DataFrame:
    """Return the totals of known customers, with the latest purchase time and the values used to impute nulls.

    This scans ``totals`` an extra time, so it should be materialized or checkpointed.
    """
    aggregates = {
        name: sql
        for name, (source, sql) in _GLOBAL_STATS.items()
        if source in totals.columns
    }
    stats = collect_statistics(totals, by, aggregates)
    stat_columns = (
        f"{map_lookup_sql(by, {key: row[name] for key, row in stats.items()})} AS {name}"
        for name in aggregates
    )
    return totals.filter(f"{CUSTOMER_KEY} IS NOT NULL").selectExpr("*", *stat_columns)


def derive_features(
    totals: DataFrame,
    monetary: str = "mean",
    by: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Compute the eleven features from materialized totals, followed by the columns in ``keep``.

    ``monetary`` is 'mean' for the amount spent per order or 'max' for the highest price paid.
    """
    if monetary not in MONETARY_FORMS:
        raise ValueError(
            f"monetary must be one of {sorted(MONETARY_FORMS)}, not {monetary!r}"
        )
    features = {
        "recency": RECENCY_SQL,
        "frequency": "frequency",
        "monetary_value": MONETARY_FORMS[monetary],
        "order_n_products": BASKET_SIZE_SQL,
        **MEAN_PRODUCT_FEATURES,
        "review": REVIEW_SQL,
        **PAYMENT_SHARES,
    }
    columns = (f"CAST({features[name]} AS double) AS {name}" for name in FEATURES)
    return with_global_stats(totals, by).selectExpr(CUSTOMER_KEY, *columns, *keep)


def _replace_columns(features: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    return features.withColumns(
        {name: expr(f"CAST({sql} AS double)") for name, sql in replacements.items()}
    )


def score_rfm(features: DataFrame) -> DataFrame:
    """Replace recency, frequency and monetary value with their scores."""
    return _replace_columns(
        features,
        {
            "recency": scores.recency_score("recency"),
            "frequency": scores.frequency_score("frequency"),
            "monetary_value": scores.monetary_score("monetary_value"),
        },
    )


def bin_products(features: DataFrame) -> DataFrame:
    """Replace basket size, price, description length and freight with their bin numbers."""
    bin_edges = {
        "order_n_products": scores.BASKET_EDGES,
        "price": scores.AMOUNT_EDGES,
        "product_description_length": scores.DESCRIPTION_EDGES,
        "freight_value": scores.FREIGHT_EDGES,
    }
    return _replace_columns(
        features,
        {name: scores.bucketize_sql(name, edges) for name, edges in bin_edges.items()},
    )
