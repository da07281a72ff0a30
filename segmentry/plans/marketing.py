"""Summaries of the customer base that do not require a fitted model."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions import scores
from segmentry.functions.times import SECONDS_PER_DAY
from segmentry.operators import features
from segmentry.operators.aggregates import aggregate
from segmentry.operators.evaluation import migration
from segmentry.operators.order_facts import (
    build_dated_order_facts,
    get_customer_orders,
    repeats,
    pad_with_all_customers,
    with_row_counts,
)
from segmentry.operators.snapshots import SNAPSHOT_MONTHS, snapshot_totals
from segmentry.plans.wrangling import compute_rfm_scores
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import checkpoint


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by row count in the merged table, to identify those rare enough to group together."""
    shop = Shop(spark, data_dir)
    payment_counts_df = (
        shop.table("order_payments")
        .filter("payment_type IS NOT NULL")
        .groupBy("order_id", "payment_type")
        .count()
    )
    paid_orders_df = with_row_counts(
        shop, get_customer_orders(shop), "items", "reviews"
    ).join(payment_counts_df, "order_id")
    type_counts_df = checkpoint(
        aggregate(
            paid_orders_df,
            ["payment_type"],
            {"n_rows": f"sum(count * {repeats('items', 'reviews')})"},
        )
    )
    # Payment type is free text and may have high cardinality, but N rows yield fewer than sqrt(2N) distinct counts to rank.
    ranks_df = (
        type_counts_df.groupBy("n_rows")
        .count()
        .selectExpr(
            "n_rows",
            "n_rows / sum(n_rows * count) OVER () AS share",
            "CAST(sum(count) OVER (ORDER BY n_rows DESC) - count + 1 AS int) AS type_rank",
        )
    )
    return type_counts_df.join(ranks_df, "n_rows").selectExpr(
        "payment_type", "n_rows", "share", "type_rank"
    )


def rfm_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer count, share and mean RFM values of each RFM cell (at most 125 score combinations)."""
    score_columns = ["recency_score", "frequency_score", "monetary_score"]
    mean_exprs = {
        "mean_recency": "avg(recency)",
        "mean_frequency": "avg(frequency)",
        "mean_monetary": "avg(monetary_max)",
    }
    cells_df = aggregate(
        compute_rfm_scores(spark, data_dir),
        score_columns,
        {"n_customers": "count(*)", **mean_exprs},
    )
    return cells_df.selectExpr(
        *score_columns,
        "n_customers",
        "n_customers / sum(n_customers) OVER () AS customer_share",
        *mean_exprs,
    )


def rfm_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between total RFM scores after the reference date; new customers start from 0."""
    totals_df, _ = snapshot_totals(
        build_dated_order_facts(Shop(spark, data_dir), ["price_cents"]), SNAPSHOT_MONTHS
    )
    score_exprs = (
        scores.recency_score(features.RECENCY_SQL),
        scores.frequency_score("frequency"),
        scores.monetary_score(features.MONETARY_FORMS["mean"]),
    )
    scored_df = features.with_global_stats(totals_df, by="months").selectExpr(
        "months", CUSTOMER_KEY, f"{' + '.join(score_exprs)} AS score"
    )
    return migration(scored_df, "score", newcomer=0)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of customers by order count, with the mean days between first and second order."""
    shop = Shop(spark, data_dir)
    orders_df = checkpoint(
        get_customer_orders(shop).selectExpr(
            CUSTOMER_KEY, "true AS ordered", "purchased"
        )
    )
    customer_orders_df = pad_with_all_customers(shop, orders_df).filter(
        f"{CUSTOMER_KEY} IS NOT NULL"
    )
    order_counts_df = aggregate(
        customer_orders_df, [CUSTOMER_KEY], {"n_orders": "count(ordered)"}
    )
    # Spark pushes the row_number filter below the shuffle, so a skewed customer key shuffles at most two rows per task.
    first_two_orders_df = (
        orders_df.filter("purchased IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {CUSTOMER_KEY} ORDER BY purchased) AS place",
        )
        .filter("place <= 2")
    )
    intervals_df = aggregate(
        first_two_orders_df,
        [CUSTOMER_KEY],
        {"wait": "if(count(*) = 2, max(purchased) - min(purchased), NULL)"},
    )
    agg_exprs = {
        "n_persons": "count(*)",
        "mean_days_to_second": f"avg(wait) / {SECONDS_PER_DAY}",
    }
    return aggregate(
        order_counts_df.join(intervals_df, CUSTOMER_KEY, "left"),
        ["n_orders"],
        agg_exprs,
    ).selectExpr(
        "n_orders",
        "n_persons",
        "n_persons / sum(n_persons) OVER () AS person_share",
        "mean_days_to_second",
    )


JOBS = (payment_type_counts, rfm_cell_summary, rfm_migration, repeat_customers)
