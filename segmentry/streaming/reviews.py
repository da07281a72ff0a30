"""Streaming join of reviews to orders."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.times import SECONDS_PER_DAY, parse_epoch_seconds
from segmentry.operators.joins import prefilter_by_keys, skew_join
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder, Workspace, materialize_to_parquet
from segmentry.sources.versioned import AppendTable
from segmentry.streaming.arrivals import (
    read_table_stream,
    run_available_now,
    deduplicate_stream,
)

_MATCH_SCHEMA = f"""order_id string, review_id string, {CUSTOMER_KEY} string, review_score int,
                     delay_days double, days_since_purchase double"""


def _union_orders_and_reviews(shop: Shop) -> DataFrame:
    """Union the orders stream with the deduplicated reviews stream, projected to ids and numeric values."""
    orders = read_table_stream(shop, "shop_orders").selectExpr(
        "true AS is_order",
        "order_id",
        "customer_id",
        f"{parse_epoch_seconds('order_purchase_timestamp')} AS purchased",
    )
    reviews = read_table_stream(shop, "order_reviews").selectExpr(
        "false AS is_order",
        "order_id",
        "review_id",
        "review_score",
        f"{parse_epoch_seconds('review_creation_date')} AS asked",
        f"{parse_epoch_seconds('review_answer_timestamp')} AS answered",
    )
    reviews = deduplicate_stream(
        reviews, shop.table("order_reviews"), ["order_id", "review_id"]
    )
    return orders.unionByName(reviews, allowMissingColumns=True)


def stream_order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each review once, with its customer and response delay, as soon as its order has arrived.

    Either side may arrive first, and late data is never dropped. Known orders and pending reviews are kept in tables
    rather than in stream-stream join state, whose partitioning cannot change. This lets each batch salt its own hot
    order keys, and a review stays pending only until it is matched.
    """
    shop = Shop(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    known_orders, pending_reviews, matched_reviews = (
        AppendTable(spark, output.path(name))
        for name in ("known_orders", "waiting_reviews", "matched_reviews")
    )
    get_customers = cache(
        lambda: materialize_to_parquet(
            shop.table("shop_customers").select("customer_id", CUSTOMER_KEY)
        )
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark) as workspace:
            batch_df = workspace.store(batch_df)
            orders = skew_join(
                batch_df.filter("is_order"),
                prefilter_by_keys(get_customers(), batch_df, "customer_id"),
                "customer_id",
                "left",
            )
            known_orders.write(
                orders.select("order_id", CUSTOMER_KEY, "purchased", "is_order"),
                batch_id,
            )
            reviews = batch_df.filter("NOT is_order").select(
                "order_id", "review_id", "review_score", "asked", "answered"
            )
            reviews = (
                reviews.union(pending_reviews.read_version(batch_id - 1))
                if batch_id
                else reviews
            )
            reviewed_orders = prefilter_by_keys(
                known_orders.read(before=batch_id + 1), reviews, "order_id"
            )
            joined = workspace.store(
                skew_join(reviews, reviewed_orders, "order_id", "left")
            )
            pending_reviews.write(
                joined.filter("is_order IS NULL").select(reviews.columns), batch_id
            )
            matches = joined.filter("is_order").selectExpr(
                "order_id",
                "review_id",
                CUSTOMER_KEY,
                "review_score",
                f"(answered - asked) / {SECONDS_PER_DAY} AS delay_days",
                f"(answered - purchased) / {SECONDS_PER_DAY} AS days_since_purchase",
            )
            matched_reviews.write(matches, batch_id)

    run_available_now(
        _union_orders_and_reviews(shop).writeStream.foreachBatch(match_batch),
        output,
        "matched_reviews",
    )
    return matched_reviews.read_or_empty(_MATCH_SCHEMA)


JOBS = (stream_order_reviews,)
