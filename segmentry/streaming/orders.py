"""Streaming jobs over the orders stream.

The static data that the micro-batches need is parsed, joined, aggregated and materialized once per run, on the first
batch. Each batch then only filters that data to its own orders.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.times import MIN_TIME_SENTINEL, from_epoch_seconds
from segmentry.operators import features
from segmentry.operators.joins import prefilter_by_keys
from segmentry.operators.merge import (
    MERGED_COLUMNS,
    OrderDetails,
    merge_orders,
    order_details,
)
from segmentry.operators.order_facts import (
    ALL_MEASURES,
    MAX_PRICE_COLUMN,
    OrderSums,
    build_dated_order_facts,
    get_dated_orders,
)
from segmentry.operators.running_totals import RunningTotals
from segmentry.plans.final_model import (
    MODEL_TABLE,
    fit_final_model,
    load_model,
    save_model,
)
from segmentry.plans.inputs import load_scaled_features
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder, checkpoint, materialize_to_parquet
from segmentry.sources.versioned import AppendTable, KeyedTable
from segmentry.streaming.arrivals import read_table_stream, run_available_now

# The columns of the merged table that the features are built from.
STREAMED_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "order_purchase_timestamp",
    "order_item_id",
    "product_id",
    "price",
    "freight_value",
    "product_description_length",
    "product_category_name_english",
    "payment_sequential",
    "payment_type",
    "payment_value",
    "review_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
)


def _make_batch_facts_builder(
    shop: Shop, measures: Collection[str] = ALL_MEASURES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes the ``build_dated_order_facts`` rows for a micro-batch of orders."""

    @cache
    def get_materialized_sums() -> OrderSums:
        sums = OrderSums.of(shop, measures)
        return replace(sums, table=materialize_to_parquet(sums.table))

    def build_batch_facts(orders: DataFrame) -> DataFrame:
        batch_shop = shop.limited_to(orders)
        sums = get_materialized_sums()
        batch_sums = replace(
            sums,
            table=prefilter_by_keys(
                sums.table, batch_shop.table("shop_orders"), "order_id"
            ),
        )
        return batch_sums.facts(get_dated_orders(batch_shop))

    return build_batch_facts


def _totals(
    running_totals: RunningTotals, shop: Shop, measures: Collection[str] = ALL_MEASURES
) -> DataFrame:
    """Return the stored customer totals, or an empty DataFrame of the same schema before the first batch."""
    if running_totals.table.versions():
        return running_totals.table.read()
    return features.aggregate_customer_totals(
        build_dated_order_facts(shop, measures).limit(0), MIN_TIME_SENTINEL
    )


def stream_merged_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming orders to their customer, items, products, payments and reviews, and append them to a table."""
    shop = Shop(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    merged_table = AppendTable(spark, output.path("streamed_orders"))

    @cache
    def materialize_static_tables() -> tuple[Shop, dict[str, OrderDetails]]:
        details = order_details(shop)
        used_columns = {
            name: [c for c in detail.rows.columns if c in STREAMED_COLUMNS]
            for name, detail in details.items()
        }
        materialized = {
            name: materialize_to_parquet(detail.rows.select(used_columns[name]))
            for name, detail in details.items()
        }
        return replace(shop, stand_ins=materialized), details

    def append_batch(orders: DataFrame, batch_id: int) -> None:
        static_shop, details = materialize_static_tables()
        batch_shop = static_shop.limited_to(orders)
        batch_details = {
            name: OrderDetails(batch_shop.table(name), detail.hot_orders)
            for name, detail in details.items()
        }
        merged_table.write(
            merge_orders(batch_shop, batch_details, STREAMED_COLUMNS), batch_id
        )

    run_available_now(
        read_table_stream(shop, "shop_orders").writeStream.foreachBatch(append_batch),
        output,
        "streamed_orders",
    )
    return merged_table.read_or_empty(
        ", ".join(f"{name} {MERGED_COLUMNS[name]}" for name in STREAMED_COLUMNS)
    )


def stream_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's recency, frequency and maximum price.

    A batch rewrites only the customers who placed an order, or whose orders left the frequency window. Recency changes
    for every customer, so it is derived from the last purchase at read time.
    """
    shop = Shop(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    running_totals = RunningTotals(output, "rfm")
    build_batch_facts = _make_batch_facts_builder(shop, [MAX_PRICE_COLUMN])

    def update_totals(orders: DataFrame, batch_id: int) -> None:
        running_totals.add(build_batch_facts(orders), batch_id)

    run_available_now(
        read_table_stream(shop, "shop_orders").writeStream.foreachBatch(update_totals),
        output,
        "rfm",
    )
    return features.with_global_stats(
        _totals(running_totals, shop, [MAX_PRICE_COLUMN])
    ).selectExpr(
        CUSTOMER_KEY,
        f"{from_epoch_seconds('last_purchase')} AS last_purchase",
        "n_orders",
        f"{features.RECENCY_SQL} AS recency",
        "frequency",
        f"{features.MONETARY_FORMS['max']} AS monetary_max",
    )


def stream_segment_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain a live table of segments, scoring customers with the saved final model as their orders arrive.

    Without ``model_dir``, the first run fits the model on the static tables and saves it to the output folder.
    Each batch upserts the customers who ordered in it. Once the stream has caught up, all customers are rescored from
    the stored totals, because time-dependent features such as recency also change for customers with no new orders.
    """
    shop = Shop(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    if model_dir is None and not output.holds(MODEL_TABLE):
        scaled_features = load_scaled_features(spark, data_dir)
        save_model(scaled_features, fit_final_model(scaled_features), output)
    model = load_model(OutputFolder(spark, model_dir or output.root))
    running_totals = RunningTotals(output, "live")
    segments = KeyedTable(spark, output.path("live_segments"), CUSTOMER_KEY)
    build_batch_facts = _make_batch_facts_builder(shop)

    def score_all_customers() -> DataFrame:
        return model.score(
            features.derive_features(_totals(running_totals, shop), keep=("n_orders",))
        )

    def score_batch(orders: DataFrame, batch_id: int) -> None:
        facts = checkpoint(build_batch_facts(orders))
        running_totals.add(facts, batch_id)
        batch_customers = facts.select(CUSTOMER_KEY).distinct()
        segments.upsert(
            score_all_customers().join(batch_customers, CUSTOMER_KEY, "left_semi"),
            segments.next_version(),
        )

    run_available_now(
        read_table_stream(shop, "shop_orders").writeStream.foreachBatch(score_batch),
        output,
        "live_segments",
    )
    segments.replace(score_all_customers())
    return segments.read()


JOBS = (stream_merged_orders, stream_rfm, stream_segment_assignment)
