"""Running totals over the payments stream."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import find_hot_keys, salted_join
from segmentry.operators.order_facts import PAYMENT_KINDS, get_customer_orders
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder, checkpoint, materialize_to_parquet
from segmentry.sources.versioned import KeyedTable
from segmentry.streaming.arrivals import (
    read_table_stream,
    run_available_now,
    deduplicate_stream,
)

_PAYMENT_TOTAL_COLUMNS = {
    "paid_credit_card": "credit_card",
    "paid_boleto": "boleto",
    "paid_other": "other_payment",
}


def stream_payment_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's totals by payment type, deduplicating redelivered payments."""
    shop = Shop(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    # Materialize once to avoid joining orders to customers in every micro-batch.
    customer_lookup = materialize_to_parquet(
        get_customer_orders(shop)
        .filter(f"{CUSTOMER_KEY} IS NOT NULL")
        .select("order_id", CUSTOMER_KEY)
    )
    static_payments = shop.table("order_payments")
    payments = deduplicate_stream(
        read_table_stream(shop, "order_payments"),
        static_payments,
        ["order_id", "payment_sequential"],
    )
    customer_payments = salted_join(
        payments,
        customer_lookup,
        ["order_id"],
        find_hot_keys(static_payments, ["order_id"]),
    )
    amount_exprs = {
        name: f"CAST(coalesce(sum(if({PAYMENT_KINDS[kind]}, payment_value, NULL)), 0) AS decimal(38, 2))"
        for name, kind in _PAYMENT_TOTAL_COLUMNS.items()
    }
    totals = aggregate(
        customer_payments, [CUSTOMER_KEY], {"n_payments": "count(*)", **amount_exprs}
    )
    totals_table = KeyedTable(spark, output.path("payment_totals"), CUSTOMER_KEY)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        # Streaming state advances only when a batch is computed, so force evaluation even if it was already written.
        totals_table.upsert(checkpoint(updates), batch_id)

    run_available_now(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        "payment_totals",
    )
    return totals_table.read_or_empty(totals.schema)


JOBS = (stream_payment_totals,)
