"""Order-level fact table with the same sums and counts as aggregating the merged table by order.

The features are defined over the merged table, where join fan-out repeats each item once per combination of its
order's payments and reviews, and likewise for those tables. That cross product is never materialised: each table
is aggregated per order separately, and its sums are multiplied by the row counts of the other two.

Amounts are whole cents stored as doubles. Their sums are exact in any order up to 2**53 and cannot overflow, and
a single division of two sums gives identical customers bit-for-bit identical features.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from segmentry.functions.times import (
    MIN_TIME_SENTINEL,
    to_epoch_seconds,
    parse_epoch_seconds,
)
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import skew_join
from segmentry.operators.merge import products
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop

# Payment types that the features distinguish. Rare and null types are grouped together.
PAYMENT_KINDS = {
    "credit_card": "payment_type = 'credit_card'",
    "boleto": "payment_type = 'boleto'",
    "other_payment": "(payment_type IN ('credit_card', 'boleto')) IS NOT TRUE",
}


def _cents(amount: str) -> str:
    return f"CAST({amount} * 100 AS double)"


_MEASURES = {
    "items": {
        "top_price_cents": f"max({_cents('price')})",
        "price_cents": f"sum({_cents('price')})",
        "n_prices": "count(price)",
        "n_products": "count(product_id)",
        "freight_cents": f"sum({_cents('freight_value')})",
        "n_freights": "count(freight_value)",
        "description_chars": "sum(product_description_length)",
        "n_descriptions": "count(product_description_length)",
    },
    "payments": {
        f"{kind}_cents": f"sum(if({condition}, {_cents('payment_value')}, NULL))"
        for kind, condition in PAYMENT_KINDS.items()
    },
    "reviews": {
        "n_reviews": "count(review_id)",
        "delay_seconds": "sum(delay)",
        "n_delays": "count(delay)",
        "marks": "sum(review_score)",
        "n_marks": "count(review_score)",
    },
}

# The only measure aggregated with max. All others are additive across both orders and batches.
MAX_PRICE_COLUMN = "top_price_cents"
PAYMENT_MEASURES = tuple(_MEASURES["payments"])
REVIEW_MEASURES = tuple(_MEASURES["reviews"])
PRODUCT_MEASURES = (
    "price_cents",
    "n_prices",
    "freight_cents",
    "n_freights",
    "description_chars",
    "n_descriptions",
)
ALL_MEASURES = tuple(name for measures in _MEASURES.values() for name in measures)


def get_customer_orders(shop: Shop) -> DataFrame:
    """Join orders to customers: customer key, ``order_id`` and ``purchased`` (epoch seconds, null if unparseable)."""
    orders = shop.table("shop_orders").selectExpr(
        "customer_id",
        "order_id",
        f"{parse_epoch_seconds('order_purchase_timestamp')} AS purchased",
    )
    customers = shop.table("shop_customers").selectExpr("customer_id", CUSTOMER_KEY)
    return skew_join(orders, customers, "customer_id").drop("customer_id")


def pad_with_all_customers(shop: Shop, df: DataFrame) -> DataFrame:
    """Append a row of nulls for each customer, so that customers without orders appear after grouping.

    An outer join would do the same, but its null order ids would become a hot key in every downstream join.
    """
    return df.unionByName(
        shop.table("shop_customers").selectExpr(CUSTOMER_KEY), allowMissingColumns=True
    )


def get_dated_orders(shop: Shop) -> DataFrame:
    """Return the customer orders with a non-null purchase time."""
    return get_customer_orders(shop).filter("purchased IS NOT NULL")


def get_latest_purchase_time(orders: DataFrame, column: str = "purchased") -> int:
    """Return the latest purchase time in epoch seconds, or ``MIN_TIME_SENTINEL`` if there is none."""
    return orders.selectExpr(f"coalesce(max({column}), {MIN_TIME_SENTINEL})").collect()[
        0
    ][0]


def repeats(*tables: str) -> str:
    """Return SQL for the join fan-out factor caused by an order's 'items', 'payments' or 'reviews'."""
    return " * ".join(f"greatest({table}_rows, 1)" for table in tables)


def _aggregate_order_details(
    details: Mapping[str, DataFrame], measures: Mapping[str, str]
) -> DataFrame:
    """Aggregate the detail tables by order, including each table's row count as ``<table>_rows``.

    The tables are unioned and aggregated together, which needs one join instead of one per table.
    """
    tagged_dfs = (
        df.selectExpr("*", f"true AS from_{table}") for table, df in details.items()
    )
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    row_counts = {f"{table}_rows": f"count(from_{table})" for table in details}
    return aggregate(unioned_df, ["order_id"], {**row_counts, **measures})


def with_order_aggregates(
    orders: DataFrame, details: Mapping[str, DataFrame], measures: Mapping[str, str]
) -> DataFrame:
    """Add per-order aggregates of the detail tables, including each table's row count as ``<table>_rows``."""
    return orders.join(_aggregate_order_details(details, measures), "order_id", "left")


def with_row_counts(shop: Shop, orders: DataFrame, *tables: str) -> DataFrame:
    """Add the row counts that ``repeats`` needs for the same tables."""
    return with_order_aggregates(
        orders, {table: shop.table(f"order_{table}") for table in tables}, {}
    )


def _get_detail_rows(shop: Shop, table: str, measures: Collection[str]) -> DataFrame:
    df = shop.table(f"order_{table}")
    if table == "items" and "description_chars" in measures:
        descriptions = products(shop).selectExpr(
            "product_id", "product_description_length"
        )
        items = df.selectExpr(
            "order_id", "order_item_id", "product_id", "price", "freight_value"
        )
        return skew_join(items, descriptions, "product_id", "left")
    if table == "reviews":
        delay_sql = f"{parse_epoch_seconds('review_answer_timestamp')} - {parse_epoch_seconds('review_creation_date')}"
        return df.selectExpr("*", f"{delay_sql} AS delay")
    return df


@dataclass(frozen=True)
class OrderSums:
    """A ``table`` with one row per order that has detail rows, and the SQL ``measures`` derived from it."""

    table: DataFrame
    measures: list[str]

    @classmethod
    def of(cls, shop: Shop, measures: Collection[str] = ALL_MEASURES) -> "OrderSums":
        """Aggregate the requested measures, reading only the tables they need."""
        tables = ["items"] if set(measures) == {MAX_PRICE_COLUMN} else list(_MEASURES)
        agg_exprs, select_exprs = {}, []
        for table in tables:
            requested = {
                name: sql for name, sql in _MEASURES[table].items() if name in measures
            }
            fan_out = repeats(*(other for other in tables if other != table))
            agg_exprs |= requested
            select_exprs += [
                (
                    name
                    if name == MAX_PRICE_COLUMN
                    else f"coalesce({name}, 0D) * {fan_out} AS {name}"
                )
                for name in requested
            ]
        return cls(
            _aggregate_order_details(
                {table: _get_detail_rows(shop, table, measures) for table in tables},
                agg_exprs,
            ),
            select_exprs,
        )

    def facts(self, orders: DataFrame) -> DataFrame:
        joined_df = orders.join(self.table, "order_id", "left")
        return joined_df.selectExpr(
            CUSTOMER_KEY, "purchased", "true AS ordered", *self.measures
        )


def build_order_facts(
    shop: Shop, orders: DataFrame, measures: Collection[str] = ALL_MEASURES
) -> DataFrame:
    """Return the customer key, ``purchased`` and the requested measures for rows from ``get_customer_orders``."""
    return OrderSums.of(shop, measures).facts(orders)


def build_dated_order_facts(
    shop: Shop, measures: Collection[str] = ALL_MEASURES
) -> DataFrame:
    """Build facts for all orders with a matching customer and a non-null purchase time."""
    return build_order_facts(shop, get_dated_orders(shop), measures)


def build_order_facts_from_merged(merged_df: DataFrame) -> DataFrame:
    """Build the same facts as ``build_dated_order_facts`` from the merged table."""
    df = merged_df.selectExpr(
        "*",
        f"{to_epoch_seconds('order_purchase_timestamp')} AS purchased",
        f"{to_epoch_seconds('review_answer_timestamp')} - {to_epoch_seconds('review_creation_date')} AS delay",
    )
    measures = {
        name: f"CAST({sql} AS double)"
        for table_measures in _MEASURES.values()
        for name, sql in table_measures.items()
    }
    facts = aggregate(
        df.filter("purchased IS NOT NULL"),
        ["order_id", CUSTOMER_KEY, "purchased"],
        measures,
    )
    select_exprs = (
        name if name == MAX_PRICE_COLUMN else f"coalesce({name}, 0D) AS {name}"
        for name in measures
    )
    return facts.selectExpr(CUSTOMER_KEY, "purchased", "true AS ordered", *select_exprs)
