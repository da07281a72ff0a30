"""Build the denormalized table, with one row for each combination of an order's items, payments and reviews."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segmentry.functions.times import parse_timestamp
from segmentry.operators.joins import find_hot_keys, salted_join, skew_join
from segmentry.sources.schemas import SCHEMAS
from segmentry.sources.shop import Shop

# Timestamp columns that the features need, by table. All other timestamp columns remain strings.
TIME_COLUMNS = {
    "shop_orders": ("order_purchase_timestamp",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}
_COLUMN_RENAMES = {"product_description_lenght": "product_description_length"}
_COLUMN_ORDER = (
    "shop_customers",
    "shop_orders",
    "order_items",
    "products",
    "order_payments",
    "order_reviews",
    "category_translation",
)
_PARSED_TIME_COLUMNS = {name for names in TIME_COLUMNS.values() for name in names}
MERGED_COLUMNS = {
    _COLUMN_RENAMES.get(name, name): (
        "timestamp_ntz" if name in _PARSED_TIME_COLUMNS else data_type
    )
    for table in _COLUMN_ORDER
    for name, data_type in SCHEMAS[table].items()
}


class OrderDetails(NamedTuple):
    rows: DataFrame
    hot_orders: DataFrame | None


def _read_with_timestamps(shop: Shop, table: str) -> DataFrame:
    return shop.table(table).withColumns(
        {name: expr(parse_timestamp(name)) for name in TIME_COLUMNS[table]}
    )


def products(shop: Shop) -> DataFrame:
    return shop.table("products").withColumnsRenamed(_COLUMN_RENAMES)


def build_product_catalogue(shop: Shop) -> DataFrame:
    """Return the products with their English category names."""
    return skew_join(
        products(shop),
        shop.table("category_translation"),
        "product_category_name",
        "left",
    )


def order_details(shop: Shop) -> dict[str, OrderDetails]:
    """Return the payments, reviews and items (joined to products), each with its hot ``order_id`` keys."""
    details = {
        "order_payments": shop.table("order_payments"),
        "order_reviews": _read_with_timestamps(shop, "order_reviews"),
        "order_items": skew_join(
            shop.table("order_items"),
            build_product_catalogue(shop),
            "product_id",
            "left",
        ),
    }
    return {
        name: OrderDetails(rows, find_hot_keys(shop.table(name), ["order_id"]))
        for name, rows in details.items()
    }


def merge_orders(
    shop: Shop,
    details: Mapping[str, OrderDetails] | None = None,
    columns: Collection[str] = tuple(MERGED_COLUMNS),
) -> DataFrame:
    """Left-join the orders of known customers to their items, products, payments and reviews.

    Products are joined before the rows fan out, and the three joins on ``order_id`` are consecutive,
    so that they share one partitioning and the fanned-out rows need not be shuffled.
    """
    merged = skew_join(
        _read_with_timestamps(shop, "shop_orders"),
        shop.table("shop_customers"),
        "customer_id",
    )
    for rows, hot_orders in (details or order_details(shop)).values():
        merged = salted_join(rows, merged, ["order_id"], hot_orders, "right")
    return merged.selectExpr(*columns)


def build_merged_table(shop: Shop) -> DataFrame:
    """Return the output of ``merge_orders``, plus one row for each customer record without an order."""
    ids_with_orders = shop.table("shop_orders").select("customer_id").distinct()
    customers_without_orders = shop.table("shop_customers").join(
        ids_with_orders, "customer_id", "left_anti"
    )
    return merge_orders(shop).unionByName(
        customers_without_orders, allowMissingColumns=True
    )
