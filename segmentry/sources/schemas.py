"""Declared schemas of the shop's exports. Timestamps arrive as strings, and the "lenght" typo is in the source data."""

SCHEMAS = {
    "shop_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "decimal(12,2)",
        "freight_value": "decimal(12,2)",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(12,2)",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "order_export_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

MERGED_TABLES = (
    "shop_customers",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "category_translation",
)
SOURCE_TABLES = (*MERGED_TABLES, "sellers", "geolocation")

# Identifies a customer across orders; customer_id changes with every checkout.
CUSTOMER_KEY = "customer_unique_id"


def get_schema_ddl(table_name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )
