"""Data quality checks on the source tables, to run before relying on downstream outputs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import literal, stack
from segmentry.functions.times import parse_timestamp
from segmentry.operators.aggregates import aggregate
from segmentry.operators.merge import TIME_COLUMNS
from segmentry.operators.order_facts import get_customer_orders, with_order_aggregates
from segmentry.session import run_concurrently
from segmentry.sources.schemas import MERGED_TABLES, SOURCE_TABLES
from segmentry.sources.shop import Shop

# Maps each join key to its (table, rule name, referenced table) rules.
REFERENTIAL_INTEGRITY_RULES = {
    "customer_id": (
        ("shop_orders", "unknown_customer", "shop_customers"),
        ("shop_customers", "no_order", "shop_orders"),
    ),
    "order_id": (
        ("order_items", "unknown_order", "shop_orders"),
        ("order_payments", "unknown_order", "shop_orders"),
        ("order_reviews", "unknown_order", "shop_orders"),
        ("shop_orders", "no_item", "order_items"),
        ("shop_orders", "no_payment", "order_payments"),
        ("shop_orders", "no_review", "order_reviews"),
    ),
    "product_id": (("order_items", "unknown_product", "products"),),
    "product_category_name": (
        ("products", "unknown_category", "category_translation"),
    ),
}


def _profile_table(shop: Shop, name: str) -> DataFrame:
    df = shop.as_stored(name)
    agg_exprs, rows = {"n_rows": "count(*)"}, []
    for position, (column, dtype) in enumerate(df.dtypes):
        value_expr = (
            f"nanvl(`{column}`, NULL)"
            if dtype in ("float", "double")
            else f"`{column}`"
        )
        agg_exprs[f"filled_{position}"] = f"count({value_expr})"
        rows.append(
            (
                literal(name),
                literal(column),
                position,
                literal(dtype),
                "n_rows",
                f"filled_{position}",
            )
        )
    unpivot_expr = stack(
        rows, "table_name, column_name, position, data_type, n_rows, n_filled"
    )
    return aggregate(df, [], agg_exprs).selectExpr(unpivot_expr)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine source tables, reporting each column's stored type and count of non-null, non-NaN values."""
    shop = Shop(spark, data_dir)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(_profile_table, shop, name) for name in SOURCE_TABLES)
        ),
    )


def _count_duplicate_rows(shop: Shop, name: str) -> DataFrame:
    df = shop.table(name)
    return (
        df.groupBy(*df.columns)
        .count()
        .selectExpr(
            f"'{name}' AS table_name",
            "'repeated_row' AS rule",
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(sum(count - 1), 0) AS n_failed",
        )
    )


def _check_referential_integrity(shop: Shop, join_key: str) -> DataFrame:
    """Evaluate all rules for a join key from per-table row counts of each key value, avoiding a join per rule."""
    rules = REFERENTIAL_INTEGRITY_RULES[join_key]
    table_names = sorted(
        {name for table, _, ref_table in rules for name in (table, ref_table)}
    )
    keys_df = reduce(
        DataFrame.union,
        (
            shop.table(name).selectExpr(join_key, f"'{name}' AS source")
            for name in table_names
        ),
    )
    key_counts_df = aggregate(
        keys_df,
        [join_key],
        {name: f"count_if(source = '{name}')" for name in table_names},
    )
    rule_exprs = (
        f"""struct('{table}' AS table_name, '{rule}' AS rule, coalesce(sum({table}), 0) AS n_rows,
                   coalesce(sum(if({ref_table} = 0 AND {join_key} IS NOT NULL, {table}, 0)), 0) AS n_failed)"""
        for table, rule, ref_table in rules
    )
    return key_counts_df.selectExpr(
        f"array({', '.join(rule_exprs)}) AS outcomes"
    ).selectExpr("inline(outcomes)")


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and unmatched join keys that would make the merge silently fan out, drop or null-pad rows."""
    shop = Shop(spark, data_dir)
    checks = [_count_duplicate_rows(shop, name) for name in MERGED_TABLES] + [
        _check_referential_integrity(shop, key) for key in REFERENTIAL_INTEGRITY_RULES
    ]
    return reduce(DataFrame.union, checks)


def time_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, parsed and unparseable counts and the range of each timestamp column that the features use."""
    shop = Shop(spark, data_dir)
    reports = (
        shop.table(table)
        .selectExpr(f"{column} AS text", f"{parse_timestamp(column)} AS parsed")
        .selectExpr(
            f"'{column}' AS column_name",
            "count_if(text IS NULL) AS n_null",
            "count(parsed) AS n_parsed",
            "count(text) - count(parsed) AS n_unreadable",
            "min(parsed) AS earliest",
            "max(parsed) AS latest",
        )
        for table, columns in TIME_COLUMNS.items()
        for column in columns
    )
    return reduce(DataFrame.union, reports)


def merge_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how join fan-out inflates rows and amounts, by item, payment and review count, without running the merge."""
    shop = Shop(spark, data_dir)
    detail_dfs = {
        detail: shop.table(f"order_{detail}")
        for detail in ("items", "payments", "reviews")
    }
    orders_df = with_order_aggregates(
        get_customer_orders(shop),
        detail_dfs,
        {"price": "sum(price)", "paid": "sum(payment_value)"},
    )
    orders_df = orders_df.withColumnsRenamed(
        {f"{detail}_rows": f"n_{detail}" for detail in detail_dfs}
    )
    count_columns = ["n_items", "n_payments", "n_reviews"]
    agg_exprs = {
        "n_orders": "count(*)",
        "price": "coalesce(sum(price), 0)",
        "paid": "coalesce(sum(paid), 0)",
    }
    item_fanout, payment_fanout, review_fanout = (
        f"greatest({column}, 1)" for column in count_columns
    )
    return aggregate(
        orders_df.fillna(0, count_columns), count_columns, agg_exprs
    ).selectExpr(
        *count_columns,
        "n_orders",
        f"n_orders * {item_fanout} * {payment_fanout} * {review_fanout} AS merged_rows",
        "CAST(price AS decimal(38, 2)) AS price_source",
        f"CAST(price * {payment_fanout} * {review_fanout} AS decimal(38, 2)) AS price_merged",
        "CAST(paid AS decimal(38, 2)) AS paid_source",
        f"CAST(paid * {item_fanout} * {review_fanout} AS decimal(38, 2)) AS paid_merged",
    )


def _extract_zip_code_attributes(df: DataFrame, column_prefix: str) -> DataFrame:
    """Unpivot each row into three attributes of its zip code prefix: an existence marker, the state and the city."""
    attributes = [
        ("'zip'", "''"),
        ("'state'", f"{column_prefix}_state"),
        ("'city'", f"lower(trim({column_prefix}_city))"),
    ]
    return df.selectExpr(
        f"{column_prefix}_state",
        f"{column_prefix}_zip_code_prefix AS zip",
        stack(attributes, "kind, claim"),
    )


def geolocation_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per state, the customer rows whose zip code prefix, state and city are duplicated in the geolocation table."""
    shop = Shop(spark, data_dir)
    join_keys = ["zip", "kind", "claim"]
    customer_df = (
        _extract_zip_code_attributes(shop.table("shop_customers"), "customer")
        .groupBy("customer_state", *join_keys)
        .count()
    )
    geolocation_df = (
        _extract_zip_code_attributes(shop.table("geolocation"), "geolocation")
        .select(*join_keys)
        .distinct()
    )
    agg_exprs = {
        "n_rows": "sum(if(kind = 'zip', count, 0))",
        "n_zip_found": "sum(if(kind = 'zip' AND confirmed, count, 0))",
        "n_state_agrees": "sum(if(kind = 'state' AND confirmed, count, 0))",
        "n_city_agrees": "sum(if(kind = 'city' AND confirmed, count, 0))",
    }
    joined_df = customer_df.join(
        geolocation_df.selectExpr("*", "true AS confirmed"), join_keys, "left"
    )
    return aggregate(joined_df, ["customer_state"], agg_exprs)


JOBS = (
    source_profile,
    source_key_audit,
    time_parse_report,
    merge_fanout_report,
    geolocation_redundancy,
)
