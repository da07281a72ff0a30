"""Ingestion jobs: CSV loads, the merged table and incremental order exports."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import is_in_sql, create_local_df, stack
from segmentry.functions.times import parse_timestamp
from segmentry.operators.aggregates import aggregate
from segmentry.operators.merge import build_merged_table
from segmentry.session import run_concurrently
from segmentry.sources.csv_files import read_csv, write_csv
from segmentry.sources.order_exports import (
    ORDER_COLUMNS,
    parse_and_validate_lines,
    upsert_export_lines,
    initialize_order_table,
)
from segmentry.sources.schemas import SOURCE_TABLES, get_schema_ddl
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder, checkpoint
from segmentry.sources.versioned import KeyedTable

# Columns of the CSV export used downstream for feature engineering and clustering.
EXPORT_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "order_id",
    "order_purchase_timestamp",
    "product_id",
    "price",
    "freight_value",
    "product_description_length",
    "product_category_name_english",
    "payment_type",
    "payment_value",
    "review_id",
    "review_score",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def compute_control_totals(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute per-column counts and sums for reconciliation with the source system.

    All values are cast to strings and aggregated together, so each table is scanned once rather than once per column.
    """
    columns = list(
        enumerate(
            (name, *column) for name, df in tables.items() for column in df.dtypes
        )
    )

    def unpivot_table(name: str) -> DataFrame:
        # Adding 0 normalises -0.0 to 0.0, so both cast to the same string.
        value_exprs = (
            (
                column_id,
                f"string({column} + 0D)" if dtype == "double" else f"string({column})",
            )
            for column_id, (table, column, dtype) in columns
            if table == name
        )
        return tables[name].selectExpr(stack(value_exprs, "slot, value"))

    is_amount = is_in_sql(
        "slot",
        [
            column_id
            for column_id, (_, _, dtype) in columns
            if dtype.startswith("decimal")
        ],
    )
    agg_exprs = {
        "n_rows": "sum(count)",
        "n_filled": "sum(count) FILTER (WHERE value IS NOT NULL)",
        "n_distinct": "count(value)",
        "chars": "sum(count * length(value))",
        "amount": f"sum(count * CAST(if({is_amount}, value, NULL) AS decimal(16, 2)))",
    }
    value_counts_df = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("slot", "value")
        .count()
    )
    totals_df = aggregate(value_counts_df, ["slot"], agg_exprs)
    schema = "slot int, table_name string, column_name string, data_type string"
    return (
        create_local_df(
            spark, ((column_id, *column) for column_id, column in columns), schema
        )
        .join(totals_df, "slot", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "n_rows",
            "n_filled",
            "n_distinct",
            "if(data_type = 'string', chars, NULL) AS total_chars",
            f"CAST(if({is_amount}, amount, NULL) AS decimal(38, 2)) AS total_amount",
        )
    )


def load_csv_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    line_separator: str = "\n",
) -> DataFrame:
    """Load the nine ``<table>.csv`` files or folders into typed tables, and return their control totals.

    The output folder can then be used as ``data_dir`` for all other jobs.
    """
    output = OutputFolder(spark, output_dir)

    def load_table(name: str) -> DataFrame:
        df = read_csv(
            spark, f"{data_dir}/{name}.csv", get_schema_ddl(name), line_separator
        )
        return output.write(f"{name}.parquet", df)

    loaded_dfs = run_concurrently(
        spark, *(partial(load_table, name) for name in SOURCE_TABLES)
    )
    return compute_control_totals(spark, dict(zip(SOURCE_TABLES, loaded_dfs)))


def merged_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the denormalised table of customers, orders, items, products, payments and reviews."""
    return OutputFolder(spark, output_dir).write(
        "merged_orders", build_merged_table(Shop(spark, data_dir))
    )


def merged_csv_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the merged table as CSV for tools outside Spark, and return ``EXPORT_COLUMNS`` read back from the files."""
    merged_df = build_merged_table(Shop(spark, data_dir))
    csv_path = write_csv(OutputFolder(spark, output_dir), "merged_orders", merged_df)
    return read_csv(spark, csv_path, merged_df.schema).selectExpr(*EXPORT_COLUMNS)


def ingest_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw order lines into accepted and quarantined records, and return each line's validation result."""
    output = OutputFolder(spark, output_dir)
    lines_df = checkpoint(
        parse_and_validate_lines(Shop(spark, data_dir).table("order_export_lines"))
    )
    lineage_columns = ("file_name", "line_no")
    accepted_df = output.write(
        "accepted_orders",
        lines_df.filter("verdict = 'ok'").selectExpr(*lineage_columns, *ORDER_COLUMNS),
    )
    rejected_df = output.write(
        "quarantine",
        lines_df.filter("verdict != 'ok'").selectExpr(
            *lineage_columns, "line_text", "verdict"
        ),
    )
    purchase_time_expr = (
        f"{parse_timestamp('order_purchase_timestamp')} AS order_purchase_timestamp"
    )
    accepted_df = accepted_df.selectExpr(
        *lineage_columns,
        "'ok' AS verdict",
        "order_id",
        "customer_id",
        "order_status",
        purchase_time_expr,
    )
    return accepted_df.unionByName(
        rejected_df.drop("line_text"), allowMissingColumns=True
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export files into the stored order table, updating changed orders and inserting late-arriving ones."""
    shop = Shop(spark, data_dir)
    orders_table = KeyedTable(
        spark, OutputFolder(spark, output_dir).path("current_orders"), "order_id"
    )
    initialize_order_table(orders_table, shop.table("shop_orders"))
    upsert_export_lines(orders_table, shop.table("order_export_lines"))
    return orders_table.read().drop("source_line")


JOBS = (
    load_csv_sources,
    merged_orders,
    merged_csv_handover,
    ingest_order_exports,
    upsert_orders,
)
