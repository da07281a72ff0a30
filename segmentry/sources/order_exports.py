"""Validate raw lines from order CSV exports against the order schema, and upsert the valid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from segmentry.functions.times import parse_timestamp
from segmentry.sources.schemas import SCHEMAS
from segmentry.sources.versioned import KeyedTable

ORDER_COLUMNS = tuple(SCHEMAS["shop_orders"])

# Matches a quoted field (inner quotes doubled) or an unquoted field. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(ORDER_COLUMNS) - 1}}}\z"
)


def _unquote_sql(field: str) -> str:
    unquoted_sql = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted_sql}, {field}), '')"""


def parse_and_validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each distinct line into its eight fields and add a ``verdict``: 'ok' or the first validation error.

    Spark's CSV parser silently repairs malformed quoting, so the line format is validated with a regex instead.
    """
    split_sql = f"regexp_extract_all(concat(line_text, ','), r'({_FIELD_PATTERN}),', 1)"
    verdict_sql = f"""
        CASE WHEN line_text IS NULL OR line_text = '' THEN 'blank'
             WHEN fields IS NULL THEN 'malformed'
             WHEN order_id = 'order_id' THEN 'header'
             WHEN order_id IS NULL OR customer_id IS NULL THEN 'missing_key'
             WHEN order_purchase_timestamp IS NOT NULL
                  AND {parse_timestamp("order_purchase_timestamp")} IS NULL THEN 'bad_time'
             ELSE 'ok' END"""
    # The single-element explode blocks pushdown of a later verdict filter, which would rerun the regexes per field.
    return (
        lines_df.distinct()
        .selectExpr(
            "*",
            f"explode(array(if(line_text RLIKE r'{_LINE_PATTERN}', {split_sql}, NULL))) AS fields",
        )
        .selectExpr(
            "*",
            *(
                f"{_unquote_sql(f'fields[{i}]')} AS {name}"
                for i, name in enumerate(ORDER_COLUMNS)
            ),
        )
        .selectExpr(
            "file_name",
            "line_no",
            "line_text",
            f"{verdict_sql} AS verdict",
            *ORDER_COLUMNS,
        )
    )


def initialize_order_table(table: KeyedTable, orders_df: DataFrame) -> None:
    """Write the initial version of the order table. No-op if it is already initialized."""
    provenance_exprs = (
        "CAST(NULL AS string) AS source_file",
        "CAST(NULL AS bigint) AS source_line",
        "'kept' AS action",
    )
    table.upsert(orders_df.selectExpr(*ORDER_COLUMNS, *provenance_exprs), version=0)


def upsert_export_lines(table: KeyedTable, lines_df: DataFrame) -> None:
    """Upsert valid lines into the order table, keeping the latest record per order by file name and line number.

    Each stored row tracks its source file and line, so the upsert is idempotent and files can arrive in any order.
    """
    latest_df = (
        parse_and_validate_lines(lines_df)
        .filter("verdict = 'ok'")
        .groupBy("order_id")
        .agg(F.max(struct("file_name", "line_no", *ORDER_COLUMNS[1:])).alias("line"))
        .select("order_id", "line.*")
    )
    changes_df = (
        latest_df.join(
            table.read().select("order_id", "source_file", "source_line", "action"),
            "order_id",
            "left",
        )
        .filter(
            "source_file IS NULL OR file_name > source_file OR (file_name = source_file AND line_no > source_line)"
        )
        .selectExpr(
            *ORDER_COLUMNS,
            "file_name AS source_file",
            "line_no AS source_line",
            "if(action IN ('kept', 'replaced'), 'replaced', 'inserted') AS action",
        )
    )
    table.upsert(changes_df, table.next_version())
