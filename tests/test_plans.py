"""Tests for physical plan properties that matter only at scale and do not show up in query results."""

import re

import numpy as np
from segmentry.operators.merge import merge_orders
from segmentry.operators.order_facts import MAX_PRICE_COLUMN, build_dated_order_facts
from segmentry.plans.marketing import repeat_customers
from segmentry.sources.shop import Shop


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def test_order_facts_for_scores_prune_unused_columns(spark, small_dir, capsys):
    plan = get_query_plan(
        build_dated_order_facts(Shop(spark, small_dir), [MAX_PRICE_COLUMN]), capsys
    )
    assert get_scanned_columns(plan) == {
        "customer_id",
        "customer_unique_id",
        "order_id",
        "order_purchase_timestamp",
        "price",
    }


def test_order_facts_scan_each_table_once_and_join_once_on_order_id(
    spark, small_dir, capsys, plain_shuffles
):
    plan = get_query_plan(build_dated_order_facts(Shop(spark, small_dir)), capsys)
    assert plan.count(
        "ReadSchema"
    ) == 6 and "review_comment_message" not in get_scanned_columns(plan)
    assert plan.count("hashpartitioning(order_id") == 2
    assert not re.search("Python|Arrow|Expand", plan)


def test_merge_orders_does_not_shuffle_after_join_fan_out(
    spark, small_dir, capsys, plain_shuffles
):
    plan = get_query_plan(merge_orders(Shop(spark, small_dir)), capsys)
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        max(
            len(re.findall("price#|payment_value#|review_score#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_repeat_customers_applies_partial_window_group_limit_before_ranking(
    spark, small_dir, capsys
):
    assert re.search(
        r"row_number\(\), 2, Partial",
        get_query_plan(repeat_customers(spark, small_dir), capsys),
    )
