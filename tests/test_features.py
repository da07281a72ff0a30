"""Boundary tests for the customer features, with hand-computed expected values."""

from datetime import timedelta

import pytest

from segmentry.functions.times import SECONDS_PER_MONTH
from segmentry.plans import loading, preparation, wrangling
from tests.comparing import assert_same_rows
from tests.shops import NOW, ShopBuilder


def months_ago(months: int, seconds: int = 0):
    return NOW - timedelta(seconds=months * SECONDS_PER_MONTH + seconds)


def collect_by_customer(df, *columns: str) -> dict:
    rows = df.select("customer_unique_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_recency_and_frequency_at_period_boundaries(spark, tmp_path):
    shop = ShopBuilder()
    shop.order(None, NOW)
    for customer, purchased_at in {
        "just under 3": months_ago(3, -1),
        "3": months_ago(3),
        "12": months_ago(12),
    }.items():
        shop.order(customer, purchased_at)
    shop.order("just over 12", months_ago(12, 1))
    shop.order("undated", "soon")
    for _ in range(6):
        shop.order("regular", months_ago(1))
    scores_df = wrangling.rfm_scores(spark, shop.write(tmp_path))
    assert collect_by_customer(scores_df, "recency_score", "frequency_score") == {
        "just under 3": (5, 2),
        "3": (4, 2),
        "12": (1, 2),
        "just over 12": (1, 1),
        "undated": (1, 1),
        "regular": (5, 5),
    }
    recency = collect_by_customer(wrangling.rfm_values(spark, str(tmp_path)), "recency")
    assert (recency["regular"], recency["undated"]) == (1, recency["just over 12"])


def test_recency_score_is_lowest_when_all_purchase_timestamps_are_null(spark, tmp_path):
    shop = ShopBuilder()
    shop.order("a", None)
    data_dir = shop.write(tmp_path)
    assert collect_by_customer(wrangling.rfm_values(spark, data_dir), "recency") == {
        "a": 0
    }
    assert collect_by_customer(
        wrangling.rfm_scores(spark, data_dir), "recency_score"
    ) == {"a": 1}
    assert collect_by_customer(
        wrangling.wrangle_customers(spark, data_dir), "recency"
    ) == {"a": 1}


def test_mean_on_bin_boundary_falls_in_upper_bin(spark, tmp_path):
    prices_by_customer = {
        "below": [49.99],
        "on": [49.9, 49.8, 50.3],
        "top": [1000],
        "refund": [-1],
        "none": [None],
    }
    shop = ShopBuilder()
    for customer, prices in prices_by_customer.items():
        shop.order(customer, items=[(None, price, 5) for price in prices])
    actual = collect_by_customer(
        wrangling.typical_product(spark, shop.write(tmp_path)),
        "price_bin",
        "description_bin",
        "freight_bin",
    )
    assert actual == {
        "below": (1, None, 2),
        "on": (2, None, 2),
        "top": (5, None, 2),
        "refund": (None, None, 2),
        "none": (1, None, 2),
    }


def test_review_scores_round_half_to_even_and_impute_missing_ratings_with_mean_of_means(
    spark, tmp_path
):
    shop = ShopBuilder()
    shop.order("halves down", reviews=[(2, 2), (3, 3)])
    shop.order("halves up", reviews=[(3, 1), (4, 2)])
    shop.order("early", reviews=[(5, -3)] * 6)
    shop.order("late", reviews=[(1, 30)])
    shop.order("blank", reviews=[(None, None)])
    shop.order("silent", reviews=[])
    actual = collect_by_customer(
        wrangling.review_scores(spark, shop.write(tmp_path)),
        "delay_score",
        "count_score",
        "mark_score",
        "review",
    )
    assert actual == {
        "halves down": (2, 2, 2, 6),
        "halves up": (4, 2, 4, 10),
        "early": (8, 5, 5, 18),
        "late": (1, 1, 1, 3),
        "blank": (1, 1, 3, 5),
        "silent": (1, None, 3, None),
    }


def test_features_reflect_join_fan_out(spark, tmp_path):
    shop = ShopBuilder()
    shop.order(
        "a",
        items=[("p", 10, 1), ("q", 20, 2)],
        payments=[("credit_card", 1)] * 3,
        reviews=[(5, 1)] * 2,
    )
    shop.order("a", items=[("p", 15, 8)], payments=[("boleto", 4)], reviews=[])
    data_dir = shop.write(tmp_path)
    assert loading.merged_orders(spark, data_dir).count() == 13
    columns = (
        "monetary_value",
        "order_n_products",
        "price",
        "freight_value",
        "credit_card",
        "boleto",
    )
    assert collect_by_customer(
        wrangling.customer_features(spark, data_dir), *columns
    ) == {"a": (97.5, 6.5, 15, 2, 0.75, 0.25)}


def test_ref_date_monetary_scored_and_binned_options(spark, tmp_path):
    shop = ShopBuilder()
    shop.order("a", months_ago(9), items=[("p", 40, 1), ("p", 70, 1)])
    shop.order("b", months_ago(5))
    shop.order("a", NOW, items=[("p", 5000, 1)])
    data_dir = shop.write(tmp_path)
    ref_date = months_ago(2)
    max_monetary_df = wrangling.customer_features(
        spark, data_dir, ref_date=ref_date, monetary="max"
    )
    assert collect_by_customer(max_monetary_df, "recency", "monetary_value") == {
        "a": (4, 70),
        "b": (0, 10),
    }
    assert_same_rows(
        wrangling.features_as_of(spark, data_dir, ref_date=ref_date), max_monetary_df
    )
    binned_df = wrangling.customer_features(
        spark, data_dir, ref_date=ref_date, scored=True, binned=True
    )
    assert collect_by_customer(
        binned_df, "recency", "monetary_value", "price", "order_n_products"
    )["a"] == (4, 3, 2, 2)
    with pytest.raises(ValueError, match="monetary"):
        wrangling.customer_features(spark, data_dir, monetary="median")


def test_scaling_rejects_stored_features_built_with_different_options(
    spark, odd_dir, tmp_path
):
    wrangling.customer_features(spark, odd_dir, str(tmp_path), scored=True)
    with pytest.raises(ValueError, match="'scored': True"):
        preparation.scaled_features(spark, str(tmp_path))
