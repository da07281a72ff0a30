"""Tests for correlations, the category principal component, agreement metrics and sketches."""

import math

import numpy as np
import pandas as pd
import pytest
from segmentry.plans import categories
from tests.shops import ShopBuilder


def test_category_component_handles_zero_variance(spark, tmp_path):
    shop = ShopBuilder()
    shop.add("category_translation", "livros", "books")
    shop.add("products", "p", "livros")
    for customer in "abc":
        shop.order(customer, items=[("p", 1, 1), ("unknown", 1, 1), ("unknown", 1, 1)])
    (row,) = categories.category_component_loadings(
        spark, shop.write(tmp_path)
    ).collect()
    assert row == ("books", pytest.approx(1 / 3), 0, None, None)
    assert {
        row.product_category
        for row in categories.category_component_scores(spark, str(tmp_path)).collect()
    } == {0}
