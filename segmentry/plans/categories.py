"""Product category shares per customer, and their reduction to one dimension with PCA."""

import logging

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import create_local_df
from segmentry.operators.categories import compute_category_shares, fit_first_component
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import checkpoint

log = logging.getLogger(__name__)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of the products a customer bought, using English category names."""
    return compute_category_shares(Shop(spark, data_dir)).selectExpr(
        CUSTOMER_KEY, "inline(mix)"
    )


def category_component_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first principal component's loadings and explained variance ratio for the standardised category shares."""
    component = fit_first_component(
        checkpoint(compute_category_shares(Shop(spark, data_dir)))
    )
    loadings = (
        [None] * len(component.categories)
        if component.loadings is None
        else component.loadings
    )
    rows = zip(component.categories, component.means, component.deviations, loadings)
    schema = "category string, mean_share double, std_share double, loading double, explained_ratio double"
    return create_local_df(
        spark, ((*row, component.explained_ratio) for row in rows), schema
    )


def category_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer's category shares onto the first principal component."""
    shares_df = checkpoint(compute_category_shares(Shop(spark, data_dir)))
    component = fit_first_component(shares_df)
    log.warning(
        "The first component explains a share of %s of the variance",
        component.explained_ratio,
    )
    return component.score(shares_df)


JOBS = (category_shares, category_component_loadings, category_component_scores)
