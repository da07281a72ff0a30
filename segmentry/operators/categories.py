"""Product category shares per customer and their first principal component."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from segmentry.functions.arrays import flat
from segmentry.functions.literals import literal
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import skew_join
from segmentry.operators.merge import build_product_catalogue
from segmentry.operators.order_facts import (
    get_customer_orders,
    repeats,
    pad_with_all_customers,
    with_row_counts,
)
from segmentry.operators.points import sum_arrays
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop

# Limits the size of the covariance matrix that each task holds in memory.
MAX_CATEGORIES = 2048


def compute_category_shares(shop: Shop) -> DataFrame:
    """Return every known customer with ``mix``, a possibly empty array of ``category``, ``n_rows`` and ``share``.

    Row counts match those of the merged table. Array length is bounded by the size of the category translation table.
    """
    categories = build_product_catalogue(shop).selectExpr(
        "product_id", "product_category_name_english AS category"
    )
    items = (
        shop.table("order_items")
        .filter("product_id IS NOT NULL")
        .select("order_id", "order_item_id", "product_id")
    )
    items = skew_join(items, categories, "product_id", "left")
    counts_per_order = aggregate(items, ["order_id", "category"], {"n": "count(*)"})
    purchases = with_row_counts(
        shop, get_customer_orders(shop), "payments", "reviews"
    ).join(counts_per_order, "order_id")
    purchases = pad_with_all_customers(shop, purchases).filter(
        f"{CUSTOMER_KEY} IS NOT NULL"
    )
    counts_per_customer = aggregate(
        purchases,
        [CUSTOMER_KEY, "category"],
        {"n_rows": f"sum(n * {repeats('payments', 'reviews')})"},
    )
    entries_sql = (
        "sort_array(collect_list(if(category IS NULL, NULL, struct(category, n_rows))))"
    )
    return aggregate(
        counts_per_customer,
        [CUSTOMER_KEY],
        {"entries": entries_sql, "n_products": "sum(n_rows)"},
    ).selectExpr(
        CUSTOMER_KEY,
        "transform(entries, e -> struct(e.category, e.n_rows, e.n_rows / n_products AS share)) AS mix",
    )


@dataclass(frozen=True)
class PrincipalComponent:
    """The first principal component of the standardised shares. ``loadings`` is None if all shares are constant."""

    categories: list[str]
    means: np.ndarray
    deviations: np.ndarray
    loadings: np.ndarray | None
    explained_ratio: float | None

    def score(self, category_shares: DataFrame) -> DataFrame:
        """Project each customer's shares onto the component and return the score as ``product_category``."""
        if self.loadings is None:
            return category_shares.selectExpr(CUSTOMER_KEY, "0D AS product_category")
        weights = self.loadings / np.where(self.deviations > 0, self.deviations, np.inf)
        weight_sql = f"map_from_arrays({literal(self.categories)}, {literal(weights)})[e.category]"
        score_sql = f"aggregate(mix, {literal(-weights @ self.means)}, (total, e) -> total + e.share * {weight_sql})"
        return category_shares.selectExpr(
            CUSTOMER_KEY, f"{score_sql} AS product_category"
        )


def fit_first_component(category_shares: DataFrame) -> PrincipalComponent:
    """Fit the first principal component on the checkpointed output of ``compute_category_shares``.

    The covariance matrix has one row per category and is summed across tasks.
    """
    n_customers = category_shares.count()
    agg_exprs = {
        "total": "sum(share)",
        "constant": f"count(*) = {n_customers} AND min(share) = max(share)",
    }
    category_stats = aggregate(
        category_shares.selectExpr("inline(mix)"), ["category"], agg_exprs
    )
    category_stats = (
        category_stats.orderBy("category").limit(MAX_CATEGORIES + 1).toArrow()
    )
    if category_stats.num_rows > MAX_CATEGORIES:
        raise ValueError(
            f"There are more than {MAX_CATEGORIES} categories; translate them to coarser ones."
        )
    categories = category_stats["category"].combine_chunks()
    has_variance = ~np.asarray(category_stats["constant"], dtype=bool)
    means = np.asarray(category_stats["total"]) / n_customers
    if not has_variance.any():
        return PrincipalComponent(
            categories.to_pylist(), means, np.zeros(len(means)), None, None
        )

    def compute_scatter_matrices(batches):
        for batch in batches:
            entries = flat(batch["mix"])
            shares = np.zeros((batch.num_rows, len(means)))
            indices = pc.list_parent_indices(batch["mix"]), pc.index_in(
                entries.field("category"), categories
            )
            shares[tuple(map(np.asarray, indices))] = entries.field("share")
            centred = (shares - means) * has_variance
            yield 0, centred.T @ centred

    scatter_matrix = sum_arrays(
        category_shares.select("mix"),
        compute_scatter_matrices,
        category_shares.rdd.getNumPartitions(),
    )[0]
    covariance = scatter_matrix.reshape(len(means), -1) / n_customers
    stddevs = np.sqrt(covariance.diagonal())
    scale = np.where(has_variance, stddevs, np.inf)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    component = eigenvectors[:, -1] * has_variance
    max_loading_idx = np.argmax(np.abs(component) >= np.abs(component).max() - 1e-12)
    loadings = component * np.sign(component[max_loading_idx]) + 0.0
    return PrincipalComponent(
        categories.to_pylist(),
        means,
        stddevs,
        loadings,
        float(eigenvalues[-1] / has_variance.sum()),
    )
