"""Density-based segmentation with DBSCAN, which labels isolated customers as noise."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import create_local_df
from segmentry.operators.aggregates import aggregate
from segmentry.operators.density import NOISE, approximate_dbscan, dbscan, sweep_radii
from segmentry.plans.inputs import (
    MIN_POINTS,
    PLAIN_VARIANT,
    WEIGHTED_VARIANT,
    load_customer_points,
)
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.storage import checkpoint

log = logging.getLogger(__name__)


def dbscan_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = PLAIN_VARIANT.radius,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster customers with DBSCAN on the unweighted features."""
    labels_df = checkpoint(
        dbscan(load_customer_points(spark, data_dir), {0: radius}, min_points)
    )
    label_counts = labels_df.selectExpr(
        "coalesce(max(segment) + 1, 0)", f"count_if(segment = {NOISE})"
    ).collect()[0]
    log.warning(
        "Labels found: %d segments, numbered from 0, and %d customers as noise with label -1",
        *label_counts,
    )
    return labels_df.selectExpr(f"id AS {CUSTOMER_KEY}", "segment", "role")


def dbscan_radius_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    hundredths: Sequence[int] = (15, 20, 25, 30, 35),
) -> DataFrame:
    """Report DBSCAN segment and noise counts on the weighted features for each radius, given in hundredths."""
    points = load_customer_points(spark, data_dir, WEIGHTED_VARIANT)
    labels_df = sweep_radii(
        points, {radius: radius / 100 for radius in hundredths}, MIN_POINTS
    )
    role_count_exprs = {
        f"n_{role}": f"sum(if(role = '{role}', weight, 0))"
        for role in ("core", "border", "noise")
    }
    agg_exprs = {
        "n_segments": f"count_if(segment != {NOISE})",
        **{name: f"sum({name})" for name in role_count_exprs},
        "largest_size": "max(n_core + n_border)",
    }
    summary_df = aggregate(
        aggregate(labels_df, ["set_id", "segment"], role_count_exprs),
        ["set_id"],
        agg_exprs,
    )
    radii_df = create_local_df(spark, zip(hundredths), "set_id int")
    return (
        radii_df.join(summary_df, "set_id", "left")
        .fillna(0)
        .withColumnRenamed("set_id", "radius_hundredths")
    )


def approx_dbscan_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = WEIGHTED_VARIANT.radius,
    slack: float = 0.1,
) -> DataFrame:
    """Run approximate DBSCAN on the weighted features, for very dense data; ``slack`` is the relative radius tolerance."""
    labels_df = approximate_dbscan(
        load_customer_points(spark, data_dir, WEIGHTED_VARIANT),
        radius,
        slack,
        MIN_POINTS,
    )
    return labels_df.selectExpr(f"id AS {CUSTOMER_KEY}", "segment")


JOBS = (dbscan_segments, dbscan_radius_sweep, approx_dbscan_segments)
