"""Feature preprocessing for the models: scaling, weighting and point-in-time snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import is_in_sql
from segmentry.operators.features import FEATURES
from segmentry.operators.scaling import (
    RFM_WEIGHTS,
    Scaled,
    robust_scale,
    standard_scale,
)
from segmentry.operators.snapshots import SNAPSHOT_MONTHS, feature_history
from segmentry.plans.inputs import load_current_features, load_scaled_features
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every feature to [0, 1], dropping customers with a missing feature."""
    return load_scaled_features(spark, data_dir).frame


def weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give recency, frequency and monetary value half of the total weight, so that they drive the segmentation."""
    return load_scaled_features(spark, data_dir).weighted(RFM_WEIGHTS)


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale by median and interquartile range, which is less sensitive to outliers than min-max scaling."""
    return robust_scale(load_current_features(spark, data_dir))


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise by mean and standard deviation, so that every feature contributes equal variance to distances."""
    return standard_scale(load_current_features(spark, data_dir))


def feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: Sequence[int] = SNAPSHOT_MONTHS,
) -> DataFrame:
    """Write point-in-time feature snapshots at the given month offsets from one year before the latest purchase.

    The table is partitioned by ``months``; a run overwrites only the requested partitions.
    """
    history_df, calendar = feature_history(Shop(spark, data_dir), months)
    in_base_expr = f"first_purchase <= {calendar.cutoff(0)} AS in_base"
    history_df = history_df.selectExpr(
        "months",
        f"{calendar.ref_date} AS ref_date",
        CUSTOMER_KEY,
        in_base_expr,
        *FEATURES,
    )
    snapshots_df = OutputFolder(spark, output_dir).write_partitions(
        "feature_snapshots", history_df, "months"
    )
    return snapshots_df.filter(is_in_sql("months", months))


def scaled_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each snapshot independently, and flag customers who are also in the scaled baseline snapshot."""
    history_df, calendar = feature_history(Shop(spark, data_dir))
    scaled_df = Scaled.fit(history_df, by="months").frame
    baseline_df = scaled_df.filter("months = 0").selectExpr(
        CUSTOMER_KEY, "true AS in_base"
    )
    return scaled_df.join(baseline_df, CUSTOMER_KEY, "left").selectExpr(
        "months",
        f"{calendar.ref_date} AS ref_date",
        CUSTOMER_KEY,
        "coalesce(in_base, false) AS in_base",
        *FEATURES,
    )


JOBS = (
    scaled_features,
    weighted_features,
    robust_scaled_features,
    standard_scaled_features,
    feature_snapshots,
    scaled_snapshots,
)
