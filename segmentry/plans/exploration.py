"""Exploratory analysis of feature distributions, correlations and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import literal, create_local_df
from segmentry.operators.aggregates import aggregate, stddev_pop_sql
from segmentry.operators.correlation import correlations
from segmentry.operators.features import FEATURES, FREQUENCY_WINDOW
from segmentry.operators.order_facts import get_dated_orders
from segmentry.operators.snapshots import Calendar, feature_history
from segmentry.plans.inputs import (
    UNPIVOT_FEATURES_SQL,
    load_current_features,
    load_scaled_features,
)
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import checkpoint

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# HyperLogLog sketches with 2**14 buckets count distinct customers with a standard error below 1%.
SKETCH_BITS = 14


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Pearson correlation of every feature pair and its significance, formatted for a heat map."""
    return correlations(load_scaled_features(spark, data_dir).frame, FEATURES)


def feature_histograms(
    spark: SparkSession, data_dir: str, *, n_bins: int = 20
) -> DataFrame:
    """Count customers in equal-width bins of each feature, to show where outliers compress the scaled range."""
    scaled = load_scaled_features(spark, data_dir)
    bins = [
        (
            name,
            bin_index,
            low + (high - low) * bin_index / n_bins,
            low + (high - low) * (bin_index + 1) / n_bins,
        )
        for ranges in scaled.ranges.values()
        for name, low, high in zip(FEATURES, ranges.minimum, ranges.maximum)
        for bin_index in range(n_bins)
    ]
    # The epsilon stops floating-point error from putting a value on a bin edge into the lower bin.
    binned_df = scaled.frame.selectExpr(UNPIVOT_FEATURES_SQL).selectExpr(
        "feature",
        f"CAST(least(floor({n_bins} * value + 1e-9), {n_bins - 1}) AS int) AS bin",
    )
    counts_df = aggregate(binned_df, ["feature", "bin"], {"n_customers": "count(*)"})
    edges_df = create_local_df(
        spark, bins, "feature string, bin int, lower_edge double, upper_edge double"
    )
    return edges_df.join(counts_df, ["feature", "bin"], "left").fillna(
        {"n_customers": 0}
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feature's mean, standard deviation and range across snapshots, to diagnose segment instability."""
    history_df, _ = feature_history(Shop(spark, data_dir))
    agg_exprs = {
        "n_filled": "count(value)",
        # Integer parts sum exactly, so a huge amount and its refund do not cause catastrophic cancellation.
        "mean_value": "try_divide(sum(rint(value)) + sum(value - rint(value)), count(value))",
        "std_value": stddev_pop_sql("value"),
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    baseline_mean = "max(if(months = 0, mean_value, NULL)) OVER (PARTITION BY feature)"
    baseline_std = "max(if(months = 0, std_value, NULL)) OVER (PARTITION BY feature)"
    stats_df = aggregate(
        history_df.selectExpr("months", UNPIVOT_FEATURES_SQL),
        ["months", "feature"],
        agg_exprs,
    )
    return stats_df.selectExpr(
        "*", f"try_divide(mean_value - {baseline_mean}, {baseline_std}) AS shift"
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate quantiles of each feature, for choosing bin edges and outlier thresholds."""
    probabilities = literal([percentile / 100 for percentile in percentiles])
    agg_exprs = {
        "n_filled": "count(value)",
        "found": f"percentile_approx(value, {probabilities}, {QUANTILE_ACCURACY})",
    }
    quantiles_df = aggregate(
        load_current_features(spark, data_dir).selectExpr(UNPIVOT_FEATURES_SQL),
        ["feature"],
        agg_exprs,
    )
    return (
        create_local_df(spark, zip(FEATURES), "feature string")
        .join(quantiles_df, "feature", "left")
        .selectExpr("*", f"posexplode({literal(percentiles)}) AS (place, percentile)")
        .selectExpr(
            "feature",
            "percentile",
            "coalesce(n_filled, 0) AS n_filled",
            "found[place] AS value",
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monthly snapshot's distinct customers, in total and with a purchase in its trailing year.

    One HyperLogLog sketch is built per period between consecutive snapshot boundaries, and each snapshot merges the
    sketches of its periods. This avoids a shuffle by customer.
    """
    orders_df = checkpoint(get_dated_orders(Shop(spark, data_dir)).drop("order_id"))
    months = range(13)
    calendar = Calendar.of(orders_df, months)
    period_starts = {calendar.cutoff(m) + 1 for m in months} | {
        latest - FREQUENCY_WINDOW for latest in calendar.latest_in.values()
    }
    period_expr = " + ".join(
        f"CAST(purchased >= {start} AS int)" for start in sorted(period_starts)
    )
    sketch_exprs = {
        "purchased": "min(purchased)",
        "n": "count(*)",
        "buyers": f"hll_sketch_agg({CUSTOMER_KEY}, {SKETCH_BITS})",
    }
    periods_df = aggregate(
        orders_df.selectExpr("*", f"{period_expr} AS period"), ["period"], sketch_exprs
    )
    count_exprs = {
        "n_orders": "sum(n)",
        "n_customers": "hll_sketch_estimate(hll_union_agg(buyers))",
        "n_active": f"hll_sketch_estimate(hll_union_agg(if(purchased >= now - {FREQUENCY_WINDOW}L, buyers, NULL)))",
    }
    dates_df = create_local_df(spark, zip(months), "months int").selectExpr(
        "months", f"{calendar.ref_date} AS ref_date"
    )
    return dates_df.join(
        aggregate(calendar.spread(periods_df), ["months"], count_exprs),
        "months",
        "left",
    ).fillna(0)


JOBS = (
    correlation_report,
    feature_histograms,
    feature_drift,
    approx_feature_quantiles,
    approx_active_customers,
)
