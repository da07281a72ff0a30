"""Customer feature jobs: individual feature groups and the combined tables with all eleven features."""

from collections.abc import Collection, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from segmentry.functions import scores
from segmentry.functions.times import (
    SECONDS_PER_MONTH,
    SECONDS_PER_YEAR,
    datetime_to_epoch_seconds,
)
from segmentry.operators import features
from segmentry.operators.aggregates import aggregate
from segmentry.operators.merge import MERGED_COLUMNS, build_merged_table
from segmentry.operators.order_facts import (
    ALL_MEASURES,
    PAYMENT_MEASURES,
    PRODUCT_MEASURES,
    REVIEW_MEASURES,
    MAX_PRICE_COLUMN,
    build_dated_order_facts,
    get_dated_orders,
    build_order_facts_from_merged,
    get_latest_purchase_time,
    build_order_facts,
    get_customer_orders,
    pad_with_all_customers,
)
from segmentry.operators.running_totals import RunningTotals
from segmentry.plans.inputs import (
    FeatureOptions,
    load_current_features,
    write_feature_table,
    build_customer_totals,
)
from segmentry.session import run_concurrently
from segmentry.sources.csv_files import read_csv
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder, checkpoint, materialize_to_parquet
from segmentry.sources.versioned import AppendTable

# If no customer has a purchase timestamp, recency defaults to 0. Assign the lowest score so nobody counts as recent.
_RECENCY_SCORE_SQL = (
    f"if(longest_idle IS NULL, 1, {scores.recency_score(features.RECENCY_SQL)})"
)


def _alias_expressions(expressions: Mapping[str, str]) -> Iterator[str]:
    return (f"{sql} AS {name}" for name, sql in expressions.items())


def _build_all_customer_facts(
    shop: Shop, measures: Collection[str] = ALL_MEASURES
) -> DataFrame:
    """Build order facts for all customers, including those with no orders or no purchase timestamp."""
    return pad_with_all_customers(
        shop, build_order_facts(shop, get_customer_orders(shop), measures)
    )


def _build_time_independent_totals(
    spark: SparkSession, data_dir: str, measures: Collection[str]
) -> DataFrame:
    """Aggregate totals per known customer, with or without orders, for features that need no reference time."""
    facts_df = _build_all_customer_facts(Shop(spark, data_dir), measures).filter(
        f"{CUSTOMER_KEY} IS NOT NULL"
    )
    return aggregate(
        facts_df,
        [CUSTOMER_KEY],
        {"n_orders": "count(ordered)", **features.build_measure_aggregates(facts_df)},
    )


def _build_rfm_totals(
    spark: SparkSession, data_dir: str, measures: Collection[str]
) -> DataFrame:
    totals_df = features.with_global_stats(
        build_customer_totals(
            _build_all_customer_facts(Shop(spark, data_dir), measures)
        )
    )
    return totals_df.selectExpr(
        "*",
        f"{features.RECENCY_SQL} AS recency",
        f"{features.MONETARY_FORMS['max']} AS monetary_max",
    )


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's months since last purchase, past-year order count, and max and mean monetary value."""
    return _build_rfm_totals(
        spark, data_dir, [MAX_PRICE_COLUMN, "price_cents"]
    ).selectExpr(
        CUSTOMER_KEY,
        "recency",
        "frequency",
        "monetary_max",
        f"{features.MONETARY_FORMS['mean']} AS monetary_mean",
    )


def compute_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and maximum price, along with their scores."""
    return _build_rfm_totals(spark, data_dir, [MAX_PRICE_COLUMN]).selectExpr(
        CUSTOMER_KEY,
        "recency",
        "frequency",
        "monetary_max",
        f"{_RECENCY_SCORE_SQL} AS recency_score",
        f"{scores.frequency_score('frequency')} AS frequency_score",
        f"{scores.monetary_score('monetary_max')} AS monetary_score",
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, and sum the three scores."""
    score_columns = ("recency_score", "frequency_score", "monetary_score")
    return compute_rfm_scores(spark, data_dir).selectExpr(
        CUSTOMER_KEY, *score_columns, f"{' + '.join(score_columns)} AS total_score"
    )


def products_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean basket size and its bin, which separates wholesale from retail buyers."""
    return (
        _build_time_independent_totals(spark, data_dir, ["n_products"])
        .selectExpr(CUSTOMER_KEY, f"{features.BASKET_SIZE_SQL} AS order_n_products")
        .selectExpr(
            "*",
            f"{scores.bucketize_sql('order_n_products', scores.BASKET_EDGES)} AS basket_bin",
        )
    )


def typical_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean product price, description length and freight value, along with their bins."""
    bin_exprs = {
        "price_bin": scores.bucketize_sql("price", scores.AMOUNT_EDGES),
        "description_bin": scores.bucketize_sql(
            "product_description_length", scores.DESCRIPTION_EDGES
        ),
        "freight_bin": scores.bucketize_sql("freight_value", scores.FREIGHT_EDGES),
    }
    totals_df = features.with_global_stats(
        checkpoint(_build_time_independent_totals(spark, data_dir, PRODUCT_MEASURES))
    )
    return totals_df.selectExpr(
        CUSTOMER_KEY, *_alias_expressions(features.MEAN_PRODUCT_FEATURES)
    ).selectExpr("*", *_alias_expressions(bin_exprs))


def review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's review behavior by response time, reviews per order and rating."""
    totals_df = features.with_global_stats(
        checkpoint(_build_time_independent_totals(spark, data_dir, REVIEW_MEASURES))
    )
    int_score_exprs = {
        name: f"CAST({sql} AS int)"
        for name, sql in {
            **features.REVIEW_SCORES,
            "review": features.REVIEW_SQL,
        }.items()
    }
    return totals_df.selectExpr(
        CUSTOMER_KEY,
        f"{features.MEAN_DELAY_SQL} AS mean_delay_days",
        *_alias_expressions(int_score_exprs),
    )


def payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each customer's spend paid by credit card, bank slip and other payment methods."""
    return _build_time_independent_totals(spark, data_dir, PAYMENT_MEASURES).selectExpr(
        CUSTOMER_KEY, *_alias_expressions(features.PAYMENT_SHARES)
    )


def wrangle_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged orders table and a table of all customers with RFM scores, and return the latter."""
    shop = Shop(spark, data_dir)
    output = OutputFolder(spark, output_dir)

    def write_customers() -> DataFrame:
        totals_df = build_customer_totals(_build_all_customer_facts(shop))
        features_df = features.derive_features(
            totals_df, monetary="max", keep=(f"{_RECENCY_SCORE_SQL} AS recency_score",)
        )
        scored_df = features.score_rfm(features_df).withColumn(
            "recency", features_df.recency_score.cast("double")
        )
        return output.write("customers", scored_df.drop("recency_score"))

    return run_concurrently(
        spark,
        write_customers,
        lambda: output.write("merged_orders", build_merged_table(shop)),
    )[0]


def customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ref_date: datetime | None = None,
    monetary: str = "mean",
    scored: bool = False,
    binned: bool = False,
) -> DataFrame:
    """Write the eleven features used by all segmentation jobs, for customers with a timestamped purchase.

    If ``ref_date`` is set, later purchases are excluded. ``monetary`` is 'mean' for the mean order value or
    'max' for the maximum price. ``scored`` converts recency, frequency and monetary value to scores, and
    ``binned`` bucketizes basket size and the three product features.
    """
    facts_df = build_dated_order_facts(Shop(spark, data_dir))
    if ref_date is not None:
        facts_df = facts_df.filter(
            f"purchased <= {datetime_to_epoch_seconds(ref_date)}"
        )
    features_df = features.derive_features(build_customer_totals(facts_df), monetary)
    features_df = features.score_rfm(features_df) if scored else features_df
    features_df = features.bin_products(features_df) if binned else features_df
    return write_feature_table(
        OutputFolder(spark, output_dir),
        features_df,
        FeatureOptions(monetary, scored, binned),
    )


def features_from_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer features from the ``merged_orders.csv`` export, for teams without the source tables."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MERGED_COLUMNS.items()
    )
    facts_df = build_order_facts_from_merged(
        read_csv(spark, f"{data_dir}/merged_orders.csv", schema)
    )
    return write_feature_table(
        OutputFolder(spark, output_dir),
        features.derive_features(build_customer_totals(facts_df)),
    )


def features_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    ref_date: datetime | None = None,
    months_back: int = 0,
) -> DataFrame:
    """Compute point-in-time features as of ``months_back`` months before ``ref_date`` (default: the latest purchase).

    Monetary value is the maximum price. The reference time is the latest purchase up to the cutoff, not the cutoff.
    """
    facts_df = checkpoint(build_dated_order_facts(Shop(spark, data_dir)))
    cutoff = (
        get_latest_purchase_time(facts_df)
        if ref_date is None
        else datetime_to_epoch_seconds(ref_date)
    ) - months_back * SECONDS_PER_MONTH
    filtered_df = facts_df.filter(f"purchased <= {cutoff}")
    return features.derive_features(
        checkpoint(
            features.aggregate_customer_totals(
                filtered_df, get_latest_purchase_time(filtered_df)
            )
        ),
        monetary="max",
    )


def features_a_year_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features as of twelve months before the latest purchase."""
    return features_as_of(
        spark, data_dir, months_back=SECONDS_PER_YEAR // SECONDS_PER_MONTH
    )


def customer_features_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features with scores and bins instead of raw values, to reduce the effect of outliers."""
    return features.bin_products(
        features.score_rfm(load_current_features(spark, data_dir))
    )


def refresh_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feature table with all unprocessed orders, including late-arriving ones.

    An empty output directory is first initialized as of one month before the latest purchase. Only new orders are
    added to the running totals, with the items, payments and reviews available at that point. Features are recomputed
    for every customer, because time-based features also change for inactive customers. Each refresh writes a new table
    version, so the previous one stays readable throughout.
    """
    shop = Shop(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    applied_orders_table, feature_table = (
        AppendTable(spark, output.path(name))
        for name in ("feature_orders", "feature_versions")
    )
    running_totals = RunningTotals(output, "feature")
    dated_orders_df = get_dated_orders(shop)

    def write_version(version: int, orders_df: DataFrame) -> None:
        # Record the batch's orders first, so that an interrupted refresh resumes with the same orders.
        applied_orders_table.write(orders_df, version)
        orders_df = applied_orders_table.read_version(version)
        new_orders_df = shop.table("shop_orders").join(
            orders_df, "order_id", "left_semi"
        )
        running_totals.add(
            build_order_facts(
                shop.limited_to(new_orders_df) if version else shop, orders_df
            ),
            version,
        )
        new_order_counts_df = aggregate(
            orders_df.selectExpr(f"{CUSTOMER_KEY} AS buyer"),
            ["buyer"],
            {"n_added": "count(*)"},
        )
        totals_df = running_totals.table.read().join(
            new_order_counts_df, expr(f"{CUSTOMER_KEY} <=> buyer"), "left"
        )
        change_type_sql = """CASE WHEN n_added IS NULL THEN 'idle'
                         WHEN n_added = n_orders THEN 'new'
                         ELSE 'bought_again' END AS change"""
        feature_table.write(
            features.derive_features(totals_df, keep=(change_type_sql,)), version
        )

    if not feature_table.versions():
        write_version(
            0,
            dated_orders_df.filter(
                f"purchased <= {get_latest_purchase_time(dated_orders_df) - SECONDS_PER_MONTH}"
            ),
        )
    while True:
        version = feature_table.next_version()
        was_interrupted = version in applied_orders_table.versions()
        pending_df = materialize_to_parquet(
            dated_orders_df.exceptAll(applied_orders_table.read(before=version))
        )
        if not pending_df.isEmpty() or was_interrupted:
            write_version(version, pending_df)
        if not was_interrupted:
            return feature_table.read_version(feature_table.versions()[-1])


JOBS = (
    rfm_values,
    rfm_scores,
    products_per_order,
    typical_product,
    review_scores,
    payment_shares,
    wrangle_customers,
    customer_features,
    features_from_handover,
    features_as_of,
    features_a_year_ago,
    customer_features_binned,
    refresh_customer_features,
)
