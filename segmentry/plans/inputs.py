"""Shared job inputs, and the two feature space variants that the study compares."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import literal, stack
from segmentry.operators.features import (
    FEATURES,
    aggregate_customer_totals,
    derive_features,
)
from segmentry.operators.order_facts import (
    build_dated_order_facts,
    get_dated_orders,
    get_latest_purchase_time,
)
from segmentry.operators.points import Points
from segmentry.operators.scaling import EQUAL_WEIGHTS, RFM_WEIGHTS, Scaled
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder, checkpoint, exists


@dataclass(frozen=True)
class ModelVariant:
    """A weighting of the scaled features, with the hyperparameters chosen for it."""

    name: str
    weights: Sequence[float]
    n_segments: int
    radius: float
    perplexity: float


PLAIN_VARIANT = ModelVariant(
    "plain", EQUAL_WEIGHTS, n_segments=3, radius=0.15, perplexity=50
)
WEIGHTED_VARIANT = ModelVariant(
    "weighted", RFM_WEIGHTS, n_segments=5, radius=0.3, perplexity=100
)
VARIANTS = (PLAIN_VARIANT, WEIGHTED_VARIANT)
VARIANT_NAME_SQL = (
    f"{literal([variant.name for variant in VARIANTS])}[set_id] AS variant"
)

# The usual rule of thumb for DBSCAN's minPts: twice the number of features.
MIN_POINTS = 2 * len(FEATURES)
# Neighbours per customer in the k-NN graph, for dendrograms and for flat Ward clustering.
TREE_NEIGHBOURS = 20
WARD_NEIGHBOURS = 30

FEATURE_TABLE = "customer_features"
# Unpivots the feature columns into (``feature``, ``value``) rows.
UNPIVOT_FEATURES_SQL = stack(
    ((literal(name), name) for name in FEATURES), "feature, value"
)


@dataclass(frozen=True)
class FeatureOptions:
    """Options used to build a feature table. Model fitting and scoring require the defaults."""

    monetary: str = "mean"
    scored: bool = False
    binned: bool = False


def write_feature_table(
    output: OutputFolder,
    features_df: DataFrame,
    options: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Write a feature table, storing its options in the metadata of the key column."""
    return output.write(
        FEATURE_TABLE, features_df.withMetadata(CUSTOMER_KEY, asdict(options))
    )


def build_customer_totals(facts_df: DataFrame) -> DataFrame:
    """Aggregate order facts into checkpointed customer totals, using the latest purchase as the reference time."""
    facts_df = checkpoint(facts_df)
    return checkpoint(
        aggregate_customer_totals(facts_df, get_latest_purchase_time(facts_df))
    )


def load_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load features for all customers with a dated purchase, using mean spend per order as the monetary value.

    Instead of the source tables, ``data_dir`` may contain a feature table written by an earlier job. Raises
    ``ValueError`` if that table was not built with the default ``FeatureOptions``.
    """
    shop = Shop(spark, data_dir)
    folder = OutputFolder(spark, data_dir)
    if folder.holds(FEATURE_TABLE) and not exists(spark, shop.path("shop_orders")):
        features_df = folder.read(FEATURE_TABLE)
        if (options := features_df.schema[CUSTOMER_KEY].metadata) != asdict(
            FeatureOptions()
        ):
            raise ValueError(
                f"{folder.path(FEATURE_TABLE)} has the options {options}, but {FeatureOptions()} is needed."
            )
        return features_df
    return derive_features(
        checkpoint(
            aggregate_customer_totals(
                build_dated_order_facts(shop),
                get_latest_purchase_time(get_dated_orders(shop)),
            )
        )
    )


def load_scaled_features(spark: SparkSession, data_dir: str) -> Scaled:
    return Scaled.fit(load_current_features(spark, data_dir))


def load_customer_points(
    spark: SparkSession, data_dir: str, variant: ModelVariant = PLAIN_VARIANT
) -> Points:
    """Load the scaled customer features as a single point set, weighted according to ``variant``."""
    return load_scaled_features(spark, data_dir).points(variant.weights)


def build_variant_points(scaled: Scaled, extra_columns: Sequence[str] = ()) -> Points:
    """Build one customer point set per variant, using its index in ``VARIANTS`` as the set id."""
    return scaled.variants([variant.weights for variant in VARIANTS], extra_columns)
