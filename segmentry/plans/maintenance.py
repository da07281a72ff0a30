"""Monitoring and retraining of the final model as the customer base changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.literals import map_lookup_sql, create_local_df
from segmentry.operators.features import FEATURES
from segmentry.operators.kmeans import fit_per_set
from segmentry.operators.scaling import Scaled
from segmentry.operators.segment_model import (
    SegmentModel,
    models_from_table,
    models_to_table,
    score_by,
)
from segmentry.operators.snapshots import feature_history
from segmentry.operators.succession import review_models
from segmentry.plans.final_model import MODEL_TABLE
from segmentry.plans.inputs import WEIGHTED_VARIANT
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.shop import Shop
from segmentry.sources.storage import OutputFolder

_DECISIONS_SCHEMA = "months int, model_months int, ari double"
_SCHEMA = """months int, segment int, model_months int, ari double, centre array<double>,
             n_points bigint, n_customers bigint"""


def maintain_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 0.8,
    months: Sequence[int] = range(13),
) -> DataFrame:
    """Score customers month by month, replacing the serving model when a retrained candidate diverges from it.

    ``months`` are offsets from one year before the latest purchase; months without customers are skipped. A candidate
    is promoted if its adjusted Rand index against the serving model is below ``threshold``, and is relabelled so that
    as many customers as possible keep their segment. Returns each month's segments under that month's serving model.

    Writes each month's candidate to ``fresh_models``, the serving history to ``serving_models`` and customer segments
    to ``monthly_assignments``. The last serving model is also saved to ``MODEL_TABLE`` for ``score_customers`` to load.
    """
    output = OutputFolder(spark, output_dir)
    history_df, _ = feature_history(Shop(spark, data_dir), months)
    scaled = Scaled.fit(history_df, by="months")
    if not scaled.total:
        return output.write("maintain_segments", create_local_df(spark, [], _SCHEMA))

    fits = fit_per_set(
        scaled.points(WEIGHTED_VARIANT.weights), WEIGHTED_VARIANT.n_segments
    )
    candidates = {
        month: SegmentModel(scaled.ranges[month], WEIGHTED_VARIANT.weights, fit.centres)
        for month, fit in fits.items()
    }
    reviews = list(review_models(history_df, candidates, threshold))
    models_df = output.write(
        "fresh_models",
        models_to_table(spark, {review.months: review.fresh for review in reviews}),
    )
    models = models_from_table(models_df)
    decisions = [(review.months, review.model_months, review.ari) for review in reviews]
    output.write(
        "serving_models",
        create_local_df(spark, decisions, _DECISIONS_SCHEMA).coalesce(1),
    )
    output.write(MODEL_TABLE, models[reviews[-1].model_months].to_table(spark))

    serving_model_expr = map_lookup_sql(
        "months", {review.months: review.model_months for review in reviews}
    )
    features_df = history_df.selectExpr(
        "months", f"{serving_model_expr} AS model_months", CUSTOMER_KEY, *FEATURES
    )
    assignments_df = output.write(
        "monthly_assignments",
        score_by(features_df, models, "model_months").drop("centre"),
    )
    segment_sizes = {
        (month, segment): n
        for month, segment, n in assignments_df.groupBy("months", "segment")
        .count()
        .collect()
    }
    rows = [
        (
            month,
            segment,
            model_months,
            ari,
            centroid,
            scaled.sizes[month],
            segment_sizes.get((month, segment), 0),
        )
        for month, model_months, ari in decisions
        for segment, centroid in enumerate(models[model_months].centres.tolist())
    ]
    return output.write(
        "maintain_segments", create_local_df(spark, rows, _SCHEMA).coalesce(1)
    )


JOBS = (maintain_segments,)
