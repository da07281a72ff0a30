"""Feature scaling and conversion of scaled features to point vectors."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmentry.functions.literals import literal, map_lookup_sql
from segmentry.operators.aggregates import stddev_pop_sql, collect_statistics
from segmentry.operators.features import FEATURES, RFM_FEATURES
from segmentry.operators.points import Points
from segmentry.operators.ranking import compute_exact_quantiles
from segmentry.sources.schemas import CUSTOMER_KEY
from segmentry.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Recency, frequency and monetary value have the same total weight as all other features combined.
RFM_WEIGHT = (len(FEATURES) - len(RFM_FEATURES)) / len(RFM_FEATURES)
EQUAL_WEIGHTS = (1.0,) * len(FEATURES)
RFM_WEIGHTS = tuple(RFM_WEIGHT if name in RFM_FEATURES else 1.0 for name in FEATURES)

FEATURES_NOT_NULL_SQL = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)


@dataclass(frozen=True)
class FeatureRanges:
    """The minimum and maximum of each feature."""

    minimum: Sequence[float]
    maximum: Sequence[float]

    @property
    def divisor(self) -> list[float]:
        """The width of each range, or 1 for a constant feature so that it scales to 0."""
        return [high - low or 1.0 for low, high in zip(self.minimum, self.maximum)]


def min_max_scale(
    features: DataFrame,
    ranges: Mapping[int | None, FeatureRanges],
    by: str | None = None,
) -> DataFrame:
    """Drop rows with a null feature and map each group's ranges to [0, 1]. Out-of-range values are not clipped."""
    if not ranges:
        return features.limit(0)
    min_sql = map_lookup_sql(
        by, {key: group_ranges.minimum for key, group_ranges in ranges.items()}
    )
    width_sql = map_lookup_sql(
        by, {key: group_ranges.divisor for key, group_ranges in ranges.items()}
    )
    scaled_exprs = {
        name: f"({name} - low[{i}]) / width[{i}] AS {name}"
        for i, name in enumerate(FEATURES)
    }
    complete_df = features.filter(FEATURES_NOT_NULL_SQL).selectExpr(
        "*", f"{min_sql} AS low", f"{width_sql} AS width"
    )
    return complete_df.selectExpr(
        *(scaled_exprs.get(name, name) for name in features.columns)
    )


def weighted_vector(weights: Sequence[float]) -> str:
    """Return SQL for an array of the scaled features, each multiplied by its weight."""
    return f"array({', '.join(f'{name} * {literal(weight)}' for name, weight in zip(FEATURES, weights))})"


@dataclass(frozen=True)
class Scaled:
    """Min-max scaled features, with the ranges and row count of each non-empty group."""

    frame: DataFrame
    by: str | None
    ranges: Mapping[int | None, FeatureRanges]
    sizes: Mapping[int | None, int]

    @classmethod
    def fit(cls, features: DataFrame, by: str | None = None) -> "Scaled":
        """Drop customers with a null feature and min-max scale the rest within each ``by`` group."""
        agg_exprs = {"n_rows": "count(*)", "n_complete": "count_if(complete)"}
        for agg_name in ("min", "max"):
            agg_exprs[agg_name] = (
                f"array({', '.join(f'{agg_name}(if(complete, {name}, NULL))' for name in FEATURES)})"
            )
        ranges, sizes = {}, {}
        for key, row in collect_statistics(
            features.selectExpr("*", f"{FEATURES_NOT_NULL_SQL} AS complete"),
            by,
            agg_exprs,
        ).items():
            n_dropped = row.n_rows - row.n_complete
            group_label = f" with {by} = {key}" if by else ""
            level = logging.WARNING if n_dropped else logging.INFO
            log.log(
                level,
                "%d of %d customers%s are left out for a null feature",
                n_dropped,
                row.n_rows,
                group_label,
            )
            if row.n_complete:
                ranges[key] = FeatureRanges(row["min"], row["max"])
                sizes[key] = row.n_complete
        return cls(min_max_scale(features, ranges, by), by, ranges, sizes)

    @property
    def total(self) -> int:
        return sum(self.sizes.values())

    def weighted(self, weights: Sequence[float]) -> DataFrame:
        """Return the DataFrame with each feature multiplied by its weight."""
        weighted_exprs = {
            name: f"{name} * {literal(weight)} AS {name}"
            for name, weight in zip(FEATURES, weights)
        }
        return self.frame.selectExpr(
            *(weighted_exprs.get(name, name) for name in self.frame.columns)
        )

    def points(
        self, weights: Sequence[float] = EQUAL_WEIGHTS, keep: Sequence[str] = ()
    ) -> Points:
        """Return one point set per group, or a single set with id 0 if ungrouped."""
        vector_sql = f"{weighted_vector(weights)} AS vec"
        df = self.frame.selectExpr(
            f"{self.by or 0} AS set_id", f"{CUSTOMER_KEY} AS id", vector_sql, *keep
        )
        return Points(
            df, {key or 0: size for key, size in self.sizes.items()}, len(FEATURES)
        )

    def variants(
        self, weightings: Sequence[Sequence[float]], keep: Sequence[str] = ()
    ) -> Points:
        """Return one set of all points per weighting, using the weighting's index as the set id."""
        vectors_sql = f"posexplode(array({', '.join(map(weighted_vector, weightings))})) AS (set_id, vec)"
        df = self.frame.selectExpr(vectors_sql, f"{CUSTOMER_KEY} AS id", *keep)
        return Points(
            df,
            dict.fromkeys(range(len(weightings) if self.sizes else 0), self.total),
            len(FEATURES),
        )


def robust_scale(features: DataFrame) -> DataFrame:
    """Drop rows with a null feature, then centre on the exact median and divide by the interquartile range."""
    complete_df = checkpoint(features.filter(FEATURES_NOT_NULL_SQL))
    n_rows = complete_df.count()
    if not n_rows:
        return complete_df
    scaled_exprs = {}
    for name, (q1, median, q3) in compute_exact_quantiles(
        complete_df, FEATURES, (0.25, 0.5, 0.75), n_rows
    ).items():
        value_sql = f"({name} - {literal(median)}) / {literal(q3 - q1 or 1.0)}"
        scaled_exprs[name] = f"if(abs({value_sql}) < 1e-9, 0D, {value_sql}) AS {name}"
    return complete_df.selectExpr(
        *(scaled_exprs.get(name, name) for name in features.columns)
    )


def standard_scale(features: DataFrame) -> DataFrame:
    """Drop rows with a null feature and compute z-scores with the population stddev. Constant features become 0."""
    complete_df = features.filter(FEATURES_NOT_NULL_SQL)
    stats = collect_statistics(
        complete_df,
        None,
        {name: f"array(avg({name}), {stddev_pop_sql(name)})" for name in FEATURES},
    )[None]
    scaled_exprs = {
        name: f"coalesce(try_divide({name} - {literal(mean)}, {literal(stddev)}), 0D) AS {name}"
        for name, (mean, stddev) in stats.asDict().items()
    }
    return complete_df.selectExpr(
        *(scaled_exprs.get(name, name) for name in features.columns)
    )
