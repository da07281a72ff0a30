"""Selection of the serving model from a series of monthly models, keeping segment labels stable.

Each decision depends on the previous one, but all can be derived from small contingency tables that count a month's
customers by segment under that month's model and under an earlier one. A single pass builds these for all months.
"""

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmentry.functions.arrays import iter_group_indices
from segmentry.functions.literals import is_in_sql
from segmentry.operators.features import FEATURES
from segmentry.operators.scaling import FEATURES_NOT_NULL_SQL
from segmentry.operators.segment_model import SegmentModel


class ModelReview(NamedTuple):
    """A month's candidate model (``fresh``), its ARI against the serving model, and the month of the model serving next."""

    months: int
    model_months: int
    ari: float
    fresh: SegmentModel


def _count_pairs(counts: Iterable[int]) -> int:
    return sum(math.comb(count, 2) for count in counts)


def adjusted_rand_index_from_counts(contingency: Counter) -> float:
    """Compute the adjusted Rand index (ARI) from a contingency table of point counts by label pair."""
    row_totals, column_totals = Counter(), Counter()
    for (a, b), count in contingency.items():
        row_totals[a] += count
        column_totals[b] += count
    pairs_a = _count_pairs(row_totals.values())
    pairs_b = _count_pairs(column_totals.values())
    total_pairs = _count_pairs([contingency.total()])
    denominator = (pairs_a + pairs_b) * total_pairs - 2 * pairs_a * pairs_b
    return (
        2
        * (_count_pairs(contingency.values()) * total_pairs - pairs_a * pairs_b)
        / denominator
        if denominator
        else 1.0
    )


def match_segment_labels(contingency: Counter, n_segments: int) -> Sequence[int]:
    """Return the label for each new segment that maximises the number of points keeping their label.

    ``contingency`` holds counts by (old, new) label. Every permutation is tried, so ``n_segments`` must be small.
    """
    permutations = itertools.permutations(range(n_segments))
    return max(
        permutations,
        key=lambda labels: sum(
            contingency[label, segment] for segment, label in enumerate(labels)
        ),
    )


def _build_contingency_tables(
    history: DataFrame, models: Mapping[int, SegmentModel]
) -> dict[tuple[int, int], list[tuple]]:
    """Map each (month, earlier month) to rows of (earlier model's nearest centres, current model's segment, count).

    All equidistant centres are listed, because relabelling a model changes how ties are broken.
    """
    centre_indices = range(max(len(model.centres) for model in models.values()))
    group_keys = ["months", "model_months", "segment", "nearest"]

    def count_month(months: int, features: np.ndarray) -> Iterator[np.ndarray]:
        segments = models[months].squared_distances(features).argmin(axis=0)
        for earlier_month in (other for other in models if other < months):
            squared_distances = models[earlier_month].squared_distances(features)
            nearest_bitmask = (1 << np.arange(len(squared_distances))) @ (
                squared_distances == squared_distances.min(axis=0)
            )
            codes, counts = np.unique(
                nearest_bitmask * len(centre_indices) + segments, return_counts=True
            )
            yield np.array(
                np.broadcast_arrays(
                    months,
                    earlier_month,
                    codes % len(centre_indices),
                    codes // len(centre_indices),
                    counts,
                )
            )

    def count_batches(batches):
        for batch in batches:
            features = np.array([np.asarray(batch[name]) for name in FEATURES])
            by_month = iter_group_indices(np.asarray(batch["months"]))
            if chunks := [
                chunk
                for months, indices in by_month
                for chunk in count_month(months, features.take(indices, 1))
            ]:
                yield pa.record_batch(
                    list(np.hstack(chunks)), names=[*group_keys, "count"]
                )

    complete_df = (
        history.filter(FEATURES_NOT_NULL_SQL)
        .filter(is_in_sql("months", models))
        .select("months", *FEATURES)
    )
    partial_counts = complete_df.mapInArrow(
        count_batches, ", ".join(f"{name} bigint" for name in (*group_keys, "count"))
    )
    tables = defaultdict(list)
    for months, model_months, segment, nearest_bitmask, count in (
        partial_counts.groupBy(*group_keys).sum("count").collect()
    ):
        tables[months, model_months].append(
            ([i for i in centre_indices if nearest_bitmask >> i & 1], segment, count)
        )
    return tables


def review_models(
    history: DataFrame, models: Mapping[int, SegmentModel], threshold: float
) -> Iterator[ModelReview]:
    """Evaluate the candidate ``models`` in month order, given each month's unscaled features in ``history``.

    The first model is always promoted to serving. A later one is relabelled and promoted if its ARI against the
    serving model is below ``threshold``.
    """
    tables, (serving_month, *later_months) = _build_contingency_tables(
        history, models
    ), sorted(models)
    labels = range(len(models[serving_month].centres))
    yield ModelReview(serving_month, serving_month, 1.0, models[serving_month])
    for months in later_months:
        contingency, candidate = Counter(), models[months]
        for nearest_centres, segment, count in tables[months, serving_month]:
            contingency[min(labels[i] for i in nearest_centres), segment] += count
        ari = adjusted_rand_index_from_counts(contingency)
        if ari < threshold:
            serving_month, labels = months, match_segment_labels(
                contingency, len(candidate.centres)
            )
            candidate = candidate.renumbered(labels)
        yield ModelReview(months, serving_month, ari, candidate)
