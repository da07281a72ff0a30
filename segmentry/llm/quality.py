"""Text quality scoring with ordinal regression on hashed features, trained on labelled examples.

All grades share one weight vector and differ only by ordered thresholds. The model therefore predicts a distribution
over the grades, which gives each text's expected grade and its probability of reaching a minimum grade.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from segmentry.functions.arrays import flat, to_list_array
from segmentry.functions.hashing import mix
from segmentry.llm.corpus import select_keyed_texts, text_or_empty
from segmentry.llm.ordinal import CooMatrix, fit_ordinal, sigmoid
from segmentry.llm.words import IS_NON_WHITESPACE, Words, hash_ngrams, split_batches
from segmentry.operators.aggregates import aggregate
from segmentry.sources.storage import Workspace

log = logging.getLogger(__name__)

N_FEATURES = 2**20
# Features that occur in fewer training texts than this would only overfit, so they get zero weight.
MIN_DOC_FREQUENCY = 5

_IS_LETTER = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])
_IS_SYMBOL = (
    IS_NON_WHITESPACE & ~_IS_LETTER & ~np.isin(np.arange(256), list(b"0123456789"))
)


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    text_indices = words.owners()
    ngrams = hash_ngrams(hashes, ngram_size)
    valid_starts = np.flatnonzero(
        text_indices[: len(ngrams)] == text_indices[ngram_size - 1 :]
    )
    keys = np.sort(
        text_indices[valid_starts] << 44
        | (ngrams[valid_starts] >> np.uint64(20)).astype(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=len(words.counts())
    )


def extract_text_features(texts: pa.Array) -> CooMatrix:
    """Build hashed features from each text's words, symbol sequences and style statistics, normalised by word count.

    Term frequencies pass through a saturating function, so that neither text length nor one very frequent word
    dominates, and an informative word with a frequency of a few percent carries nearly full weight.
    """
    lowered = pc.utf8_lower(texts)
    words = Words.of(lowered, _IS_LETTER)
    symbols = Words.of(lowered, _IS_SYMBOL)
    raw_tokens = Words.of(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    n_words = np.maximum(words.counts(), 1)
    feature_ids = np.concatenate([hashes, symbols.hashes()]) % np.uint64(N_FEATURES)
    keys = np.concatenate(
        [text_indices, symbols.owners()]
    ) * N_FEATURES + feature_ids.astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    rows, columns = np.divmod(keys, N_FEATURES)
    values = counts / (counts + n_words[rows] / 200)

    second_bytes = raw_tokens.data[raw_tokens.starts + 1]
    stats = np.array(
        [
            _count_repeated_ngrams(words, hashes, 2),
            _count_repeated_ngrams(words, hashes, 5),
            symbols.counts(),
            np.bincount(
                raw_tokens.owners(),
                (second_bytes >= ord("A")) & (second_bytes <= ord("Z")),
                len(texts),
            ),
            np.bincount(text_indices, words.ends - words.starts > 3, len(texts)),
            np.full(len(texts), 10),
        ]
    )
    # Encode each statistic's per-word rate as cumulative binary features in steps of 0.1. The last statistic is a
    # constant, so it flags texts of at most 100, 50, ... words.
    stat_ids, stat_rows, buckets = np.nonzero(
        (stats / n_words)[:, :, None] >= np.arange(1, 11) / 10
    )
    stat_columns = (mix(stat_ids * 10 + buckets + 1) % np.uint64(N_FEATURES)).astype(
        np.int64
    )
    return CooMatrix(
        len(texts),
        np.concatenate([rows, stat_rows]),
        np.concatenate([columns, stat_columns]),
        np.concatenate([values, np.ones(len(stat_rows))]),
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model: ascending ``grades``, the ``thresholds`` between them, and ``N_FEATURES`` weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def assess(
        self, texts: pa.Array, min_grade: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and the probability that its grade is at least ``min_grade``."""
        p_above = sigmoid(
            extract_text_features(texts).dot(self.weights)[:, None] - self.thresholds
        )
        p_at_least = np.column_stack(
            [np.ones(len(texts)), p_above, np.zeros(len(texts))]
        )
        return (
            self.grades[0] + p_above @ np.diff(self.grades),
            p_at_least[:, np.searchsorted(self.grades, min_grade)],
        )


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = extract_text_features(batch["text"])
        order = np.argsort(features.rows, kind="stable")
        counts = np.bincount(features.rows, minlength=len(batch))
        columns = features.columns[order].astype(np.int32)
        values = features.values[order].astype(np.float32)
        yield pa.record_batch(
            [
                batch["draw"],
                batch["grade"],
                to_list_array(columns, counts),
                to_list_array(values, counts),
            ],
            names=["draw", "grade", "columns", "values"],
        )


def _sample_rated_documents(
    docs: DataFrame, ratings: DataFrame, max_texts: int
) -> pa.Table:
    """Return grades and features for at most ``max_texts`` rated texts, sampled deterministically by hash."""
    valid = (
        ratings.selectExpr("bigint(doc_id) AS doc_id", "double(grade) AS grade")
        .filter("NOT isnan(grade)")
        .dropna()
    )
    grades = aggregate(valid, ["doc_id"], {"grade": "min(grade)"}).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_grades = grades.orderBy(xxhash64("doc_id")).limit(max_texts)
    with Workspace(docs.sparkSession) as workspace:
        rated = (
            select_keyed_texts(docs)
            .select("doc.doc_id", "text")
            .join(broadcast(sampled_grades), "doc_id")
        )
        texts = workspace.store(
            rated.selectExpr(
                "xxhash64(doc_id, text) AS draw", "grade", "text"
            ).distinct()
        )
        # One doc_id can map to several texts, so apply the limit again after the join.
        max_hash = (
            texts.select("draw")
            .orderBy("draw")
            .limit(max_texts)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample = texts.filter(col("draw") <= lit(max_hash))
        schema = "draw bigint, grade double, columns array<int>, values array<float>"
        return sample.mapInArrow(_featurise, schema).toArrow().sort_by("draw")


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_texts: int = 5000,
    lasso: float = 0.1,
    ridge: float = 0.02
) -> QualityModel | None:
    """Fit a model to ``ratings``, which has ``doc_id`` and a numeric ``grade`` with few levels (higher is better).

    Trains on a sample of at most ``max_texts`` rated texts. Ratings with nulls or no matching document are ignored,
    and the lowest grade is used when an id has several. Returns ``None`` if no text has a rating.
    """
    sample = _sample_rated_documents(docs, ratings, max_texts)
    if not sample.num_rows:
        log.warning("No document has a rating, so none can be judged.")
        return None
    grades, levels = np.unique(np.asarray(sample["grade"]), return_inverse=True)
    weights = np.zeros(N_FEATURES, np.float32)
    if len(grades) == 1:
        return QualityModel(grades, np.empty(0), weights)
    rows = np.repeat(
        np.arange(sample.num_rows), pc.list_value_length(sample["columns"])
    )
    columns = np.asarray(flat(sample["columns"]))
    values = np.asarray(flat(sample["values"]), np.float64)
    is_frequent = np.bincount(columns)[columns] >= MIN_DOC_FREQUENCY
    feature_ids, columns = np.unique(columns[is_frequent], return_inverse=True)
    features = CooMatrix(
        sample.num_rows, rows[is_frequent], columns, values[is_frequent]
    )
    weights[feature_ids], thresholds = fit_ordinal(
        features, levels, len(feature_ids), lasso, ridge
    )
    return QualityModel(grades, thresholds, weights)


def _predict_quality(
    docs: DataFrame, model: QualityModel | None, min_grade: float
) -> Column:
    return_type = "struct<expected_grade: double, tail_probability: double>"
    if model is None:
        return lit(None).cast(return_type)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(return_type)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.assess(batch["text"], min_grade)
            for batch in split_batches([pa.record_batch({"text": texts})])
        ]
        return pa.StructArray.from_arrays(
            np.hstack(predictions), names=["expected_grade", "tail_probability"]
        )

    return predict(text_or_empty())


def grade_documents(
    docs: DataFrame,
    model: QualityModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is the probability of reaching ``min_grade``, and ``kept`` is true if it is at least
    ``min_probability``. Null and empty texts are scored like any very short text. If ``model`` is ``None``, the grade
    and probability are null and every row is kept.
    """
    predictions = docs.select(
        col("doc_id").cast("long"),
        _predict_quality(docs, model, min_grade).alias("assessment"),
    )
    graded = predictions.select("doc_id", "assessment.*")
    return graded.withColumn(
        "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``grade_documents`` marks as kept, preserving all columns."""
    probability = _predict_quality(docs, model, min_grade)["tail_probability"]
    return docs.filter(coalesce(probability >= min_probability, lit(True)))
