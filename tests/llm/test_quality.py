import numpy as np
import pytest

from segmentry.llm import queries
from segmentry.llm.corpus import read_table
from segmentry.llm.ordinal import CooMatrix, fit_ordinal, negative_log_likelihood
from segmentry.llm.quality import drop_low_quality, grade_documents, train_quality_model
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_words,
    collect_row_counts,
    text,
)


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, grade int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = rng.normal(size=11)
    levels = np.arange(8) % 4
    loss, *gradients = negative_log_likelihood(params[:8], params[8:], levels)
    numerical_gradients = [
        (negative_log_likelihood(*np.split(params + step, [8]), levels)[0] - loss)
        / 1e-7
        for step in 1e-7 * np.eye(11)
    ]
    np.testing.assert_allclose(
        np.concatenate(gradients), numerical_gradients, atol=1e-4
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0]
    thresholds = [0, 1.5, 4]
    values = rng.normal(1, 1, (20_000, 3))
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = CooMatrix(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    np.testing.assert_allclose(
        fit_ordinal(features, levels, 3, lasso=0.1, ridge=0.01),
        [weights, thresholds],
        atol=0.1,
    )


def test_model_keeps_clean_and_drops_low_quality_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, queries.load_label_grades(spark, medium_dir).where("doc_id % 4 > 0")
    )
    graded_pdf = (
        grade_documents(docs_df, model, queries.MIN_QUALITY_GRADE)
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    assert graded_pdf.query("quality == 1 and toxic == 0").kept.mean() >= 0.95
    assert graded_pdf.query("quality == 0").kept.mean() <= 0.1
    assert (
        graded_pdf.groupby(graded_pdf.quality - graded_pdf.toxic)
        .expected_grade.mean()
        .is_monotonic_increasing
    )


def test_model_handles_ordinal_ratings_and_edge_case_rows(spark):
    marker_words = {1: ["awful"] * 3, 3: [], 7: ["splendid"] * 3}
    grades = {doc_id: [1, 3, 7][doc_id % 3] for doc_id in range(300)}
    rows = [
        (doc_id, text(make_random_words(doc_id, 60), marker_words[grade]))
        for doc_id, grade in grades.items()
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    ratings_df = make_ratings_df(
        spark, [*list(grades.items())[:240], (0, 7), (1, None), (None, 1), (777_777, 5)]
    )
    model = train_quality_model(docs_df, ratings_df, max_texts=200)
    assert (
        model.grades.tolist() == [1, 3, 7] and model.thresholds[0] < model.thresholds[1]
    )
    assert np.array_equal(
        model.weights,
        train_quality_model(docs_df.repartition(5), ratings_df, max_texts=200).weights,
    )

    graded_df = grade_documents(docs_df, model, min_grade=2)
    graded_rows = graded_df.collect()
    assert len(graded_rows) == len(rows) and all(
        0 <= row.tail_probability <= 1 <= row.expected_grade <= 7 for row in graded_rows
    )
    for row in graded_rows:
        if row.doc_id in range(240, 300):
            assert row.expected_grade == pytest.approx(grades[row.doc_id], abs=0.5)
            assert row.kept == (grades[row.doc_id] >= 2)
    filtered_df = drop_low_quality(docs_df, model, min_grade=2)
    assert filtered_df.dtypes == docs_df.dtypes and collect_row_counts(
        filtered_df, "doc_id"
    ) == collect_row_counts(graded_df.where("kept"), "doc_id")


def test_unrated_model_keeps_all_documents_and_single_grade_model_predicts_constant(
    spark,
):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    unrated_model = train_quality_model(docs_df, make_ratings_df(spark, []))
    assert sorted(grade_documents(docs_df, unrated_model, 1).collect()) == [
        (1, None, None, True),
        (2, None, None, True),
    ]
    single_grade_model = train_quality_model(docs_df, make_ratings_df(spark, [(1, 2)]))
    assert sorted(grade_documents(docs_df, single_grade_model, 2).collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, True),
    ]
    assert drop_low_quality(documents(spark, []), single_grade_model, 2).isEmpty()
