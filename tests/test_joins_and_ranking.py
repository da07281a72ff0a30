"""Tests for the operators that avoid single-task bottlenecks from skewed keys and global sorts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc
from segmentry.operators.ranking import compute_exact_quantiles, with_position


def make_skewed_join_inputs(spark):
    key_expr = "CASE WHEN id < 1500 THEN 0 WHEN id < 1600 THEN 1 WHEN id < 2000 THEN NULL ELSE id END AS key"
    skewed_df = spark.range(2400).selectExpr(
        key_expr, "if(id BETWEEN 1500 AND 1599, 0, id) AS payload"
    )
    lookup_rows = [
        (0, "a"),
        (1, "b"),
        (1, "c"),
        (None, "null"),
        (2001, "d"),
        (-5, "unmatched"),
    ]
    return skewed_df, spark.createDataFrame(lookup_rows, "key long, partner string")


def test_positions_are_consecutive_in_groups_that_span_partitions(
    spark, plain_shuffles
):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 10 = 0, 'small', 'large') AS part",
        "least(hash(id) % 50, 0) AS value",
    )
    result_pdf = with_position(df, [desc("value"), "id"], by=["part"]).toPandas()
    expected = (
        result_pdf.sort_values(["value", "id"], ascending=[False, True])
        .groupby("part")
        .cumcount()
    )
    assert result_pdf.position.tolist() == expected.sort_index().tolist()


@pytest.mark.parametrize("n", [1, 2, 7, 40_002])
def test_quantiles_are_exact(spark, n):
    rng = np.random.default_rng(n)
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(size=n),
            "lumpy": rng.integers(3, size=n) * rng.integers(9, size=n) / 2,
        }
    )
    probabilities = (0, 0.25, 0.5, 0.99, 1)
    actual = compute_exact_quantiles(
        spark.createDataFrame(pdf).repartition(5), list(pdf), probabilities, n
    )
    for column in pdf:
        np.testing.assert_allclose(
            actual[column], np.quantile(pdf[column], probabilities), rtol=1e-12
        )
