"""Tests for the shuffle volume of the model operators."""

import numpy as np
from segmentry.operators.cells import apply_per_cell
from segmentry.sources.storage import checkpoint
from tests.footprints import shuffled_bytes


def test_rows_already_partitioned_by_cell_are_not_reshuffled(spark):
    def add_cell_size(cell_rows, _):
        yield {"cell": cell_rows["cell"], "size": cell_rows.num_rows}

    df = spark.range(60_000).selectExpr("int(id % 4 * 8) AS cell")
    schema = "cell int, size bigint"
    partitioned_df = checkpoint(apply_per_cell(df, None, add_cell_size, schema, 16))
    with shuffled_bytes(spark) as shuffle_sizes:
        result_pdf = apply_per_cell(
            partitioned_df, None, add_cell_size, schema, 16, in_place=True
        ).toPandas()
    assert result_pdf["size"].tolist() == [15_000] * 60_000
    assert not any(shuffle_sizes)
