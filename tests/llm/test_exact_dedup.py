import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import sha2, substring

from segmentry.llm import exact_dedup, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    expected_dedup_rows,
    documents,
    make_edge_case_rows,
    collect_row_counts,
)

ROWS = [
    *make_edge_case_rows(),
    (1, "a b"),
    (2, "a \t\r\n b"),
    (None, "a\vb"),
    (3, " a b"),
    (4, "A b"),
    (5, "a b"),
    *(
        (doc_id, "a third of all rows" if doc_id % 3 == 0 else f"text {doc_id % 170}")
        for doc_id in range(900, 10, -1)
    ),
]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[normal(text)].append(doc_id)
    return expected_dedup_rows(groups.values())


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_duplicate_groups_match_reference_for_any_fan_in(spark, monkeypatch, fan_in):
    monkeypatch.setattr(exact_dedup, "ENTRIES_PER_MERGE", 50)
    actual = exact_dedup.find_exact_duplicates(documents(spark, ROWS, 11), fan_in)
    assert (
        collect_row_counts(actual, "doc_id", "keep_id", "group_size", "kept")
        == expected_groups()
    )
    expected_digests = Counter(
        (doc_id, hashlib.sha256(normal(text).encode()).hexdigest())
        for doc_id, text in ROWS
    )
    assert collect_row_counts(actual, "doc_id", "text_sha256") == expected_digests


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: sha2(substring(text, 1, 1), 256)
    )
    actual = exact_dedup.find_exact_duplicates(documents(spark, ROWS, 5), fan_in=2)
    assert (
        collect_row_counts(actual, "doc_id", "keep_id", "group_size", "kept")
        == expected_groups()
    )


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_schema(
    spark, either_join
):
    docs = documents(spark, ROWS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated, "doc_id", "row") == Counter(
        (row[0], "row") for row in expected_groups().elements() if row[3]
    )


def test_drop_duplicates_handles_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_exact_copy_groups_matches_sql_definition(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.EXACT_COPY_GROUPS_SQL))
    assert_same_rows(queries.exact_copy_groups(spark, small_dir), expected)
