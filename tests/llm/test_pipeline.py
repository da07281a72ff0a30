import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from segmentry.llm import bpe, queries
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_words,
    collect_row_counts,
    text,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, text(make_random_words(500, 30)))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_documents_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    clean_rows = [
        (doc_id, text(make_random_words(doc_id, 120))) for doc_id in range(60)
    ]
    # Synthetic, deliberately corrupted text.
    junk_rows = [
        (doc_id, "!!! ".join(make_random_words(doc_id, 120)).upper())
        for doc_id in range(100, 120)
    ]
    exact_duplicate = (200, clean_rows[0][1].replace(" ", "\n"))
    near_duplicate = (201, clean_rows[1][1] + " more")
    contaminated = (202, text(make_random_words(500, 120)))
    labels = [(doc_id, 1, 0) for doc_id, _ in clean_rows[:40]] + [
        (doc_id, 0, 0) for doc_id, _ in junk_rows[:15]
    ]
    write_tables(
        spark,
        tmp_path,
        [
            *clean_rows,
            *junk_rows,
            exact_duplicate,
            near_duplicate,
            contaminated,
            *make_edge_case_rows(),
        ],
        labels,
    )

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    tables = [
        pq.read_table(tmp_path / "documents.parquet"),
        *(pq.read_table(tmp_path / "out" / name) for name in STAGE_NAMES),
    ]
    ids = [
        {doc_id for doc_id in table["doc_id"].to_pylist() if doc_id in range(1000)}
        for table in tables
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(100, 120)),
        {200},
        {201},
        {202},
        set(),
    ]
    assert all(table.column_names == tables[0].column_names for table in tables[:-1])
    assert [
        tables[-1]["doc_id"].to_pylist().count(doc_id) for doc_id in (9006, 9007)
    ] == [1, 2]

    decoded_df = bpe.decode(
        tokens_df, bpe.Vocabulary.read(queries.RANK_FILE)
    ).selectExpr("doc_id", "string(decoded)")
    filtered_df = spark.read.parquet(f"{tmp_path}/out/{STAGE_NAMES[-2]}").selectExpr(
        "doc_id", "coalesce(text, '')"
    )
    assert collect_row_counts(decoded_df, "*") == collect_row_counts(filtered_df, "*")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda *_: pytest.fail("ran again")) for name in STAGE_NAMES],
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count()
        == tables[-1].num_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
        and tokens_df.isEmpty()
    )
