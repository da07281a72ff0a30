"""Tests for CSV I/O, schema validation, table storage and order export ingestion."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from segmentry.plans import audits, loading, preparation
from segmentry.sources import csv_files, versioned
from segmentry.sources.csv_files import read_csv, write_csv
from segmentry.sources.order_exports import upsert_export_lines, initialize_order_table
from segmentry.sources.schemas import SCHEMAS, SOURCE_TABLES
from segmentry.sources.shop import SchemaMismatchError, Shop
from segmentry.sources.storage import (
    OutputFolder,
    Workspace,
    exists,
    get_app_checkpoint_dir,
)
from segmentry.sources.versioned import KeyedTable
from tests.comparing import assert_matches_definition
from tests.shops import EDGE_CASE_TEXTS, odd_shop


def test_csv_round_trips_edge_case_text(spark, tmp_path):
    rows = [
        (text, number, text) for number, text in enumerate([*EDGE_CASE_TEXTS, None])
    ] + [(None, None, None)]
    df = spark.createDataFrame(rows, "first string, number int, last string")
    csv_dir = write_csv(OutputFolder(spark, tmp_path), "texts", df)
    actual = {
        row.number: (row.first, row.last)
        for row in read_csv(spark, csv_dir, df.schema).collect()
    }
    assert actual == {number: (text or None, text or None) for text, number, _ in rows}


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,name\r\n1,"x,y"\r\n2,\r\n')
    assert read_csv(
        spark, str(tmp_path / "a.csv"), "id int, name string", "\r\n"
    ).collect() == [(1, "x,y"), (2, None)]


@pytest.mark.parametrize(
    "content",
    [
        "name,id\n1,2\n",
        "id\n1\n",
        "id,name,extra\n1,a,b\n",
        "id,name\none,a\n",
        "ID,NAME\n1,a\n",
    ],
)
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path / "a.csv"), "id int, name string").collect()


@pytest.mark.parametrize(
    ("last", "is_split"), [('say ""hi""', True), ("two\nlines", False)]
)
def test_read_csv_splits_large_file_unless_it_has_multiline_values(
    spark, tmp_path, monkeypatch, last, is_split
):
    monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "a.csv").write_text(
        "id,name\n" + "".join(f'{n},"a,b"\n' for n in range(500)) + f'500,"{last}"\n'
    )
    df = read_csv(session, str(tmp_path / "a.csv"), "id int, name string")
    assert dict(df.collect()) == dict.fromkeys(range(500), "a,b") | {
        500: last.replace('""', '"')
    }
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_workspace_removes_only_its_own_temporary_tables(spark, tmp_path):
    external_df = OutputFolder(spark, tmp_path).write("foreign", spark.range(3))
    with Workspace(spark) as workspace:
        temp_df = workspace.store(external_df)
        retained_df = workspace.keep(temp_df)
        workspace.release(external_df, retained_df)
    assert not exists(spark, temp_df.inputFiles()[0])
    assert retained_df.count() == external_df.count() == 3


def test_load_csv_sources_writes_typed_tables_and_returns_control_totals(
    spark, odd_dir, tmp_path
):
    for name in SOURCE_TABLES:
        write_csv(OutputFolder(spark, tmp_path), name, Shop(spark, odd_dir).table(name))
    totals = loading.load_csv_sources(
        spark, str(tmp_path), str(tmp_path / "loaded")
    ).collect()
    Shop(spark, str(tmp_path / "loaded")).check_schemas(SOURCE_TABLES)
    assert len(totals) == sum(len(SCHEMAS[name]) for name in SOURCE_TABLES)
    source_rows = odd_shop().rows
    for (
        table,
        column,
        n_rows,
        n_filled,
        n_distinct,
        total_chars,
        total_amount,
    ) in totals:
        dtype = SCHEMAS[table][column]
        values = [
            row[column]
            for row in source_rows[table]
            if row.get(column) not in (None, "")
        ]
        assert (n_rows, n_filled, n_distinct) == (
            len(source_rows[table]),
            len(values),
            len(set(values)),
        )
        assert total_chars == (sum(map(len, values)) if dtype == "string" else None)
        assert total_amount == (sum(values) if dtype.startswith("decimal") else None)


def test_profile_lists_empty_tables_and_does_not_count_nan(spark, odd_dir):
    shop = odd_shop()
    expected = [
        (
            table,
            column,
            position,
            dtype,
            len(shop.rows[table]),
            shop.table(table).to_pandas()[column].count(),
        )
        for table in SOURCE_TABLES
        for position, (column, dtype) in enumerate(SCHEMAS[table].items())
    ]
    assert sorted(audits.source_profile(spark, odd_dir).collect()) == sorted(expected)


def test_schema_check_reports_wrong_types_and_missing_columns(spark, tmp_path):
    spark.createDataFrame(
        [(1, "x")], "seller_id int, seller_city string"
    ).write.parquet(str(tmp_path / "sellers.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match="seller_id should be string but is int.*seller_state .* missing",
    ):
        Shop(spark, str(tmp_path)).check_schemas(["sellers"])


def test_feature_snapshots_overwrite_only_requested_partition(
    spark, small_dir, tmp_path
):
    def list_partition_files(months: int) -> set[Path]:
        return set(
            (tmp_path / "feature_snapshots" / f"months={months}").glob("*.parquet")
        )

    preparation.feature_snapshots(spark, small_dir, str(tmp_path))
    files_before = {months: list_partition_files(months) for months in (0, 3)}
    preparation.feature_snapshots(spark, small_dir, str(tmp_path), months=[3])
    assert (
        list_partition_files(0) == files_before[0]
        and list_partition_files(3)
        and not list_partition_files(3) & files_before[3]
    )


def test_export_upsert_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    shop = Shop(spark, odd_dir)
    table = KeyedTable(spark, str(tmp_path), "order_id")
    initialize_order_table(table, shop.table("shop_orders"))
    for file_suffix in "cbab":
        upsert_export_lines(
            table,
            shop.table("order_export_lines").where(
                f"file_name = 'orders_{file_suffix}.csv'"
            ),
        )
    assert_matches_definition(
        table.read().drop("source_line"), "upsert_orders", odd_dir
    )


def test_keyed_table_upsert_handles_full_snapshots_replays_and_failed_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FULL_COPY_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key")
    expected = {}
    for version in range(6):
        changes = {None: version, f"k{version % 4}": version}
        changes_df = spark.createDataFrame(
            list(changes.items()), "key string, value int"
        )
        if version == 4:
            with pytest.raises((PySparkException, Py4JJavaError)):
                table.upsert(
                    changes_df.selectExpr(
                        "key", "if(key IS NULL, raise_error('stop'), -1) AS value"
                    ),
                    version,
                )
            assert dict(table.read().collect()) == expected
        table.upsert(changes_df, version)
        table.upsert(changes_df.selectExpr("key", "-1 AS value"), version)
        expected |= changes
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    with pytest.raises(ValueError, match="lacks"):
        table.upsert(changes_df, 9)


def test_output_folder_defaults_to_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in OutputFolder(spark).root


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
