"""Document keys and helpers for applying keep/drop decisions to the source table."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import fits_broadcast
from segmentry.sources.storage import Workspace


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a composite key that identifies a document even if ids are null or reused.

    Keys sort by id with nulls last. Duplicate rows (same id and text) share a key.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``document_key`` as ``doc`` and its ``text``, with null text replaced by an empty string."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def _rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = f"doc_{uuid.uuid4().hex}"
    keys_df = keys.select(col("doc").alias(key_col))
    return docs.join(
        broadcast(keys_df) if fits_broadcast(keys) else keys_df,
        document_key() == col(key_col),
        how,
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``doc`` column of the materialized table ``keys``."""
    return _rows(docs, keys, "left_anti")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using one ``(doc, kept)`` decision per input row.

    At most one of a document's duplicate rows may be marked as kept. If the duplicates differ in other columns, the
    row whose JSON representation sorts first is retained.
    """
    outcomes = aggregate(
        decisions, ["doc"], {"one_stays": "bool_or(kept)", "all_stay": "bool_and(kept)"}
    )
    affected_keys = Workspace(docs.sparkSession).keep(outcomes.filter("NOT all_stay"))
    duplicate_keys = affected_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return exclude_documents(docs, affected_keys)
    row = struct("*")
    duplicates = _rows(docs, duplicate_keys, "left_semi").select(
        document_key().alias("doc"), row.alias("row")
    )
    deduplicated = aggregate(duplicates, ["doc"], {"row": "min_by(row, to_json(row))"})
    return exclude_documents(docs, affected_keys).union(deduplicated.select("row.*"))
