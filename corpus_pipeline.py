"""Pipeline from raw documents to training tokens: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage reads the full output of the previous stage and writes Parquet. All but the last preserve the document
schema. Nulls, duplicate rows, extra columns and empty tables are handled as described in ``segmentry.llm``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from segmentry.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from segmentry.llm.corpus import read_table
from segmentry.llm.queries import RANK_FILE, MIN_QUALITY_GRADE, load_label_grades
from segmentry.session import build_session
from segmentry.sources.storage import OutputFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a model trained on the labelled ``docs``. Keep all if unlabelled."""
    return quality.drop_low_quality(
        docs,
        quality.train_quality_model(docs, load_label_grades(spark, sf_dir)),
        MIN_QUALITY_GRADE,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id. Null equals empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words form a single cluster."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, even an edited one. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and decoded-text hash. Null and empty texts have no tokens."""
    encoded = bpe.encode(docs, bpe.Vocabulary.read(RANK_FILE), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_overlaps),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokens.

    Each stage's output is written under its name in ``output_dir``, which defaults to a new shared folder. An
    interrupted run resumes after its last completed stage, so use a new folder for new input.
    """
    folder = OutputFolder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and folder.holds(name)
        docs = (
            folder.read(name)
            if resuming
            else folder.write(name, stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
