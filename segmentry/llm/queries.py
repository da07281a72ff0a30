"""Jobs that run the corpus operators on a directory of tables, using the production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and, for the jobs that need them,
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from segmentry.llm import (
    bpe,
    decontamination,
    exact_dedup,
    katz,
    near_dedup,
    quality,
    sanitisation,
    style_tree,
    suffix_dedup,
)
from segmentry.llm.corpus import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A labelled document scores one point for high quality and one for being non-toxic. Both are required.
MIN_QUALITY_GRADE = 2

# DuckDB equivalent of ``exact_copy_groups``, assuming unique ids.
EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW copies AS (PARTITION BY normal)
"""


def load_label_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine the two binary columns of ``labels`` into a grade from 0 to 2, or null if either is null."""
    return read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality + (1 - toxic) AS grade"
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing up to two word substitutions."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return near_dedup.find_near_duplicates(read_table(spark, sf_dir, "documents"))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the smallest id among its exact duplicates, after normalising whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents"),
        bpe.Vocabulary.read(RANK_FILE),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and grade all documents, marking likely high-quality, non-toxic ones as kept."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.grade_documents(
        docs,
        quality.train_quality_model(docs, load_label_grades(spark, sf_dir)),
        MIN_QUALITY_GRADE,
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that also occurs in a document with a smaller id."""
    return suffix_dedup.remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's PII matches by kind and list its spans, including revealing terms, as kind:start:end.

    ``base_sha256`` is a digest of that list excluding the term spans.
    """

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    pattern_spans_sql = "filter(spans, span -> span.kind != 'term')"
    return sanitisation.sanitise(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        *map(count_spans_sql, sanitisation.PII_PATTERNS),
        f"sha2({format_spans_sql(pattern_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql("term"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a bigram model trained on six sevenths of them. Null ids go to the training split."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = katz.score_corpus(read_table(spark, sf_dir, "documents"), ~is_held_out)
    return scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        *scores.columns[2:],
        "power(10, -score / n_tokens) AS perplexity",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return style_tree.extract_main_text(read_table(spark, sf_dir, "pages"))
