"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "doc row kept node size start stop words score grade kind term label layout host keep_id features".split()


def make_random_words(seed: int, n_words: int, n_distinct: int = 5000) -> list[str]:
    """Generate random alphabetic words. Different seeds share no sequence longer than a few words."""
    rng = random.Random(seed)
    return [
        "".join("aeioubdgkt"[int(digit)] for digit in str(rng.randrange(n_distinct)))
        for _ in range(n_words)
    ]


def text(*parts: Sequence[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and duplicate ids, and exact duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, None),
        (None, text(make_random_words(9004, 70))),
        (None, text(make_random_words(9005, 70))),
        (9006, text(make_random_words(9006, 70))),
        (9006, text(make_random_words(9006, 70))),
        (9007, text(make_random_words(9007, 70))),
        (9007, text(make_random_words(9008, 70))),
        (-(2**63), "Grüße 😀 世界 nul\x00here"),
        (2**63 - 1, text(make_random_words(9009, 30_000))),
        (9010, "x" * 50_000),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in CLASHING_COLUMNS]
    return df.select(
        "*", *extra_columns, create_map(lit("a"), lit(1)).alias("odd.name")
    )


def documents(
    spark, rows: Iterable[tuple[int | None, str | None]], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, with a null source and extra clashing columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": body} for doc_id, body in rows], schema
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(n_partitions))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a Counter of row tuples, for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns).collect()))


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def expected_dedup_rows(groups: Iterable[Sequence[int | None]]) -> Counter:
    """Return the expected ``(doc_id, keep_id, group_size, kept)`` rows, given the ids in each duplicate group."""
    return Counter(
        (doc_id, smallest_id(ids), len(ids), index == ids.index(smallest_id(ids)))
        for ids in groups
        for index, doc_id in enumerate(ids)
    )
