"""Tokenisation of a corpus into blocks of token ids for n-gram counting and scoring.

Each text is split on ASCII whitespace, with A to Z lowercased and one end token appended. Words are identified by
64-bit hashes. The vocabulary is a regular sharded table and is never broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from segmentry.functions.arrays import explode_indices
from segmentry.functions.literals import create_local_df
from segmentry.llm.corpus import text_or_empty
from segmentry.llm.packed import (
    Columns,
    ShardedTable,
    ShardedAggregator,
    pack_partition,
    map_packed_partitions,
    join_sharded_tables,
    pack_columns,
)
from segmentry.llm.words import Words, split_batches
from segmentry.operators.joins import lookup_join
from segmentry.sources.storage import Workspace

BYTES_PER_BLOCK = 6 * 2**20
TOKENS_PER_SHARD = 1_500_000

# Reserved token ids for out-of-vocabulary words and for the padding before a text's first word.
UNKNOWN, START = 0, 1
# The end token uses the hash of the empty word.
_END_TOKEN_HASH = 0


@dataclass(frozen=True)
class TokenBlock:
    """The concatenated tokens of complete documents, with each one's id, non-null id flag, training flag and length."""

    doc_ids: np.ndarray
    is_named: np.ndarray
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def training_tokens(self) -> np.ndarray:
        return np.repeat(self.trains > 0, self.lengths)

    def grams(self, order: int) -> Columns:
        """Return the n-gram ending at each token, as one column per word in text order."""
        positions = explode_indices(self.lengths)[1]
        return [
            np.where(positions >= lag, np.roll(self.tokens, lag), START)
            for lag in reversed(range(order))
        ]

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, np.cumsum(self.lengths) - self.lengths)


@dataclass(frozen=True)
class TokenisedCorpus:
    """Materialised partitions with the columns of a ``TokenBlock``, and the vocabulary mapping word hashes to ids."""

    parts: DataFrame
    n_parts: int
    vocabulary: ShardedTable


def _rank_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Rank words by descending count, so that frequent words get small ids, which compress best."""
    return np.argsort(np.argsort(-counts, kind="stable"))


def _build_hashed_blocks(docs: DataFrame, trains: Column) -> DataFrame:
    """Build dictionary-encoded blocks, whose tokens are indices into the word hashes in their last column."""
    max_bytes = BYTES_PER_BLOCK

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=max_bytes, max_rows=100_000):
            words = Words.of(pc.ascii_lower(batch["text"]))
            encoded = pa.array(
                np.insert(
                    words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN_HASH
                )
            ).dictionary_encode()
            ranks = _rank_by_frequency(np.bincount(encoded.indices))
            doc_metadata = [
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
                batch["trains"],
                words.counts() + 1,
            ]
            columns = [
                *doc_metadata,
                ranks[encoded.indices],
                np.asarray(encoded.dictionary)[np.argsort(ranks)],
            ]
            payload = pack_columns(
                [np.asarray(column).astype(np.int64, copy=False) for column in columns]
            )
            yield pa.record_batch({"n_tokens": [len(encoded)], "payload": [payload]})

    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(trains, lit(False)).alias("trains"),
        text_or_empty().alias("text"),
    )
    blocks = texts.mapInArrow(tokenise, "n_tokens bigint, payload binary")
    return blocks.selectExpr(
        "*", "spark_partition_id() AS task", "monotonically_increasing_id() AS serial"
    )


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, int, int]:
    """Assign materialised blocks consecutive ids from 0 using per-task offsets. Also return block and token counts."""
    task_stats = (
        blocks.groupBy("task")
        .agg(F.min("serial"), count("*"), F.sum("n_tokens"))
        .collect()
    )
    offsets, n_blocks, n_tokens = [], 0, 0
    for task_id, first_serial, n_task_blocks, n_task_tokens in sorted(task_stats):
        offsets.append((task_id, n_blocks - first_serial))
        n_blocks = n_blocks + n_task_blocks
        n_tokens = n_tokens + n_task_tokens
    blocks_with_offsets = lookup_join(
        blocks,
        create_local_df(blocks.sparkSession, offsets, "task int, shift bigint"),
        "task",
        row_bytes="48",
    )
    return (
        blocks_with_offsets.selectExpr("serial + shift AS part", "payload"),
        n_blocks,
        n_tokens,
    )


def _build_vocabulary(hashed_blocks: DataFrame, n_shards: int) -> DataFrame:
    aggregator = ShardedAggregator(n_shards, n_keys=1)

    def count_words(part: int, columns: Columns) -> pa.Table:
        block = TokenBlock(*columns[:-1])
        hashes = columns[-1]
        counts = np.bincount(
            block.tokens[block.training_tokens()], minlength=len(hashes)
        )
        return aggregator.send(part, [hashes[counts > 0]], [counts[counts > 0]])

    def assign_ids(shard: int, sums: Columns) -> Columns:
        return [START + 1 + shard + n_shards * _rank_by_frequency(sums[0])]

    return aggregator.shards(
        map_packed_partitions(hashed_blocks, count_words), assign_ids
    )


def _map_to_token_ids(
    part: int, columns: Columns, answers: Iterator[Columns]
) -> pa.Table:
    *doc_metadata, hash_indices, _ = columns
    return pack_partition(part, [*doc_metadata, next(answers)[0][hash_indices]])


def build_token_blocks(
    docs: DataFrame, trains: Column, vocabulary: ShardedTable | None = None
) -> TokenisedCorpus:
    """Tokenise and materialise all rows. If no vocabulary is given, build one from rows where ``trains`` is true."""
    with Workspace(docs.sparkSession) as workspace:
        hashed_blocks, n_blocks, n_tokens = _assign_block_ids(
            workspace.store(_build_hashed_blocks(docs, trains))
        )
        if vocabulary is None:
            n_shards = max(
                math.ceil(n_tokens / TOKENS_PER_SHARD),
                docs.sparkSession.sparkContext.defaultParallelism,
            )
            vocabulary = ShardedTable(
                workspace.keep(_build_vocabulary(hashed_blocks, n_shards)),
                n_shards,
                [int],
            )
        partitions = join_sharded_tables(
            hashed_blocks,
            n_blocks,
            [(vocabulary, lambda columns: columns[-1:])],
            _map_to_token_ids,
        )
        return TokenisedCorpus(workspace.keep(partitions), n_blocks, vocabulary)
