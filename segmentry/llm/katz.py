"""An n-gram language model with Katz backoff (1987), trained on all training texts without pruning.

    P(w | h) = d(c) * c / total(h)       if hw was seen c times
             = weight(h) * P(w | h')     if only h was seen, where h' is h without its first word
             = P(w | h')                 otherwise

The discounts d come from Good-Turing estimates, and the backoff weight weight(h) redistributes exactly the discounted
mass to the words not seen after h. The discounted unigram mass is the probability of an out-of-vocabulary (OOV) word.
If discounting frees no mass, the total is incremented by one so that no text has zero probability.

Counts and weights are stored in tables sharded by the hash of the full key. This avoids skew: the words following a
frequent context are spread across all shards, and only partial sums for that context are shuffled to a single shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from segmentry.llm.packed import (
    Columns,
    ShardedTable,
    ShardedAggregator,
    map_packed_partitions,
    join_sharded_tables,
)
from segmentry.llm.token_blocks import TokenBlock, TokenisedCorpus, build_token_blocks
from segmentry.sources.storage import Workspace

# Counts above this are reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_SCORES_SCHEMA = """doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the Katz discounts for counts 0 to k + 1, given the number of n-grams with each count.

    No discount is applied where the counts are too sparse or irregular to give an estimate between 0 and 1.
    """
    counts = np.arange(1, len(count_of_counts) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (counts[-1] + 1) * count_of_counts[-1] / count_of_counts[1]
        estimates = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
            - correction
        ) / (1 - correction)
    return np.concatenate(
        [[1], np.where((estimates > 0) & (estimates < 1 - 1e-9), estimates, 1), [1]]
    )


@dataclass(frozen=True)
class NgramSummary:
    """Statistics for one n-gram order: discounts, distinct n-grams, total count and count freed by discounting."""

    discounts: np.ndarray
    n_grams: int
    total: int
    freed: float

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts.take(counts, mode="clip")

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probability for each count, where 0 denotes an OOV word. Only valid for order 1."""
        return np.where(counts > 0, self.discounted(counts), self.freed or 1) / (
            self.total + (self.freed == 0)
        )


def _build_count_table(
    corpus: TokenisedCorpus, order: int, workspace: Workspace
) -> ShardedTable:
    aggregator = ShardedAggregator(corpus.vocabulary.n_shards, order)

    def count_ngrams(part: int, columns: Columns) -> pa.Table:
        block = TokenBlock(*columns)
        train_mask = block.training_tokens()
        return aggregator.send(
            part,
            [token_ids[train_mask] for token_ids in block.grams(order)],
            [np.ones(train_mask.sum(), np.int64)],
        )

    return ShardedTable(
        workspace.keep(
            aggregator.shards(map_packed_partitions(corpus.parts, count_ngrams))
        ),
        aggregator.n_shards,
        [int],
    )


def _summarise_counts(counts: ShardedTable) -> NgramSummary:
    n_bins = MAX_DISCOUNTED_COUNT + 3

    def build_histogram(_: int, columns: Columns) -> pa.Table:
        bins = np.minimum(columns[-1], n_bins - 1)
        totals = np.bincount(bins, columns[-1], n_bins).astype(np.int64)
        return pa.table(
            {
                "bin": np.arange(n_bins),
                "n_grams": np.bincount(bins, minlength=n_bins),
                "total": totals,
            }
        )

    shard_histograms = map_packed_partitions(
        counts.shards, build_histogram, "bin bigint, n_grams bigint, total bigint"
    )
    n_grams, totals = np.zeros((2, n_bins), np.int64)
    for bin_index, *sums in (
        shard_histograms.groupBy("bin").sum("n_grams", "total").collect()
    ):
        n_grams[bin_index], totals[bin_index] = sums
    discounts = good_turing_discounts(n_grams[:-1])
    return NgramSummary(
        discounts,
        int(n_grams.sum()),
        int(totals.sum()),
        float(totals[:-1] @ (1 - discounts)),
    )


def _compute_backoff_weights(_: int, sums: Columns) -> Columns:
    total, leftover_count, lower_order_mass = sums
    total = total + (leftover_count == 0)
    return [
        total,
        np.where(leftover_count == 0, 1, leftover_count)
        / total
        / (1 - lower_order_mass),
    ]


@dataclass(frozen=True)
class NgramTables:
    """Tables for one order: n-gram ``counts`` and, from order 2, the totals and backoff weights of ``contexts``."""

    counts: ShardedTable
    summary: NgramSummary
    contexts: ShardedTable | None


def _build_context_table(
    counts: ShardedTable,
    summary: NgramSummary,
    lower_order: NgramTables,
    order: int,
    workspace: Workspace,
) -> ShardedTable:
    aggregator = ShardedAggregator(counts.n_shards, order - 1)
    lower_order_summary = lower_order.summary
    lookups = [(lower_order.counts, lambda columns: columns[1:order])]
    if lower_order.contexts:
        lookups.append((lower_order.contexts, lambda columns: columns[1 : order - 1]))

    def sum_by_context(
        shard: int, columns: Columns, lookup_results: Iterator[Columns]
    ) -> pa.Table:
        (lower_order_counts,), ngram_counts = next(lookup_results), columns[-1]
        if order == 2:
            lower_order_mass = lower_order_summary.word_probabilities(
                lower_order_counts
            )
        else:
            lower_order_mass = (
                lower_order_summary.discounted(lower_order_counts)
                / next(lookup_results)[0]
            )
        leftover_counts = ngram_counts - summary.discounted(ngram_counts)
        return aggregator.send(
            shard,
            columns[: order - 1],
            [ngram_counts, leftover_counts, lower_order_mass],
        )

    partial_sums = join_sharded_tables(
        counts.shards, counts.n_shards, lookups, sum_by_context
    )
    return ShardedTable(
        workspace.keep(aggregator.shards(partial_sums, _compute_backoff_weights)),
        aggregator.n_shards,
        [int, float],
    )


def _score_block(
    block: TokenBlock,
    summaries: Sequence[NgramSummary],
    lookup_results: Iterator[Columns],
) -> pa.Table:
    """Score a block's documents by evaluating the backoff recursion for all tokens at once, starting from unigrams."""
    unigram_summary, (unigram_counts,) = summaries[0], next(lookup_results)
    probabilities = unigram_summary.word_probabilities(unigram_counts)
    for summary in summaries[1:]:
        (counts,), (totals, weights) = next(lookup_results), next(lookup_results)
        backoff_probabilities = np.where(totals > 0, weights, 1) * probabilities
        probabilities = np.where(
            counts > 0,
            summary.discounted(counts) / np.maximum(totals, 1),
            backoff_probabilities,
        )
    return pa.table(
        {
            "doc_id": pa.array(block.doc_ids, mask=block.is_named == 0),
            "trains": block.trains > 0,
            "n_tokens": block.lengths,
            "n_known": block.sums(np.sign(unigram_counts)),
            "train_tokens": np.full(len(block.lengths), unigram_summary.total),
            "base_score": block.sums(
                np.log10(
                    (unigram_counts + 1)
                    / (unigram_summary.total + unigram_summary.n_grams + 1)
                )
            ),
            "score": block.sums(np.log10(probabilities)),
        }
    )


@dataclass(frozen=True)
class KatzModel:
    vocabulary: ShardedTable
    orders: Sequence[NgramTables]

    @classmethod
    def fit(cls, corpus: TokenisedCorpus, order: int) -> "KatzModel":
        """Fit a model with n-grams of up to ``order`` tokens on the training texts of a corpus."""
        if order < 1:
            raise ValueError("order must be at least 1.")
        workspace = Workspace(corpus.parts.sparkSession)
        orders = []
        for length in range(1, order + 1):
            counts = _build_count_table(corpus, length, workspace)
            summary = _summarise_counts(counts)
            contexts = (
                _build_context_table(counts, summary, orders[-1], length, workspace)
                if orders
                else None
            )
            orders.append(NgramTables(counts, summary, contexts))
        return cls(corpus.vocabulary, orders)

    def score_blocks(self, corpus: TokenisedCorpus) -> DataFrame:
        lookups = []
        summaries = [tables.summary for tables in self.orders]
        for length, tables in enumerate(self.orders, 1):
            lookups.append(
                (tables.counts, lambda columns, n=length: TokenBlock(*columns).grams(n))
            )
            if tables.contexts:
                lookups.append(
                    (
                        tables.contexts,
                        lambda columns, n=length: TokenBlock(*columns).grams(n)[:-1],
                    )
                )

        def score_partition(
            _: int, columns: Columns, lookup_results: Iterator[Columns]
        ) -> pa.Table:
            return _score_block(TokenBlock(*columns), summaries, lookup_results)

        return join_sharded_tables(
            corpus.parts, corpus.n_parts, lookups, score_partition, _SCORES_SCHEMA
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same schema as ``score_corpus``."""
        return self.score_blocks(build_token_blocks(docs, lit(False), self.vocabulary))


def score_corpus(docs: DataFrame, is_train: Column, order: int = 2) -> DataFrame:
    """Fit a model on the rows where ``is_train`` is true, then score every row.

    Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    log10 probability of the text under an add-one unigram model (``base_score``) and the Katz model (``score``).
    A null or empty text consists of only its end token. Duplicate rows are counted once per occurrence. If there are
    no training rows, every token is OOV with probability 1, so both scores are 0.
    """
    corpus = build_token_blocks(docs, is_train)
    return KatzModel.fit(corpus, order).score_blocks(corpus)
