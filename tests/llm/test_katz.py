import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from segmentry.llm import packed, queries, token_blocks
from segmentry.llm.katz import KatzModel, good_turing_discounts, score_corpus
from tests.llm.corpora import documents, make_edge_case_rows


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatzModel:
    """In-memory reference implementation of the Katz back-off model, using dictionaries and recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for start in range(order):
                    self.after[ngram[start:-1]][ngram[-1]] += 1
        self.n_with_count = Counter(
            (len(context), n)
            for context, counts in self.after.items()
            for n in counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def grams(self, text):
        padded = ["start"] * (self.order - 1) + tokens(text)
        return zip(*(padded[shift:] for shift in range(self.order)))

    def discount(self, context_length, count):
        n = [self.n_with_count[context_length, r] for r in range(7)]
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        estimate = (
            (count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]
        ) / (1 - 6 * n[6] / n[1])
        return estimate if 0 < estimate < 1 else 1

    def seen(self, context):
        counts = self.after.get(context, Counter())
        discounted = {
            word: count * self.discount(len(context), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, context):
        lower_order_mass = (
            math.fsum(
                self.probability(context[1:], word) for word in self.seen(context)
            )
            if context
            else 0
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def describe(self, text):
        unigram_counts = self.after[()]
        doc_tokens = tokens(text)
        total = unigram_counts.total()
        base_score = sum(
            math.log10((unigram_counts[word] + 1) / (total + len(unigram_counts) + 1))
            for word in doc_tokens
        )
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )
        return (
            len(doc_tokens),
            sum(word in unigram_counts for word in doc_tokens),
            total,
            base_score,
            score,
        )


def assert_same_scores(actual, expected):
    def to_sorted_matrix(rows):
        return np.array(
            sorted((row[0] is None, row[0] or 0, *row[1:7]) for row in rows), float
        )

    np.testing.assert_allclose(
        to_sorted_matrix(actual), to_sorted_matrix(expected), rtol=1e-9, atol=1e-9
    )


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 150, 90, 60, 42])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.252) / 0.748)
    assert (np.arange(7) * count_of_counts) @ (1 - discounts) == pytest.approx(1000)


def test_language_model_scores_match_reference(spark, small_dir, sample_rows):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_rows
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in sample_rows if not held_out[doc_id]], 2
    )
    actual = queries.language_model_scores(spark, small_dir).collect()
    assert_same_scores(
        actual,
        [
            (doc_id, held_out[doc_id], *reference.describe(text))
            for doc_id, text in sample_rows
        ],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 3])
def test_other_ngram_orders_match_reference_with_edge_cases_small_blocks_and_low_fan_out(
    spark, monkeypatch, sample_rows, order
):
    monkeypatch.setattr(token_blocks, "BYTES_PER_BLOCK", 30_000)
    monkeypatch.setattr(packed, "FAN_OUT", 5)
    rows = [
        (doc_id, doc_id is not None and doc_id % 3 != 1, text)
        for doc_id, text in sample_rows[:80] + make_edge_case_rows()
    ]
    reference = ReferenceKatzModel(
        [text for _, is_train, text in rows if is_train], order
    )
    actual = score_corpus(
        documents(spark, [row[::2] for row in rows]), pmod("doc_id", 3) != 1, order
    ).collect()
    assert_same_scores(
        actual,
        [
            (doc_id, is_train, *reference.describe(text))
            for doc_id, is_train, text in rows
        ],
    )


def test_probabilities_sum_to_one_and_model_scores_unseen_documents(spark, sample_rows):
    texts = [text for _, text in sample_rows[:20]] + ["always the same"] * 9
    reference = ReferenceKatzModel(texts, 2)
    for context in [(), ("start",), (b"the",), (b"always",), (b"never-seen",)]:
        assert math.fsum(
            reference.probability(context, word)
            for word in [*reference.after[()], "unknown"]
        ) == pytest.approx(1)
    model = KatzModel.fit(
        token_blocks.build_token_blocks(documents(spark, enumerate(texts)), lit(True)),
        2,
    )
    unseen_rows = [(1, "ALWAYS never-seen the"), (2, "always always"), sample_rows[30]]
    actual = model.score(documents(spark, unseen_rows)).collect()
    assert_same_scores(
        actual,
        [(doc_id, False, *reference.describe(text)) for doc_id, text in unseen_rows],
    )


def test_pack_unpack_round_trip_is_lossless():
    integers = [
        [],
        [7] * 5,
        [255, 256],
        [-1, 0, 1],
        [-(2**63), 2**63 - 1],
        [2**40 + 3, 2**40 + 900],
    ]
    columns = [
        *(np.array(values, np.int64) for values in integers),
        np.array([0.1, -0.0, np.inf]),
    ]
    unpacked = packed.unpack(packed.pack_columns(columns))
    assert [(column.dtype, column.tobytes()) for column in unpacked] == [
        (original.dtype, original.tobytes()) for original in columns
    ]


def test_distinct_handles_composite_keys_that_overflow_int64():
    keys, inverse = packed.distinct(
        [np.array([2**62, 5, 2**62, 5]), np.array([7, 2**62, 7, 3])]
    )
    assert [column.tolist() for column in keys] == [
        [5, 5, 2**62],
        [3, 2**62, 7],
    ] and inverse.tolist() == [2, 1, 2, 0]


def test_score_corpus_handles_empty_input_and_empty_training_set(spark):
    assert score_corpus(documents(spark, []), lit(True)).isEmpty()
    assert score_corpus(documents(spark, [(1, "a b")]), lit(False)).collect() == [
        (1, False, 3, 0, 0, 0, 0)
    ]
