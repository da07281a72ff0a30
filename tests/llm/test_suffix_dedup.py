import re
from collections import Counter, defaultdict

import pytest

from segmentry.llm import suffix_dedup
from segmentry.llm.suffix_dedup import PassageConfig, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_random_words,
    collect_row_counts,
    text,
)


def brute_force_dedup(rows, min_words):
    """Yield (doc_id, repeated word count, removed word count, remaining words) for each row."""
    words_by_row = {row: re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows}
    rows_by_ngram = defaultdict(set)
    for row, words in words_by_row.items():
        for start in range(len(words) - min_words + 1):
            rows_by_ngram[tuple(words[start : start + min_words])].add(row)
    for row in rows:
        words, repeated, removed = words_by_row[row], set(), set()
        for start in range(len(words) - min_words + 1):
            matching_rows = rows_by_ngram[tuple(words[start : start + min_words])]
            if len(matching_rows) > 1:
                repeated.update(range(start, start + min_words))
                if row != min(
                    matching_rows, key=lambda other: (other[0] is None, other[0])
                ):
                    removed.update(range(start, start + min_words))
        yield row[0], len(repeated), len(removed), tuple(
            w for position, w in enumerate(words) if position not in removed
        )


def assert_matches_brute_force(spark, rows, config):
    result_rows = remove_repeated_passages(documents(spark, rows), config).collect()
    actual = Counter(
        (*row[:3], tuple(re.findall(r"[^\x20\x09-\x0D]+", row.text)))
        for row in result_rows
    )
    assert actual == Counter(brute_force_dedup(rows, config.min_words))


def test_deduplicates_only_passages_of_at_least_fifty_words(
    spark, sample_rows, either_join
):
    texts = [
        text(
            make_random_words(n + offset, offset),
            make_random_words(n, n),
            make_random_words(n - offset, 9),
        )
        for n in (49, 50, 51, 300)
        for offset in (400, 700)
    ]
    texts += [
        text(
            make_random_words(seed, 5),
            make_random_words(1, 60),
            make_random_words(-seed, 5),
        )
        for seed in range(1000, 1100)
    ]
    texts += [
        "la " * 200,
        text(["so"], ["la"] * 60, ["ti"], ["la"] * 49),
        text(make_random_words(2, 60) * 3),
        "la di " * 90,
        "di la " * 26,
    ]
    rows = [
        *sample_rows,
        *enumerate(texts, 1000),
        *make_edge_case_rows(),
        (None, text(make_random_words(300, 300)[100:160])),
    ]
    assert_matches_brute_force(spark, rows, PassageConfig())


@pytest.mark.parametrize("suffixes_per_head", [1, 100, 10_000])
def test_finds_all_matches_with_non_adjacent_suffixes_and_skewed_prefixes(
    spark, monkeypatch, suffixes_per_head
):
    """With a two-word vocabulary, the suffix whose match extends farthest left is rarely adjacent in sort order."""
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_HEAD", suffixes_per_head)
    rows = [
        (seed, text(make_random_words(seed, 40, n_distinct=2), ["a"] * (seed % 20)))
        for seed in range(150)
    ]
    assert_matches_brute_force(spark, rows, PassageConfig(min_words=14, head_words=4))


def test_spans_use_code_point_offsets_and_surrounding_text_is_preserved(spark):
    rows = [(2, "😀 é\tb c  d\ne\n fin"), (1, "b c d e"), (3, None)]
    result_df = remove_repeated_passages(
        documents(spark, rows), PassageConfig(4, 2)
    ).selectExpr("*", "to_json(removed) AS cuts")
    expected = [
        (1, "[]", "b c d e"),
        (2, '[{"start":4,"end":12}]', "😀 é\t\n fin"),
        (3, "[]", ""),
    ]
    assert collect_row_counts(result_df, "doc_id", "cuts", "text") == Counter(expected)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
