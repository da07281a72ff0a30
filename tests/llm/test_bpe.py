import hashlib
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.errors import PythonException

from segmentry.llm import bpe, queries
from tests.llm.corpora import documents, make_edge_case_rows, collect_row_counts


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(queries.RANK_FILE)


@pytest.fixture(scope="module")
def tokenise(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def make_bpe_edge_case_rows():
    rng = random.Random(0)
    alphabet = "aaabeé世😀 \t\n\r\x0b\x1c\x1f\x85\xa0 ​﻿'sdl0٣½.=́"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        char * length
        for char in "a= é"
        for length in (2, 3, 7, 63, 64, 65, 127, 128, 129, 1001)
    ]
    texts += [
        "<|endoftext|>",
        "We'LL see, they'll've",
        "".join(rng.choices("etaoinshr", k=5000)),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, tokenise, monkeypatch
):
    monkeypatch.setattr(bpe, "TOKENS_PER_QUERY", 9000)
    rows = make_bpe_edge_case_rows()
    encoded = bpe.encode(documents(spark, rows), vocabulary)
    actual = Counter((row.doc_id, tuple(row.token_ids)) for row in encoded.collect())
    assert actual == Counter((doc_id, tuple(tokenise(text))) for doc_id, text in rows)
    decoded = collect_row_counts(bpe.decode(encoded, vocabulary), "doc_id", "decoded")
    assert decoded == Counter((doc_id, (text or "").encode()) for doc_id, text in rows)


def test_word_cache_eviction_does_not_change_token_ids(
    spark, vocabulary, tokenise, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)
    rows = [(i, f"word{i % 500}ish qzx{i % 7}") for i in range(25_000)]
    actual = dict(bpe.encode(documents(spark, rows, 1), vocabulary).collect())
    assert actual == {doc_id: tokenise(text) for doc_id, text in rows}


def test_token_digests_hashes_token_ids_and_decoded_bytes(
    spark, small_dir, sample_rows, tokenise
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := tokenise(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in sample_rows
    ]
    assert collect_row_counts(queries.token_digests(spark, small_dir), "*") == Counter(
        expected
    )


def test_encode_handles_empty_input_and_null_text(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()
    assert bpe.encode(
        documents(spark, [(1, None)]), vocabulary, round_trip=True
    ).collect() == [(1, [], b"")]


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, vocabulary):
    def decode(*token_id_lists):
        return bpe.decode(
            spark.createDataFrame(
                enumerate(token_id_lists), "doc_id long, token_ids array<int>"
            ),
            vocabulary,
        ).collect()

    assert decode(None, [None, vocabulary.ranks[b"a"]]) == [(0, b""), (1, b"a")]
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode([10**6])
