"""Byte-level BPE encoding and decoding with DuckDB, using one in-memory database per partition.

Each task splits its texts into words and encodes each distinct word once. The bytes of each word become token-position
rows, and a recursive query merges adjacent tokens until no merge applies. Decoding is a vocabulary join followed by an
ordered aggregation. Neither requires a shuffle.
"""

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from segmentry.functions.arrays import explode_indices, to_list_array
from segmentry.llm.corpus import text_or_empty
from segmentry.llm.words import split_batches

# Pre-tokenization pattern for the 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The recursive query applies one merge per word per iteration, so its cost is quadratic in word length. Longer words
# use a heap-based implementation that applies the same merges in the same order.
MAX_RECURSIVE_WORD_LENGTH = 128
# A task clears its encoding cache once it exceeds this many entries.
REMEMBERED_WORDS = 400_000
WORDS_PER_QUERY = 40_000
TOKENS_PER_QUERY = 100_000
# Limits the size of the broadcast vocabulary.
MAX_RANK_FILE_BYTES = 64 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))

# Each row holds a token spanning ``start`` to ``middle``, the ``next`` token ending at ``stop``, and their merge rank.
# Rank and position are packed into one integer, whose minimum is the word's leftmost lowest-rank pair. That row is
# removed, the two adjacent rows are updated with the merged token, and only those two look up a new rank.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS middle, start + 2 AS stop, token, next, rank, false AS settled
    FROM letters LEFT JOIN merges ON pair = token::BIGINT * 4294967296 + next
    UNION ALL
    SELECT word, start, middle, stop, token, next, CASE WHEN changed THEN merges.rank ELSE own.rank END, settled
    FROM (
        SELECT word, own.middle, own.rank,
               CASE WHEN own.start = best.middle THEN best.start ELSE own.start END AS start,
               CASE WHEN own.start = best.middle THEN best.rank ELSE token END AS token,
               CASE WHEN own.middle = best.start THEN best.stop ELSE own.stop END AS stop,
               CASE WHEN own.middle = best.start THEN best.rank ELSE next END AS next,
               own.start = best.middle OR own.middle = best.start AS changed,
               best.rank IS NULL AS settled
        FROM tokens AS own
        LEFT JOIN (
            SELECT word, (least >> 24)::INTEGER AS rank, (least >> 16 & 255)::INTEGER AS start,
                   (least >> 8 & 255)::INTEGER AS middle, (least & 255)::INTEGER AS stop
            FROM (
                SELECT word, min(rank::BIGINT * 16777216 + (start * 65536 + middle * 256 + stop)) AS least
                FROM tokens WHERE rank IS NOT NULL GROUP BY word
            )
        ) AS best USING (word)
        WHERE NOT own.settled AND own.start IS DISTINCT FROM best.start
    ) AS own
    LEFT JOIN merges ON pair = CASE WHEN changed THEN token::BIGINT * 4294967296 + next END
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

# Tokens often contain partial UTF-8 characters, so they are concatenated as hex strings.
DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS n_known
FROM placed JOIN vocabulary USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping, where each id is also the merge rank, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a file with a base64 token and its rank on each line, by default from ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary.")
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_table(self) -> pa.Table:
        """Return every mergeable token pair, packed into one integer, with the rank of the merged token."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        pairs, merge_ranks = np.array(merges, np.int64).reshape(-1, 2).T
        return pa.table({"pair": pairs, "rank": merge_ranks.astype(np.int32)})


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) by repeatedly merging the leftmost lowest-rank pair."""
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {start + 1: start for start in range(len(word))}
    heap = []

    def push_pair(middle: int) -> None:
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, middle, stop))

    for middle in range(1, len(word)):
        push_pair(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start[middle] == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]


def _split_into_chunks(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no pattern match can span, and return the chunks and each text's chunk offset.

    Chunks repeat much like words, so few need regex matching. With ``SPLIT_PATTERN``, a word always ends between an
    ASCII letter and an ASCII non-letter, and before the last space of a whitespace run. With other patterns, each text
    is a single chunk.
    """
    offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts)))])
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        is_letter = (data | 32) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
        # The lookahead from a text's last byte reads into the next text, so it cannot establish a boundary.
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


class _Codec:
    """Per-task BPE encoder and decoder, with a DuckDB connection and a cache of encoded chunks."""

    def __init__(self, vocabulary: Vocabulary, merges: pa.Table):
        self.ranks = vocabulary.ranks
        self.pattern = vocabulary.pattern
        self.split = partial(
            regex.compile(vocabulary.pattern).findall, concurrent=False
        )
        self.byte_tokens = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # The optimiser cannot estimate cardinalities in a recursive CTE, and the joins are already ordered optimally.
        self.database.execute(
            "SET disabled_optimizers = 'join_order,build_side_probe_side'"
        )
        self.database.from_arrow(merges).create("merges")
        vocab_columns = {
            "token": pa.array(self.ranks.values(), pa.int32()),
            "hex": list(map(bytes.hex, self.ranks)),
        }
        self.database.from_arrow(pa.table(vocab_columns)).create("vocabulary")
        self._forget()

    def close(self) -> None:
        """Release memory, since the worker process is reused for later tasks."""
        self.database.close()
        self._forget()
        pa.default_memory_pool().release_unused()

    def _forget(self) -> None:
        self.numbers = defaultdict(count().__next__)
        self.encoded = pa.array([], pa.list_(pa.int32()))

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.database.register(name, pa.table(columns))
        return pa.table(self.database.sql(sql))

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        word, start = explode_indices(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = pa.array(np.roll(tokens, -1), mask=np.roll(start, -1) == 0)
        columns = {
            "word": word.astype(np.int32),
            "start": start.astype(np.int32),
            "token": tokens,
            "next": next_tokens,
        }
        merged = self._query(BPE_MERGE_SQL, "letters", columns)
        return to_list_array(
            np.asarray(merged["token"]),
            np.bincount(merged["word"], minlength=len(words)),
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode each word. A word in the vocabulary becomes one token, even if no merge sequence produces it."""
        python_encoded = {
            i: (
                [self.ranks[word]]
                if word in self.ranks
                else _encode_long_word(word, self.ranks)
            )
            for i, word in enumerate(words)
            if word in self.ranks or len(word) > MAX_RECURSIVE_WORD_LENGTH
        }
        sql_indices = [i for i in range(len(words)) if i not in python_encoded]
        sql_encoded = map(
            self._contract, batched((words[i] for i in sql_indices), WORDS_PER_QUERY)
        )
        combined = pa.concat_arrays(
            [pa.array(python_encoded.values(), self.encoded.type), *sql_encoded]
        )
        return combined.take(np.argsort([*python_encoded, *sql_indices]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        chunks, chunk_offsets = _split_into_chunks(texts, self.pattern)
        chunks = chunks.dictionary_encode()
        chunk_ids = np.fromiter(
            map(
                self.numbers.__getitem__,
                chunks.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.int32,
        )
        new_chunks = list(
            map(self.split, islice(self.numbers, len(self.encoded), None))
        )
        if new_chunks:
            word_tokens = self._encode_words(
                [word.encode() for words in new_chunks for word in words]
            )
            self.encoded = pa.concat_arrays(
                [
                    self.encoded,
                    _concat_lists(word_tokens, np.cumsum([0, *map(len, new_chunks)])),
                ]
            )
        return _concat_lists(
            self.encoded.take(chunk_ids[chunks.indices]), chunk_offsets
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        tokens = token_ids.flatten()
        text_indices = pc.list_parent_indices(token_ids)
        decoded = [bytearray() for _ in range(len(token_ids))]
        for offset in range(0, len(tokens), TOKENS_PER_QUERY):
            batch = tokens.slice(offset, TOKENS_PER_QUERY)
            positions = np.arange(len(batch), dtype=np.int32)
            columns = {
                "text": text_indices.slice(offset, len(batch)),
                "position": positions,
                "token": batch,
            }
            result = self._query(DECODE_SQL, "placed", columns).to_pydict()
            if sum(result["n_known"]) != len(batch):
                raise ValueError("Some ids are not in the vocabulary.")
            for text_index, part in zip(result["text"], result["bytes"]):
                decoded[text_index] += part
        return pa.array(decoded, pa.binary())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize every row, returning ``doc_id`` and ``token_ids``.

    Null and empty texts produce no tokens, and there are no special tokens. With ``round_trip``, the same task also
    decodes the ids into the binary column ``decoded``.

    To leave memory for DuckDB, this lowers the session's Arrow batch size to 6 MB unless it is already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "6m"))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, vocabulary.merge_table())
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(*broadcast_vocab.value)) as codec:
            for batch in split_batches(batches, max_bytes=2 * 2**20, max_rows=10_000):
                rows = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "token_ids": codec.encode(batch["text"]),
                    }
                )
                yield (
                    rows.append_column("decoded", codec.decode(rows["token_ids"]))
                    if round_trip
                    else rows
                )

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        encode_partition,
        "doc_id bigint, token_ids array<int>" + ", decoded binary" * round_trip,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` of every row, returning ``doc_id`` and the binary column ``decoded``.

    Null lists and null ids produce no bytes. An out-of-vocabulary id raises an error.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        (vocabulary, vocabulary.merge_table())
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(*broadcast_vocab.value)) as codec:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": codec.decode(batch["token_ids"]),
                    }
                )

    ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id",
        "array_compact(CAST(token_ids AS array<int>)) AS token_ids",
    )
    return ids.mapInArrow(decode_partition, "doc_id bigint, decoded binary")
