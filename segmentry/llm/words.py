"""Vectorised word splitting and hashing of text batches within tasks, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry.functions.arrays import explode_indices
from segmentry.functions.hashing import GOLDEN_GAMMA, mix

# Byte lookup table: true for everything except space, tab, line feed, vertical tab, form feed and carriage return.
IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Appended to each text, so that words never span texts and an eight-byte read from anywhere in a word is in bounds.
_PADDING = " " * 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = 2**20,
    max_rows: int = 2048,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by text size and row count. An oversized row gets a chunk of its own."""
    for batch in batches:
        cumulative_bytes = np.concatenate(
            [[0], np.cumsum(np.asarray(pc.binary_length(batch[column])))]
        )
        start = 0
        while start < batch.num_rows:
            n_rows = (
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
                    )
                )
                - 1
                - start
            )
            chunk = batch.slice(start, min(max(n_rows, 1), max_rows))
            start += chunk.num_rows
            yield chunk


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as offsets into a byte buffer. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte ``offsets[t]`` and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE
    ) -> "Words":
        """Split texts into maximal runs of the bytes flagged in ``is_word_byte``, which must exclude the space."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), _PADDING, "")
        offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(padded)))])
        data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        return cls(
            data,
            offsets,
            boundaries[0::2],
            boundaries[1::2],
            np.searchsorted(boundaries[0::2], offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def text_end(self, text_idx: int) -> int:
        return self.offsets[text_idx + 1] - len(_PADDING)

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in eight-byte chunks."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = explode_indices((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        tail_chunks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix(tail_chunks ^ mix(byte_offsets)))
        return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` values. The result is indexed by the window's start position."""
    n_grams = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_grams].astype(np.uint64)
    for offset in range(1, size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_grams]
    return mix(combined)
