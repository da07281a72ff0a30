"""Cross-document passage deduplication using a sparse suffix array over words.

A word is repeated if it lies in a window of ``min_words`` words that also occurs in another document. Each window
selects a position based only on its content: its minimiser, the n-gram of ``head_words`` words with the smallest hash.
Identical windows therefore select suffixes with the same prefix (the ``head`` column), and only the selected suffixes,
about one in sixteen, are sorted.

The longest common prefix (LCP) of adjacent sorted suffixes gives each match's length to the right. Matches are then
extended to the left word by word, within each group of adjacent suffixes whose LCP is still long enough. The result is
the same as comparing all windows, barring hash collisions.

Suffixes with the same prefix are matched in a single task. To avoid skew, suffixes with a hot prefix are first expanded
to full windows, which are then matched by an aggregation that can be spread over any number of tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmentry.functions.arrays import (
    explode_indices,
    flat,
    to_list_array,
    find_run_starts,
)
from segmentry.functions.hashing import GOLDEN_GAMMA, mix
from segmentry.llm.corpus import KEY_TYPE, select_keyed_texts
from segmentry.llm.words import Words, hash_ngrams, split_batches
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import lookup_join
from segmentry.sources.storage import Workspace

SUFFIXES_PER_HEAD = 20_000

_MATCHES_SCHEMA = f"doc {KEY_TYPE}, start bigint, stop bigint, is_copy boolean"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class PassageConfig:
    """Minimum passage length (``min_words``) and prefix length (``head_words``, which only affects performance)."""

    min_words: int = 50
    head_words: int = 20

    def __post_init__(self):
        if not 0 < self.head_words < self.min_words:
            raise ValueError("head_words must be positive and less than min_words.")

    @property
    def reach(self) -> int:
        """The number of words in a window outside its minimiser."""
        return self.min_words - self.head_words


class _Suffixes:
    """The suffixes selected by the window minimisers of a batch of texts.

    Suffix ``i`` starts at word ``positions[i]`` of the batch. Its windows start ``nearest[i]`` to ``farthest[i]``
    words before it. In a long run of one word all windows are identical, so only the first is kept and ``echoes[i]``
    counts the skipped duplicates.
    """

    def __init__(self, texts: pa.Array, config: PassageConfig):
        words = Words.of(texts)
        window_size = config.min_words
        self.hashes = words.hashes()
        doc_indices, word_offsets = explode_indices(
            np.maximum(words.counts() - window_size + 1, 0)
        )
        window_starts = words.bounds[doc_indices] + word_offsets
        run_ids = np.cumsum(np.diff(self.hashes, prepend=self.hashes[:1]) != 0)
        distinct_indices = np.flatnonzero(
            (word_offsets == 0)
            | (run_ids[window_starts + window_size - 1] != run_ids[window_starts - 1])
        )
        duplicate_counts = np.diff(distinct_indices, append=len(window_starts)) - 1
        window_starts = window_starts[distinct_indices]

        prefix_hashes = hash_ngrams(self.hashes, config.head_words)
        minimizers = _find_minimizers(prefix_hashes, config.reach + 1)[window_starts]
        first_windows = find_run_starts(minimizers)
        last_windows = (
            first_windows + np.diff(first_windows, append=len(minimizers)) - 1
        )
        self.positions = minimizers[first_windows]
        self.owners = doc_indices[distinct_indices[first_windows]]
        self.places = self.positions - words.bounds[self.owners]
        self.heads = prefix_hashes[self.positions].view(np.int64)
        self.nearest, self.farthest = (
            self.positions - window_starts[last_windows],
            self.positions - window_starts[first_windows],
        )
        self.echoes = duplicate_counts[last_windows]

    def spelt(
        self, indices: np.ndarray, offsets: np.ndarray, n_words: np.ndarray
    ) -> pa.Array:
        """Encode the words at the first ``n_words`` of ``offsets`` from each given suffix as four-byte hashes."""
        word_hashes = (
            self.hashes.take(self.positions[indices, None] + offsets, mode="clip")
            >> np.uint64(32)
        ).astype(np.uint32)
        word_hashes[np.arange(len(offsets)) >= n_words[:, None]] = 0
        return pa.Array.from_buffers(
            pa.binary(4 * len(offsets)),
            len(word_hashes),
            [None, pa.py_buffer(word_hashes)],
        ).cast("binary")


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the smallest hash in each sliding window of ``width`` hashes."""
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32).astype(np.int64)


def _find_texts_with_shared_prefixes(
    texts: DataFrame, config: PassageConfig, workspace: Workspace
) -> DataFrame:
    """Return the documents that share a prefix with another, with those prefixes in ``heads`` and ``hot_heads``."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            suffixes = _Suffixes(batch["text"], config)
            prefix_lists = to_list_array(
                suffixes.heads, np.bincount(suffixes.owners, minlength=len(batch))
            )
            yield pa.record_batch({"doc": batch["doc"], "heads": prefix_lists})

    doc_prefixes = workspace.store(
        texts.mapInArrow(extract_prefixes, f"doc {KEY_TYPE}, heads array<bigint>")
    )
    prefixes = doc_prefixes.selectExpr(
        "doc", "xxhash64(doc) AS holder", "explode(heads) AS head"
    )
    prefix_stats = aggregate(
        prefixes,
        ["head"],
        {"is_shared": "min(holder) != max(holder)", "n_suffixes": "count(*)"},
    )
    shared_prefixes = workspace.store(
        prefix_stats.filter("is_shared").selectExpr(
            "head", f"n_suffixes > {SUFFIXES_PER_HEAD} AS is_hot"
        )
    )
    agg_exprs = {
        "heads": "collect_set(head) FILTER (WHERE NOT is_hot)",
        "hot_heads": "collect_set(head) FILTER (WHERE is_hot)",
    }
    candidate_docs = workspace.store(
        aggregate(
            lookup_join(
                prefixes.drop("holder"), shared_prefixes, "head", row_bytes="48"
            ),
            ["doc"],
            agg_exprs,
        )
    )
    workspace.release(doc_prefixes, shared_prefixes)
    return workspace.store(
        lookup_join(
            texts,
            candidate_docs,
            "doc",
            row_bytes="160 + 8 * (size(heads) + size(hot_heads))",
        )
    )


def _build_suffix_array(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Return the suffixes with shared prefixes, sorted within partitions, with the words their windows cover."""
    offsets = np.arange(config.reach)

    def encode_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            suffixes = _Suffixes(batch["text"], config)
            shared_indices = np.flatnonzero(
                np.isin(suffixes.heads, flat(batch["heads"]))
            )
            min_left = suffixes.nearest[shared_indices]
            max_left = suffixes.farthest[shared_indices]
            yield pa.record_batch(
                {
                    "head": suffixes.heads[shared_indices],
                    "after": suffixes.spelt(
                        shared_indices,
                        config.head_words + offsets,
                        config.reach - min_left,
                    ),
                    "before": suffixes.spelt(shared_indices, -1 - offsets, max_left),
                    "doc": batch["doc"].take(suffixes.owners[shared_indices]),
                    "place": suffixes.places[shared_indices],
                    "nearest": min_left,
                    "farthest": max_left,
                    "echoes": suffixes.echoes[shared_indices],
                }
            )

    schema = f"""head bigint, after binary, before binary, doc {KEY_TYPE},
        place bigint, nearest bigint, farthest bigint, echoes bigint"""
    return (
        texts.mapInArrow(encode_suffixes, schema)
        .repartition("head")
        .sortWithinPartitions("head", "after")
    )


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all rows with the same prefix are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = find_run_starts(np.asarray(combined["head"]))[-1]
        pending = [combined.slice(last_run_start)]
        if last_run_start:
            yield combined.slice(0, last_run_start)
    yield from pending


def _rank_documents(keys: pa.StructArray) -> np.ndarray:
    fields = np.array([field.cast(pa.int64()).fill_null(0) for field in keys.flatten()])
    order = np.lexsort(fields[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (fields[:, order[1:]] != fields[:, order[:-1]]).any(axis=0)
    )
    return ranks


def _extend_matches(
    suffixes: pa.RecordBatch, max_extension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the original and the duplicate windows, indexed by suffix and number of words to its left."""
    prefixes, min_left, max_left = (
        np.asarray(suffixes[name]) for name in ("head", "nearest", "farthest")
    )
    right_context, left_context = (
        np.frombuffer(b"".join(suffixes[side].to_pylist()), np.uint32).reshape(
            -1, max_extension
        )
        for side in ("after", "before")
    )
    match_lengths = np.logical_and.accumulate(
        right_context[1:] == right_context[:-1], axis=1
    ).sum(axis=1)
    lcp = np.concatenate(
        [[-1], np.where(prefixes[1:] == prefixes[:-1], match_lengths, -1)]
    )

    doc_ranks = _rank_documents(suffixes["doc"])
    left_hashes = np.zeros(len(prefixes), np.uint64)
    is_original, is_duplicate = np.zeros((2, len(prefixes), max_extension + 1), bool)
    for n_left in range(max_extension + 1):
        active = np.flatnonzero((min_left <= n_left) & (n_left <= max_left))
        group_ids = np.cumsum(lcp < max_extension - n_left)[active]
        window_ids = np.unique(
            mix(group_ids) + left_hashes[active], return_inverse=True
        )[1]
        min_rank = np.full(len(active), len(doc_ranks))
        max_rank = np.zeros(len(active), np.int64)
        np.minimum.at(min_rank, window_ids, doc_ranks[active])
        np.maximum.at(max_rank, window_ids, doc_ranks[active])
        is_duplicate[active, n_left] = doc_ranks[active] > min_rank[window_ids]
        is_original[active, n_left] = ~is_duplicate[active, n_left] & (
            max_rank[window_ids] > min_rank[window_ids]
        )
        if n_left < max_extension:
            left_hashes = (left_hashes + left_context[:, n_left]) * GOLDEN_GAMMA
    return is_original, is_duplicate


def _find_adjacent_matches(suffix_array: DataFrame, config: PassageConfig) -> DataFrame:
    def match_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _rebatch_by_prefix(batches):
            word_offsets = np.asarray(suffixes["place"])
            duplicate_counts = np.asarray(suffixes["echoes"])
            for is_copy, match_mask in enumerate(
                _extend_matches(suffixes, config.reach)
            ):
                rows, edges = np.nonzero(
                    np.diff(match_mask, axis=1, prepend=False, append=False)
                )
                rows = rows[::2]
                min_left = edges[::2]
                max_left = edges[1::2] - 1
                stops = (
                    word_offsets[rows]
                    - min_left
                    + config.min_words
                    + duplicate_counts[rows] * (min_left == 0)
                )
                columns = [
                    suffixes["doc"].take(rows),
                    word_offsets[rows] - max_left,
                    stops,
                    np.full(len(rows), bool(is_copy)),
                ]
                yield pa.record_batch(
                    columns, names=["doc", "start", "stop", "is_copy"]
                )

    return suffix_array.mapInArrow(match_suffixes, _MATCHES_SCHEMA)


def _find_hot_prefix_matches(
    texts: DataFrame, config: PassageConfig, workspace: Workspace
) -> DataFrame:
    def expand_to_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            suffixes = _Suffixes(batch["text"], config)
            is_hot = np.isin(suffixes.heads, flat(batch["hot_heads"]))
            suffix_indices, offsets = explode_indices(
                (suffixes.farthest - suffixes.nearest + 1) * is_hot
            )
            n_left = suffixes.nearest[suffix_indices] + offsets
            window_hashes = hash_ngrams(suffixes.hashes, config.min_words)[
                suffixes.positions[suffix_indices] - n_left
            ]
            starts = suffixes.places[suffix_indices] - n_left
            stops = (
                starts
                + config.min_words
                + suffixes.echoes[suffix_indices] * (n_left == 0)
            )
            columns = [
                window_hashes.view(np.int64),
                batch["doc"].take(suffixes.owners[suffix_indices]),
                starts,
                stops,
            ]
            yield pa.record_batch(columns, names=["passage", "doc", "start", "stop"])

    windows = workspace.store(
        texts.mapInArrow(
            expand_to_windows,
            f"passage bigint, doc {KEY_TYPE}, start bigint, stop bigint",
        )
    )
    doc_ranges = aggregate(
        windows, ["passage"], {"first_doc": "min(doc)", "last_doc": "max(doc)"}
    )
    repeated_passages = workspace.store(
        doc_ranges.filter("first_doc != last_doc").drop("last_doc")
    )
    return lookup_join(windows, repeated_passages, "passage").selectExpr(
        "doc", "start", "stop", "doc != first_doc AS is_copy"
    )


def _find_repeated_spans(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Return a materialised table of each affected document's maximal spans of original and duplicate words."""
    with Workspace(texts.sparkSession) as workspace:
        texts = _find_texts_with_shared_prefixes(texts, config, workspace)
        matches, hot_texts = _find_adjacent_matches(
            _build_suffix_array(texts, config), config
        ), texts.filter("size(hot_heads) > 0")
        if not hot_texts.isEmpty():
            matches = matches.union(
                _find_hot_prefix_matches(hot_texts, config, workspace)
            )
        window_spec = "PARTITION BY doc, is_copy ORDER BY start, stop"
        prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        with_span_starts = matches.repartition("doc").selectExpr(
            "*", f"if(start <= {prev_max_stop}, NULL, start) AS opens"
        )
        forward_filled = with_span_starts.selectExpr(
            "doc", "is_copy", f"max(opens) OVER ({window_spec}) AS start", "stop"
        )
        merged_spans = aggregate(
            forward_filled, ["doc", "is_copy", "start"], {"stop": "max(stop)"}
        )
        spans_sql = "sort_array(collect_list(struct(start, stop, is_copy)))"
        return workspace.keep(aggregate(merged_spans, ["doc"], {"repeats": spans_sql}))


def _cut(
    words: Words, row: int, repeats: list[dict]
) -> tuple[int, int, list[tuple[int, int]], str]:
    """Return one text's repeated word count, removed word count, removed spans and remaining text."""
    first_word = words.bounds[row]
    end_word = words.bounds[row + 1]
    is_repeated = np.zeros(end_word - first_word, bool)
    n_removed = 0
    removed_spans = []
    kept_parts = []
    byte_offset, char_offset = words.offsets[row], 0
    for repeat in repeats:
        is_repeated[repeat["start"] : repeat["stop"]] = True
        if repeat["is_copy"]:
            start = words.starts[first_word + repeat["start"]]
            stop = words.ends[first_word + repeat["stop"] - 1]
            kept_parts.append(words.text(byte_offset, start))
            span_start = char_offset + len(kept_parts[-1])
            byte_offset = stop
            char_offset = span_start + len(words.text(start, stop))
            removed_spans.append((span_start, char_offset))
            n_removed += repeat["stop"] - repeat["start"]
    return (
        is_repeated.sum(),
        n_removed,
        removed_spans,
        "".join([*kept_parts, words.text(byte_offset, words.text_end(row))]),
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        affected_rows = np.flatnonzero(batch["repeats"].is_valid())
        words = Words.of(batch["text"].take(affected_rows))
        rows = [(0, 0, [], text) for text in batch["text"].to_pylist()]
        for i, (row, repeats) in enumerate(
            zip(affected_rows, batch["repeats"].drop_null().to_pylist())
        ):
            rows[row] = _cut(words, i, repeats)
        types = {
            "repeated_words": pa.int64(),
            "removed_words": pa.int64(),
            "removed": _SPANS_TYPE,
            "text": pa.string(),
        }
        columns = {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(types.items(), zip(*rows))
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def remove_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Deduplicate passages across documents, keeping each only in the document with the smallest id.

    For each input row, returns ``doc_id``, ``repeated_words`` (shared with any other document), ``removed_words``, the
    ``removed`` spans in code points with exclusive ends, and the remaining ``text``. Words are split on ASCII
    whitespace and compared exactly. Repeats within one document are kept, and duplicate rows count as one document.
    Different texts with the same id or a null id are ordered by their hashes. Null text is returned as an empty string.
    """
    texts = select_keyed_texts(docs)
    texts_with_spans = lookup_join(
        texts,
        _find_repeated_spans(texts, config),
        "doc",
        "left",
        "128 + 48 * size(repeats)",
    )
    return texts_with_spans.select("doc.doc_id", "text", "repeats").mapInArrow(
        _remove_duplicate_spans,
        """doc_id bigint, repeated_words bigint, removed_words bigint,
        removed array<struct<start: bigint, end: bigint>>, text string""",
    )
