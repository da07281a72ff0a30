"""Benchmark contamination detection with spaced seeds, implemented entirely in Spark SQL.

A document overlaps a benchmark item if it contains ``window`` consecutive words of the item with at most
``substitutions`` of them replaced. A seed hashes only the words selected by a mask, so it tolerates substitutions in
the mask's gaps. For any placement of substitutions in a window, at least one mask avoids them all, so joining documents
and items on their seeds finds every overlap. Each candidate match is then verified word by word.

Words are lowercased runs of letters and digits, so punctuation and line breaks do not prevent a match.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, lower, regexp_extract_all

from segmentry.llm.corpus import select_keyed_texts, text_or_empty, exclude_documents
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import fits_broadcast, lookup_join, skew_join
from segmentry.sources.storage import Workspace


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks guaranteed to detect every overlap. Each 1 in a mask selects a word to hash."""

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window <= 31
            for mask in self.masks
        ):
            raise ValueError(
                "Masks must begin and end with 1 and fit the window, which has at most 31 words."
            )
        placements = [
            {shift + offset for offset in self.steps(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {replaced} are replaced."
                )

    @staticmethod
    def steps(mask: str) -> list[int]:
        return [offset for offset, bit in enumerate(mask) if bit == "1"]

    @property
    def reach(self) -> int:
        """Maximum number of words between the start of a window and a seed it contains."""
        return self.window - min(map(len, self.masks))

    @property
    def surroundings(self) -> range:
        """Word offsets, relative to a seed, covered by all windows that contain it."""
        return range(-self.reach, self.window)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words")


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per mask and ``position`` in ``words``, with the ``seed`` hash and the mask's ``span``."""
    seed_exprs = []
    for mask_index, mask in enumerate(seeds.masks):
        words_sql = ", ".join(
            f"get(words, position + {offset})" for offset in seeds.steps(mask)
        )
        seed_exprs.append(f"{len(mask)}, xxhash64({mask_index}, {words_sql})")
    positions = texts.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
    )
    seed_rows = positions.selectExpr(
        "*", f"stack({len(seed_exprs)}, {', '.join(seed_exprs)}) AS (span, seed)"
    )
    return seed_rows.filter("position + span <= size(words)")


def _build_benchmark_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the seeds of all benchmark items, each with its context words."""
    items = benchmark.select("item_id", _tokenize(text_or_empty())).distinct()
    context_sql = ", ".join(
        f"get(words, position + {offset})" for offset in seeds.surroundings
    )
    return _explode_seeds(items, seeds).selectExpr(
        "seed",
        "item_id",
        "position AS item_position",
        "size(words) AS item_size",
        f"array({context_sql}) AS around",
    )


def _find_seed_matches(
    texts: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the positions where a document and an item share a seed, along with the document's words."""
    doc_seeds = _explode_seeds(texts, seeds)
    if fits_broadcast(
        item_seeds, "96 + 16 * size(around) + octet_length(concat_ws('', around))"
    ):
        return doc_seeds.join(broadcast(item_seeds), "seed")
    # Keep the word arrays out of the large shuffle, then join them back once per document.
    matches = skew_join(doc_seeds.select("doc", "position", "seed"), item_seeds, "seed")
    matches_by_doc = aggregate(
        matches,
        ["doc"],
        {
            "hits": "collect_set(struct(position, item_id, item_position, item_size, around))"
        },
    )
    return texts.join(matches_by_doc, "doc").selectExpr("doc", "words", "inline(hits)")


def _verify_windows(matches: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the windows around each seed match that fit in both texts and are within the substitution limit."""
    bitmask_sql = " + ".join(
        f"if(get(words, position + {offset}) = around[{bit}], {2**bit}L, 0L)"
        for bit, offset in enumerate(seeds.surroundings)
    )
    compared = matches.selectExpr(
        "doc",
        "item_id",
        "position",
        "item_position",
        "item_size",
        "size(words) AS doc_size",
        f"{bitmask_sql} AS agreeing",
    )
    candidates = compared.selectExpr(
        "*",
        f"least(item_size, {seeds.window}) AS width",
        f"explode(sequence(0, {seeds.reach})) AS back",
    )
    in_bounds = candidates.filter(
        "back <= least(position, item_position) "
        "AND width - back <= least(doc_size - position, item_size - item_position)"
    )
    n_equal_sql = f"bit_count(shiftright(agreeing, {seeds.reach} - back) & (shiftleft(1L, width) - 1))"
    windows = in_bounds.selectExpr(
        "doc",
        "item_id",
        "position - back AS start",
        "width",
        f"width - {n_equal_sql} AS replaced",
    )
    return windows.filter(
        f"replaced <= if(width < {seeds.window}, 0, {seeds.substitutions})"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return a materialized table of the documents that overlap any benchmark item."""
    texts = select_keyed_texts(docs).select("doc", _tokenize(col("text")))
    with Workspace(docs.sparkSession) as workspace:
        windows = _verify_windows(
            _find_seed_matches(
                texts, workspace.store(_build_benchmark_seeds(benchmark, seeds)), seeds
            ),
            seeds,
        )
        overlaps = aggregate(
            windows,
            ["doc"],
            {
                "item_ids": "sort_array(collect_set(item_id))",
                "windows": "sort_array(collect_set(struct(start, start + width AS stop)))",
                "fewest_substitutions": "min(replaced)",
            },
        )
        overlap_words_sql = """aggregate(windows, struct(0 AS words, 0 AS stop), (seen, next) -> struct(
            seen.words + greatest(next.stop - greatest(next.start, seen.stop), 0) AS words,
            greatest(seen.stop, next.stop) AS stop)).words"""
        return workspace.keep(
            overlaps.selectExpr(
                "doc",
                "item_ids",
                f"{overlap_words_sql} AS overlap_words",
                "windows[0].start AS first_word",
                "fewest_substitutions",
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Check every row of ``docs`` for overlap with the ``(item_id, text)`` rows of a benchmark.

    Returns ``doc_id``, ``contaminated``, ``overlap_words`` (the number of words in any overlapping window),
    ``item_ids``, ``first_word`` and ``fewest_substitutions``. The last three are null for clean documents.

    An item shorter than the window must match exactly and in full. Items shorter than the shortest mask, including
    null and empty ones, never match. Duplicate items count once. Items with a null id can match but are omitted from
    ``item_ids``.
    """
    overlaps = _find_overlaps(docs, benchmark, seeds)
    joined = lookup_join(
        select_keyed_texts(docs).select("doc"),
        overlaps,
        "doc",
        "left",
        "160 + 4 * length(string(item_ids))",
    )
    return joined.selectExpr(
        "doc.doc_id",
        "overlap_words IS NOT NULL AS contaminated",
        "bigint(coalesce(overlap_words, 0)) AS overlap_words",
        "item_ids",
        "first_word",
        "fewest_substitutions",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(docs, _find_overlaps(docs, benchmark, seeds))
