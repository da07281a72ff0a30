"""Detection and redaction of PII, and of terms that could re-identify it after redaction, in pure Spark SQL.

Protected entities are regex matches, such as addresses and card numbers, and any configured names. A term that
frequently co-occurs with an entity, and rarely appears elsewhere, discloses it. Following Sánchez and Batet's
C-sanitised model, disclosure is the fraction of the entity's information content that the term reveals:

    disclosure(entity, term) = PMI(entity; term) / IC(entity) = 1 - log p(entity | term) / log p(entity)

Here p(entity) is the fraction of all corpus words that fall in the entity's context windows, and p(entity | term) is
that fraction among the term's occurrences. Terms at or above a threshold are sanitised wherever they occur: generalised
to their prefix if the prefix scores below the threshold, and removed otherwise.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    forall,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from segmentry.llm.corpus import select_keyed_texts
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import lookup_join
from segmentry.sources.storage import Workspace

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear and avoid stack
# overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN_KINDS = (*PII_PATTERNS, "name", "term")
STEM_LENGTH = 3

_TERM_CHAR_CLASS = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_CLASS}+"


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings that determine when a term counts as revealing.

    A term co-occurs with an entity if it is within ``context_words`` words on either side, stopping at the next match
    of the same pattern. At least ``min_support`` co-occurrences are required, since a single one is not evidence.
    ``names`` are protected like regex matches, and are matched case-insensitively as whole words.
    """

    threshold: float = 0.97
    min_support: int = 2
    context_words: int = 10
    names: Sequence[str] = ()

    def patterns(self) -> dict[str, str]:
        if not any(self.names):
            return PII_PATTERNS
        longest_first = sorted(filter(None, self.names), key=len, reverse=True)
        alternation = "|".join(
            "".join(f"\\x{{{ord(char):x}}}" for char in name) for name in longest_first
        )
        return PII_PATTERNS | {
            "name": f"(?iu)(?<!{_TERM_CHAR_CLASS})(?:{alternation})(?!{_TERM_CHAR_CLASS})"
        }


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return (
        F.aggregate(weighted_digits, lit(0), lambda acc, value: acc + value) % 10 == 0
    )


def _is_valid_match(value: Column) -> Column:
    kind = col("kind")
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(
            kind == "card",
            when(length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _optimiser_barrier(**columns: Column) -> Column:
    """Add columns through a generator so that the optimiser cannot inline them into a filter or a lambda body."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def _locate_matches(
    matched: DataFrame,
    gaps: Column,
    predicate: Callable[[Column], Column],
    context_words: int = 0,
) -> DataFrame:
    """Explode each document's ``matches`` of a ``kind`` into one row per match that satisfies ``predicate``.

    Returns ``doc``, ``kind``, ``value``, ``start`` and ``stop`` in code points, the context terms (``beside``), and the
    number of occurrences of the document's row (``copies``). Spark does not expose match offsets, so they are computed
    by summing the lengths of the preceding matches and of the ``gaps`` around them.
    """
    matches = col("matches")
    selected = col("wanted")
    gap_texts = col("gaps")

    def build_match_struct(index: Column, rank: Column) -> Column:
        index_range = sequence(coalesce(get(selected, rank - 1) + 1, lit(0)), index)
        advance = F.aggregate(
            index_range,
            lit(0),
            lambda acc, i: acc + length(gap_texts[i]) + length(matches[i]),
        )
        sides = (
            reverse(_extract_terms(gap_texts[index])),
            _extract_terms(gap_texts[index + 1]),
        )
        context = concat(*(F.slice(side, 1, context_words) for side in sides))
        return struct(
            rank.alias("rank"),
            matches[index].alias("value"),
            advance.alias("advance"),
            context.alias("beside"),
        )

    indices = array_compact(
        transform(matches, lambda value, index: when(predicate(value), index))
    )
    filtered = (
        matched.filter(size(matches) > 0)
        .select("*", _optimiser_barrier(wanted=indices))
        .filter(size(selected) > 0)
    )
    exploded = filtered.select("*", _optimiser_barrier(gaps=gaps)).select(
        "doc", "kind", inline(transform(selected, build_match_struct))
    )
    deduplicated = aggregate(exploded, exploded.columns, {"copies": "count(*)"})
    with_offsets = deduplicated.selectExpr(
        "*", "sum(advance) OVER (PARTITION BY doc, kind ORDER BY rank) AS stop"
    )
    return with_offsets.selectExpr(
        "doc",
        "kind",
        "value",
        "stop - length(value) AS start",
        "stop",
        "beside",
        "copies",
    )


def _find_entity_mentions(texts: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return the span and context terms of each protected entity mention."""
    patterns, text = config.patterns(), col("text")
    # Checking for a required character first is much cheaper than running the regex.
    prefiltered = {
        "email": when(text.contains("@"), text),
        "phone": when(text.contains("+"), text),
    }
    matches = {
        kind: regexp_extract_all(prefiltered.get(kind, text), lit(patterns[kind]), 0)
        for kind in patterns
    }
    structs = [
        struct(lit(kind).alias("kind"), values.alias("matches"))
        for kind, values in matches.items()
    ]
    gaps = coalesce(
        *(
            when(col("kind") == kind, split(text, pattern))
            for kind, pattern in patterns.items()
        )
    )
    return _locate_matches(
        texts.select("*", inline(array(*structs))),
        gaps,
        _is_valid_match,
        config.context_words,
    )


def _stem_sql(term: str) -> str:
    return f"concat(left({term}, {STEM_LENGTH}), '*')"


def _compute_revealing_terms(
    texts: DataFrame,
    mentions: DataFrame,
    config: DisclosureConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return each revealing ``term``, its maximum ``disclosure`` over all entities, and its ``replacement``."""
    occurrences = texts.select(
        explode(_extract_terms(col("text"))).alias("term")
    ).selectExpr("lower(term) AS term")
    term_counts = workspace.store(
        aggregate(occurrences, ["term"], {"n_term": "count(*)"})
    )
    n_words = term_counts.agg(F.sum("n_term")).first()[0] or 0
    # A stem's count is the sum of its terms' counts, and it is scored like any other term.
    stem_counts = aggregate(
        term_counts.selectExpr(f"{_stem_sql('term')} AS term", "n_term"),
        ["term"],
        {"n_term": "sum(n_term)"},
    )

    contexts = mentions.selectExpr(
        "xxhash64(kind, lower(value)) AS entity", "beside", "copies"
    )
    entity_counts = workspace.store(
        aggregate(contexts, ["entity"], {"n_entity": "sum(copies * size(beside))"})
    )
    cooccurrences = contexts.selectExpr(
        "entity", "copies", "explode(beside) AS word"
    ).selectExpr(
        "entity",
        "copies",
        f"explode(array(lower(word), {_stem_sql('lower(word)')})) AS term",
    )
    pair_counts = aggregate(
        cooccurrences, ["entity", "term"], {"n_both": "sum(copies)"}
    ).filter(f"n_both >= {config.min_support}")
    # For a given term and co-occurrence count, disclosure is highest for the rarest entity. Keeping only that one
    # leaves few rows per term.
    rarest_entities = aggregate(
        lookup_join(pair_counts, entity_counts, "entity", row_bytes="48"),
        ["term", "n_both"],
        {"n_entity": "min(n_entity)"},
    )
    disclosure_sql = f"1 - try_divide(ln(least(n_both / n_term, 1)), ln(least(try_divide(n_entity, {n_words}L), 1)))"
    scored = aggregate(
        rarest_entities.join(term_counts.union(stem_counts), "term"),
        ["term"],
        {"disclosure": f"max({disclosure_sql})"},
    )
    revealing = workspace.store(scored.filter(f"disclosure >= {config.threshold}"))

    unsafe_stems = revealing.filter("endswith(term, '*')").selectExpr(
        "term AS stem", "true AS is_unsafe"
    )
    full_terms = revealing.filter("NOT endswith(term, '*')").selectExpr(
        "*", f"{_stem_sql('term')} AS stem"
    )
    return lookup_join(full_terms, unsafe_stems, "stem", "left").selectExpr(
        "term",
        "disclosure",
        f"if(is_unsafe OR length(term) <= {STEM_LENGTH}, '[removed]', stem) AS replacement",
    )


def _find_term_spans(
    texts: DataFrame, revealing: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the spans of revealing terms. Offsets are computed only for documents that contain one."""
    matches = _extract_terms(col("text"))
    occurrences = texts.select("doc", explode(matches).alias("term")).selectExpr(
        "doc", "lower(term) AS term"
    )
    term_bytes = "128 + 2 * octet_length(term)"
    matched_terms = lookup_join(
        occurrences, revealing.select("term"), "term", row_bytes=term_bytes
    )
    terms_by_doc = workspace.store(
        aggregate(matched_terms, ["doc"], {"held": "collect_set(term)"})
    )
    matched_docs = lookup_join(
        texts,
        terms_by_doc,
        "doc",
        row_bytes="128 + 16 * size(held) + octet_length(concat_ws('', held))",
    )
    spans = _locate_matches(
        matched_docs.select("*", _optimiser_barrier(kind=lit("term"), matches=matches)),
        split("text", _TERM_PATTERN),
        lambda value: array_contains("held", lower(value)),
    )
    return lookup_join(
        spans.withColumn("term", lower("value")),
        revealing,
        "term",
        row_bytes=term_bytes,
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in offset order, each with the maximum end of the earlier spans as ``covered``."""
    window_spec = "PARTITION BY doc ORDER BY start, stop DESC, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_coverage = spans.selectExpr(
        "*", f"coalesce(max(stop) OVER ({window_spec}), 0) AS covered"
    )
    sorted_spans_sql = (
        "sort_array(collect_list(struct(start, covered, stop, kind, replacement)))"
    )
    return aggregate(
        with_coverage.filter("kind != 'term' OR stop > covered"),
        ["doc"],
        {"found": sorted_spans_sql},
    )


def find_revealing_terms(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each ``term`` that ``sanitise`` replaces, with its maximum ``disclosure`` and its ``replacement``."""
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        return workspace.keep(
            _compute_revealing_terms(
                texts,
                workspace.store(_find_entity_mentions(texts, config)),
                config,
                workspace,
            )
        )


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Redact each row, returning ``doc_id``, its ``spans`` of ``(kind, start, end)``, and the redacted ``text``.

    Offsets are in code points with exclusive ends. Spans are ordered by kind as in ``SPAN_KINDS``, then by start.
    Matches of one kind are leftmost and non-overlapping; a match that fails validation is dropped without retrying.
    Spans of different kinds may overlap, but a term fully contained in another span is omitted. Duplicate rows are
    counted once per occurrence. A null or empty text yields no spans and an empty string.
    """
    texts = select_keyed_texts(docs)
    columns = ["doc", "kind", "start", "stop", "replacement"]
    with Workspace(docs.sparkSession) as workspace:
        mentions = workspace.store(_find_entity_mentions(texts, config))
        revealing = workspace.store(
            _compute_revealing_terms(texts, mentions, config, workspace)
        )
        spans = mentions.withColumn(
            "replacement", format_string("[%s]", "kind")
        ).select(columns)
        if not revealing.isEmpty():
            spans = spans.union(
                _find_term_spans(texts, revealing, workspace).select(columns)
            )
        spans_by_doc = workspace.keep(_group_spans_by_document(spans))

    texts_with_spans = lookup_join(
        texts, spans_by_doc, "doc", "left", "128 + 96 * size(found)"
    )
    by_kind_sql = ", ".join(
        f"filter(found, span -> span.kind = '{kind}')" for kind in SPAN_KINDS
    )
    spans_sql = f"transform(concat({by_kind_sql}), span -> struct(span.kind, span.start, span.stop AS end))"
    segments_sql = """transform(filter(found, span -> span.stop > span.covered),
        span -> concat(substring(text, span.covered + 1, span.start - span.covered), span.replacement))"""
    return texts_with_spans.selectExpr(
        "doc.doc_id",
        f"coalesce({spans_sql}, array()) AS spans",
        f"coalesce(concat(array_join({segments_sql}, ''), substring(text, array_max(found.stop) + 1)), text) AS text",
    )
