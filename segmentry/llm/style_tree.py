"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where each node represents the containers at the same path. Content that
repeats across a site is template, so a node's importance measures how much it varies between pages:

- ``presentation`` is the entropy of its styles (the sequences of its children);
- ``content`` is one minus the mean entropy of its text blocks' distribution over the pages.

Both use the number of pages containing the node as the logarithm base. Subtrees with low composite importance are
removed from each page. A site's pages are never collected in one place: the tree is a table built by aggregation, and
it is pruned once per distinct layout.

Variation alone cannot detect the template of a single-page host, rotating ads or reader comments. Importance is
therefore also weighted by markup: links get zero weight, as do subtrees that are labelled as boilerplate or lie outside
an explicitly tagged article.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit, lower, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from segmentry.llm.dom import Container, Page, parse_html
from segmentry.llm.words import split_batches
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import lookup_join
from segmentry.sources.storage import Workspace

# The presentation importance of a node with n styles is weighted by 1 - ATTENUATION ** (n - 1).
ATTENUATION = 0.9

# Numbers are normalised in blocks up to this length, so that dates and counters do not count as variation.
_SHORT_BLOCK_CHARS = 120
_NUMBER = re.compile("[0-9]+")

_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "label": pa.string(),
        "is_eligible": pa.bool_(),
        "has_title": pa.bool_(),
        "style": pa.int64(),
        "n_chars": pa.int64(),
        "n_link_chars": pa.int64(),
    }
)
_BLOCK_TYPE = pa.struct(
    {"node": pa.int64(), "feature": pa.int64(), "n_chars": pa.int64()}
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "story": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)
_TEXT_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "places": pa.list_(pa.int32()),
        "blocks": pa.list_(pa.string()),
    }
)


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _compute_subtree_sums(
    parents: Sequence[int], values: Sequence[float]
) -> list[float]:
    sums = list(values)
    for i in range(len(sums) - 1, 0, -1):
        sums[parents[i]] += sums[i]
    return sums


def _mark_subtrees(parents: Sequence[int], is_root: Sequence[bool]) -> list[bool]:
    """Return a mask of the given roots and all their descendants."""
    in_subtree = list(is_root)
    for i in range(1, len(in_subtree)):
        in_subtree[i] = in_subtree[i] or in_subtree[parents[i]]
    return in_subtree


def _mark_boilerplate(
    containers: Sequence[Container], parents: Sequence[int], title_counts: Sequence[int]
) -> list[bool]:
    """Return a mask of the subtrees that the markup labels as boilerplate.

    An article's own header and wrappers such as <div class="sidebar-layout"> are false positives, so they are exempt.
    """
    char_counts = _compute_subtree_sums(parents, [node.n_chars for node in containers])
    article_counts, main_counts = (
        _compute_subtree_sums(parents, [node.tag == tag for node in containers])
        for tag in ("article", "main")
    )
    in_article = _mark_subtrees(parents, [node.tag == "article" for node in containers])

    def is_exempt(i: int) -> bool:
        is_article_related = (
            in_article[i]
            or article_counts[i] > 0
            or char_counts[i] > char_counts[0] / 2
        )
        return main_counts[i] > 0 or (title_counts[i] > 0 and is_article_related)

    return _mark_subtrees(
        parents,
        [node.is_furniture and not is_exempt(i) for i, node in enumerate(containers)],
    )


def _mark_eligible(containers: Sequence[Container]) -> list[bool]:
    """Return a mask of the containers that can be part of the article, based on markup."""
    parents = [node.parent for node in containers]
    title_counts = _compute_subtree_sums(
        parents, [node.has_title for node in containers]
    )
    boilerplate_mask = _mark_boilerplate(containers, parents, title_counts)
    char_counts = _compute_subtree_sums(
        parents,
        [
            0 if is_boilerplate else node.n_chars
            for node, is_boilerplate in zip(containers, boilerplate_mask)
        ],
    )
    for tag in ("article", "main"):
        candidates = [
            i for i, node in enumerate(containers) if node.tag == tag and char_counts[i]
        ]
        roots = {i for i in candidates if title_counts[i]} or set(candidates)
        if (
            any(title_counts[i] for i in roots)
            or sum(char_counts[i] for i in roots) > char_counts[0] / 3
        ):
            article_mask = _mark_subtrees(
                parents, [i in roots for i in range(len(containers))]
            )
            return [
                in_article and not is_boilerplate
                for in_article, is_boilerplate in zip(article_mask, boilerplate_mask)
            ]
    return [not is_boilerplate for is_boilerplate in boilerplate_mask]


def _map_to_site_tree(host: str, page: Page) -> tuple[list[int], list[bool], int]:
    """Return each container's site tree node id and eligibility, and a hash of the page layout."""
    node_ids = [_hash(host)]
    sibling_counts = Counter()
    for container in page.containers[1:]:
        sibling_counts[key := (container.parent, container.label)] += 1
        node_ids.append(
            _hash(
                f"{container.label} {sibling_counts[key]}", node_ids[container.parent]
            )
        )
    eligible_mask = _mark_eligible(page.containers)
    return (
        node_ids,
        eligible_mask,
        _hash(
            repr(
                (
                    node_ids,
                    eligible_mask,
                    [container.has_title for container in page.containers],
                )
            )
        ),
    )


def _build_outline(host: str, html: str) -> dict:
    """Summarise a page as its nodes and block hashes. ``story`` is a hash of the layout and all eligible blocks."""
    page = parse_html(html)
    node_ids, eligible_mask, layout_hash = _map_to_site_tree(host, page)
    block_lengths = Counter()
    content_hash = layout_hash
    for container_idx, text in page.blocks:
        block_hash = _hash(
            _NUMBER.sub("0", text) if len(text) <= _SHORT_BLOCK_CHARS else text
        )
        block_lengths[node_ids[container_idx], block_hash] += len(text)
        content_hash = (
            _hash(str(block_hash), content_hash)
            if eligible_mask[container_idx]
            else content_hash
        )
    node_records = [
        (
            node_id,
            container.parent,
            container.label,
            is_eligible,
            container.has_title,
            _hash(" ".join(container.style)),
            container.n_chars,
            container.n_link_chars,
        )
        for node_id, is_eligible, container in zip(
            node_ids, eligible_mask, page.containers
        )
    ]
    block_records = [(*key, n_chars) for key, n_chars in block_lengths.items()]
    return {
        "host": host,
        "layout": layout_hash,
        "story": content_hash,
        "nodes": node_records,
        "blocks": block_records,
    }


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        outlines = map(
            _build_outline, batch["host"].to_pylist(), batch["html"].to_pylist()
        )
        yield pa.RecordBatch.from_pylist(list(outlines), _OUTLINE_SCHEMA)


def _extract_page_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = parse_html(html)
            _, eligible_mask, layout_hash = _map_to_site_tree(host, page)
            blocks = [block for block in page.blocks if eligible_mask[block[0]]]
            rows.append(
                {
                    "layout": layout_hash,
                    "places": [idx for idx, _ in blocks],
                    "blocks": [text for _, text in blocks],
                }
            )
        text_batch = pa.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)
        yield text_batch.append_column("page_id", batch["page_id"]).append_column(
            "url", batch["url"]
        )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = lower(
        regexp_extract(
            coalesce("url", lit("")), r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )
    return pages.select(
        "page_id", "url", host.alias("host"), coalesce("html", lit("")).alias("html")
    )


def _build_distinct_outlines(pages: DataFrame) -> DataFrame:
    """Build page outlines and deduplicate them, so that a frequently copied article is not mistaken for a template."""
    outlines = pages.select("host", "html").mapInArrow(
        _outline_pages, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    return outlines.dropDuplicates(["story"])


def _tree(outlines: DataFrame) -> DataFrame:
    char_sums = {name: f"sum({name})" for name in ("n_chars", "n_link_chars")}
    node_keys = ["node", "host", "label"]
    style_stats = aggregate(
        outlines.selectExpr("host", "inline(nodes)"),
        [*node_keys, "style"],
        {"n": "count(*)", **char_sums},
    )
    node_stats = aggregate(
        style_stats,
        node_keys,
        {
            "n_pages": "sum(n)",
            "n_styles": "count(*)",
            "sameness": "sum(n * ln(n))",
            **char_sums,
        },
    )
    feature_stats = aggregate(
        outlines.selectExpr("inline(blocks)"),
        ["node", "feature"],
        {"n": "count(*)", "size": "sum(n_chars)"},
    )
    content_entropies = aggregate(
        feature_stats, ["node"], {"spread": "sum(size * ln(n)) / sum(size)"}
    )
    return node_stats.join(content_entropies, "node", "left").selectExpr(
        *node_keys,
        "n_pages",
        "n_styles",
        "round(coalesce(1 - try_divide(sameness / n_pages, ln(n_pages)), 1), 9) AS presentation",
        "round(coalesce(1 - try_divide(spread, ln(n_pages)), 1), 9) AS content",
        "n_chars / n_pages AS mean_chars",
        "coalesce(try_divide(n_link_chars, n_chars), 0) AS link_share",
    )


def _prune_layout(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the layout's nodes whose direct text is kept."""

    def compute_importance(node: dict, content: float) -> float:
        return (
            content
            + (1 - content)
            * (1 - ATTENUATION ** (node["n_styles"] - 1))
            * node["presentation"]
        )

    parents = [node["parent"] for node in nodes]
    scores = [
        compute_importance(node, node["content"]) * (1 - node["link_share"])
        for node in nodes
    ]
    sizes = [node["mean_chars"] * node["is_eligible"] for node in nodes]
    weighted_scores = [score * size for score, size in zip(scores, sizes)]
    best_idx = max(range(len(nodes)), key=lambda i: (weighted_scores[i], sizes[i]))
    min_score = threshold * scores[best_idx]

    # A subtree's score combines its presentation importance with the length-weighted importance of its contents.
    subtree_sizes = _compute_subtree_sums(parents, sizes)
    subtree_scores = list(weighted_scores)
    is_noise = [False] * len(nodes)
    contains_best = _compute_subtree_sums(
        parents, [i == best_idx for i in range(len(nodes))]
    )
    for i in range(len(nodes) - 1, 0, -1):
        composite_score = (
            compute_importance(nodes[i], subtree_scores[i] / subtree_sizes[i])
            if subtree_sizes[i]
            else 0
        )
        subtree_scores[parents[i]] += composite_score * subtree_sizes[i]
        is_noise[i] = composite_score < min_score and not contains_best[i]
    keep_mask = [
        score >= min_score and not is_pruned
        for score, is_pruned in zip(scores, _mark_subtrees(parents, is_noise))
    ]
    in_article_tag = _mark_subtrees(
        parents, [node["label"].startswith("article.") for node in nodes]
    )[best_idx]
    return (
        keep_mask
        if in_article_tag
        else _restrict_to_article(nodes, keep_mask, weighted_scores, contains_best)
    )


def _restrict_to_article(
    nodes: list[dict],
    keep_mask: list[bool],
    weighted_scores: list[float],
    contains_best: list[int],
) -> list[bool]:
    """Restrict the mask to an untagged article: the smallest subtree with the title and most of the weighted score."""
    parents, weighted_scores = [node["parent"] for node in nodes], [
        score * keep for score, keep in zip(weighted_scores, keep_mask)
    ]
    title_counts = _compute_subtree_sums(
        parents,
        [
            score > 0 and node["has_title"]
            for score, node in zip(weighted_scores, nodes)
        ],
    )
    weighted_scores = _compute_subtree_sums(parents, weighted_scores)
    candidates = (
        i
        for i in range(len(nodes))
        if title_counts[i] == title_counts[0] > 0 and contains_best[i]
    )
    root = max(
        (i for i in candidates if weighted_scores[i] > weighted_scores[0] / 2),
        default=0,
    )
    article_mask = _mark_subtrees(parents, [i == root for i in range(len(nodes))])
    return [keep and in_article for keep, in_article in zip(keep_mask, article_mask)]


def _prune_layouts(outlines: DataFrame, tree: DataFrame, threshold: float) -> DataFrame:
    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep_masks = pa.array(
                [_prune_layout(nodes.as_py(), threshold) for nodes in batch["nodes"]],
                pa.list_(pa.bool_()),
            )
            yield pa.record_batch({"layout": batch["layout"], "stays": keep_masks})

    layouts = outlines.select("layout", "nodes").dropDuplicates(["layout"])
    layout_nodes = layouts.selectExpr(
        "layout", "posexplode(nodes) AS (place, own)"
    ).select(
        "layout",
        "place",
        "own.node",
        "own.parent",
        "own.label",
        "own.is_eligible",
        "own.has_title",
    )
    scored_nodes = lookup_join(layout_nodes, tree.drop("host", "label"), "node")
    fields = ", ".join(
        name for name in scored_nodes.columns if name not in ("node", "layout")
    )
    nodes_by_layout = aggregate(
        scored_nodes,
        ["layout"],
        {"nodes": f"sort_array(collect_list(struct({fields})))"},
    )
    return nodes_by_layout.mapInArrow(
        prune_batches, "layout bigint, stays array<boolean>"
    )


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return one row per node of each host's tree, with its page count, style count and importance, for inspection."""
    with Workspace(pages.sparkSession) as workspace:
        return workspace.keep(
            _tree(workspace.store(_build_distinct_outlines(_with_hosts(pages))))
        )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    A subtree is removed if its importance is below ``threshold`` times that of the node with the most important text.
    Blocks are joined in page order, separated by a blank line. Null or empty pages, and pages without an article, yield
    empty text. Pages without a host form one site. Duplicate rows are preserved, and extra columns are ignored.
    """
    pages = _with_hosts(pages)
    with Workspace(pages.sparkSession) as workspace:
        outlines = workspace.store(_build_distinct_outlines(pages))
        layout_masks = workspace.keep(
            _prune_layouts(outlines, workspace.store(_tree(outlines)), threshold)
        )
    page_blocks = pages.mapInArrow(
        _extract_page_blocks,
        from_arrow_schema(_TEXT_SCHEMA)
        .add(pages.schema["page_id"])
        .add("url", "string"),
    )
    main_texts = lookup_join(
        page_blocks, layout_masks, "layout", row_bytes="64 + 2 * size(stays)"
    ).selectExpr(
        "page_id",
        "url",
        r"array_join(filter(blocks, (block, number) -> stays[places[number]]), '\n\n') AS text",
    )
    return main_texts.withColumn("n_chars", length("text").cast("long"))
