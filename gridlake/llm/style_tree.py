"""Main-content extraction from web pages using site style trees (Yi, Liu and Li, 2003).

All pages of a host are merged into one tree, where boxes with the same path share a node. A node
is important if it varies across pages, either in *presentation* (the entropy of its child layouts)
or in *content* (how rarely its phrases repeat across pages). Template boilerplate is identical on
every page, so its subtrees have low importance and are pruned.

The merged tree is represented only as per-node counts with map-side aggregation, so a host's pages
never have to be collected in a single task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.llm.arrays import text_slices
from gridlake.llm.page_tree import Box, parse_page
from gridlake.llm.tables import stored
from gridlake.llm.url_rules import url_host

PAGE_SCHEMA = """struct<
    nodes array<long>, styles array<long>, phrases array<array<int>>,
    boxes array<struct<
        parent int, size int, link_chars int, is_allowed boolean, is_declared boolean>>,
    blocks array<struct<box int, text string>>>"""

# Split phrases on punctuation and digits, so template text still matches when counters or dates vary.
PHRASE_BREAKS = re.compile(r"[.!?:;|·•©\d]+")

# Controls how quickly a node's presentation score outweighs its descendants as its layout count grows.
ATTENUATION = 0.9

# Within markup-declared content, text repeated on fewer pages than this is treated as coincidental.
MIN_PAGES_TO_OVERRIDE_MARKUP = 5

PAGES_PER_SLICE = 256


def extract_main_text(
    pages: DataFrame,
    *,
    margin: float = 0.5,
    use_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL, main ``text`` and text length ``n_chars`` for each page.

    Importance ranges from 0 to 1. A subtree is pruned if it scores more than ``margin`` below the
    main content, so articles survive even when all of a host's pages are duplicates. Entropy cannot
    detect rotating ads, comments, or any boilerplate on a single-page host. To cover these cases,
    ``use_markup`` assigns importance 0 to elements marked up as boilerplate and, if the page has an
    ``article`` or ``main`` containing text, to everything outside it.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null, empty or textless HTML yields an empty string. A page without a host is treated as its own
    site. Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    input_df = pages.select(
        *aliased_exprs(
            id=quoted(id_column),
            url=f"string({quoted(url_column)})",
            html=f"make_valid_utf8(coalesce(string({quoted(html_column)}), ''))",
        )
    )
    passthrough_ddl = f"id {input_df.dtypes[0][1]}, url string"
    page_type = to_arrow_type(DataType.fromDDL(PAGE_SCHEMA))

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in text_slices(batch["html"])):
                sources = zip(chunk["host"].to_pylist(), chunk["html"].to_pylist())
                trees = [
                    _extract_page_features(host, html, use_markup)
                    for host, html in sources
                ]
                yield chunk.select(["id", "url"]).append_column(
                    "page", pa.array(trees, page_type)
                )

    def prune_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_SLICE):
                chunk = batch.slice(start, PAGES_PER_SLICE)
                trees = chunk.select(["boxes", "blocks", "scores"]).to_pylist()
                texts = pa.array(
                    [_join_main_blocks(**tree, margin=margin) for tree in trees],
                    pa.string(),
                )
                yield chunk.select(["id", "url"]).append_column("text", texts)

    parsed_df = stored(
        input_df.withColumn("host", url_host(col("url")))
        .mapInArrow(parse_pages, f"{passthrough_ddl}, page {PAGE_SCHEMA}")
        .selectExpr("id", "url", "page.*", "xxhash64(page.nodes) AS layout")
    )
    return (
        parsed_df.join(stored(_layout_scores(parsed_df)), "layout", "left")
        .select("id", "url", "boxes", "blocks", "scores")
        .mapInArrow(prune_pages, f"{passthrough_ddl}, text string")
        .withColumn("n_chars", length("text").cast("long"))
        .withColumnsRenamed({"id": id_column, "url": url_column})
    )


def _extract_page_features(host: str, html: str, use_markup: bool) -> dict:
    """Parse a page into boxes and blocks, and hash each box's site tree path, layout and phrases."""
    boxes, blocks = parse_page(html)
    sizes = [0] * len(boxes)
    phrases = [set() for _ in boxes]
    for box, text in blocks:
        sizes[box] += len(text)
        phrases[box].update(map(str.strip, PHRASE_BREAKS.split(text)))
    nodes, sibling_counts = [_hash(host)], Counter()
    for box in boxes[1:]:
        sibling_counts[box.parent, box.label] += 1
        nodes.append(
            _hash(
                f"{nodes[box.parent]} {box.label} {sibling_counts[box.parent, box.label]}"
            )
        )
    allowed = _allowed_by_markup(boxes, sizes) if use_markup else [True] * len(boxes)
    return {
        "nodes": nodes if host else [],
        "styles": [_hash(">".join(box.child_labels)) for box in boxes],
        "phrases": [
            [zlib.crc32(text.encode()) >> 1 for text in texts if text]
            for texts in phrases
        ],
        "boxes": [
            (
                box.parent,
                size,
                min(box.link_chars, size),
                is_allowed,
                use_markup and box.in_content,
            )
            for box, size, is_allowed in zip(boxes, sizes, allowed)
        ],
        "blocks": blocks,
    }


def _allowed_by_markup(boxes: list[Box], sizes: list[int]) -> list[bool]:
    allowed = [True]
    for box in boxes[1:]:
        allowed.append(allowed[box.parent] and not box.is_furniture)
    declared = [
        is_allowed and box.in_content for box, is_allowed in zip(boxes, allowed)
    ]
    return (
        declared
        if any(size for size, is_declared in zip(sizes, declared) if is_declared)
        else allowed
    )


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _node_scores(parsed_df: DataFrame) -> DataFrame:
    """Compute importance scores for nodes that appear on at least two pages.

    For a node on m pages, using base-m logarithms, presentation importance is the entropy of its
    layouts. A phrase on c pages has entropy log c, and content importance is 1 minus the mean
    entropy over all phrase occurrences. Both simplify to ``1 - sum(c log c) / sum(c)``.
    """
    feature_counts = (
        parsed_df.where("size(nodes) > 0")
        .selectExpr(
            "inline(arrays_zip(nodes, styles, phrases)) AS (node, style, phrases)"
        )
        .selectExpr("node", "posexplode(array(style) || phrases) AS (index, feature)")
        .groupBy("node", "feature", *aliased_exprs(is_style="index = 0"))
        .count()
    )

    def mean_log_expr(condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        return f"sum(count * ln(count)) {filter_clause} / sum(count) {filter_clause}"

    node_stats = feature_counts.groupBy("node").agg(
        *aliased_exprs(
            n_pages="sum(count) FILTER (WHERE is_style)",
            n_styles="count_if(is_style)",
            style_log=mean_log_expr("is_style"),
            phrase_log=mean_log_expr("NOT is_style"),
        )
    )
    return node_stats.where("n_pages > 1").selectExpr(
        *("node", "n_pages", "n_styles"),
        "round(1 - style_log / ln(n_pages), 6) AS presentation",
        "round(1 - coalesce(phrase_log / ln(n_pages), 0), 6) AS content",
    )


def _layout_scores(parsed_df: DataFrame) -> DataFrame:
    """Collect node ``scores`` per distinct page layout. Row size is bounded by a single page."""
    return (
        parsed_df.select("layout", "nodes")
        .distinct()
        .selectExpr("layout", "posexplode(nodes) AS (box, node)")
        .join(_node_scores(parsed_df), "node")
        .groupBy("layout")
        .agg(
            *aliased_exprs(
                scores="collect_list(struct(box, n_pages, n_styles, presentation, content))"
            )
        )
    )


def _join_main_blocks(
    boxes: list[dict], blocks: list[dict], scores: list[dict] | None, margin: float
) -> str:
    """Prune subtrees scoring more than ``margin`` below the main content and join the remaining text."""
    scores_by_box = {score["box"]: score for score in scores or ()}
    sizes = [box["size"] * box["is_allowed"] for box in boxes]
    content_scores = [
        _content_importance(box, scores_by_box.get(i)) for i, box in enumerate(boxes)
    ]
    branch_scores = _branch_importance(boxes, sizes, content_scores, scores_by_box)

    # Text length only breaks ties, such as when every box has zero importance.
    main_idx = max(
        range(len(boxes)), key=lambda i: (sizes[i] * content_scores[i], sizes[i])
    )
    cutoff = content_scores[main_idx] - margin
    main_path = set()
    while main_idx >= 0:
        main_path.add(main_idx)
        main_idx = boxes[main_idx]["parent"]
    keep_branch = [True]
    for i, box in enumerate(boxes[1:], 1):
        keep_branch.append(
            i in main_path or keep_branch[box["parent"]] and branch_scores[i] >= cutoff
        )
    keep_text = [
        size and keep and score >= cutoff
        for size, keep, score in zip(sizes, keep_branch, content_scores)
    ]
    return " ".join(block["text"] for block in blocks if keep_text[block["box"]])


def _content_importance(box: dict, score: dict | None) -> float:
    """Score the text directly inside a box. Link text scores zero outside markup-declared content."""
    if not (box["size"] and box["is_allowed"]):
        return 0.0
    if box["is_declared"]:
        return (
            score["content"]
            if score and score["n_pages"] >= MIN_PAGES_TO_OVERRIDE_MARKUP
            else 1.0
        )
    return (score["content"] if score else 1.0) * (1 - box["link_chars"] / box["size"])


def _branch_importance(
    boxes: list[dict],
    sizes: list[int],
    content_scores: list[float],
    scores_by_box: dict[int, dict],
) -> list[float]:
    """Return each subtree's length-weighted mean importance, boosted by its presentation score.

    A fixed layout never lowers the score; otherwise every wrapper element would dilute an article.
    """
    subtree_sizes = list(sizes)
    weighted_sums = [size * value for size, value in zip(sizes, content_scores)]
    branch_scores = [0.0] * len(boxes)
    for i in range(len(boxes) - 1, 0, -1):
        importance = weighted_sums[i] / (subtree_sizes[i] or 1)
        score = scores_by_box.get(i)
        if score and score["presentation"] > importance:
            importance += (1 - ATTENUATION ** score["n_styles"]) * (
                score["presentation"] - importance
            )
        branch_scores[i] = importance
        subtree_sizes[boxes[i]["parent"]] += subtree_sizes[i]
        weighted_sums[boxes[i]["parent"]] += subtree_sizes[i] * importance
    return branch_scores
