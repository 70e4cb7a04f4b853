"""Main content extraction from web pages using a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). A
host's pages are merged into one tree whose nodes are element paths. Template content repeats across
pages and so has low entropy, while article content has high entropy.

The tree is a table with one row per node, built with partial aggregation so that no task holds an
entire site.
"""

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from eventdock.llm.batches import converted
from eventdock.llm.dom import Node, parse_html
from eventdock.llm.expressions import null_to_empty
from eventdock.llm.tables import broadcast_or_salted_join, stored
from eventdock.llm.urls import extract_host

MIN_IMPORTANCE = 0.5

# A node's presentation entropy is weighted by 1 - ATTENUATION ** n_styles.
ATTENUATION = 0.9

# Node roles inferred from markup: boilerplate, unmarked content and article content.
FURNITURE, PLAIN, ARTICLE = range(3)

# Entropy estimates from only a few pages are unreliable, so they are smoothed with this many
# pseudo-pages, each scored with the prior importance of the node's role.
PRIOR_PAGES = 3
PRIOR_IMPORTANCE = {PLAIN: 0.7, ARTICLE: 1.0}

# Exponent applied to variety. Higher outside marked articles, as templates often rotate texts.
STRICTNESS = {PLAIN: 3, ARTICLE: 1}

_NODE_TYPE = pa.struct(
    {
        "path": pa.int64(),
        "parent": pa.int32(),
        "role": pa.int32(),
        "style": pa.int64(),
        "n_chars": pa.int64(),
        "link_chars": pa.int64(),
    }
)
_BLOCK_TYPE = pa.struct({"place": pa.int32(), "path": pa.int64(), "text": pa.string()})
_PAGE_TYPE = pa.struct(
    {
        "content": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE, trust_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of ``html`` with noisy subtrees pruned.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed.
    Each page's most informative branch is always kept, so near-duplicate pages keep their article.

    Comments, and ads on small sites, vary as much as articles do. With ``trust_markup``, content
    that is marked up as such, or lies outside a marked article, gets zero importance.

    Null or empty HTML gives an empty string. Pages without a host are grouped as one site.
    Duplicate pages count once in the tree. Every row is returned and parsed without truncation,
    including rows with null or duplicate ids. Empty input gives empty output, and other columns
    are ignored.
    """
    parsed = stored(parse_pages(pages, trust_markup), "parsed_pages")
    tree = stored(style_tree(parsed), "style_tree")

    def compute_masks(layouts: pa.Array) -> pa.Array:
        masks = [
            _select_content_nodes(layout.as_py(), min_importance) for layout in layouts
        ]
        return pa.array(masks, pa.list_(pa.bool_()))

    # Pages with the same nodes share a content mask, so compute it once per layout.
    layout_nodes = (
        parsed.select("site", "layout", posexplode("nodes").alias("place", "node"))
        .select("layout", "place", _node_id("node.path"), "node.parent", "node.role")
        .distinct()
    )
    node = struct("place", "parent", "role", *tree.drop("node_id").columns)
    layout_masks = (
        broadcast_or_salted_join(layout_nodes, tree, ["node_id"], "layout")
        .groupBy("layout")
        .agg(sort_array(collect_list(node)).alias("nodes"))
        .select(
            "layout", arrow_udf(compute_masks, "array<boolean>")("nodes").alias("stays")
        )
    )
    blocks = F.filter("blocks", lambda block: col("stays")[block["place"]])
    pages = parsed.select("page_id", "url", "layout", "blocks")
    return broadcast_or_salted_join(
        pages, stored(layout_masks, "layouts"), ["layout"], "page_id"
    ).select("page_id", "url", array_join(blocks["text"], "\n").alias("text"))


def parse_pages(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Parse pages into ``nodes``, ``blocks``, and ``site``, ``content`` and ``layout`` hashes."""

    def parse_batch(html_batch: pa.Array) -> list[tuple]:
        return [_parse_page(html, trust_markup) for html in html_batch.to_pylist()]

    page = converted(null_to_empty("html"), lambda: parse_batch, _PAGE_TYPE).alias(
        "page"
    )
    layout = xxhash64("site", "nodes.path", "nodes.role")
    return (
        pages.select("page_id", "url", page)
        .select("page_id", "url", xxhash64(extract_host("url")).alias("site"), "page.*")
        .withColumn("layout", layout)
    )


def style_tree(parsed: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`parse_pages` into one row per ``node_id`` of each site.

    - ``n_pages``, ``n_styles``: the node's page count and number of distinct child sequences.
    - ``presentation``: the entropy of those styles, in base ``n_pages``.
    - ``variety``: 1 minus the mean entropy of each text's distribution over pages (same base).
    - ``mean_chars``, ``link_share``: the mean length and link density of the node's own text.
    """
    n, n_pages = col("n"), col("n_pages")
    chars = F.sum("n_chars")
    link_chars = F.sum("link_chars")
    style_stats = (
        parsed.select("site", "content", inline("nodes"))
        .groupBy(_node_id("path"), "content")
        .agg(*(F.max(name).alias(name) for name in ("style", "n_chars", "link_chars")))
        .groupBy("node_id", "style")
        .agg(
            count("*").alias("n"),
            chars.alias("n_chars"),
            link_chars.alias("link_chars"),
        )
        .groupBy("node_id")
        .agg(
            F.sum(n).alias("n_pages"),
            count("*").alias("n_styles"),
            (F.sum(n * log(n)) / F.sum(n)).alias("presentation"),
            (chars / F.sum(n)).alias("mean_chars"),
            coalesce(try_divide(link_chars, chars), lit(0.0)).alias("link_share"),
        )
    )
    text_hash = xxhash64("text").alias("wording")
    weight = n * col("n_chars")
    text_stats = (
        parsed.select("site", "content", inline("blocks"))
        .groupBy(_node_id("path"), text_hash, length("text").alias("n_chars"))
        .agg(count_distinct("content").alias("n"))
        .groupBy("node_id")
        .agg((F.sum(weight * log(n)) / F.sum(weight)).alias("variety"))
    )
    entropies = {
        name: 1 - coalesce(try_divide(name, log(n_pages)), lit(0.0))
        for name in ("presentation", "variety")
    }
    return style_stats.join(text_stats, "node_id", "left").withColumns(entropies)


def _node_id(path_col: str) -> Column:
    return xxhash64("site", path_col).alias("node_id")


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_page(html: str, trust_markup: bool) -> tuple:
    nodes, blocks = parse_html(html)
    roles = _assign_roles(nodes) if trust_markup else [PLAIN] * len(nodes)
    paths, node_rows = [], []
    for node, role in zip(nodes, roles):
        paths.append(_hash(node.label, paths[node.parent] if paths else 0))
        style = _hash("\n".join(node.children))
        node_rows.append(
            (paths[-1], node.parent, role, style, node.n_chars, node.link_chars)
        )
    content_hash = _hash("\n".join(text for i, text in blocks if roles[i] != FURNITURE))
    return content_hash, node_rows, [(i, paths[i], text) for i, text in blocks]


def _assign_roles(nodes: Sequence[Node]) -> list[int]:
    def sum_subtrees(values: list[int]) -> list[int]:
        for i in range(len(nodes) - 1, 0, -1):
            values[nodes[i].parent] += values[i]
        return values

    chars = sum_subtrees([node.n_chars for node in nodes])
    n_main, n_h1 = (
        sum_subtrees([node.tag == tag for node in nodes]) for tag in ("main", "h1")
    )
    roles = [PLAIN]
    for i, node in enumerate(nodes[1:], 1):
        wraps_article = n_main[i] or (n_h1[i] and 2 * chars[i] > chars[0])
        if (
            roles[node.parent] == FURNITURE
            or node.marked
            or (node.suspect and not wraps_article)
        ):
            roles.append(FURNITURE)
        else:
            roles.append(
                ARTICLE if node.tag in ("article", "main") else roles[node.parent]
            )

    plain_chars, article_chars = (
        sum(node.n_chars for node, node_role in zip(nodes, roles) if node_role == role)
        for role in (PLAIN, ARTICLE)
    )
    for i, node in enumerate(nodes):
        if roles[i] == PLAIN and node.tag == "h1":
            roles[i] = ARTICLE
        elif roles[i] == PLAIN and article_chars > plain_chars:
            roles[i] = FURNITURE
    return roles


def _select_content_nodes(nodes: Sequence[dict], threshold: float) -> list[bool]:
    """Return a boolean mask of the layout nodes whose text is kept.

    A subtree's importance is the length-weighted mean over its text, boosted by its presentation
    entropy. A subtree below the threshold is pruned entirely unless it contains the article.
    """
    scores = list(map(_text_importance, nodes))
    chars = [node["mean_chars"] * (node["role"] != FURNITURE) for node in nodes]
    weighted_scores = [score * size for score, size in zip(scores, chars)]
    best_index = (
        weighted_scores.index(max(weighted_scores)) if any(weighted_scores) else -1
    )
    is_content = [
        score >= threshold or i == best_index for i, score in enumerate(scores)
    ]
    has_article = [
        i == best_index or (node["role"] == ARTICLE and is_content[i])
        for i, node in enumerate(nodes)
    ]
    for i in range(len(nodes) - 1, 0, -1):
        parent = nodes[i]["parent"]
        chars[parent] += chars[i]
        weighted_scores[parent] += weighted_scores[i]
        has_article[parent] |= has_article[i]

    is_reachable = []
    for i, node in enumerate(nodes):
        mean_score = weighted_scores[i] / chars[i] if chars[i] else 0.0
        presentation = (1 - ATTENUATION ** node["n_styles"]) * node["presentation"]
        keep_subtree = (
            has_article[i] or mean_score + (1 - mean_score) * presentation >= threshold
        )
        is_reachable.append(keep_subtree and (i == 0 or is_reachable[node["parent"]]))
    return [
        reachable and content for reachable, content in zip(is_reachable, is_content)
    ]


def _text_importance(node: dict) -> float:
    if node["role"] == FURNITURE:
        return 0.0
    observed = node["n_pages"] * node["variety"] ** STRICTNESS[node["role"]]
    prior = PRIOR_PAGES * PRIOR_IMPORTANCE[node["role"]]
    text_weight = 1 if node["role"] == ARTICLE else 1 - node["link_share"]
    return round(text_weight * (observed + prior) / (node["n_pages"] + PRIOR_PAGES), 9)
