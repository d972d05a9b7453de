"""Extract main text from web pages using site style trees (Yi, Liu and Li, "Eliminating Noisy Information", 2003).

A host's page outlines are merged into one tree, with nodes keyed by their path from the root. A node's importance
measures how much it varies across pages: *presentation* is the entropy of its child arrangements, and *content* is
one minus the entropy of its blocks' distribution over the site's pages. Templates score low.

The tree is stored only as rows aggregated by node, so even a very large host is distributed across all tasks.
Branches are classified once per *layout*, a structure shared by many pages, and each page keeps the text blocks of
the retained nodes.

Entropy cannot detect ads, menus or comments that differ on every page, or any noise on a single-page host. Links
and branches whose markup identifies them as boilerplate therefore get zero importance.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import map_partition_rows
from tallyhouse.llm.html_outline import Outline
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize, materialized

# Weight of a node's subtree in its composite importance; the remainder goes to its own presentation score.
ATTENUATION = 0.9

# A branch is noise if all its nodes score below this fraction of the main branch's importance.
NOISE_THRESHOLD = 0.35

# Elements used only for page layout.
_LAYOUT_TAGS = ("div", "form", "section", "table", "td")

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_OUTLINES_SCHEMA = """page_id long, url string, layout long,
    blocks array<struct<node: int, text: string, linked: int, is_repeat: boolean>>,
    nodes array<struct<key: long, style: long, parent: int, tag: string, is_furniture: boolean, has_headline: boolean>>
"""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each input row (``page_id``, ``url``, ``html``).

    Retained blocks are joined with a space in page order. The text is empty for null, empty or boilerplate-only HTML.
    A page whose URL is null or has no host is scored on its own. Every row produces a result regardless of its id,
    but pages with identical text count once in the tree. HTML is never truncated, and other columns are ignored.
    """
    site = F.coalesce(
        F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")),
        F.md5("html"),
    )
    pages_with_site = pages.select(
        F.col("page_id").cast("long"), "url", site.alias("site"), "html"
    )
    outlines = materialize(
        map_partition_rows(pages_with_site, _outline_pages, _OUTLINES_SCHEMA)
    )
    with materialized(_deduplicate_pages(outlines)) as distinct_pages:
        layouts = materialize(_distinct_layouts(outlines, distinct_pages))
        layout_nodes = layouts.select(
            "layout",
            "pages",
            F.col("nodes")[0]["key"].alias("root"),
            F.posexplode("nodes"),
        )
        layout_nodes = layout_nodes.select(
            "layout", "pages", "root", F.col("pos").alias("index"), "col.*"
        )
        keep_flags = materialize(
            _classify_layout_nodes(
                layout_nodes, build_style_tree(layout_nodes, distinct_pages)
            )
        )
    content_blocks = F.filter("blocks", lambda block: F.col("keeps")[block["node"]])
    pages_with_flags = lookup(
        outlines.drop("nodes"), keep_flags, ["layout"], spread_by=["page_id", "url"]
    )
    return pages_with_flags.select(
        "page_id", "url", F.array_join(content_blocks["text"], " ").alias("text")
    )


def build_style_tree(layout_nodes: DataFrame, distinct_pages: DataFrame) -> DataFrame:
    """Compute each node ``key``'s ``presentation`` and ``content`` scores (0 to 1) and its own ``chars`` per page."""
    style_counts = layout_nodes.groupBy("root", "key", "style").agg(
        F.sum("pages").alias("uses")
    )
    node_stats = style_counts.groupBy("root", "key").agg(
        F.sum("uses").alias("pages"),
        F.expr("sum(uses * ln(uses)) / sum(uses) as style_repeats"),
    )
    block_counts = (
        distinct_pages.select(F.inline("features"))
        .groupBy("key", "feature", "chars", "linked")
        .count()
    )
    content_stats = block_counts.groupBy("key").agg(
        F.expr("sum(count * chars) as chars"),
        F.expr("sum(count * linked) / sum(count * chars) as link_share"),
        F.expr("sum(count * chars * ln(count)) / sum(count * chars) as block_repeats"),
    )
    site_stats = (
        layout_nodes.filter("index = 0")
        .groupBy("root")
        .agg(F.sum("pages").alias("site_pages"))
    )
    tree = lookup(
        node_stats.join(content_stats, "key", "left"),
        site_stats,
        ["root"],
        spread_by=["key"],
        skew_like=layout_nodes,
    )
    return tree.selectExpr(
        "key",
        "1 - style_repeats / ln(greatest(pages, 2)) as presentation",
        "coalesce((1 - block_repeats / ln(greatest(site_pages, 2))) * (1 - link_share), 0) as content",
        "coalesce(chars / pages, 0) as chars",
    )


@dataclass(eq=False)
class _Branch:
    """A layout node with its site style tree scores and subtree aggregates."""

    index: int
    parent: int
    tag: str
    is_furniture: bool
    has_headline: bool
    presentation: float
    content: float
    chars: float
    children: list = field(default_factory=list)
    has_landmark: bool = False
    size: float = 0.0
    weight: float = 0.0
    composite: float = 0.0
    peak: float = 0.0

    def total_up(self) -> None:
        """Compute the subtree aggregates. Must be called on the children first."""
        self.size = self.chars + sum(child.size for child in self.children)
        self.weight = self.chars * self.content + sum(
            child.weight for child in self.children
        )
        self.has_landmark = self.tag in ("article", "main") or any(
            child.has_landmark for child in self.children
        )
        self.has_headline |= any(child.has_headline for child in self.children)
        self.composite = self.content
        if self.children:
            weighted_sum = self.chars * self.content + sum(
                child.size * child.composite for child in self.children
            )
            self.composite = (
                1 - ATTENUATION
            ) * self.presentation + ATTENUATION * weighted_sum / self.size
        self.peak = max(
            self.content, self.composite, *(child.peak for child in self.children)
        )

    def main_child(self) -> "_Branch | None":
        """Return the child containing the article, or None if this node is the article root."""
        major_children = [
            child for child in self.children if child.weight >= 0.2 * self.weight
        ]
        articles = [
            child
            for child in self.children
            if child.has_landmark and child.has_headline
        ]
        headline_children = [child for child in major_children if child.has_headline]
        landmarks = [child for child in self.children if child.has_landmark]
        if self.tag == "article" or not (
            candidates := articles or headline_children or landmarks or major_children
        ):
            return None
        best = max(candidates, key=lambda child: child.weight)
        if best.has_landmark:
            owns_headline = self.has_headline and not any(
                child.has_headline for child in self.children
            )
            return None if owns_headline else best
        has_own_content = (
            self.tag == "main" or self.chars * self.content >= 0.2 * self.weight
        )
        covers_article = (
            best.has_headline if self.has_headline else best.weight >= 0.5 * self.weight
        )
        has_sibling_sections = (
            best.tag == "section"
            and sum(child.tag == "section" for child in self.children) > 1
        )
        return (
            best
            if covers_article
            and best.tag in _LAYOUT_TAGS
            and not has_own_content
            and not has_sibling_sections
            else None
        )


def _compute_keep_flags(nodes: list[dict]) -> list[bool]:
    """Return whether to keep each layout node's own text blocks. Parents must precede their children in ``nodes``."""
    branches = [
        _Branch(**node | {"content": max(node["content"], 0.01) * bool(node["chars"])})
        for node in nodes
    ]
    wrappers = _find_content_wrappers(branches)
    for branch in reversed(branches):
        branch.children.reverse()
        branch.total_up()
        if (
            branch.index
            and branch.size
            and (not branch.is_furniture or branch.index in wrappers)
        ):
            branches[branch.parent].children.append(branch)

    main_branch = branches[0]
    while child := main_branch.main_child():
        main_branch = child
    min_importance = NOISE_THRESHOLD * main_branch.weight / (main_branch.size or 1)
    keep_flags = [False] * len(branches)
    stack = [main_branch]
    while stack:
        branch = stack.pop()
        keep_flags[branch.index] = (
            branch.content >= min_importance or branch.tag == "article"
        )
        stack += [child for child in branch.children if child.peak >= min_importance]
    return keep_flags


def _find_content_wrappers(branches: list[_Branch]) -> set[int]:
    """Return the indices of nodes containing the headline and most of the page's text.

    These are never treated as boilerplate, even with a class name such as "sidebar-layout".
    """
    sizes = [branch.chars for branch in branches]
    has_headline_or_main = [
        branch.has_headline or branch.tag == "main" for branch in branches
    ]
    for branch in reversed(branches[1:]):
        sizes[branch.parent] += sizes[branch.index]
        has_headline_or_main[branch.parent] |= has_headline_or_main[branch.index]
    container_indices = (
        branch.index
        for branch in branches
        if branch.tag in (*_LAYOUT_TAGS, "article", "main")
    )
    return {
        index
        for index in container_indices
        if has_headline_or_main[index] and sizes[index] > sizes[0] / 2
    }


def _outline_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, site, html in rows:
        outline, nodes = Outline(html or ""), []
        for node in outline.nodes:
            key = _hash(f"{nodes[node.parent][0]}/{node.label}" if nodes else str(site))
            style = _hash("/".join(node.children))
            nodes.append(
                (
                    key,
                    style,
                    node.parent,
                    node.tag,
                    node.is_furniture,
                    node.has_headline,
                )
            )
        first_positions = {}
        blocks = [
            (*block, first_positions.setdefault(block, pos) < pos)
            for pos, block in enumerate(outline.blocks)
        ]
        yield page_id, url, _hash(repr(nodes)), blocks, nodes


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Return each distinct page's ``layout`` and ``features`` (node key, text hash and lengths per unique block)."""
    features_expr = """transform(filter(blocks, block -> not block.is_repeat), block -> struct(
        nodes[block.node].key as key, hash(block.text) as feature, length(block.text) as chars, block.linked as linked
    ))"""
    return outlines.select("layout", F.expr(features_expr).alias("features")).distinct()


def _distinct_layouts(outlines: DataFrame, distinct_pages: DataFrame) -> DataFrame:
    page_counts = distinct_pages.groupBy("layout").agg(F.count("*").alias("pages"))
    return outlines.select("layout", "nodes").distinct().join(page_counts, "layout")


def _classify_layout_nodes(layout_nodes: DataFrame, tree: DataFrame) -> DataFrame:
    """Return a ``keeps`` array per ``layout``, with one flag per node. Each group is bounded by one page's size."""
    node_struct = F.struct(
        "index",
        "parent",
        "tag",
        "is_furniture",
        "has_headline",
        "presentation",
        "content",
        "chars",
    )
    nodes_by_layout = lookup(layout_nodes, tree, ["key"], spread_by=["layout"]).groupBy(
        "layout"
    )
    return map_partition_rows(
        nodes_by_layout.agg(F.sort_array(F.collect_list(node_struct))),
        lambda rows: ((layout, _compute_keep_flags(nodes)) for layout, nodes in rows),
        "layout long, keeps array<boolean>",
    )
