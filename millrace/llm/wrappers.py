"""Extract the main text of web pages using per-host wrapper induction.

1. Align and merge the distinct DOM trees of a host's pages into one skeleton tree.
2. Align each page with that skeleton to assign each text block to a slot.
3. Use counts across the host's pages to separate constant template nodes from variable slots.
4. Build each page's text from the variable slots in and around the host's main slot.

Ads and comments also vary between pages, and a single-page host has no constant nodes. Elements
that are marked up as navigation, ads or comments, or that have a high link density, are therefore
removed as well.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.llm import urls
from millrace.llm.dom import HEADING_TAGS, Node, parse
from millrace.llm.steps import Materializer, stored, workspace
from millrace.llm.tasks import Rows, map_rows
from millrace.llm.tree_matching import (
    Alignment,
    Shape,
    align,
    from_lists,
    merge,
    shape_of,
)
from millrace.operators.combine import aggregate

_MENU_LINK_DENSITY = 2 / 3
_MIN_TEMPLATE_SLOT_SHARE = 0.01
_SHAPES_PER_MERGE = 64


class _Block(NamedTuple):
    slot: str
    container: str
    tag: str
    in_article: bool
    text: str


@dataclass(frozen=True)
class WrapperInduction:
    """Main-text extractor and its settings. Pages with identical text count once in all thresholds.

    A text block is constant if it appears in the same slot on at least ``constant_share`` of a
    host's pages and on at least ``min_pages`` pages. A slot outside the article is part of the
    template if its values each appear at least ``slot_repeats`` times on average (e.g. rotating
    banners). A skeleton contains every node of every page. If ``use_markup`` is false, semantic
    markup hints are ignored.
    """

    constant_share: float = 0.9
    min_pages: int = 5
    slot_repeats: float = 2.0
    use_markup: bool = True

    def extract(
        self,
        pages: DataFrame,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> DataFrame:
        """Return the id, URL, extracted ``text`` and ``n_chars`` for each input row.

        Text blocks are joined in document order with a single space. Null, empty or
        boilerplate-only HTML yields empty text. Pages without a host are grouped as one host. Ids
        pass through unchanged, including nulls and duplicates. Pages are never truncated, and an
        empty input returns no rows.
        """
        input_df = pages.select(
            F.col(quoted(id_column)).alias("id"),
            F.col(quoted(url_column)).alias("url"),
            urls.host(F.col(quoted(url_column))).alias("host"),
            F.coalesce(quoted(html_column), F.lit("")).cast("binary").alias("html"),
        )
        with workspace(pages.sparkSession) as materialize:
            blocks_df = stored(
                self._slotted(input_df, _build_skeletons(input_df, materialize))
            )
        joined_df = blocks_df.join(stored(self._wrappers(blocks_df)), "host", "left")
        varying_sql = """filter(blocks, block ->
            (block.in_article OR NOT array_contains(template_slots, xxhash64(block.slot)))
            AND NOT array_contains(constants, xxhash64(block.slot, block.text)))"""
        in_body = "startswith(block.container, body)"
        is_intro = (
            "startswith(body, block.container) AND block.tag RLIKE '^(p|h[2-6])?$'"
        )
        content_sql = f"""CASE
            WHEN exists(varying, block -> block.in_article)
                THEN filter(varying, block -> block.in_article)
            WHEN exists(varying, block -> {in_body})
                THEN filter(varying, block -> {in_body} OR {is_intro} OR block.tag = 'h1')
            ELSE varying END"""
        text_df = joined_df.withColumn("varying", F.expr(varying_sql)).selectExpr(
            "id", "url", f"array_join(({content_sql}).text, ' ') AS text"
        )
        return text_df.selectExpr(
            f"id AS {quoted(id_column)}",
            f"url AS {quoted(url_column)}",
            "text",
            "bigint(length(text)) AS n_chars",
        )

    def _slotted(self, pages: DataFrame, skeletons: DataFrame) -> DataFrame:
        def assign_slots(rows: Rows) -> Rows:
            for host, page_id, url, html, skeleton in rows:
                tree = _parse_html(html)
                alignment = align(shape_of(tree), _deserialize_skeleton(skeleton))
                blocks = self._blocks(
                    tree, alignment, "", "", False, _count_chars(tree)
                )
                first_index: dict[_Block, int] = {}
                flagged = [
                    (*b, first_index.setdefault(b, i) == i)
                    for i, b in enumerate(blocks)
                ]
                yield page_id, url, host, flagged

        schema = f"""id {pages.schema["id"].dataType.simpleString()}, url string, host string,
            blocks array<struct<slot string, container string, tag string, in_article boolean,
                                text string, is_first boolean>>"""
        return map_rows(pages.join(skeletons, "host"), assign_slots, schema)

    def _blocks(
        self,
        node: Node,
        alignment: Alignment,
        slot: str,
        container: str,
        in_article: bool,
        page_chars: int,
    ) -> Iterator[_Block]:
        """Yield a subtree's text blocks in document order. A slot is a skeleton node's path."""
        if self.use_markup:
            is_headline = in_article and node.tag == "header"
            if (
                node.is_furniture
                and not is_headline
                and not _encloses_article(node, page_chars)
            ):
                return
            in_article = in_article or node.is_article
            if _is_menu(node, in_article):
                return
        for text in node.texts:
            yield _Block(slot, container, node.tag, in_article, text)
        path = f"{container}{node.label} "
        for position, child in enumerate(node.children):
            index, child_alignment = alignment[position]
            yield from self._blocks(
                child, child_alignment, f"{slot}/{index}", path, in_article, page_chars
            )

    def _wrappers(self, blocks_df: DataFrame) -> DataFrame:
        """Compute ``template_slots``, ``constants`` and ``body`` (main slot container) per host.

        Both arrays only include entries found on a minimum fraction of the host's pages, so their
        size does not grow with the page count.
        """
        outlines_df = blocks_df.selectExpr(
            "host",
            """transform(filter(blocks, block -> block.is_first), block -> struct(
                xxhash64(block.slot) AS slot, block.container AS container, block.tag AS tag,
                xxhash64(block.slot, block.text) AS value, length(block.text) AS chars
            )) AS outline""",
        ).distinct()
        slot_keys = ["host", "slot", "container", "tag"]
        value_counts_df = aggregate(
            outlines_df.selectExpr("host", "inline(outline)"),
            [*slot_keys, "value", "chars"],
            {"pages": "count(*)"},
        ).join(
            stored(aggregate(outlines_df, ["host"], {"host_pages": "count(*)"})), "host"
        )
        is_constant = (
            f"pages >= greatest({self.min_pages}, {self.constant_share} * host_pages)"
        )
        slot_stats_df = aggregate(
            value_counts_df,
            slot_keys,
            {
                "chars": "sum(chars)",
                "repeats": f"""avg(pages) >= {self.slot_repeats}
                               AND sum(pages) >= {_MIN_TEMPLATE_SLOT_SHARE} * max(host_pages)""",
                "constants": f"collect_list(value) FILTER (WHERE {is_constant})",
                "mostly_constant": f"sum(if({is_constant}, 1, -1) * pages * chars) > 0",
            },
        )
        host_stats_df = aggregate(
            slot_stats_df,
            ["host"],
            {
                "main": "max(struct(chars, slot, container, mostly_constant))",
                "repeating": "collect_list(slot) FILTER (WHERE repeats)",
                "constants": "flatten(collect_list(constants) FILTER (WHERE size(constants) > 0))",
            },
        )
        # A mostly constant main slot means near-duplicate pages, so no template can be inferred.
        return host_stats_df.selectExpr(
            "host",
            "main.container AS body",
            """if(main.mostly_constant, array(), array_remove(repeating, main.slot))
               AS template_slots""",
            "if(main.mostly_constant, array(), constants) AS constants",
        )


def _build_skeletons(pages: DataFrame, materialize: Materializer) -> DataFrame:
    """Build one ``skeleton`` per host by iteratively merging its page shapes in batches."""

    def extract_shapes(rows: Rows) -> Rows:
        for host, html in rows:
            yield host, json.dumps(shape_of(_parse_html(html)))

    def merge_shapes(groups: Rows) -> Rows:
        for host, bucket, shapes in groups:
            skeleton: Shape = ("body", ())
            for shape in map(
                _deserialize_skeleton, sorted(shapes, key=lambda s: (-len(s), s))
            ):
                skeleton = merge(shape, skeleton, align(shape, skeleton))
            yield host, bucket, json.dumps(skeleton)

    shapes_df = map_rows(
        pages.select("host", "html"), extract_shapes, "host string, skeleton string"
    )
    shapes_df = materialize(shapes_df.distinct())
    num_buckets = shapes_df.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    merged_df = shapes_df.selectExpr(
        "host", f"pmod(xxhash64(skeleton), {num_buckets}) AS part", "skeleton"
    )
    while num_buckets > 1:
        num_buckets = -(-num_buckets // _SHAPES_PER_MERGE)
        bucketed_df = merged_df.withColumn("part", F.col("part") % num_buckets)
        grouped_df = aggregate(
            bucketed_df, ["host", "part"], {"shapes": "collect_list(skeleton)"}
        )
        merged_df = materialize(
            map_rows(
                grouped_df, merge_shapes, "host string, part long, skeleton string"
            )
        )
    return merged_df.drop("part")


def _parse_html(html: bytes) -> Node:
    return parse(html.decode(errors="replace"))


@lru_cache(maxsize=256)
def _deserialize_skeleton(serialized: str) -> Shape:
    return from_lists(json.loads(serialized))


def _count_chars(node: Node) -> int:
    return sum(map(len, node.texts)) + sum(map(_count_chars, node.children))


def _contains_tag(node: Node, tag: str) -> bool:
    return node.tag == tag or any(_contains_tag(child, tag) for child in node.children)


def _encloses_article(node: Node, page_chars: int) -> bool:
    """Return whether the node wraps the page's main content.

    Some sites wrap the whole page in a form or a boilerplate-like class such as ``sidebar-left``.
    """
    return _contains_tag(node, "main") or (
        node.tag != "header"
        and _contains_tag(node, "h1")
        and (_contains_tag(node, "article") or 2 * _count_chars(node) > page_chars)
    )


def _is_menu(node: Node, in_article: bool) -> bool:
    if node.tag in HEADING_TAGS or (in_article and node.tag == "p"):
        return False
    return node.link_chars > _MENU_LINK_DENSITY * sum(map(len, node.texts))
