"""Extract the main text of web pages by wrapper induction, inferring one wrapper per host from all its pages.

Each task aligns its pages into one partial wrapper per host. These are merged in two further stages, so the work
for a skewed host is spread across all tasks and inference never shuffles the pages.

Each page is then aligned with its host's wrapper. The article is the container whose text slots have the most prose,
averaged over the host's pages. Literals (the host's template text), link-heavy slots, repeated records such as
comments, and elements marked up as boilerplate are excluded. Elements with no match in the wrapper fall back to the
page's own statistics.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import Columns, map_batches, iter_slices, sanitize_text
from lapsewatch.llm.frames import adaptive_join
from lapsewatch.llm.markup import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    PROSE_TAGS,
    parse_page,
    tag_of,
)
from lapsewatch.llm.urls import extract_host
from lapsewatch.llm.wrappers import Element, align, pool_label

# Maximum elements with rare labels tracked per wrapper. Rarer ones are pooled by tag; templates are kept intact.
MAX_ELEMENTS = 1000
# Number of buckets used to pre-aggregate a host's partial wrappers before the final merge.
NUM_BUCKETS = 256

# A task flushes its wrappers once their total element count exceeds this.
_ELEMENTS_PER_TASK = 100_000
_WRAPPER_SCHEMA = "host string, bucket int, wrapper string"
_WRAPPERS_PER_BATCH = 64
# Prose score multiplier, applied once for <main> or being in an <article>, and again for being next to the headline.
_LANDMARK_BONUS = 4
_MAX_LINK_DENSITY = 0.7
_HEADER_PATTERN = re.compile("head|banner", re.IGNORECASE)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (article blocks joined by blank lines) for each input row.

    ``wrappers`` are inferred from the pages if omitted. Character references are decoded, and whitespace and
    single line breaks within a block collapse to one space. There is no limit on page length or nesting depth.
    Null or empty ``html`` produces empty text, pages without a host are processed without a wrapper, and duplicate
    rows are preserved. Duplicate pages do not cause their article to be treated as template text. Ties go to the
    first container. Empty input produces no rows. Null ids are passed through, and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        extract_host(F.col("url")).alias("host"),
        sanitize_text("html"),
    )
    joined = adaptive_join(
        with_host, wrappers.select("host", "wrapper"), ["host"], ["page_id", "url"]
    )
    return map_batches(
        joined.drop("host"),
        _extract_text_batches,
        "page_id long, url string, text string",
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host``. ``str(load_wrapper(wrapper))`` shows its regular expression.

    A wrapper matches every page of its host, but how specific it is can depend on the alignment order.
    """
    with_host = pages.select(
        extract_host(F.col("url")).alias("host"), sanitize_text("html")
    )
    wrappers = map_batches(
        with_host.where("host IS NOT NULL AND html != ''"),
        _align_pages,
        _WRAPPER_SCHEMA,
    )
    for partition_cols in (["host", "bucket"], ["host"]):
        sorted_wrappers = wrappers.repartition(*partition_cols).sortWithinPartitions(
            "host", "bucket", "wrapper"
        )
        wrappers = map_batches(
            sorted_wrappers,
            partial(_align_wrappers, is_last=partition_cols == ["host"]),
            _WRAPPER_SCHEMA,
        )
    return wrappers.drop("bucket")


def load_wrapper(wrapper: str) -> Element:
    return Element.from_lists(json.loads(wrapper))


def main_text(page: Element, wrapper: Element | None) -> str:
    """Extract a page's article text using its host's wrapper."""
    nodes = _build_nodes(page, wrapper or page)
    _unmark_layout_containers(nodes)
    candidates = [node for node in nodes[0].visible() if not node.is_prose]
    body = max(candidates, key=_Node.promise)
    ancestor_templates = {node.template for node in body.lineage()}
    for node in nodes:
        node.is_record = node.is_record and node.template not in ancestor_templates
    articles = [node for node in body.lineage() if node.tag == "article"]
    if articles:
        body = articles[-1]
    while (
        not articles
        and body.parent
        and sum(node.template is body.template for node in body.parent.children) > 1
    ):
        body = body.parent
    blocks = body.blocks()
    return "\n\n".join(
        text for _, text in sorted({*blocks, *_find_headline_blocks(body, blocks)})
    )


class _Node:
    """A page element paired with its matching wrapper element."""

    __slots__ = "element template parent tag in_article is_furniture is_prose is_record children chars".split()

    def __init__(
        self, element: Element, template: Element, parent: _Node | None
    ) -> None:
        self.element = element
        self.template = template
        self.parent = parent
        self.tag = tag_of(element.label)
        self.is_furniture = element.label.startswith(BOILERPLATE_MARKER)
        self.children, self.chars = [], element.chars
        self.in_article = self.tag == "article" or (
            parent is not None and parent.in_article
        )
        # Treat repeated sections and repeated leaf containers as continuous prose, like paragraphs.
        is_repeated = parent is not None and template.count > parent.template.count
        self.is_prose = self.tag in PROSE_TAGS or (
            is_repeated and (self.tag == "section" or not element.terms)
        )
        # A repeated container with multiple fields and no heading is a list record, such as a comment.
        fields = _child_tags(template) if is_repeated and self.tag == "div" else []
        self.is_record = len(fields) + bool(template.chars) > 1 and {
            "h1",
            "h2",
            "h3",
        }.isdisjoint(fields)

    def subtree(self) -> list[_Node]:
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def visible(self, with_records: bool = True) -> list[_Node]:
        """Return the subtree, excluding boilerplate and nested articles (treated as comments)."""
        nodes = [self]
        for node in nodes:
            children = (
                child
                for child in node.children
                if not child.is_furniture and not child.is_comment()
            )
            nodes += (
                child for child in children if with_records or not child.is_record
            )
        return nodes

    def lineage(self) -> Iterator[_Node]:
        node = self
        while node:
            yield node
            node = node.parent

    def is_comment(self) -> bool:
        return self.tag == "article" and self.parent.in_article

    def is_literal(self) -> bool:
        """Return whether this is template text: identical across different articles and present on most pages."""
        template = self.template
        parent_count = self.parent.template.count if self.parent else 0
        return (
            template.literal is not None
            and template.story is None
            and 2 * template.count >= parent_count
        )

    def holds_content(self) -> bool:
        is_menu = self.template.link_chars > _MAX_LINK_DENSITY * self.template.chars
        return not self.is_literal() and (
            not is_menu or self.tag == "p" or self.tag in HEADING_TAGS
        )

    def blocks(self) -> list[tuple[int, str]]:
        content_nodes = filter(_Node.holds_content, self.visible(with_records=False))
        return [block for node in content_nodes for block in node.element.blocks]

    def promise(self) -> tuple[float, int]:
        """Score this container as a candidate for the article body.

        Return its weighted direct prose length averaged over the host, and its length on this page as a tiebreaker.
        """
        prose_chars, nodes = 0, [self]
        for node in nodes:
            if node.holds_content():
                prose_chars += node.template.chars - node.template.link_chars
            nodes += (
                child
                for child in node.children
                if child.is_prose and not child.is_furniture
            )
        siblings = (
            self.parent.children
            if self.parent and self.tag not in ("td", "th", "tr")
            else []
        )
        has_headline = any(
            node.tag == "h1" and not node.is_literal()
            for node in (*self.children, *siblings[:8])
        )
        in_landmark = self.in_article or self.tag == "main"
        return (
            prose_chars
            / self.template.count
            * _LANDMARK_BONUS ** (has_headline + in_landmark),
            self.chars,
        )


def _build_nodes(page: Element, wrapper: Element) -> list[_Node]:
    """Build the page's node tree and return its nodes in breadth-first order."""
    nodes = [_Node(page, wrapper, None)]
    for node in nodes:
        if node.element.terms:
            node.children = [
                _Node(*pair, node)
                for pair in _match_children(node.element, node.template)
            ]
            nodes += node.children
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
    return nodes


def _match_children(
    element: Element, template: Element
) -> Iterator[tuple[Element, Element]]:
    """Pair each child with its matching template element, or with itself if there is no match.

    Pooled elements match only prose and containers that occur once per page under a page-specific name. Multiple
    containers with distinct names are not treated as repetitions of a single element.
    """
    by_label = {child.label: child for child in template.children()}
    unmatched_labels = (
        pool_label(child.label)
        for child in element.children()
        if child.label not in by_label
    )
    pool_counts = Counter(unmatched_labels) if template.pools else {}
    for template_term, page_term in align(template.terms, element.terms):
        for label, child in page_term.members.items() if page_term else ():
            match = (
                template_term and template_term.members.get(label)
            ) or by_label.get(label)
            if not match and (pool := template.pools.get(pool_label(label))):
                is_unique_container = (
                    child.terms
                    and pool_counts[pool.label] == 1
                    and pool.count <= template.count
                )
                match = (
                    pool if is_unique_container or tag_of(label) in PROSE_TAGS else None
                )
            yield child, match or child


def _child_tags(template: Element) -> list[str]:
    """Return an element's child tags. A multi-element pool is listed twice so it counts as multiple fields."""
    pooled = (
        pool for pool in template.pools.values() for _ in range(min(pool.count, 2))
    )
    return [tag_of(child.label) for child in (*template.children(), *pooled)]


def _unmark_layout_containers(nodes: list[_Node]) -> None:
    """Clear the boilerplate flag on layout containers enclosing the first landmark outside the header.

    Examples are a form or a "content-with-sidebar" container around the main content.
    """
    for landmark in (
        node for tag in ("main", "h1", "article") for node in nodes if node.tag == tag
    ):
        flagged = [node for node in landmark.lineage() if node.is_furniture]
        if any(
            node.tag in ("nav", "footer", "aside")
            or _HEADER_PATTERN.search(node.element.label)
            for node in flagged
        ):
            continue
        for container in flagged:
            has_prose = landmark.tag != "article" and any(
                node.tag == "p" for node in container.subtree()
            )
            container.is_furniture = (
                not has_prose and 2 * container.chars < nodes[0].chars
            )
        return


def _find_headline_blocks(
    body: _Node, blocks: list[tuple[int, str]]
) -> list[tuple[int, str]]:
    """Return the headline in the body or its header, else the one just above the body plus any text in between."""
    for distance, ancestor in enumerate(body.lineage()):
        for headline in (
            node
            for node in ancestor.subtree()
            if node.tag == "h1" and node.element.blocks
        ):
            boilerplate_ancestors = [
                node for node in headline.lineage() if node.is_furniture
            ]
            if not all(
                _HEADER_PATTERN.search(node.element.label)
                for node in boilerplate_ancestors
            ):
                continue
            if ancestor is body and ancestor.parent:
                return headline.element.blocks
            position = headline.element.blocks[0][0]
            # A headline in the page header is assumed to be the site name unless it varies across pages.
            is_title = headline.template.literal is None or (
                not boilerplate_ancestors and not headline.is_literal()
            )
            if blocks and is_title and position < (start := min(blocks)[0]):
                return headline.element.blocks + [
                    block for block in ancestor.blocks() if position < block[0] < start
                ]
        if distance == 2:
            break
    return []


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    bucket = TaskContext.get().partitionId() % NUM_BUCKETS
    wrappers, sizes, total_size = {}, {}, 0
    for batch in batches:
        for offset, sources in iter_slices(batch["html"]):
            hosts = batch["host"].slice(offset, len(sources)).to_pylist()
            for host, source in zip(hosts, sources.to_pylist()):
                page = parse_page(source, keep_text=False)
                if wrappers.setdefault(host, page) is not page:
                    wrappers[host].absorb(page)
            for host in set(hosts):
                wrappers[host].trim(MAX_ELEMENTS)
                size = len(wrappers[host].subtree())
                total_size, sizes[host] = total_size + size - sizes.get(host, 0), size
            if total_size > _ELEMENTS_PER_TASK:
                yield from _batch_wrappers(
                    (host, bucket, wrapper) for host, wrapper in wrappers.items()
                )
                wrappers, sizes, total_size = {}, {}, 0
    yield from _batch_wrappers(
        (host, bucket, wrapper) for host, wrapper in wrappers.items()
    )


def _align_wrappers(
    batches: Iterator[pa.RecordBatch], is_last: bool
) -> Iterator[Columns]:
    """Merge consecutive partial wrappers of each host, accumulating only one merged wrapper at a time."""

    def merge_by_host() -> Iterator[tuple[str, int, Element]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist())
        )
        for host, partials in groupby(rows, key=lambda row: row[0]):
            wrapper = load_wrapper(next(partials)[1])
            for _, wrapper_json in partials:
                wrapper.absorb(load_wrapper(wrapper_json))
                wrapper.trim(MAX_ELEMENTS)
            if is_last:
                wrapper.pool_page_names()
            yield host, 0, wrapper

    return _batch_wrappers(merge_by_host())


def _batch_wrappers(wrappers: Iterator[tuple[str, int, Element]]) -> Iterator[Columns]:
    rows = (
        (host, bucket, json.dumps(wrapper.as_lists(), separators=(",", ":")))
        for host, bucket, wrapper in wrappers
    )
    return (
        list(map(list, zip(*batch))) for batch in batched(rows, _WRAPPERS_PER_BATCH)
    )


def _extract_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    load_cached = lru_cache(maxsize=128)(load_wrapper)
    for batch in batches:
        for offset, sources in iter_slices(batch["html"]):
            batch_slice = batch.slice(offset, len(sources))
            pairs = zip(sources.to_pylist(), batch_slice["wrapper"].to_pylist())
            texts = [
                main_text(parse_page(source), wrapper and load_cached(wrapper))
                for source, wrapper in pairs
            ]
            yield batch_slice["page_id"], batch_slice["url"], texts
