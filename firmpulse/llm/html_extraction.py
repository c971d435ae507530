"""Main text extraction from web pages, using a wrapper inferred from all pages of the same host (wrapper induction).

The wrapper captures what a single page cannot show: which texts belong to the site template, which text slots
hold links, and which element holds the main content. Each page is aligned with the wrapper, and text is extracted
from the prose slots of that element and its enclosing article. Elements marked up as boilerplate are always excluded.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import dropwhile, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from firmpulse.llm.batches import Batches, to_utf8_bytes, map_texts, slice_by_text_bytes
from firmpulse.llm.url_filter import extract_host
from firmpulse.llm.wrappers import (
    TEXT_LABEL,
    Part,
    PositionedText,
    align,
    from_json,
    generalise,
    page_expression,
    to_json,
)
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import prepare_for_python_udf

# Number of hash buckets per host at each level of the tree aggregation that merges the wrappers.
_GROUPS_PER_HOST = (4096, 64, 1)

# Elements that propagate their full score to their parent. Other elements propagate only a fraction.
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_SCORE_PROPAGATION_FACTOR = 0.6
_ARTICLE_BONUS = 2
_STATIC_TEXT_WEIGHT = 0.1
_MAX_LINK_DENSITY = 0.5
_MAX_AUTHOR_CHARS = 60
_TITLE_TAGS = ("h1", "h2")
# With fewer pages than this, text may be identical on all of them by chance.
_MIN_TEMPLATE_PAGES = 4


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` (parsed from ``url``) from the ``html`` of all its pages.

    Only the page skeletons are shuffled, and their merge order depends solely on their content. Pages without
    a host are treated as one site. A wrapper retains every node, so it grows with the number of layouts on a host.
    """

    def build_skeletons(html: pa.Array) -> pa.Array:
        expressions = (
            page_expression(page.decode(errors="replace"))
            for page in to_utf8_bytes(html)
        )
        return pa.array(
            [to_json(expression) for expression in expressions], pa.string()
        )

    wrappers = prepare_for_python_udf(pages.select("page_id", "url", "html")).select(
        extract_host("url").alias("host"),
        xxhash64("page_id", "url").alias("group"),
        map_texts("html", build_skeletons, "string").alias("wrapper"),
    )
    wrappers = wrappers.distinct()
    for n_groups in _GROUPS_PER_HOST:
        bucketed = wrappers.withColumn(
            "group", pmod("group", lit(n_groups))
        ).repartition("host", "group")
        wrappers = bucketed.sortWithinPartitions("host", "group", "wrapper").mapInArrow(
            _merge_groups, bucketed.schema
        )
    return wrappers.drop("group")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for every row, including duplicates and null IDs.

    The article includes its headline and lead. Character references are decoded, whitespace is collapsed, and
    text blocks are joined with a space. Null ``html`` or a page without an article yields an empty string. If
    candidate elements tie on score, the first is used. Hosts or page elements not covered by ``wrappers`` from
    an earlier :func:`infer_wrappers` call are scored from the page alone.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = prepare_for_python_udf(
        pages.select("page_id", "url", "html")
    ).withColumn("host", extract_host("url"))

    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        pairs = (
            pair
            for chunk in slice_by_text_bytes(html)
            for pair in zip(to_utf8_bytes(html[chunk]), wrapper[chunk].to_pylist())
        )
        return pa.array(
            (
                extract_page_text(page.decode(errors="replace"), wrapper_json)
                for page, wrapper_json in pairs
            ),
            pa.string(),
        )

    text = arrow_udf(extract, "string")("html", "wrapper").alias("text")
    return lookup_join(pages_with_host, wrappers, ["host"], "left").select(
        "page_id", "url", text
    )


def extract_page_text(page: str, wrapper_json: str | None = None) -> str:
    """Extract the article text of a single page using its host's wrapper."""
    page_root = page_expression(page)
    wrapper, scores = _load_scored_wrapper(wrapper_json) if wrapper_json else (None, {})
    alignment = dict(_match_to_wrapper(page_root, wrapper))
    candidates = [
        node
        for node in _iter_non_boilerplate(page_root)
        if node.label != TEXT_LABEL and not node.is_group
    ]
    if not all(alignment[node] in scores for node in candidates):
        scores = scores | _compute_prose_scores(page_root)
    candidates = [node for node in candidates if node.tag not in _PROSE_TAGS]
    content_node = max(candidates, key=lambda node: scores[alignment[node]])

    article_slots = _find_article_slots(
        _find_ancestor_path(content_node, page_root), alignment
    )
    # Without distinct pages to compare, no text counts as template, and any non-boilerplate headline is accepted.
    has_variable_text = _has_variable_text(
        [alignment[slot] for slot in _find_prose_slots([content_node], alignment)]
    )
    min_pages = max(_MIN_TEMPLATE_PAGES, alignment[content_node].n_pages / 2)

    def get_non_template_blocks(slots: set[Part]) -> set[PositionedText]:
        template_digests = {
            slot: alignment[slot].fixed
            for slot in slots
            if has_variable_text and alignment[slot].n_pages >= min_pages
        }
        return {
            block
            for slot in slots
            for block in slot.blocks
            if block.digest not in template_digests.get(slot, ())
        }

    blocks = get_non_template_blocks(article_slots)
    trusted_nodes = {
        *_iter_descendants(content_node),
        *(() if has_variable_text else _iter_non_boilerplate(page_root)),
    }
    if headline := _find_headline(trusted_nodes, alignment, blocks):
        first_block = min(blocks)
        blocks |= {
            headline,
            *(
                lead
                for lead in get_non_template_blocks(
                    _find_prose_slots([page_root], alignment)
                )
                if headline < lead < first_block
            ),
        }
    return " ".join(block.text for block in sorted(blocks))


def _find_ancestor_path(target: Part, root: Part) -> list[Part]:
    """Return ``target`` and its ancestors up to ``root``, or an empty list if it is not in that subtree."""
    if root is target:
        return [root]
    return next(
        (
            [*path, root]
            for child in root.parts
            if (path := _find_ancestor_path(target, child))
        ),
        [],
    )


def _find_article_slots(path: list[Part], alignment: dict[Part, Part]) -> set[Part]:
    """Return the text slots of the top-scoring element, ``path[0]``, and of the article surrounding it."""
    content_node = path[0]
    # An article may be split by an ad and continue in a sibling element of the same kind.
    is_named = content_node.kind != content_node.tag or content_node.tag == "section"
    nodes = (
        [sibling for sibling in path[1].parts if sibling.kind == content_node.kind]
        if is_named
        else [content_node]
    )
    article = next((node for node in path if node.tag == "article"), None)
    nodes += [article] if article else _find_heading_section(path, alignment)
    comments = [
        node
        for node in _find_unlabeled_comments(article or content_node, alignment)
        if node not in path
    ]
    return _find_prose_slots(nodes, alignment) - _find_prose_slots(comments, alignment)


def _find_heading_section(path: list[Part], alignment: dict[Part, Part]) -> list[Part]:
    """If ``path[0]`` has no heading, return the closest preceding one, the nodes in between and sibling paragraphs."""

    def is_title(node: Part) -> bool:
        wrapper_node = alignment[node]
        return node.tag in _TITLE_TAGS and (
            wrapper_node.n_pages == 1
            or not any(slot.fixed for slot in wrapper_node.parts)
        )

    if not path[0].has_headline and not any(map(is_title, path[0].parts[:1])):
        for child, parent in pairwise(path[:-1]):
            if intro_nodes := list(
                dropwhile(
                    lambda node: not is_title(node),
                    parent.parts[: parent.parts.index(child)],
                )
            ):
                return intro_nodes + [node for node in parent.parts if node.tag == "p"]
    return []


def _find_unlabeled_comments(
    article: Part, alignment: dict[Part, Part]
) -> Iterator[Part]:
    """Yield likely user comments: optional, repeated trailing records that start with a name instead of a heading."""
    last_node = article
    while children := [node for node in last_node.parts if not node.is_furniture]:
        last_node, wrapper_node = children[-1], alignment[children[-1]]
        if (
            last_node.tag == "div"
            and wrapper_node.repeated
            and len(wrapper_node.parts) > 1
            and wrapper_node.n_pages < alignment[article].n_pages
        ):
            first_child = wrapper_node.parts[0]
            n_chars = sum(
                node.n_chars for node in (first_child, *_iter_descendants(first_child))
            )
            if (
                first_child.tag not in (*_TITLE_TAGS, "h3", "figure")
                and 0 < n_chars <= _MAX_AUTHOR_CHARS * first_child.n_instances
            ):
                yield last_node


def _find_prose_slots(nodes: Iterable[Part], alignment: dict[Part, Part]) -> set[Part]:
    """Return the non-boilerplate text slots under ``nodes`` whose site-wide link density is within the limit."""
    slots = (
        slot
        for node in nodes
        for slot in _iter_non_boilerplate(node)
        if slot.label == TEXT_LABEL
    )
    return {
        slot
        for slot in slots
        if alignment[slot].n_linked <= _MAX_LINK_DENSITY * alignment[slot].n_chars
    }


def _merge_groups(batches: Batches) -> Batches:
    def merge_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(rows, itemgetter("host", "group")):
            first_row, wrapper = next(group), None
            for row in group:
                wrapper = generalise(
                    wrapper or from_json(first_row["wrapper"]),
                    from_json(row["wrapper"]),
                )
            yield first_row | {"wrapper": to_json(wrapper)} if wrapper else first_row

    merged_rows = merge_rows(row for batch in batches for row in batch.to_pylist())
    while chunk := list(islice(merged_rows, 256)):
        yield pa.RecordBatch.from_pylist(chunk)


@lru_cache(maxsize=128)
def _load_scored_wrapper(wrapper_json: str) -> tuple[Part, dict[Part, float]]:
    wrapper = from_json(wrapper_json)
    return wrapper, _compute_prose_scores(wrapper)


def _compute_prose_scores(root: Part) -> dict[Part, float]:
    """Score each element by its variable, non-link text per instance, discounting deeply nested text."""
    scores = {}

    def propagate_score(node: Part) -> float:
        if node.label == TEXT_LABEL:
            n_static_chars = (
                node.n_pages * sum(node.fixed.values()) if node.n_pages > 1 else 0
            )
            return (node.n_chars - (1 - _STATIC_TEXT_WEIGHT) * n_static_chars) * (
                1 - node.n_linked / node.n_chars
            )
        total = sum(
            propagate_score(child) for child in node.parts if not child.is_furniture
        )
        scores[node] = (
            total / node.n_instances * (_ARTICLE_BONUS if node.tag == "article" else 1)
        )
        if (
            node.is_group
            or node.tag in _PROSE_TAGS
            or (node.repeated and [child.label for child in node.parts] == [TEXT_LABEL])
        ):
            return total
        # Repeated records, such as comments or teasers, contribute no more than a single record would.
        return (
            _SCORE_PROPAGATION_FACTOR
            * total
            * (node.n_pages / node.n_instances if node.tag != "section" else 1)
        )

    propagate_score(root)
    return scores


def _match_to_wrapper(
    page_node: Part, wrapper_node: Part | None
) -> Iterator[tuple[Part, Part]]:
    """Pair each page node with its matching wrapper node, or with itself if there is no match."""
    yield page_node, wrapper_node or page_node
    pairs = (
        [
            pair
            for pair in align(
                page_node.parts, wrapper_node.parts if wrapper_node else []
            )
            if pair[0]
        ]
        if page_node.parts
        else []
    )
    page_node.parts = [child for child, _ in pairs]
    for pair in pairs:
        yield from _match_to_wrapper(*pair)


def _iter_non_boilerplate(node: Part) -> Iterator[Part]:
    if not node.is_furniture:
        yield node
        for child in node.parts:
            yield from _iter_non_boilerplate(child)


def _iter_descendants(node: Part) -> Iterator[Part]:
    for child in node.parts:
        yield child
        yield from _iter_descendants(child)


def _has_variable_text(slots: list[Part]) -> bool:
    """Return False if most text in ``slots`` is identical on all pages, as with a single page or duplicates of one."""
    return 2 * sum(slot.n_pages * sum(slot.fixed.values()) for slot in slots) <= sum(
        slot.n_chars for slot in slots
    )


def _find_headline(
    trusted_nodes: set[Part],
    alignment: dict[Part, Part],
    article_blocks: set[PositionedText],
) -> PositionedText | None:
    """If the article has no ``h1``, return the last preceding one that is trusted or, unlike a site name, varies by page."""
    h1_slots = [
        slot
        for node in alignment
        if node.label.startswith("h1.")
        for slot in node.parts
        if slot.label == TEXT_LABEL
    ]
    if not article_blocks or any(
        block in article_blocks for slot in h1_slots for block in slot.blocks
    ):
        return None
    first_block = min(article_blocks)
    preceding = [
        (block, slot)
        for slot in h1_slots
        for block in slot.blocks
        if block < first_block
    ]
    headlines = [
        block
        for block, slot in preceding
        if slot in trusted_nodes or block.digest not in alignment[slot].fixed
    ]
    return max(headlines, default=None)
