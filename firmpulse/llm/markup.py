"""Parse possibly malformed HTML into a balanced stream of block elements and the text between them.

Inline markup is flattened into the text. Scripts, styles, comments and the like are dropped. Missing
end tags are inserted, and unmatched end tags are ignored.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# Label prefix for an element whose markup identifies it as boilerplate, such as a menu, advert or comment.
BOILERPLATE_MARKER = "!"
# Label suffix for an element that contains an ``h1``, so it is never treated as a repeat of its siblings.
HEADLINE_MARKER = "^"
_MAX_DEPTH = 48
_MAX_NAME_LENGTH = 40

_HEADING_TAGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select video".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS.union(
    _HEADING_TAGS,
    """address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup li main ol p
    pre section summary table tbody td tfoot th thead tr ul""".split(),
)
_CONTENT_TAGS = frozenset(["article", "h1", "main"])
_SEPARATOR_TAGS = frozenset(["body", "head", "hr", "html"])
_INLINE_CONTAINERS = frozenset("a b em i ins label small span strong".split())

# Keywords that sites use in classes, ids and roles to name non-article content.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_COMMENT_NAMES = frozenset("comment comments replies reply".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES.union(
    _COMMENT_NAMES,
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog disclaimer footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup related share sharing
    sidebar signup social subscribe toolbar widget""".split(),
)
# Names with these prefixes describe an element's features or topic rather than its role.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Maps a start tag to the open elements it implicitly closes, in addition to ``p``.
_IMPLICIT_CLOSE_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLICIT_CLOSE_TAGS |= {"tr": ["td", "th", "tr"], "p": _HEADING_TAGS}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)(?:>.*?(?:</\1\s*>|\Z)|\Z)
        | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\s(?:aria-label|class|hidden|id|role|style)\b", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")


class Block(NamedTuple):
    """The whitespace-normalised text between two block tags, and the number of its characters inside links."""

    text: str
    n_linked: int


class _Attributes(NamedTuple):
    """An element's first class or id (serial numbers stripped), the keywords in all its names, and a hidden flag."""

    name: str
    words: frozenset[str]
    is_hidden: bool


@dataclass(slots=True)
class Element:
    """A block element. The same instance appears in the token stream twice: at its start and at its end."""

    tag: str
    attributes: _Attributes
    is_furniture: bool
    has_headline: bool = False
    # Number of characters in the subtree, excluding links and headlines.
    n_prose: int = 0
    # Number of nesting levels below this element.
    height: int = 0
    # Descendant markers already propagated to this element and all its ancestors.
    encloses: frozenset[tuple[str, bool]] = frozenset()

    @property
    def label(self) -> str:
        """Return a label that is stable for corresponding elements across a site's pages."""
        return f"{BOILERPLATE_MARKER * self.is_furniture}{self.tag}.{self.attributes.name}{HEADLINE_MARKER * self.has_headline}"


def tokenize_html(page: str) -> list[Block | Element]:
    """Return the page's text blocks and elements in document order.

    In extremely deep nesting, generic elements at the middle levels are omitted and only act as text separators.
    """
    stream = list(_balance_tags(page))
    stack = []
    n_prose = 0
    for token in stream:
        if type(token) is Block:
            n_prose += (
                0
                if stack and stack[-1][0].tag == "h1"
                else len(token.text) - token.n_linked
            )
        elif stack and token is stack[-1][0]:
            token.n_prose = n_prose - stack.pop()[1]
            if stack:
                stack[-1][0].height = max(stack[-1][0].height, token.height + 1)
        else:
            stack.append((token, n_prose))
    for token in stream:
        if type(token) is Element and token.is_furniture and _is_layout(token, n_prose):
            token.is_furniture = False
    is_too_deep = any(
        type(token) is Element and token.height >= 2 * _MAX_DEPTH for token in stream
    )
    return list(_limit_nesting_depth(stream)) if is_too_deep else stream


def _limit_nesting_depth(stream: list[Block | Element]) -> Iterator[Block | Element]:
    """Keep the outermost and innermost levels, plus elements in between that start boilerplate, content or a headline."""
    stack: list[tuple[Element | None, bool, frozenset[str]]] = [
        (None, True, frozenset())
    ]
    for token in stream:
        parent, should_keep, ancestor_roles = stack[-1]
        if token is parent:
            stack.pop()
        elif type(token) is Element:
            element_roles = (
                {BOILERPLATE_MARKER}
                if token.is_furniture
                else _CONTENT_TAGS & {token.tag}
            )
            should_keep = (
                len(stack) <= _MAX_DEPTH
                or token.height < _MAX_DEPTH
                or not element_roles <= ancestor_roles
            )
            stack.append((token, should_keep, ancestor_roles | element_roles))
        if should_keep or type(token) is Block:
            yield token


def _balance_tags(page: str) -> Iterator[Block | Element]:
    stack: list[Element] = []
    open_counts: Counter[str] = Counter()

    def close_element() -> Element:
        open_counts[stack[-1].tag] -= 1
        return stack.pop()

    for token in _iter_blocks_and_tags(page):
        if type(token) is Block:
            yield token
            continue
        is_end_tag, tag, raw_attributes = token
        if is_end_tag:
            target_count = max(0, open_counts[tag] - 1)
            while open_counts[tag] > target_count:
                yield close_element()
            continue
        while stack and (
            stack[-1].tag == "p" or stack[-1].tag in _IMPLICIT_CLOSE_TAGS.get(tag, ())
        ):
            yield close_element()
        attributes = _parse_attributes(tag, raw_attributes)
        has_boilerplate_attributes = (
            attributes.is_hidden or not attributes.words.isdisjoint(_BOILERPLATE_NAMES)
        )
        is_comment = tag == "article" and open_counts[tag] > 0
        stack.append(
            Element(
                tag,
                attributes,
                has_boilerplate_attributes or is_comment or tag in _BOILERPLATE_TAGS,
            )
        )
        open_counts[tag] += 1
        if tag in ("main", "h1"):
            _mark_layout_containers(stack)
        yield stack[-1]
    while stack:
        yield close_element()


def _mark_layout_containers(stack: list[Element]) -> None:
    """Treat ancestors of ``main``, or of an article with a headline, as layout containers regardless of class or id."""
    wraps_content = False
    for element in reversed(stack):
        element.has_headline |= stack[-1].tag == "h1" and element is not stack[-1]
        wraps_content |= element.tag == "main" or (
            element.tag == "article" and not element.is_furniture
        )
        if element.tag == "form" or (
            wraps_content and element.tag not in _BOILERPLATE_TAGS
        ):
            element.is_furniture = False
        if (descendant_marker := (stack[-1].tag, wraps_content)) in element.encloses:
            break
        element.encloses |= {descendant_marker}


def _is_layout(element: Element, n_page_prose: int) -> bool:
    """Return whether a name like ``sidebar-left`` only describes layout: it wraps a headline and most of the prose."""
    _, keywords, is_hidden = element.attributes
    is_definite_boilerplate = (
        is_hidden
        or element.tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_COMMENT_NAMES)
    )
    return (
        element.has_headline
        and 2 * element.n_prose > n_page_prose
        and not is_definite_boilerplate
    )


def _iter_blocks_and_tags(page: str) -> Iterator[Block | tuple[bool, str, str]]:
    parts = _MARKUP_PATTERN.split(page) + [None, "", "hr", ""]
    fragments, n_linked, in_link = [], 0, False
    # Tracks a hidden or advert inline element and nested elements with the same tag. Reset at each block boundary.
    skip_stack: list[str] = []
    for text, slash, tag, raw_attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not skip_stack:
            fragments.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#65533", text))
                if "&" in text
                else text
            )
            n_linked += len(fragments[-1].strip()) if in_link else 0
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS or tag in _SEPARATOR_TAGS or _is_custom_boilerplate(tag):
            if fragments and (block_text := " ".join("".join(fragments).split())):
                yield Block(block_text, min(n_linked, len(block_text)))
                in_link = False
            fragments, n_linked, skip_stack = [], 0, []
            if tag not in _SEPARATOR_TAGS:
                yield bool(slash), tag, raw_attributes
        elif tag == "br":
            fragments.append(" ")
        elif tag in skip_stack[-1:]:
            skip_stack[-1:] = [] if slash else [tag, tag]
        elif (
            raw_attributes
            and tag in _INLINE_CONTAINERS
            and not (skip_stack or slash)
            and _should_skip_content(tag, raw_attributes)
        ):
            skip_stack = [tag]
        elif tag == "a":
            in_link = not slash and "href" in raw_attributes.lower()


def _is_custom_boilerplate(tag: str) -> bool:
    """Return whether ``tag`` is a custom element with a boilerplate name, such as ``cookie-banner``."""
    return (
        "-" in tag
        and len(tag) <= _MAX_NAME_LENGTH
        and not _BOILERPLATE_NAMES.isdisjoint(tag.split("-"))
    )


def _should_skip_content(tag: str, written: str) -> bool:
    """Return whether an inline element is hidden or an advert.

    Other boilerplate keywords are ignored, since syntax-highlighted code also uses ``comment`` spans.
    """
    if written.endswith("/") or not _RELEVANT_ATTRIBUTE_PATTERN.search(written):
        return False
    _, keywords, is_hidden = _parse_attributes(tag, written)
    return is_hidden or not keywords.isdisjoint(_ADVERT_NAMES)


@lru_cache(maxsize=2**10)
def _parse_attributes(tag: str, written: str) -> _Attributes:
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(written)
    }
    # For headings, ignore the id (it is derived from the text) and the keyword "header" (it does not imply boilerplate).
    name_attributes, ignored_keywords = (
        (["class", "role"], {"header"})
        if tag in _HEADING_TAGS
        else (["class", "id", "role"], set())
    )
    names = " ".join(values.get(attribute, "") for attribute in name_attributes).split()
    normalised_names = (
        "-".join(_NAME_TOKEN_PATTERN.findall(name)).lower()
        for name in [*names, tag * ("-" in tag)]
    )
    keywords = {
        word
        for name in normalised_names
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
        for word in name.split("-")
    }
    # Keep short numbers in classes, which distinguish columns (e.g. col-8). Other numbers are page or record ids.
    serial_number_pattern = "[0-9]{3,}" if values.get("class") else "[0-9]"
    return _Attributes(
        name=re.sub(
            f"{serial_number_pattern}|[^a-z0-9_-]", "", "".join(names[:1]).lower()
        )[:_MAX_NAME_LENGTH],
        words=frozenset(
            {*keywords, values.get("aria-label", "").lower()} - ignored_keywords
        ),
        is_hidden="hidden" in values
        or "display:none" in values.get("style", "").lower().replace(" ", ""),
    )
