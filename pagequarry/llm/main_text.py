"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011)."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from pagequarry.llm.frames import add_columns
from pagequarry.llm.texts import decode_utf8
from pagequarry.runtime import ensure_parallelism

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_NON_RENDERED_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that indicate boilerplate, unless the name only describes a state or a topic.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies share sidebar social sponsor sponsored subscribe".split()
)
_MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MENU_LINK_RATIO = 0.8
# Sections outside the main article need this fraction of the best density sum, which excludes dense but short notices.
_MIN_SECTION_RATIO = 0.25


def extract_main_text(pages: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, in document order and with whitespace collapsed.

    Each element is scored by text density (characters per tag, penalised for links). The subtree with the highest sum
    of child densities is content. The minimum density on its path to the body is the threshold for further content.
    Boilerplate such as menus, adverts, forms and comments counts as link text and is never returned.

    Null, empty and text-free pages give an empty string; malformed HTML is parsed on a best-effort basis. Rows are
    processed independently without a shuffle, so duplicates are preserved and empty input gives empty output. An
    existing ``text`` column is replaced. ``keep`` selects the input columns to return (default: all).
    """

    def extract(batch: pa.RecordBatch) -> list:
        return [list(map(main_text, decode_utf8(batch["html"])))]

    return add_columns(
        ensure_parallelism(pages), extract, "text string", sized_by="html", keep=keep
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    parser = _PageParser()
    # HTMLParser rejects overlong numeric character references, and unknown marked sections (comments to a browser).
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")).replace(
            "<![", "<!-["
        )
    )
    parser.close()
    _compute_densities(parser.elements)
    _mark_main_content(parser.elements)
    return " ".join(
        "".join(
            text for element, text in parser.texts if element is None or element.content
        ).split()
    )


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    densest: "_Element | None" = None
    unseen: bool = False
    furniture: bool = False
    holds_story: bool = False
    holds_prose: bool = False
    reached: bool = False
    content: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _PageParser(HTMLParser):
    """Collect a page's elements in pre-order and its text as (element, text) pairs. Block separators have no element."""

    def __init__(self):
        super().__init__()
        self._current = body = _Element("body")
        body.block = body.container = body
        self._open = Counter()
        self.elements, self.texts = [body], []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag not in _INLINE_TAGS and tag not in _NON_RENDERED_TAGS:
            self.texts.append((None, " "))
            if self._current.block.tag == "p" and tag not in (
                "br",
                "button",
                "input",
                "select",
                "textarea",
            ):
                self._close(self._current.block)
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block)
        elif tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self._close(self._current)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._current, dict(attrs)
        self._current = element = _Element(tag, parent)
        element.block = parent.block if tag in _INLINE_TAGS else element
        element.container = (
            parent.container if tag in _INLINE_TAGS or tag in _PROSE_TAGS else element
        )
        element.article = element if tag == "article" else parent.article
        element.unseen = (
            parent.unseen or tag in _NON_RENDERED_TAGS or _is_hidden(attributes)
        )
        is_article_header = tag == "header" and parent.article is not None
        element.furniture = (
            tag in _BOILERPLATE_TAGS and not is_article_header
        ) or _has_boilerplate_name(attributes)
        if tag == "main":
            element.holds_story = True
        elif tag == "h1" and parent.article:
            parent.article.holds_story = True
        self._open[tag] += 1
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_RENDERED_TAGS:
            self.texts.append((None, " "))
        if self._open[tag]:
            element = self._current
            while element.tag != tag and (
                tag not in _INLINE_TAGS or element.tag in _INLINE_TAGS
            ):
                element = element.parent
            if element.tag == tag:
                self._close(element)

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.unseen:
            self.texts.append((element, data))
            n_chars = len(data.strip())
            element.chars += n_chars
            element.link_chars += n_chars if self._open["a"] else 0

    def _close(self, element: _Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        attributes.get("style") and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )


def _has_boilerplate_name(attributes: dict) -> bool:
    for attribute in ("class", "id", "role"):
        for name in (attributes.get(attribute) or "").split():
            words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
            if not _BOILERPLATE_KEYWORDS.isdisjoint(
                words
            ) and _MODIFIER_KEYWORDS.isdisjoint(words):
                return True
    return False


def _text_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _compute_densities(elements: list[_Element]) -> None:
    """Aggregate counts bottom-up, then compute each element's density, density sum and densest container."""
    body, *descendants = elements
    for element in reversed(descendants):
        element.parent.holds_story |= element.holds_story
    for element in descendants:
        element.furniture = element.parent.furniture or (
            element.furniture and not element.holds_story
        )
        if element.furniture:
            element.link_chars = element.chars
    direct_text_counts = [(element.chars, element.link_chars) for element in elements]
    for element in reversed(descendants):
        parent = element.parent
        is_link = element.tag == "a" or element.furniture
        if not element.unseen:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + (is_link or element.block is element)
            parent.link_tags += element.link_tags + is_link
            element.holds_prose |= (
                element.tag in _PROSE_TAGS
                and element.tag != "h1"
                and element.chars > element.link_chars
            )
            parent.holds_prose |= element.holds_prose
    link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for element, direct_counts in zip(reversed(elements), reversed(direct_text_counts)):
        element.density = _text_density(
            element.chars,
            element.link_chars,
            element.tags,
            element.link_tags,
            link_ratio,
        )
        # Treat text directly inside an element as one additional child.
        element.density_sum += _text_density(*direct_counts, 0, 0, link_ratio)
        if element.container is element and element.density_sum >= _get_density_sum(
            element.densest
        ):
            element.densest = element
        if parent := element.parent:
            parent.density_sum += element.density
            if _get_density_sum(element.densest) >= _get_density_sum(parent.densest):
                parent.densest = element.densest


def _get_density_sum(element: _Element | None) -> float:
    return element.density_sum if element else -1.0


def _find_article_containers(
    article: _Element, elements: list[_Element]
) -> set[_Element]:
    """Return the ancestors of ``article``, up to and including the first that is <main> or has another text section."""
    section_counts = Counter(
        node.parent
        for node in elements
        if node.container is node and node.chars > node.link_chars
    )
    containers, ancestor = set(), article
    while ancestor := ancestor.parent:
        containers.add(ancestor)
        if section_counts[ancestor] > 1 or ancestor.tag == "main":
            break
    return containers


def _mark_main_content(elements: list[_Element]) -> None:
    """Mark the densest subtree of every element reachable from the body without dropping below the density threshold.

    The best subtree, or its enclosing <article>, is the main article. Its reachable siblings are content regardless of
    size. Because the body also contains the rest of the page, a sibling directly under it must have prose blocks, or
    be an <article> if the main article is one. Any other section needs ``_MIN_SECTION_RATIO`` of the best density sum,
    and must be inside an <article> if the best subtree is.
    """
    threshold, node = math.inf, (best := elements[0].densest)
    while node:
        threshold = min(threshold, node.density)
        node = node.parent
    title = None
    is_past_best = False
    containers = _find_article_containers(best.article or best, elements)
    for element in elements:
        element.reached = element.density >= threshold and (
            element.parent is None or element.parent.reached
        )
        section = element.densest or element
        if element.reached and best.density_sum > 0:
            if (
                element.parent in containers
                and element not in containers
                and element.density
            ):
                is_article_like = (
                    section.article is not None if best.article else element.holds_prose
                )
                element.content |= is_article_like or element.parent is not elements[0]
            if (
                section.article or not best.article
            ) and section.density_sum >= _MIN_SECTION_RATIO * best.density_sum:
                section.content = True
        is_past_best |= element is best
        if (
            element.tag == "h1"
            and element.density
            and (element.container is best or not is_past_best)
        ):
            title = element
    if best.density_sum:
        (best.article or best).content = True
        if title and not (best.article and best.article.holds_story):
            title.content = True
    for element in elements[1:]:
        is_menu = (
            element.link_tags > 1
            and element.link_chars > _MENU_LINK_RATIO * element.chars
        )
        is_menu = is_menu and element.tag in ("div", "ol", "ul") and not element.reached
        element.content = (element.content or element.parent.content) and not (
            element.furniture or is_menu
        )
