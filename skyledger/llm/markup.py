"""Parse HTML, including malformed markup, into a tree of scored containers and text blocks."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FRAME_TAGS = frozenset({"html", "head", "body"})
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr"
    " q ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_TEXT_TAGS = _HEADINGS | frozenset(
    "blockquote dd dl dt figcaption li ol p pre ul".split()
)
_ARTICLE_TAGS = frozenset({"article", "main"})
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies crumbs dialog"
    " disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply responses share side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile(r"<title\b[^<>]*+>([^<]{0,1000})", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SERIAL = re.compile(r"\d\S*")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

_DECAY_PER_LEVEL = 0.5
# Each bonus outweighs one level of decay, so an article outscores the child holding only its body.
_ARTICLE_BONUS = _HEADLINE_BONUS = 2.2
_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.85


@dataclass(eq=False, slots=True)
class Container:
    """A block-level element whose counts include its descendants."""

    tag: str
    steps: tuple[str, str]
    parent: "Container | None"
    path_hashes: tuple[int, ...]
    marks: frozenset[str] = frozenset()
    in_article: bool = False
    is_furniture: bool = False
    has_title: bool = False
    has_headline: bool = False
    has_main: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_own_text: bool = False
    filled_children: int = 0
    weight: float = 0.0

    def score(self) -> float:
        """Return the non-link text length, decayed by depth, with article and headline bonuses."""
        is_article = self.tag == "article" or (
            self.tag == "main" and not self.has_headline
        )
        bonus = _ARTICLE_BONUS if is_article else 1
        return self.weight * bonus * (_HEADLINE_BONUS if self.has_headline else 1)

    def take_in(self, child: "Container") -> None:
        """Add a child's counts. Text elements and single-child wrappers incur no depth decay."""
        self.has_title |= child.has_title
        self.has_main |= child.has_main
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.links += child.links
        if child.weight:
            is_text = child.tag in _TEXT_TAGS
            is_wrapper = child.filled_children == 1 and not child.has_own_text
            self.has_own_text |= is_text
            self.filled_children += 1
            self.weight += child.weight * (
                1 if is_text or is_wrapper else _DECAY_PER_LEVEL
            )

    def lineage(self) -> Iterator["Container"]:
        """Yield this container and its ancestors, up to the root."""
        container = self
        while container:
            yield container
            container = container.parent

    def paths(self) -> list[str]:
        """Return the exact and generalised selector paths from the root.

        The exact path has tags, ids and classes. The generalised one omits ids and serial numbers.
        """
        steps = [container.steps for container in self.lineage()]
        return ["".join(path) for path in zip(*reversed(steps))]


class Page:
    """A parsed HTML page. Time and memory are linear in its size, regardless of nesting depth."""

    def __init__(self, html: str):
        root = Container("body", ("body", "body"), None, (zlib.crc32(b"body"),) * 2)
        self._containers = [root]
        self._blocks: list[tuple[Container, str]] = []
        self._open: list[tuple[str, Container, bool]] = [("", root, False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []

        parts = _MARKUP.split(html)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag and (tag := tag.lower()) not in _FRAME_TAGS:
                if tag == "br":
                    self._pieces.append(" ")
                elif slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
        self._add_text(parts[-1])
        self._end_block()
        self._weigh()
        self._mark_headline(title[1] if (title := _TITLE.search(html)) else "")

    def best(self) -> Container | None:
        """Return the highest-scoring container, or None if the page is all boilerplate."""
        candidates = [
            node
            for node in self._containers
            if node.weight > 0 and not node.is_furniture and node.tag not in _TEXT_TAGS
        ]
        return max(candidates, key=Container.score, default=None)

    def on_paths(self, path_hashes: Iterable[int]) -> Container | None:
        """Return the highest-scoring container for the first path (by CRC-32) that has text.

        Falls back to an empty container on any of the paths, meaning the page has no article.
        Returns None if no path matches.
        """
        candidates = [node for node in self._containers if not node.is_furniture]
        fallback = None
        for path_hash in path_hashes:
            matches = (
                container
                for container in candidates
                if path_hash in container.path_hashes
            )
            if best_match := max(matches, key=Container.score, default=None):
                if best_match.weight > 0:
                    return best_match
                fallback = fallback or best_match
        return fallback

    def text_of(self, root: Container) -> str:
        """Return the non-boilerplate text blocks under ``root``, joined by single spaces."""
        subtree = {root}
        for container in self._containers:
            if container.parent in subtree and not container.is_furniture:
                subtree.add(container)
        return " ".join(
            text for container, text in self._blocks if container in subtree
        )

    def _add_text(self, text: str) -> None:
        _, container, is_hidden = self._open[-1]
        if not is_hidden:
            self._pieces.append(text := _unescape_html(text))
            if self._open_counts["a"]:
                container.link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            container = self._open[-1][1]
            if text := " ".join("".join(self._pieces).split()):
                self._blocks.append((container, text))
                container.chars += len(text)
            self._pieces = []

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self._end_block()
            tags_to_close = _IMPLIED_ENDS.get(tag, ())
            while (
                current_tag := self._open[-1][1].tag
            ) == "p" or current_tag in tags_to_close:
                self._end(current_tag)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        _, container, is_hidden = self._open[-1]
        steps, markers = _describe_element(tag, attributes)
        if is_block:
            path_hashes = tuple(
                map(zlib.crc32, map(str.encode, steps), container.path_hashes)
            )
            in_article = container.in_article or tag in _ARTICLE_TAGS
            container = Container(
                tag, steps, container, path_hashes, markers, in_article
            )
            self._containers.append(container)
        else:
            container.links += tag == "a"
            is_hidden = is_hidden or bool(markers)
        self._open.append((tag, container, is_hidden))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. Inline end tags never close a block."""
        is_block = tag not in _INLINE_TAGS
        if is_block:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            if not is_block and self._open[-1][0] not in _INLINE_TAGS:
                return
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1

    def _weigh(self) -> None:
        page_chars = sum(container.chars for container in self._containers)
        for container in reversed(self._containers):
            container.has_title |= container.tag == "h1"
            container.has_main |= container.tag == "main"
            container.weight += max(
                container.chars - container.link_chars, container.chars / 100
            )
            container.has_own_text = container.chars > 0
        for container in reversed(self._containers[1:]):
            container.is_furniture = _is_boilerplate(container, page_chars)
            if not container.is_furniture:
                container.parent.take_in(container)
        for container in self._containers[1:]:
            container.is_furniture |= container.parent.is_furniture

    def _mark_headline(self, page_title: str) -> None:
        """Flag the headline and its ancestors.

        The headline is the longest heading contained in the page title, falling back to an h1.
        """
        normalised_title = " ".join(_unescape_html(page_title).split())
        headings = [
            ((text in normalised_title, len(text)), container)
            for container, text in self._blocks
            if container.tag in _HEADINGS and not container.is_furniture
            if container.tag == "h1" or text in normalised_title
        ]
        if headings:
            for container in max(headings, key=lambda heading: heading[0])[1].lineage():
                container.has_headline = True


def _unescape_html(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _describe_element(
    tag: str, attributes: str
) -> tuple[tuple[str, str], frozenset[str]]:
    """Return an element's exact and generalised path steps, and its boilerplate markers."""
    markers = _BOILERPLATE_TAGS & {tag}
    if not attributes:
        return (f">{tag}", f">{tag}"), markers
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        markers |= {"hidden"}
    classes = _STATE_CLASS.sub("", values.get("class", ""))
    element_id = "" if tag in _HEADINGS else values.get("id", "")
    words = _NAME_WORD.findall(f"{classes} {element_id} {values.get('role', '')}")
    markers |= _BOILERPLATE_WORDS.intersection(map(str.lower, words))
    exact = ".".join(
        [f">{tag}#{element_id}".removesuffix("#"), *sorted(set(classes.split()))]
    )
    generalised = ".".join([f">{tag}", *sorted(set(_SERIAL.sub("*", classes).split()))])
    return (exact, generalised), markers


def _is_boilerplate(container: Container, page_chars: int) -> bool:
    """Return whether a container is boilerplate, based on its markers or link density.

    An article's own header and wrappers around the article are exempt.
    """
    if not container.marks:
        is_mostly_links = container.link_chars >= _MENU_LINK_SHARE * container.chars
        may_be_menu = (
            container.tag in ("div", "ol", "table", "ul") and not container.has_title
        )
        return may_be_menu and container.links >= _MENU_LINKS and is_mostly_links
    if container.marks == {"header"}:
        return not (
            container.in_article and (container.has_title or container.tag in _HEADINGS)
        )
    is_wrapper_tag = container.tag in ("article", "div", "form", "section")
    contains_article = (
        is_wrapper_tag and container.has_title and 2 * container.chars > page_chars
    )
    return not (container.has_main or contains_article)
