"""Extract the main text of web pages by scoring the containers of their paragraphs.

Every paragraph passes points for its length and commas on to the elements
around it; an element's points count less the more of its text is links.  The
best container and those of its siblings that look like more of the same hold
the page's text.  Menus, adverts, forms and the like are left out first, but
not a form or an element with a telling name that the article itself is in.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from mealmetrics.llm.batches import map_batches

#: Elements that never hold an article's text.
DROPPED_TAGS = frozenset(
    "script style noscript template head title iframe object svg math canvas audio video nav aside footer "
    "button select textarea option datalist dialog menu".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Words in a class or id that mark what surrounds an article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
    "commentlist consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notification paywall popup promo promoted related replies respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Those of them whose text may be longer than the article, and may come in article elements too.
OTHER_TEXTS = frozenset("comment comments commentlist consent cookie cookies disqus gdpr related replies respond".split())
#: With these words beside them, such names describe a page's layout, not the element.
LAYOUT_NAMES = frozenset("has no with without layout".split())
KEPT_TAGS = frozenset(("html", "body", "article", "main"))
PARAGRAPHS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li td th dd dt figcaption caption summary".split())
HEADINGS = frozenset("h1 h2 h3".split())
CONTAINERS = frozenset(
    "html body article main section div header address details fieldset figure center ul ol dl table thead tbody tfoot "
    "tr hgroup".split()
)
#: Elements that begin and end a block of text; the rest of a paragraph goes on after any other.
BLOCKS = PARAGRAPHS | CONTAINERS | frozenset("head title nav aside footer form dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that the start of another one of the same list ends.
SIBLINGS = {tag: tags for tags in (("li",), ("dd", "dt"), ("td", "th"), ("tr",), ("option",)) for tag in tags}
ENDED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())

_NAME = re.compile(r"[a-z0-9]+")


class _Element:
    __slots__ = ("tag", "parent", "dropped", "marks", "held", "points", "chars", "linked")

    def __init__(self, tag: str, parent: "_Element | None", dropped: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.marks = marks  # what speaks against the element unless the article is in it
        self.points = self.held = 0.0
        self.chars = self.linked = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


class _Page(HTMLParser):
    """Collects the page's text blocks, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = _Element("html", None, False)
        self.blocks: list[tuple[str, _Element, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.at, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def _inside(self, *tags: str) -> bool:
        element = self.at
        while element and element.tag not in tags:
            element = element.parent
        return element is not None

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """The words in a class or id, and the tag of a form, that mark what surrounds an article."""
        marks = {"form"} if tag == "form" else set()
        for name, value in attrs:
            if name in ("class", "id") and tag not in KEPT_TAGS:
                words = set(_NAME.findall((value or "").lower()))
                if not words & LAYOUT_NAMES:
                    marks |= words & DROPPED_NAMES
        return frozenset(marks)

    def _dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED_TAGS or tag == "label" and self._inside("form"):
            return True
        if tag == "header" and not self._inside("article", "main"):  # an article's own header has its title
            return True
        if tag in KEPT_TAGS:
            return False
        for name, value in attrs:
            value = (value or "").lower()
            if name == "role" and value in DROPPED_ROLES:
                return True
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            elif name == "style" and "display:none" in value.replace(" ", ""):
                return True
        return False

    def _close(self, tags, until=CONTAINERS) -> None:
        """End the innermost open element of ``tags``, unless one of ``until`` is met before."""
        element = self.at
        while element.parent:
            if element.tag in tags:
                if element.tag in BLOCKS:
                    self.end_block()
                self.at = element.parent
                return
            if element.tag in until:
                return
            element = element.parent

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.in_link = True
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            if tag == "hr":
                self.end_block()
            return
        inline = tag in ("a", "b", "i", "em", "strong")
        # names of inline elements tell nothing: highlighted code has a class for its comments
        marks = self._marks(tag, attrs) if tag in BLOCKS else frozenset()
        dropped = not inline and self._dropped(tag, attrs)
        if tag not in BLOCKS and not dropped:
            return
        if tag in BLOCKS:
            self._close(ENDED_BY_BLOCK)
            if tag in SIBLINGS:
                self._close(SIBLINGS[tag], until=("ul", "ol", "dl", "table"))
            self.in_link = False
            self.end_block()
        self.at = _Element(tag, self.at, dropped or self.at.dropped, marks)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag not in VOID:
            self._close((tag,), until=() if tag in CONTAINERS | DROPPED_TAGS | {"form"} else CONTAINERS)

    def handle_data(self, data):
        if not self.at.dropped:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _above(element: _Element | None) -> Iterator[_Element]:
    """``element`` and all around it, from the inside out."""
    while element:
        yield element
        element = element.parent


def _without_surroundings(blocks: list[tuple[str, _Element, int]]) -> list[tuple[str, _Element, int]]:
    """``blocks`` without those in marked elements, unless the article is in there.

    It is if the element has the fullest article or main element, or if all
    elements with its marks together have most of the points: those of that
    article if it has no telling name around it, since an advert may be longer,
    or else of the page.  Comments and the like may have both, so they count
    only with a main element or title.
    """
    if not any(e.marks for _, element, _ in blocks for e in _above(element)):
        return blocks
    titled: set[_Element] = set()
    fullest: dict[str, _Element] = {}
    counted = []
    for text, element, linked in blocks:
        points = _points(text) * (1 - linked / len(text))
        around = list(_above(element))
        counted.append((points, around))
        others = title = False
        for e in reversed(around):
            e.held += points
            others = others or bool(e.marks & OTHER_TEXTS)
            if e.tag == "main" or e.tag == "article" and not others:
                if e.tag not in fullest or e.held > fullest[e.tag].held:
                    fullest[e.tag] = e
        for e in around:
            title = title or e.tag in ("h1", "main")
            if title:
                titled.add(e)
    holders = {e for found in fullest.values() for e in _above(found)}
    plain = [fullest[t] for t in ("article", "main") if t in fullest and all(e.marks <= {"form"} for e in _above(fullest[t]))]
    total, by_marks = 0.0, defaultdict(float)
    for points, around in counted:
        if not plain or plain[0] in around:
            total += points
            for marks in {e.marks for e in around}:
                by_marks[marks] += points

    def surrounds(e: _Element) -> bool:
        if not e.marks:
            return False
        if e.marks & OTHER_TEXTS:
            return e not in titled
        return e not in holders and 2 * by_marks[e.marks] <= total

    return [block for block in blocks if not any(map(surrounds, _above(block[1])))]


def _container(element: _Element) -> _Element:
    while element.parent and element.tag not in CONTAINERS:
        element = element.parent
    return element


def _score(blocks: list[tuple[str, _Element, int]]) -> list[_Element]:
    """Pass every paragraph's points on and return the elements that got some."""
    scored: dict[int, _Element] = {}
    for text, element, linked in blocks:
        points = _points(text)
        container, level = _container(element), 1
        while container:
            if level <= 3:
                container.points += points / level
                scored[id(container)] = container
            container.chars += len(text)
            container.linked += linked
            container, level = container.parent, level + 1
    return list(scored.values())


def main_text(html: str | None) -> str:
    """The text of a page's article: one line for each block, white space within it as single blanks."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = _without_surroundings(page.blocks)
    if not blocks:
        return ""
    best = max(_score(blocks), key=_Element.score)
    around: _Element | None = best
    while around:  # an article is kept whole, whichever of its sections is best
        if around.tag in ("article", "main"):
            best = around
            break
        around = around.parent

    begun = False  # whether a part of the article came before, so that its short parts may follow

    def kept(element: _Element, text: str, linked: int) -> bool:
        below = element
        while element:
            if element is best:
                return True
            if element is best.parent and best.tag not in ("article", "main"):
                if below is element or below.tag in PARAGRAPHS:
                    return linked < len(text) / 4 and (begun or below.tag in HEADINGS or len(text) > 80)
                short = begun and below.tag == best.tag and below.linked < below.chars / 4
                return short or below.score() >= best.score() / 5
            below, element = element, element.parent
        return False

    lines = []
    for text, element, linked in blocks:
        if kept(element, text, linked):
            lines.append(text)
            begun = True
    return "\n".join(lines)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    A null or empty page, or one with nothing but menus and the like, has an
    empty text.  Repeated rows are extracted alike, each for itself.
    """

    def work(rows):
        texts = [main_text(h) for h in rows["html"]]
        return {"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(
        pages, ["page_id", "url", "html"], "page_id bigint, url string, text string, n_chars bigint", lambda: work
    )
