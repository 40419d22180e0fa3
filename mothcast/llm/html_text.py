"""Main text of web pages by two passes of rules over text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from mothcast.llm.texts import map_texts

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you
der die und das von zu mit den auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei
le la les de des du et en un une que qui dans pour par sur au est pas ne se plus avec il sont ce ou
el los las del al y por con una su para lo como más pero sus ya o este sí porque
""".split())

#: Elements whose start or end also ends a block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul
""".split())
#: Elements that hold no part of the main text.
OUTSIDE = frozenset("""
aside button datalist dialog footer form head iframe menu nav noscript object select svg template textarea title
""".split())
#: Names, or last words of names, in an element's class, id or role that mark it as no part of the main text.
MARKS = frozenset("""
ad ads adv advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disclaimer discussion disqus footer gdpr login masthead menu menubar modal nav navbar
navigation newsletter notice notices notification pager pagination popup promo promoted promotion reader-comments related
replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget
""".split())
#: Words of a name that tell what a page has or how it is laid out, not what the element is.
STATES = frozenset("closed disabled enabled free has no open with without".split())
#: Words after a mark that only say how its text is held.
HOLDERS = frozenset("area bar block box buttons form item items links list panel posts section text thread".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: The elements that hold a page's main text where they exist.
CONTENT = frozenset({"article", "main"})
#: Elements whose content is text up to their own end tag, and those that a head may hold.
RAW = frozenset({"iframe", "textarea", "title"})
IN_HEAD = frozenset("base link meta noscript script style template title".split())

#: Elements that an end tag inside them does not reach out of.
SCOPES = ("caption", "object", "table", "td", "template", "th")
#: The same for the elements whose end tag may be left out.
OWN_SCOPES = {
    "p": (*SCOPES, "button"), "li": (*SCOPES, "menu", "ol", "ul"), "dd": (*SCOPES, "dl"), "dt": (*SCOPES, "dl"),
    "table": (), "object": (), "template": (),
    **dict.fromkeys(("caption", "colgroup", "tbody", "td", "tfoot", "th", "thead", "tr"), ("table",))}
#: The open elements that a start tag ends, outermost first. Every start of a block also ends a paragraph.
CELLS = ("td", "th", "caption", "colgroup")
ENDED_BY = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "td": CELLS, "th": CELLS, "tr": ("tr", *CELLS),
            **dict.fromkeys(("tbody", "tfoot", "thead"), ("tbody", "tfoot", "thead", "tr", *CELLS))}

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/a-z][^>]*+>?",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Mostly linked blocks in a row that make a menu inside an article. Fewer are headings, sources or bylines.
MENU = 3
#: Characters up to which a block is short, and from which on it is long.
SHORT, LONG = 70, 200
#: Shares of stop words that make a block surely or possibly text, and of linked characters that rule it out.
MANY_STOPS, SOME_STOPS, MANY_LINKS = 0.32, 0.2, 0.5
#: Share of stop words in a page's unlinked text from which on the list fits its language. Related languages have up to 0.2.
FITTING_STOPS = 0.25


@dataclass
class Block:
    """A run of text between block elements, the characters of it in links, and the content element it is in.

    ``doubtful`` is the number of the innermost element around it whose name only hints at text of another kind, or 0.
    """

    text: str
    linked: int
    place: int
    doubtful: int = 0

    @property
    def mostly_linked(self) -> bool:
        return self.linked > MANY_LINKS * len(self.text)


def _mark(attributes: str) -> bool | None:
    """True where a class, id or role names a kind of text outside the main text, None where one only hints at it.

    A mark before other words (social-story) and a sidebar with any (right-sidebar) are hints, as layout wrappers have
    such names too. Words such as the area of comments-area do not count.
    """
    found: bool | None = False
    for value in ATTRIBUTE.findall(attributes):
        for name in "".join(value).split():
            words = [w.lower() for w in NAME_WORD.findall(name)]
            if name.lower() in MARKS:
                return True
            if MARKS.isdisjoint(words) or not STATES.isdisjoint(words):
                continue
            last = next((w for w in reversed(words) if w not in HOLDERS), "")
            if last in MARKS and (len(words) == 1 or last != "sidebar"):
                return True
            found = None
    return found


def _excluded(tag: str, attributes: str, in_content: bool) -> bool | None:
    """Whether an element is no part of the main text; None where its text has to tell."""
    if tag in OUTSIDE or tag == "header" and not in_content:
        return True
    if not attributes or tag in CONTENT or tag in ("html", "body"):
        return False
    if HIDDEN.search(attributes):
        return True
    return _mark(attributes)


class _OpenElements:
    """The elements open at a place of a page, outermost first, by HTML's rules for end tags that are left out."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag, and of all blocks under ""

    def push(self, tag: str) -> None:
        for name in (tag, "") if tag in BLOCKS else (tag,):
            self.places[name].append(len(self.tags))
        self.tags.append(tag)

    def cut(self, size: int) -> None:
        while len(self.tags) > size:
            tag = self.tags.pop()
            for name in (tag, "") if tag in BLOCKS else (tag,):
                self.places[name].pop()

    def _last(self, *tags: str) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def start(self, tag: str) -> None:
        """End what a start tag ends."""
        if self.tags[-1:] == ["head"] and tag not in IN_HEAD:
            self.cut(len(self.tags) - 1)
        for ended in (*ENDED_BY.get(tag, ()), *(("p",) if tag in BLOCKS else ())):
            if self.places[ended] and self._last(ended) > self._last(*OWN_SCOPES[ended]):
                self.cut(self._last(ended))

    def end(self, tag: str, skipped: int) -> None:
        """End the innermost ``tag`` that an end tag reaches, with all it holds; ``skipped`` is always reached."""
        if not self.places[tag]:
            return
        at = self._last(tag)
        scopes = OWN_SCOPES.get(tag, SCOPES) if tag in BLOCKS or tag in OUTSIDE or tag in ("html", "body") else ("",)
        if at == skipped or at > self._last(*scopes):
            self.cut(at)


def _without_doubtful(page: list[Block], outer: list[int]) -> list[Block]:
    """Leave out the elements with a hint that do not hold a long text besides links.

    ``outer`` has for each such element the next one around it, which has a smaller number.
    """
    held = [0] * len(outer)
    for block in page:
        if len(block.text) >= SHORT and not block.mostly_linked:
            held[block.doubtful] += len(block.text)
    for element in range(len(outer) - 1, 0, -1):
        held[outer[element]] += held[element]
    kept = [True] * len(outer)
    for element in range(1, len(outer)):
        kept[element] = kept[outer[element]] and held[element] >= LONG
    return [b for b in page if kept[b.doubtful]]


def blocks(html: str) -> list[Block]:
    """The blocks of a page that no excluded element holds, in page order; ``place`` is 0 outside content elements."""
    found: list[Block] = []
    parts: list[str] = []
    linked = at = in_link = content = place = places = breaks = 0
    opened, skipped = _OpenElements(), -1  # the place of the excluded element among the open ones
    doubtful: list[tuple[int, int]] = [(-1, 0)]  # places and numbers of the open elements with a hint
    outer = [0]  # for each number, that of the next such element around it

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, linked, place, doubtful[-1][1]))
        parts.clear()
        linked = 0

    def read(end: int) -> None:
        nonlocal skipped, breaks, linked
        text = html[at:end]
        if skipped >= 0 and opened.tags[-1] == "head" and text and not text.isspace():
            opened.cut(skipped)
            skipped = -1
        if skipped < 0 and text:
            text = unescape(text)
            parts.append(text)
            if not text.isspace():
                breaks = 0
            linked += in_link and len(text.strip())

    for piece in PIECE.finditer(html):
        read(piece.start())
        at = piece.end()
        tag = (piece["tag"] or "").lower()
        if not tag:
            continue
        ends = bool(piece["end"])
        enters = tag in CONTENT and not ends
        if skipped >= 0 and opened.tags[-1] in RAW and not enters and not (ends and tag == opened.tags[-1]):
            continue
        if ends:
            opened.end(tag, skipped)
        else:
            opened.start(tag)
        if enters or len(opened.tags) <= skipped:
            skipped = -1  # an element that was never closed does not hide the article
        hidden, size = skipped >= 0, len(opened.tags)
        if size <= doubtful[-1][0]:
            close()
            while size <= doubtful[-1][0]:
                doubtful.pop()
        holds = not ends and tag not in VOID and not (piece["attributes"].endswith("/") and (tag == "svg" or opened.places["svg"]))
        if holds:
            opened.push(tag)
        if hidden:
            continue
        if tag == "br":
            parts.append(" ")
            breaks += 1
            if breaks == 2:
                close()
            continue
        if tag in BLOCKS:
            close()
            in_link = 0
        if tag == "a":
            in_link = int(not ends)
        if tag in CONTENT:
            content = max(0, content + (-1 if ends else 1))
            if content == 1 and not ends:
                places += 1
            place = places if content else 0
        elif holds and (excluded := _excluded(tag, piece["attributes"], content > 0)) is not False:
            close()
            if excluded:
                skipped = size
            else:
                outer.append(doubtful[-1][1])
                doubtful.append((size, len(outer) - 1))
    read(len(html))
    close()
    return _without_doubtful(found, outer)


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)


def _first_verdicts(page: list[Block]) -> list[bool | None]:
    """True for text, False for boilerplate, None where a block alone does not tell.

    Where the stop words are not those of the page's language, length stands in for them.
    """
    shares = [0.0 if b.mostly_linked or len(b.text) < SHORT else _stop_share(b.text) for b in page]
    sizes = [0 if b.mostly_linked or len(b.text) < SHORT else len(b.text) for b in page]
    fits = sum(n * share for n, share in zip(sizes, shares)) >= FITTING_STOPS * sum(sizes)
    inside = sum(n for n, b in zip(sizes, page) if b.place)
    only_inside = inside > 0 and 2 * inside >= sum(sizes)
    verdicts: list[bool | None] = []
    run = 0  # mostly linked blocks in a row
    for block, stops in zip(page, shares):
        run = run + 1 if block.mostly_linked else 0
        if not block.place and (only_inside or block.mostly_linked):
            verdict = False
        elif block.mostly_linked:
            verdict = False if run >= MENU else None
            if run == MENU:
                verdicts[1 - MENU:] = [False] * (MENU - 1)
        elif block.place or len(block.text) >= SHORT and (not fits or stops >= MANY_STOPS):
            verdict = True
        else:
            verdict = stops >= SOME_STOPS if len(block.text) >= LONG else None
        verdicts.append(verdict)
    return verdicts


def settle(verdicts: list[bool | None]) -> list[bool]:
    """Give each undecided block the verdict of the nearest decided one, the better one if two are equally near.

    Where no block is surely text, the undecided ones are.
    """
    if True not in verdicts:
        return [verdict is None for verdict in verdicts]
    far = len(verdicts)
    gaps = {True: [far] * far, False: [far] * far}  # to the nearest block with each verdict
    for kind, found in gaps.items():
        for order in (range(far), range(far - 1, -1, -1)):
            gap = far
            for i in order:
                gap = 0 if verdicts[i] is kind else gap + 1
                found[i] = min(found[i], gap)
    return [good <= bad for good, bad in zip(gaps[True], gaps[False])]


def main_text(html: str) -> str:
    """The blocks of the article, joined by a line feed.

    The first pass judges each block by length, links and stop words. In the second, an undecided block takes the verdict of
    the nearest decided one. In a content element (article or main), where elements of other kinds are gone already, only
    menus of links are boilerplate and single linked blocks are undecided. If such elements hold half of the page's longer
    text or more, they are the article, and nothing outside them is. Few stop words speak against a block only on pages that
    use many: the list has four languages, and a page in another one is not boilerplate.
    """
    page = blocks(html)
    return "\n".join(b.text for b, good in zip(page, settle(_first_verdicts(page))) if good)


def _extract(html: bytes) -> tuple[str, int]:
    text = main_text(html.decode("utf-8", "replace"))
    return text, len(text)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) for every row of ``pages`` (page_id, url, html).

    A null or empty page has the empty text.
    """
    return map_texts(pages.select("page_id", "url", "html"), "html", _extract, "text string, n_chars long")
