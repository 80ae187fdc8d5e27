"""Main text of web pages by the ratio of text to tags.

The page is read once as a stream of parser events. Each block makes a line
with its text and the number of tags it took. Links, and elements that are
never part of an article (menus, adverts, forms, comments and the like), count
as tags but not as text. The ratios of text to tags are smoothed along the
page, and the regions that a threshold parts from the rest are its main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Width of the smoothing along the page, in lines.
SMOOTHING = 1.5
#: Share of the best region's smoothed ratio (as a logarithm) from which on a region is main text.
THRESHOLD = 0.5

#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that part words but not lines.
GAPS = frozenset("br td th img option input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never main text.
BESIDE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object script select "
    "style svg template textarea title video".split()
)
#: Words in a class, id or role that mark such content.
BESIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|alert|banner|breadcrumb|breadcrumbs|comment|comments|"
    r"complementary|consent|contentinfo|cookie|cookies|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"popup|promo|promotion|related|replies|respond|search|share|sharing|sidebar|social|sponsor|sponsored|subscribe|"
    r"toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Those of them that mark it as part of a longer name too, such as ``comment-list``. Others may
#: then name what an article holds, such as ``related-work``.
ALWAYS_BESIDE = re.compile(
    r"(?:^|[_-])(?:ad|ads|advert|adverts|advertisement|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|nav|navbar|navigation|"
    r"newsletter|promo|promotion|replies|respond|sidebar|sponsor|sponsored|subscribe)(?:$|[_-])",
    re.IGNORECASE,
)
MARKED = frozenset(("article", "main"))
UNFINISHED = re.compile(r"<(?:/?[a-zA-Z]|[!?])")
#: How an element stands to the main text: part of it, beside it by name, beside it by its kind.
WITHIN, NAMED, BESIDE_ALL = range(3)
NO_WRAPPER = (0, 0)
#: Elements that a page may leave unclosed; the next of their kind ends them.
LOOSE = frozenset("p li dt dd".split())
#: Elements that can be a region of their own when no article is marked.
REGIONS = frozenset("body div section td table ul ol dl blockquote header".split())
#: Regions that belong to the text around them: their short cells and items say little about them.
PARTS = frozenset("table ul ol dl blockquote".split())


def beside_by_name(names: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element's names put it beside the main text, and whether that is in doubt.

    It is in doubt inside a marked article if only a part of a longer name says so.
    """
    if not BESIDE_NAME.search(names):
        return False, False
    saying = [name for name in names.split() if BESIDE_NAME.search(name)]
    doubtful = in_article and not any(BESIDE_NAME.fullmatch(name) or ALWAYS_BESIDE.search(name) for name in saying)
    return not doubtful, doubtful


@dataclass
class Line:
    """A block: its text, the part of it that counts, and its tags.

    ``marked`` is the innermost article or main element around it, ``wrapper``
    the innermost element around that article whose name puts it beside the
    main text: how many such elements enclose it, and its number.
    """

    region: int
    marked: str
    wrapper: tuple[int, int]
    parts: list[str] = field(default_factory=list)
    counted: int = 0
    linked: int = 0
    tags: int = 0


class PageLines(HTMLParser):
    """Turns parser events into lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        #: Open elements that matter: tag, region, mark, standing to the main text, wrapper.
        self.open: list[tuple[str, int, str, int, tuple[int, int]]] = [("", 0, "", WITHIN, NO_WRAPPER)]
        #: Of every region, the one that encloses it, whether it is a part of that, and whether its name is in doubt.
        self.regions: list[tuple[int, bool, bool]] = [(0, False, False)]
        #: Open elements by tag, so that an end tag without a start is passed over at once.
        self.opened: Counter[str] = Counter()
        #: Openings of comments and sections after which the page has no end for them.
        self.endless: set[str] = set()
        self.links, self.wrappers = 0, 0
        self._new_line()

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._parse_to_end("<!--", super().parse_comment, i, report)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self._parse_to_end(self.rawdata[i : i + 5].lower(), super().parse_marked_section, i, report)

    def _parse_to_end(self, opening: str, parse: Callable[[int, bool], int], i: int, report: bool) -> int:
        """``parse``, but search for an end that is missing only once."""
        if opening in self.endless:
            return -1
        end = parse(i, report)
        if end < 0:
            self.endless.add(opening)
        return end

    def _close(self, first: int) -> None:
        """Close the open elements from number ``first`` on."""
        for tag, *_ in self.open[first:]:
            self.opened[tag] -= 1
        del self.open[first:]

    def _new_line(self) -> None:
        _, region, marked, beside, wrapper = self.open[-1]
        if beside:
            wrapper = NO_WRAPPER  # text may still follow on this line after the wrapper
        if self.lines and not self.lines[-1].parts:
            # A line without text passes its tags on.
            last = self.lines[-1]
            last.region, last.marked, last.wrapper = region, marked, wrapper
        else:
            self.lines.append(Line(region, marked, wrapper))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and self.open[-1][0] in LOOSE and (tag not in ("ul", "ol") or self.open[-1][0] == "p"):
            self._close(len(self.open) - 1)
        _, region, marked, beside, wrapper = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag in MARKED and beside != BESIDE_ALL:
            # Layouts name wrappers of the article after what else they hold.
            marked, beside = tag, WITHIN
        named, doubtful = False, False
        if names and tag not in ("html", "body") and tag not in MARKED:
            named, doubtful = beside_by_name(names, bool(marked))
        if tag in BESIDE or (tag == "header" and not marked) or hidden:
            beside = BESIDE_ALL
        elif beside != BESIDE_ALL and named:
            self.wrappers += 1
            beside, wrapper = NAMED, (wrapper[0] + 1, self.wrappers)
        if tag in REGIONS and not marked or tag in MARKED or doubtful and tag in BLOCKS:
            # What is in doubt is judged by its own ratio.
            self.regions.append((region, tag in PARTS, doubtful))
            region = len(self.regions) - 1
        if tag not in VOID and (tag in BLOCKS or beside):
            self.open.append((tag, region, marked, beside, wrapper))
            self.opened[tag] += 1
        if tag in BLOCKS:
            self._new_line()
        elif tag in GAPS and not beside:
            self.lines[-1].parts.append(" ")
        self.links += tag == "a"
        self.lines[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.opened[tag]:
            first = len(self.open) - 1
            while self.open[first][0] != tag:
                first -= 1
            self._close(first)
        self.lines[-1].tags += 1
        if tag in BLOCKS:
            self.links = 0
            self._new_line()

    def handle_data(self, data: str) -> None:
        if self.open[-1][3]:
            return
        line = self.lines[-1]
        line.parts.append(data)
        if self.links:
            line.linked += len("".join(data.split()))
        else:
            line.counted += len(data) - data.count(" ")


def smoothed(ratios: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    """The ratios averaged along the page with Gaussian weights."""
    reach = int(np.ceil(3 * width))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    inside = np.convolve(np.ones(len(ratios)), weights)[reach:-reach]
    return np.convolve(ratios, weights)[reach:-reach] / inside


def with_parts(chosen: np.ndarray, regions: list[tuple[int, bool, bool]], lines: list[tuple[Line, str]]) -> np.ndarray:
    """The chosen regions with the tables, lists and quotations that they enclose.

    Those that are mostly links, as menus are, must be chosen for themselves,
    and are not chosen at all if their name is in doubt.
    Regions without text of their own only pass on what holds around them.
    """
    chosen, size, linked = chosen.copy(), np.zeros(len(regions), np.int64), np.zeros(len(regions), np.int64)
    for line, text in lines:
        if text:
            size[line.region] += len(text) - text.count(" ")
            linked[line.region] += line.linked
    for i, (around, part, doubtful) in enumerate(regions):  # the enclosing region comes first
        if doubtful and 2 * linked[i] > size[i]:
            chosen[i] = False
            continue
        if size[i] == 0 or part and 2 * linked[i] <= size[i]:
            chosen[i] |= chosen[around]
    return chosen


def article_wrapper(lines: list[Line]) -> tuple[int, int]:
    """The wrapper around the page's article; ``NO_WRAPPER`` if the main text lies in none.

    Comments and teasers are often articles in a wrapper too. So an article
    outside all wrappers comes first, then the longest of those in the fewest
    wrappers, if it is longer than the text outside.
    """
    outside = [line for line in lines if line.wrapper == NO_WRAPPER and line.counted]
    inside: dict[tuple[tuple[int, int], int], int] = {}
    for line in lines:
        if line.wrapper != NO_WRAPPER:
            inside[line.wrapper, line.region] = inside.get((line.wrapper, line.region), 0) + line.counted
    if not inside or any(line.marked == "article" for line in outside):
        return NO_WRAPPER
    (wrapper, _), size = max(inside.items(), key=lambda item: (-item[0][0][0], item[1]))
    main = [line for line in outside if line.marked] or outside
    return wrapper if size > sum(line.counted for line in main) else NO_WRAPPER


def main_text(html: str) -> str:
    """Blocks of the page's main text, one per line; empty if there is none.

    Pages may be broken in any way. A tag that the page ends in is dropped,
    elements without an end reach to that of the element around them, ends
    without a start count for nothing. The time grows in step with the page.
    """
    unfinished = UNFINISHED.search(html, html.rfind(">") + 1)
    if unfinished:
        html = html[: unfinished.start()]  # the page breaks off in a tag
    page = PageLines()
    page.feed(html)
    page.close()
    texts = [" ".join("".join(line.parts).split()) for line in page.lines]
    # White space alone is no text to weigh.
    wrapper = article_wrapper([line for line, text in zip(page.lines, texts) if text])
    texts = [text if line.wrapper in (NO_WRAPPER, wrapper) else "" for line, text in zip(page.lines, texts)]
    lines = [(line, text) for line, text in zip(page.lines, texts) if text or line.tags]
    if any(line.marked and text for line, text in lines):
        # Where a page marks its article, other text counts like a menu's.
        lines = [(line, text if line.marked else "") for line, text in lines]
    if not any(text for _, text in lines):
        return ""
    counted = np.array([line.counted if text else 0 for line, text in lines], float)
    ratios = smoothed(np.log1p(counted / np.array([max(1, line.tags) for line, _ in lines])))
    region = np.array([line.region for line, _ in lines])
    best = np.zeros(len(page.regions))
    # Outside a marked article, links alone do not make a region.
    own = np.array([bool(text and (line.marked or line.counted)) for line, text in lines])
    np.maximum.at(best, region[own], ratios[own])
    chosen = with_parts(best >= THRESHOLD * best.max(), page.regions, lines)
    return "\n".join(text for (_, text), r in zip(lines, region) if text and chosen[r] and best[r] > 0)


def page_text(html: Column) -> Column:
    """Main text of each whole page; null counts as empty and has empty text."""

    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return extract(F.coalesce(html, F.lit("")))
