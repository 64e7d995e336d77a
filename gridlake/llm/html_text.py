"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element becomes a line.  Elements beside an
article (menus, forms, footers, comments and the like) are left out, unless they hold
the page's largest article or most of its text outside links: then they wrap it.

Lines form runs.  A run ends where an element was left out and the text does not go on
in the container it was in.  Text surges in a run if a few lines in a row reach a
threshold together.  The main text is all runs with a surge, short first and last lines
included, in page order; without any surge it is the longest run.  On a page that marks
its articles, each article is one run, and the largest one is the main text.

Defined results: a null or empty page, or one without text, has an empty text; rows
with equal ids are separate; elements without an end tag end where HTML ends them: a
paragraph at the next block, an item at the next item, and all with their parent.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 3  # lines
SURGE = 80  # characters in a window at which text may start

# Elements whose content is not text for a reader.
HIDDEN = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title", "head", "select", "canvas", "annotation", "annotation-xml")
# Elements beside an article.
BESIDE = ("nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "fieldset")
ARTICLE = ("article", "main")
INLINE = (
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
    "math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts",
    "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements that end with the next of these, unless one of the bounds was opened since.
CELLS, GROUPS = ("td", "th"), ("thead", "tbody", "tfoot")
ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    **dict.fromkeys(CELLS, (CELLS, ("table",))), "tr": (("tr", "caption"), ("table",)), **dict.fromkeys(GROUPS, ((*GROUPS, "caption"), ("table",))),
}
TABLE_PARTS = ("table", "caption", "tr", *CELLS, *GROUPS)
NOT_ENDING_P = ("button", "body", "html", "head", "br", "area", "embed", "input", "link", "meta", "param", "source", "track")
# Elements that shape text within its container.
TEXT_PARTS = ("p", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption", "center", *HEADINGS, *TABLE_PARTS)
VOID = ("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr")
# Words in an element's class, id or role that mark it as standing beside an article.
LABELS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"[^"]*|'[^']*|[^\s>]*)(?<![a-z])(?<!\bno[-_])(?<!\bhas[-_])(?<!\bwith[-_])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|"""
    r"""contentinfo|cookies?|consent|disqus|footer|(?<!entry[-_])(?<!post[-_])(?<!article[-_])header|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|"""
    r"""replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])""",
    re.I,
)
# A tag without an end reaches to the page's end, so each character is read once.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.S)
CLOSES = {kind: re.compile(rf"</{kind}[^>]*(?:>|\Z)", re.I) for kind in HIDDEN if kind != "head"}


class Element:
    """An element of a page that makes lines, with how much text it holds."""

    def __init__(self, name: str, rest: str, parent: Element | None) -> None:
        self.name, self.parent = name, parent
        self.size = self.plain = 0  # characters, and those outside links
        labelled = name not in ("html", "body", "main", *HEADINGS) and bool(LABELS.search(rest))
        within = parent.article if parent else None
        # The outermost article around the element, itself included.
        self.article: Element | None = within or (self if name in ARTICLE and not labelled else None)
        self.beside = labelled or name in BESIDE and not (within and name == "header")
        self.container: Element = parent.container if parent and name in TEXT_PARTS else self
        self.wraps = self.out = False


def lines_of(page: str) -> tuple[list[tuple[str, Element]], list[Element]]:
    """The page's lines with the elements they stand in, and all elements, parents first."""
    lines: list[tuple[str, Element]] = []
    text: list[str] = []
    here = root = Element("html", "", None)
    elements = [root]
    opened: Counter[str] = Counter()
    link, plain = False, 0

    def end_line() -> None:
        nonlocal plain
        # Character references are decoded after the markup is gone, then white space is made even.
        if line := " ".join(html.unescape("".join(text)).split()):
            lines.append((line, here))
            here.size += len(line)
            here.plain += plain
        text.clear()
        plain = 0

    def end(names: tuple[str, ...], bounds: tuple[str, ...]) -> None:
        """End the innermost open element of these names, unless a bound is nearer."""
        nonlocal here
        if not any(opened[n] for n in names):
            return
        at = here
        while at.name not in names:
            if at.name in bounds:
                return
            at = at.parent
        while here is not at.parent:
            opened[here.name] -= 1
            here = here.parent

    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        piece = page[at : found.start() if found else len(page)]
        text.append(piece)
        plain += 0 if link else len(piece.strip())
        if not found:
            break
        at = found.end()
        closing, name, rest = found[1], (found[2] or "").lower(), found[3] or ""
        if name == "a":
            link = not closing
        if not name or name in INLINE:
            continue
        if name in CLOSES and not closing and not rest.endswith("/"):
            hidden = CLOSES[name].search(page, at)
            at = hidden.end() if hidden else len(page)
            continue
        end_line()
        if closing:
            end((name,), () if name in TABLE_PARTS else ("table", *CELLS))
            continue
        if name not in NOT_ENDING_P:
            end(("p",), ("button", "table", *CELLS))
        if name in ENDED_BY:
            end(*ENDED_BY[name])
        if name not in VOID and not rest.endswith("/"):
            here = Element(name, rest, here)
            elements.append(here)
            opened[name] += 1
    end_line()
    return lines, elements


def runs_of(page: str) -> tuple[list[list[str]], bool]:
    """The runs of lines of a page, and whether they are its marked articles."""
    lines, elements = lines_of(page)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.plain += element.plain
    at = max((e for e in elements if e.name in ARTICLE and e.article), key=lambda e: (e.name == "article", e.size), default=None)
    while at:
        at.wraps, at = True, at.parent
    for element in elements[1:]:
        wraps = element.wraps or 2 * element.plain > elements[0].plain
        element.out = element.parent.out or element.beside and not wraps
    marked = any(e.article and not e.out for _, e in lines)
    runs: list[list[str]] = []
    last, gap = None, False
    for line, element in lines:
        if element.out:
            gap = True
        elif element.article or not marked:
            place = element.article if marked else element.container
            if last is None or place is not last and (marked or gap):
                runs.append([])
            runs[-1].append(line)
            last, gap = place, False
    return runs, marked


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The lines of the main text, joined by line feeds."""
    runs, marked = runs_of(page or "")

    def surges(run: list[str]) -> bool:
        total = [0, *accumulate(map(len, run))]
        return any(total[min(i + window, len(run))] - total[i] >= surge for i in range(len(run)))

    found = [run for run in runs if surges(run)]
    if marked or not found:
        found = [max(found or runs, key=lambda run: sum(map(len, run)), default=[])]
    return "\n".join(line for run in found for line in run)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the column ``text``, the main text of each page, in place of the html."""
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*kept).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(p.as_py()) for p in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], text], [*kept, "text"])

    return pages.select(*kept, html_col).mapInArrow(run, schema)
