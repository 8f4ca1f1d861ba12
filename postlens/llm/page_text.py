"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with its path of elements from the
root. Text length and punctuation outside links are averaged per path, since
an article's short lines share a path with its long ones. The ratios are
smoothed over paths with one parent and fused, and lowered below elements whose
names speak of a menu, an advertisement or the like. The article or main
element, or else the lowest element that holds nearly all text on paths above
the threshold, is the content. All its text is the result, lists of links and
short table cells too, but for what its own elements' names or tags exclude.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import small_batches

# A path counts when its ratio is at least this share of the page's highest.
THRESHOLD = 0.001
# Each element with a name out of ASIDE_NAMES lowers the ratios below it so much. Such text is left out beside other
# text, and stays where the name belongs to an element around the whole page.
LOWERED = 0.00001
# A punctuation mark counts like so many characters.
MARK = 100
# An article or main element is the content if it holds this share of the text on content paths, another element if
# it holds nearly all of it.
MAJORITY, NEARLY_ALL = 0.6, 0.9

# Comments, elements whose content isn't text, and single tags; quotes may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-zA-Z][^>]*+>", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that only arrange a page; all others, such as lists and quotations, are parts of an article.
FRAMES = frozenset("html body div center form".split())
# Elements that a new element of the same group closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}}
MAIN = frozenset("article main".split())
# Elements that hold no article's text, and words in class, id or role that speak against it.
ASIDE_TAGS = frozenset("nav aside footer menu dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer cookie cookies consent gdpr notice banner popup modal newsletter subscribe "
    "subscription comment comments respond replies disqus related recommended share sharing social widget login "
    "signup search complementary contentinfo".split())
# These belong to the page outside an article and to the text inside one.
TOP_NAMES = frozenset("header masthead topbar".split())
# A name counts if it has no words but those above and these: "related-posts" does, "related-work" and "no-sidebar" don't.
PLAIN_NAMES = frozenset(
    "area bar block bottom box button buttons container form global inner item items left link links list outer panel "
    "posts right section site text title top wrap wrapper".split())
# Their names describe the page or the text itself.
UNNAMED = HEADINGS | MAIN | {"html", "body"}


@dataclass
class Element:
    tag: str
    path: int
    parent: int
    aside: bool
    main: bool
    lowered: int  # elements around it, itself included, whose names speak against it


@dataclass
class Block:
    element: int
    text: str
    free: int  # characters outside links


def speaks_against(names: str, known: frozenset[str]) -> bool:
    """Whether one of the names is made of known words, with at most plain ones beside them."""
    return any(words & known and words <= known | PLAIN_NAMES
               for words in (set(re.findall("[a-z]+", name)) for name in names.split()))


def without_open_tag(html: str) -> str:
    """The page up to a tag that never ends, if it has one."""
    last = html.rfind(">") + 1
    tag = re.compile("<[a-zA-Z/]").search(html, last)
    return html[:tag.start()] if tag and "<!--" not in html[last:tag.start()] else html


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The page's block elements and its texts in page order."""
    elements = [Element("", 0, -1, False, False, 0)]
    paths: dict[tuple[int, str], int] = {}  # number of each path by that of the path above and the last name
    opened: Counter[str] = Counter()
    blocks: list[Block] = []
    stack, parts, linked, in_link, at = [0], [], 0, False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(stack[-1], text, max(0, len(text) - linked)))
        parts.clear()
        linked = 0

    def leave(k: int) -> None:
        """Close the innermost elements, down to place ``k`` of the stack."""
        opened.subtract(elements[e].tag for e in stack[k:])
        del stack[k:]

    html = without_open_tag(html)
    for match in MARKUP.finditer(html):
        add(html[at:match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["end"]
        elif tag == "br":
            add(" ")
        if tag not in BLOCKS:
            continue
        close()
        if match["end"]:
            if opened[tag]:
                leave(next(k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].tag == tag))
            continue
        if tag == "hr":
            continue
        in_link = False
        above = elements[stack[-1]]
        if above.tag == "p" or above.tag in CLOSED_BY.get(tag, ()):
            leave(len(stack) - 1)
            above = elements[stack[-1]]
        found = " ".join(next(filter(None, m), "") for m in NAMES.findall(match["attrs"] or "")).lower()
        main = above.main or tag in MAIN or "main" in re.split(r"[^a-z]+", found)
        lowered = tag == "form" or not main and tag == "header" or tag not in UNNAMED and speaks_against(
            found, ASIDE_NAMES if main else ASIDE_NAMES | TOP_NAMES)
        path = paths.setdefault((above.path, f"{tag}.{found}"), len(paths) + 1)
        elements.append(Element(tag, path, stack[-1], above.aside or tag in ASIDE_TAGS, main, above.lowered + lowered))
        opened[tag] += 1
        stack.append(len(elements) - 1)
    add(html[at:])
    close()
    return elements, blocks


def main_text(html: str | None) -> str:
    """The page's article: its blocks in page order, separated by an empty line."""
    elements, blocks = page_blocks(html or "")
    blocks = [b for b in blocks if not elements[b.element].aside]
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        total = totals[elements[b.element].path]
        total[0] += 1
        total[1] += b.free
        total[2] += len(PUNCTUATION.findall(b.text)) if b.free else 0
    ratio = {path: (free + MARK * marks) / n if free else 0.0 for path, (n, free, marks) in totals.items()}
    lowered = {elements[b.element].path: elements[b.element].lowered for b in blocks}
    above = {elements[b.element].path: elements[max(0, elements[b.element].parent)].path for b in blocks}
    beside: dict[tuple[int, int], list[float]] = defaultdict(list)
    for path, r in ratio.items():
        beside[above[path], lowered[path]].append(r)
    near = {key: sum(ratios) / len(ratios) for key, ratios in beside.items()}
    # Names around all text lower nothing.
    around = min((lowered[path] for path, r in ratio.items() if r), default=0)
    fused = {path: (r + near[above[path], lowered[path]]) / 2 * LOWERED ** (lowered[path] - around) if r else 0.0
             for path, r in ratio.items()}
    least = THRESHOLD * max(fused.values(), default=0.0)
    content = [b for b in blocks if fused[elements[b.element].path] > 0 and fused[elements[b.element].path] >= least]
    if not content:
        return ""
    top = content_element(elements, content)
    around = max(around, elements[top].lowered)
    # Whether an element is in the content, and whether a frame such as a div stands between.
    inside, framed = [False] * len(elements), [False] * len(elements)
    for k in range(top, len(elements)):
        inside[k] = k == top or elements[k].parent >= 0 and inside[elements[k].parent]
        framed[k] = k != top and inside[k] and (elements[k].tag in FRAMES or framed[elements[k].parent])
    kept = [b for b in blocks if inside[b.element] and elements[b.element].lowered <= around]
    if not elements[top].main:
        # Without an article element, links before the text or in a frame after it belong to the page.
        text = [k for k, b in enumerate(kept) if b.free or elements[b.element].tag in HEADINGS]
        first, last = (text[0], text[-1]) if text else (0, 0)
        kept = [b for k, b in enumerate(kept) if first <= k <= last or k > last and not framed[b.element]]
    return "\n\n".join(b.text for b in kept)


def content_element(elements: list[Element], content: list[Block]) -> int:
    """The article or main element with most of the text, or else the lowest element that holds nearly all of it.

    An element with headings, paragraphs or other parts of an article directly
    below it isn't left for one of its children.
    """
    size = [0] * len(elements)
    for b in content:
        size[b.element] += b.free
    children: dict[int, list[int]] = defaultdict(list)
    for k in range(len(elements) - 1, 0, -1):  # an element comes after the one around it
        if size[k]:
            size[elements[k].parent] += size[k]
            children[elements[k].parent].append(k)
    mains = [k for k, n in enumerate(size) if elements[k].tag in MAIN and n >= MAJORITY * size[0]]
    if mains:
        return min(mains)
    top = 0
    while children[top] and all(elements[k].tag in FRAMES for k in children[top]):
        inner = max(children[top], key=lambda k: size[k])
        if size[inner] < NEARLY_ALL * size[top]:
            break
        top = inner
    return top


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages``, read from its whole ``html``.

    The text is empty if the html is null or holds no article. Other columns
    are ignored; repeated rows give repeated results.
    """
    small_batches(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(
        _texts, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
