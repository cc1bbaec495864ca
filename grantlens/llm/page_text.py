"""Main text of web pages by tag-path ratios.

Text nodes that share the tag path from the root mostly play the same part on a
page. For each path the length of its text and its punctuation are put together
and divided by the number of its nodes: article paths have long nodes with many
full stops and commas, menus have short ones without. Paths whose ratio stands
out are content. Where they lie in article or main elements, these are kept
whole, with headings and short paragraphs. On other pages the content goes from
the first to the last block of such a path, with the title before it, and takes
in the deepest element that holds most of the total. Elements that name themselves something else than content (menus,
footers, adverts, forms, reader comments) are left out from the start, unless
the page's article or most of its text is in them.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Comments, declarations, then tags: slash, name, attributes. What is cut off at the end of a page ends there.
MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+(?:"|$)|'[^']*+(?:'|$))*+)(?:>|$)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，、]")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Their content is not markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
NOT_CONTENT = set(
    "head nav footer aside form button select option fieldset dialog menu template noscript svg object audio video "
    "canvas applet datalist".split()
) | RAW
#: Words in the class, id or role of elements that are not content.
NOT_CONTENT_NAMES = set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs toolbar pagination pager "
    "header masthead footer sidebar sidebars aside complementary contentinfo search "
    "comment comments commentlist disqus respond reply replies "
    "notice notices cookie cookies consent gdpr popup modal alert "
    "share sharing social related recommended newsletter subscribe subscription signup login".split()
)
#: Words that may stand beside those in one name, as in "site-footer"; with others, as in "no-sidebar", it means something else.
PLACE_NAMES = set(
    "site page main post posts article articles button buttons entry article global primary secondary top bottom left right inner outer "
    "container wrapper wrap box block section area list item items bar links content widget widgets".split()
)
#: Words that say so wherever they begin or end a name, as in "reader-comments" or "ad-slot", unless a word before them is
#: in STATES, which describe the page, as in "has-comments".
CLEAR_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense sponsored comment comments commentlist disqus "
    "cookie cookies gdpr notice notices".split()
)
STATES = set("no not non has have with without show hide".split())
#: What an opening tag closes when it is still open: the tags, and the elements beyond which it does not look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
SMOOTHING = np.array([0.25, 0.5, 0.25])
MAIN_SHARE = 0.7
OTHERWISE = " other"
HEADINGS = {(f"h{i}",) for i in range(1, 7)}


def _named_otherwise(attributes: str, inside_article: bool) -> bool:
    """Whether a class, id or role says that an element is not content."""
    for m in ATTRIBUTE.finditer(attributes):
        names = re.sub("(?<=[a-z])(?=[A-Z])", "-", m[1] or m[2] or m[3] or "")  # readerComments
        for name in names.lower().split():
            parts = re.findall(r"[a-z]+", name)
            if not STATES.intersection(parts) and CLEAR_NAMES.intersection(parts[:1] + parts[-1:]):
                return True
            words = set(parts)
            telling = words & NOT_CONTENT_NAMES
            if telling and words <= NOT_CONTENT_NAMES | PLACE_NAMES and not (inside_article and telling == {"header"}):
                return True
    return False


def _content_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks without those in elements that name themselves something else.

    Such a name doesn't count for an element around an article, nor, on pages
    without articles, for one around most of the text.
    """
    blocks = list(_blocks(page))
    around: set[str] = set()
    sizes: dict[str, int] = defaultdict(int)
    for steps, text in blocks:
        for i, step in enumerate(steps):
            if step.endswith(OTHERWISE):
                sizes[step] += len(text)
            elif step.split(" ")[0] in ("article", "main"):
                around.update(steps[:i])
    if not sizes:
        return blocks
    if not any(step.split(" ")[0] in ("article", "main") for steps, _ in blocks for step in steps):
        total = sum(len(text) for _, text in blocks)
        around.update(step for step, size in sizes.items() if size >= MAIN_SHARE * total)
    out = {step for step in sizes if step not in around and step.split(" ")[0] not in ("article", "main")}
    return [(steps, text) for steps, text in blocks if out.isdisjoint(steps)]


def _blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of possible content in page order, each with the path of its element.

    A path step is the tag and the number of the element among all of the page,
    with a mark if the element names itself something else than content.
    """
    open_tags: list[tuple[str, str, bool]] = []  # tag, path step, whether content
    pieces: list[str] = []
    at, n = 0, 0

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        if text := " ".join(html.unescape("".join(pieces)).split()):
            yield tuple(step for tag, step, _ in open_tags if tag not in INLINE), text
        pieces.clear()

    while at < len(page):
        m = MARKUP.search(page, at)
        if not open_tags or open_tags[-1][2]:
            pieces.append(page[at : m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            if name == "br" or not any(tag == name for tag, _, _ in open_tags):
                continue
            if name not in INLINE:
                yield from block()
            while open_tags.pop()[0] != name:
                pass
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name not in INLINE:
            yield from block()
            closed, beyond = CLOSES.get(name, ({"p"}, {"table", "td", "th", "button", "object"}))
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] in beyond:
                    break
                if open_tags[i][0] in closed:
                    del open_tags[i:]
                    break
        if name in VOID or m[3].endswith("/") and name in ("svg", "path"):
            continue
        n += 1
        inside_article = any(tag in ("article", "main") for tag, _, _ in open_tags)
        otherwise = name not in ("html", "body") and bool(m[3]) and _named_otherwise(m[3], inside_article)
        content = (
            (not open_tags or open_tags[-1][2])
            and name not in NOT_CONTENT
            and (name != "header" or inside_article)
            and not (otherwise and name in INLINE)
        )
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        open_tags.append((name, f"{name} {n}{OTHERWISE if otherwise else ''}", content))
    yield from block()


def _article(steps: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the outermost article or main element around a block; empty if there is none."""
    return next((steps[: i + 1] for i, step in enumerate(steps) if step.split(" ")[0] in ("article", "main")), ())


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in order, joined by single blanks; empty for NULL."""
    blocks = _content_blocks(page or "")
    if not blocks:
        return ""
    kinds: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0])
    paths = [tuple(step.split(" ")[0] for step in steps) for steps, _ in blocks]
    for path, (_, text) in zip(paths, blocks, strict=True):
        kind = kinds[path]
        kind[0] += len(text)
        kind[1] += len(PUNCTUATION.findall(text))
        kind[2] += 1
    ratios = np.array([kinds[p][0] / kinds[p][2] * (0.1 + kinds[p][1] / kinds[p][2]) for p in paths])
    ratios *= [5 if "article" in p or "main" in p else 1 for p in paths]
    telling = ratios >= ratios.std()
    ratios = np.convolve(np.pad(ratios, 1, "edge"), SMOOTHING, "valid")
    below: dict[tuple[str, ...], float] = defaultdict(float)
    for ratio, (steps, _) in zip(ratios.tolist(), blocks, strict=True):
        for depth in range(len(steps) + 1):
            below[steps[:depth]] += ratio
    top = max((s for s in below if below[s] >= MAIN_SHARE * below[()]), key=len)
    # A lone paragraph is part of the element around it, which may have a heading.
    while top and top[-1].split(" ")[0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "blockquote"):
        top = top[:-1]
    kept = [steps[: len(top)] == top for steps, _ in blocks]
    areas = {_article(steps) for (steps, _), tells in zip(blocks, telling, strict=True) if tells} - {()}
    if areas:
        kept = [own or _article(steps) in areas for own, (steps, _) in zip(kept, blocks, strict=True)]
    else:
        content = np.flatnonzero(telling | kept)
        first, last = int(content[0]), int(content[-1])
        around = os.path.commonprefix([blocks[i][0] for i in content])
        titles = [i for i in range(first) if paths[i][-1:] == ("h1",) and blocks[i][0][: len(around)] == around]
        first = titles[-1] if titles else first
        while first and paths[first - 1][-1:] in HEADINGS and blocks[first - 1][0][: len(around)] == around:
            first -= 1
        kept = [first <= i <= last for i in range(len(blocks))]
    return " ".join(text for own, (_, text) in zip(kept, blocks, strict=True) if own)


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    NULL and empty html, and pages without text, give an empty text. Repeated
    rows are each returned, and other columns don't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.record_batch(
                {
                    "page_id": batch.column(0),
                    "url": batch.column(1),
                    "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                }
            )

    ids = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {ids}, url string, text string, n_chars bigint"
    )
