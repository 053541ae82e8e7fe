"""Main text of web pages by consensus over the pages of a host.

Each page scores its containers by all text inside them and votes for the path of
tags and classes that leads to the one that holds its article.  The votes of a host are counted in Spark, and all its
pages are extracted again from the winning path.  A page on which scoring goes
wrong, for instance because its article is short, is thus read like its
neighbours.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.arrow import append_columns, unused
from clickwise.llm.urls import url_parts

# What runs on to the end of the page if nothing ends it.
_CODE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
# Tags of other elements whose content is never text of the page.
_SILENT = re.compile(r"<(/?)(noscript|template|svg|iframe|object|select|textarea|button|title)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>", re.I)
_NESTING = frozenset("template svg object".split())
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>")
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Share of a page's text that counts as nearly all of it, and the share from
#: which an article or main element is taken for the page's own.
NEARLY_ALL = 0.9
OWN_ARTICLE = 0.25

# Elements that hold other blocks, and those that only end a block.
CONTAINERS = frozenset("body main article section div aside nav header footer form ul ol dl table td th blockquote figure details dialog menu".split())
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr tbody thead tfoot caption pre hr address figcaption summary legend fieldset option".split())
UNWANTED = frozenset("nav aside footer form menu dialog".split())
# Words of a class name that mark such an element.
UNWANTED_WORDS = frozenset(
    "nav navbar navigation menu sidebar side footer foot ad ads adv advert advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal "
    "comment comments disqus reply replies share social related breadcrumb breadcrumbs pagination pager newsletter subscribe login search widget toolbar masthead".split()
)
# First words of names that tell what an element has or lacks, not what it is.
STATE_WORDS = frozenset("has have no not with without is hide show js".split())
# Elements that end where the next block begins.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre address summary legend caption".split())


def _is_unwanted(names: str) -> bool:
    """Whether one of the class names says that an element is no part of an article."""
    for name in names.lower().split():
        words = re.split(r"[_-]+", name)
        if words[0] not in STATE_WORDS and not UNWANTED_WORDS.isdisjoint(words):
            return True
    return False


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _CLASS.findall(attributes))


def _without_silent(page: str) -> str:
    """The page without elements that hold no text of it.  Of one that is never
    closed only the tag is ignored, and what follows stays."""
    source = _CODE.sub(" ", page)
    opened: dict[str, list[int]] = defaultdict(list)
    spans = []
    for m in _SILENT.finditer(source):
        tag = m[2].lower()
        if m[1]:
            if opened[tag]:
                spans.append((opened[tag].pop(), m.end()))
        elif tag != "svg" or not m[0].endswith("/>"):
            if tag not in _NESTING:
                opened[tag].clear()
            opened[tag].append(m.start())
    pieces, at = [], 0
    for begin, end in sorted(spans):
        if begin >= at:
            pieces.append(source[at:begin])
        at = max(at, end)
    return " ".join([*pieces, source[at:]])


def _blocks(page: str | None) -> list[tuple[str, bool, str, int]]:
    """(path, wanted, text, link characters) of the page's blocks in order.

    A form, or an element with an unwanted class, is wanted all the same if it holds
    the page's main element, or its first heading and most of its text.  So is a form
    around the whole page, without which nothing would be left.
    """
    source = _without_silent(page or "")
    stack: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]  # tag, path, unwanted elements around
    out: list[tuple[str, tuple[int, ...], str, int]] = []
    pieces: list[str] = []
    soft: set[int] = set()  # unwanted elements that may turn out to hold the article
    forms: set[int] = set()
    forgiven: set[int] = set()
    heading: set[int] = set()  # those around the first heading
    linked = at = count = 0
    in_link = headed = False
    muted = ""  # the unwanted block element that is open

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text and not muted:
            out.append((stack[-1][1], stack[-1][2], text, linked))
        pieces.clear()
        linked = 0

    for m in _TAG.finditer(source):
        if m.start() > at:
            pieces.append(source[at : m.start()])
            linked += in_link and m.start() - at
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), m[1] == "/"
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in BREAKS:
            end_block()
            if tag == muted or muted in PARAGRAPHS:
                muted = ""
            if not closing and not muted and _is_unwanted(_names(m[3])):
                muted = tag
            if tag == "h1" and not closing and not headed:
                headed = True
                heading.update(stack[-1][2])
        elif tag in CONTAINERS:
            end_block()
            if closing or muted in PARAGRAPHS:
                muted = ""
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            names = _names(m[3])
            general = ".".join(sorted({re.sub(r"[\d/]+", "", n).lower() for n in names.split()} - {""}))
            in_article = any(s[0] in ("article", "main") for s in stack)
            around = stack[-1][2]
            if tag in UNWANTED or (tag == "header" and not in_article) or (tag not in ("body", "main") and _is_unwanted(names)):
                count += 1
                around = (*around, count)
                if tag == "form" or tag not in UNWANTED and tag != "header":
                    soft.add(count)
                if tag == "form":
                    forms.add(count)
            if tag == "main":
                forgiven.update(soft.intersection(around))
            stack.append((tag, f"{stack[-1][1]}/{tag}" + (f".{general}" if general else ""), around))
    pieces.append(source[at:])
    end_block()
    sizes: dict[int, int] = defaultdict(int)
    for _, around, text, _ in out:
        for element in around:
            sizes[element] += len(text)
    total = sum(len(text) for _, _, text, _ in out)
    forgiven.update(e for e in soft & heading if 2 * sizes[e] > total)
    if all(set(around) - forgiven for _, around, _, _ in out):
        forgiven |= forms
    return [(path, not set(around) - forgiven, text, linked) for path, around, text, linked in out]


def best_path(page: str | None) -> str | None:
    """The path of the container that holds the page's article.

    That is the article or main element with most text outside links.  Without
    one it is the innermost container with nearly all such text, or those around
    it that add text of their own, such as a title.
    """
    own: dict[str, int] = defaultdict(int)
    held: dict[str, int] = defaultdict(int)
    for path, wanted, text, linked in _blocks(page):
        if wanted:
            size = max(0, len(text) - 2 * linked)
            own[path] += size
            while path:
                held[path] += size
                path = path.rpartition("/")[0]
            held[""] += size
    if not held:
        return None
    articles = [p for p in sorted(held) if re.search(r"/(?:article|main)(?:\.[^/]*)?$", p)]
    if articles and held[best := max(articles, key=held.__getitem__)] >= OWN_ARTICLE * held[""]:
        return best
    best = max((p for p in sorted(held) if held[p] >= NEARLY_ALL * held[""]), key=lambda p: p.count("/"))
    while best and own[parent := best.rpartition("/")[0]]:
        best = parent
    return best


def text_under(page: str | None, path: str | None) -> str:
    """Wanted blocks at or below ``path``, a block a line; of the page's own
    best path where it has no such container."""
    blocks = _blocks(page)

    def under(root: str | None) -> list[str]:
        return [t for p, wanted, t, _ in blocks if wanted and root is not None and (p == root or p.startswith(root + "/"))]

    return "\n".join(under(path) or under(best_path(page)))


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """``pages`` with main_text: the article's blocks in page order, joined by
    line feeds, with character references decoded and white space made single.

    Pages without a host form one group of their own.  A null or empty page, or
    one without text, gives an empty text.  A column named main_text is replaced;
    repeated rows vote as often as they occur.
    """
    host, page, path = unused(pages, "host"), unused(pages, "page"), unused(pages, "path")
    hosted = pages.withColumn(host, url_parts(F.col(url))[0])
    votes = append_columns(hosted.select(host, source), source, f"{path} string", lambda values: [[best_path(v) for v in values]])
    counted = votes.where(F.col(path).isNotNull()).groupBy(host, path).count()
    winners = counted.groupBy(host).agg(F.max(F.struct("count", path)).getField(path).alias(path))
    # The path travels in front of the page, so that one column is enough.
    routed = hosted.join(winners, host, "left").withColumn(page, F.concat(F.coalesce(path, F.lit("")), F.lit("\0"), F.coalesce(F.col(source), F.lit(""))))

    def extract(values: list[str]) -> list[list]:
        parted = (v.partition("\0") for v in values)
        return [[text_under(html_text, root or None) for root, _, html_text in parted]]

    return append_columns(routed, page, "main_text string", extract).drop(page, host, path)
