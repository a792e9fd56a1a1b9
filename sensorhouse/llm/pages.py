"""Main text of web pages by maximum-scoring subsequence.

A page becomes a sequence of words and tags. Words score positive and tags negative, with
weights learned from pages that mark their article; one linear scan finds the contiguous
region with the highest total. The region is fitted to the article that holds most of it, or
else widened to the largest part of the page that adds only headings, paragraphs and the like,
so headlines and short first and last sections stay. Elements that never hold article text (menus, forms,
scripts, adverts, comments ...) are left out wherever they stand, unless they enclose the
article itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, raw elements with their content, and tags; a part cut off at the end of the page counts too.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^>\"'])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Elements that never hold article text.
ASIDE = {"nav", "footer", "aside", "form", "head", "menu", "button", "select", "dialog", "canvas", "video", "audio"}
HINT = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Words in class, id or role that mark such content.
HINTS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form",
    "gdpr", "login", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "promotion", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words that say nothing about the topic of an element: with them, a name still marks such content.
PLAIN = {
    "area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "inner", "item",
    "items", "links", "list", "main", "more", "news", "page", "policy", "post", "posts", "row", "section", "site", "slot",
    "stories", "thread", "title", "top", "unit", "wrap", "wrapper",
}
# Words in class or id that mark the head of an article, not of the site.
HEADLINE = {"article", "entry", "post", "story"}
BLOCKS = {
    "address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | ASIDE
# Elements that enclose whole parts of a page.
PARTS = {"article", "main", "section", "div", "td", "body", "html", "header"} | ASIDE
# Blocks whose text belongs to an article if they stand beside it.
CONTENT = {
    "blockquote", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre", "td", "th",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
# Used where labelled pages say nothing.
WORD_SCORE, TAG_SCORE = 1.0, -2.0


def names(attributes: str) -> Iterator[set[str]]:
    """The words of each name in an element's class, id and role."""
    for value in HINT.findall(attributes):
        for name in value.strip("\"'").split():
            yield set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - {""}


def hinted(attributes: str, in_article: bool = False) -> bool:
    """Whether a name marks content that is not the article's. In an article, names that say
    more (``related-work``, ``share-price``) may be its topic and do not count."""
    return any(
        not HINTS.isdisjoint(words) and (not in_article or all(w in HINTS or w in PLAIN or len(w) < 3 for w in words))
        for words in names(attributes)
    )


def wrappers(markup: list[re.Match], page: str) -> set[int]:
    """Where elements start that are marked as something else but enclose the article.

    Such an element holds an article or main element with more than half the words of the
    largest one. On a page without these it holds more than half of the page's words.
    """
    # Name, start, marked, words, and words of the largest article of each open element.
    stack: list[list] = [["", -1, False, 0, 0]]
    marked: list[list] = []
    at = 0

    def leave(down_to: int) -> None:
        while len(stack) > down_to:
            entry = stack.pop()
            name, _, out, words, largest = entry
            if name in ARTICLE and not out:
                entry[4] = largest = max(largest, words)
            if out and name not in ARTICLE:
                marked.append(entry)
            if name not in ASIDE or name == "form":
                # Of a marked element only an article in it counts for what encloses it.
                stack[-1][3] += largest if out and largest else 0 if out else words
                stack[-1][4] = max(stack[-1][4], largest)

    total = 0
    for m in markup:
        words = len(page[at : m.start()].split())
        at = m.end()
        stack[-1][3] += words
        total += words
        name = (m["name"] or "").lower()
        if name not in BLOCKS or name in VOID or name in ("html", "body"):
            continue
        if m["close"]:
            if any(entry[0] == name for entry in stack):
                leave(max(i for i, entry in enumerate(stack) if entry[0] == name))
        elif not m["attributes"].endswith("/"):
            if stack[-1][0] == "p" or stack[-1][0] == name == "li":
                leave(len(stack) - 1)
            stack.append([name, m.start(), name == "form" or hinted(m["attributes"]), 0, 0])
    leave(1)
    top = stack[0][4]
    return {start for name, start, _, words, largest in marked if (2 * largest > top if top else 2 * words > total)}


Token = tuple[str, str, int, int]


def tokens(page: str) -> tuple[list[Token], list[tuple[int, int, int, str]]]:
    """The page outside of left-out elements as tokens, and its enclosing parts.

    A token is (kind, text, part, in an article): kind "word" for text, with "a" for link
    text, or the tag's name. A part is (parent, first token, end, name).
    """
    found: list[Token] = []
    parts: list[list] = [[-1, 0, 0, "html"]]
    open_parts, stack, skipped = [0], [], 0
    links = articles = at = 0

    def leave(down_to: int) -> None:
        nonlocal skipped, articles
        while len(stack) > down_to:
            name, out, part = stack.pop()
            skipped -= out
            articles -= name in ARTICLE
            if part:
                parts[open_parts.pop()][2] = len(found)

    def take(text: str) -> None:
        if text and not skipped:
            found.append(("a" if links else "word", text, open_parts[-1], articles))

    markup = list(MARKUP.finditer(page))
    enclosing = wrappers(markup, page)
    for m in markup:
        take(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if m["close"] else 1
        if m["close"]:
            if any(entry[0] == name for entry in stack):
                leave(max(i for i, entry in enumerate(stack) if entry[0] == name))
        elif name not in VOID and not m["attributes"].endswith("/"):
            # A new block ends a paragraph or list item left open.
            if stack and name in BLOCKS and (stack[-1][0] == "p" or stack[-1][0] == name == "li"):
                leave(len(stack) - 1)
            top = name in ("html", "body") or name in ARTICLE or m.start() in enclosing
            site_head = name == "header" and not articles and all(HEADLINE.isdisjoint(words) for words in names(m["attributes"]))
            marked = not top and name in BLOCKS and hinted(m["attributes"], articles > 0)
            out = (name in ASIDE and not (name == "form" and top)) or site_head or marked
            if name in PARTS or name in ("ul", "ol", "table") or out:
                part = not skipped and not out
                if part:
                    parts.append([open_parts[-1], len(found), len(found), name])
                    open_parts.append(len(parts) - 1)
                stack.append((name, int(out), part))
                skipped += out
                articles += name in ARTICLE
        if not skipped:
            found.append((name, "", open_parts[-1], articles))
    take(page[at:])
    leave(0)
    parts[0][2] = len(found)
    return found, [tuple(p) for p in parts]


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and end index of the contiguous stretch with the highest sum; (0, 0) if none is positive."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, s in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += s
        if total > best:
            best, region = total, (start, i + 1)
    return region


def only_content(found: list[Token], parts: list[tuple[int, int, int, str]], part: int, inner: int) -> bool:
    """Whether all that ``part`` adds to ``inner`` is text in content blocks that is not mostly links.

    Other divs of the page's body are parts of the site, not of the article.
    """
    _, first, end, name = parts[part]
    block, words, links = name, 0, 0
    for kind, text, of, _ in found[first : parts[inner][1]] + [("div", "", part, 0)] + found[parts[inner][2] : end] + [("div", "", part, 0)]:
        if text:
            n = len(text.split())
            words += n
            links += n if kind == "a" else 0
            if n and name in ("body", "html"):
                while of != part and parts[of][3] != "div":
                    of = parts[of][0]
                if of != part:
                    return False
        elif kind in BLOCKS:
            if words and (block not in CONTENT or 2 * links > words):
                return False
            block, words, links = kind, 0, 0
    return True


def article_of(found: list[Token], parts: list[tuple[int, int, int, str]], first: int, end: int) -> int:
    """The article element the region belongs to, or else its main element; -1 if there is none.

    The region may reach beyond its article, into text below it. An element counts if it has
    most of the words that the region has in such elements, and a quarter of all its words.
    """
    sums = [0]
    for _, text, _, _ in found:
        sums.append(sums[-1] + len(text.split()))
    for name in ("article", "main"):
        held, reached = [], 0
        for i, (_, start, stop, kind) in enumerate(parts):
            # Elements inside one of the same name are part of it.
            if kind == name and start >= reached and start < end and stop > first:
                held.append((sums[min(end, stop)] - sums[max(first, start)], -i))
                reached = stop
        words, i = max(held, default=(0, 0))
        if 2 * words > sum(n for n, _ in held) and 4 * words >= sums[end] - sums[first]:
            return -i
    return -1


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there is none."""
    found, parts = tokens(page or "")
    scores = [
        weights.get(kind, WORD_SCORE) * len(text.split()) if text else weights.get(kind, TAG_SCORE)
        for kind, text, _, _ in found
    ]
    first, end = best_region(scores)
    if first == end:
        return ""
    part = article_of(found, parts, first, end)
    if part < 0:
        # The innermost part that holds the whole region.
        part = found[first][2]
        while parts[part][0] >= 0 and not (parts[part][1] <= first and parts[part][2] >= end):
            part = parts[part][0]
        while parts[part][0] >= 0 and only_content(found, parts, parts[part][0], part):
            part = parts[part][0]
    blocks, words = [], []
    for kind, text, _, _ in found[parts[part][1] : parts[part][2]]:
        if text:
            words.append(text)
        elif kind in BLOCKS:
            blocks.append("".join(words))
            words = []
        elif kind == "br":
            words.append(" ")
    blocks.append("".join(words))
    return "\n\n".join(x for x in (" ".join(html.unescape(b).split()) for b in blocks) if x)


def learn_weights(
    pages: DataFrame, max_pages: int = 2000, html_column: str = "html", max_kinds: int = 5000
) -> dict[str, float]:
    """Score per kind of token from at most ``max_pages`` pages that mark their article.

    Pages may use any number of made-up tags; those beyond the ``max_kinds`` most frequent
    kinds in articles keep the score of a tag nothing is known about.

    A kind's score compares its share of article tokens with its share of all others; words
    are kept positive and tags negative.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0):
                for kind, text, _, article in tokens(page.as_py())[0]:
                    (inside if article else outside)[kind] += len(text.split()) if text else 1
        kinds = sorted(inside | outside)
        columns = [pa.array(kinds, pa.string()), *(pa.array([c[k] for k in kinds], pa.int64()) for c in (inside, outside))]
        yield pa.RecordBatch.from_arrays(columns, ["kind", "inside", "outside"])

    text = F.col(f"`{html_column}`").alias("html")
    marked = pages.select(text).filter(F.col("html").rlike(r"(?i)<(article|main)\b"))
    mark = F.xxhash64("html")
    last = marked.select(mark.alias("h")).orderBy("h").limit(max_pages).agg(F.max("h")).first()[0]
    if last is None:
        return {}
    counted = marked.filter(mark <= last).mapInArrow(count, "kind string, inside long, outside long")
    rows = counted.groupBy("kind").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).orderBy(F.desc("i"), "kind").limit(max_kinds).collect()
    weights = {}
    for r in rows:
        share = (r.i + 1) / (r.i + r.o + 2)  # how often such a token stands in an article
        weights[r.kind] = WORD_SCORE * share if r.kind in ("word", "a") else TAG_SCORE * (1.25 - share)
    return weights


def extract(pages: DataFrame, weights: dict[str, float], html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, ``text`` and its length ``n_chars`` per page.

    NULL and empty pages, and pages without any article text, give an empty text. Of equally
    good regions the first counts; repeated rows give a row each, an empty table none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column(0)]
            columns = [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    rows = pages.select(F.col(f"`{html_column}`").alias("html"), *[F.col(f"`{c}`") for c in keep])
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:])
    return rows.mapInArrow(read, f"{kept}, text string, n_chars long")
