"""Main text of web pages by tree scoring.

Every block of text passes points to its parent and, at half weight, to its
grandparent: one for itself, one per comma, and up to three for its length, less
the share of its text that lies in links.  The container with the most points
holds the article.  If it lies in an article or main element, all of that element
is kept but furniture and paragraphs beside the container that are mostly links.  Otherwise siblings of it with a good score of their own
are kept too, and so are headings and paragraphs beside it that aren't mostly
links.  Text outside of article and main elements counts only where these hold none.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from geoevents.llm.storage import identified
from geoevents.sources.tables import read_lines_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACES = re.compile(r"\s+")

# Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object"}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Page furniture.
OUTSIDE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
# These hold the whole page or article, whatever their names say about it.
INSIDE = {"html", "body", "main", "article"}
# Names that mark furniture when they are an element's id or role or one of its classes, in whole.
OUTSIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "consent", "contentinfo", "cookie", "cookie-banner", "cookie-notice", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "related-posts", "remark", "replies",
    "search", "share", "sharing", "sidebar", "site-footer", "site-header", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Names of a reader's comment, which may be an article element itself, and of places that hold comments.
ONE_COMMENT = {"comment", "comment-body", "comment-content", "comment-item"}
COMMENT_WORDS = ONE_COMMENT | {
    "comment-area", "comment-form", "comment-list", "comment-respond",
    "comment-section", "comment-thread", "comment-wrap", "comment-wrapper", "commentlist", "comments", "comments-area", "comments-container",
    "comments-list", "comments-section", "comments-wrap", "comments-wrapper", "discussion", "reader-comments", "respond", "responses", "user-comments",
}
FURNITURE = OUTSIDE_WORDS | COMMENT_WORDS
# Elements that begin a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
} | OUTSIDE
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks that are text themselves and pass their points on.
TEXTS = HEADINGS | {"p", "pre", "li", "td", "th", "dd", "dt"}
# A start tag of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Node:
    """A block element: its parent, whether it is page furniture, its score, and the points and lengths of its own text.

    region is the outermost article that it lies in or is, else the outermost main element.
    """

    __slots__ = ("tag", "parent", "outside", "region", "score", "points", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, outside: bool):
        self.tag, self.parent, self.outside, self.score = tag, parent, outside, 0.0
        above = parent and parent.region
        self.region = self if tag == "article" and not (above and above.tag == "article") or tag == "main" and not above else above
        self.points, self.length, self.linked = 0.0, 0, 0


def is_outside(tag: str, attributes: str) -> bool:
    if tag in OUTSIDE:
        return True
    if tag in INSIDE and tag != "article" or "=" not in attributes:
        return False
    words = " ".join("".join(found) for found in NAMED.findall(attributes)).lower().split()
    return not (ONE_COMMENT if tag == "article" else FURNITURE).isdisjoint(words)


def text_blocks(page: str) -> list[tuple[Node, str, int]]:
    """The page's blocks of text in order, each with its element and the length of its linked text."""
    node = root = Node("html", None, False)
    out: list[tuple[Node, str, int]] = []
    texts: list[str] = []
    linked = link_depth = at = 0

    def end_block() -> None:
        nonlocal linked
        if texts:
            text = SPACES.sub(" ", html.unescape("".join(texts))).strip()
            if text:
                out.append((node, text, min(linked, len(text))))
            texts.clear()
        linked = 0

    skip_to = 0
    for found in TOKEN.finditer(page):
        if found.start() < skip_to:
            continue
        if found.start() > at:
            texts.append(page[at:found.start()])
            linked += (found.start() - at) * (link_depth > 0)
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = skip_to = end.end() if end else len(page)
        elif tag == "br":
            texts.append(" ")
        elif tag == "a":
            link_depth = max(0, link_depth - 1) if closing else 1
        elif tag in BLOCKS:
            end_block()
            if closing:
                above = node
                while above is not root and above.tag != tag:
                    above = above.parent
                if above is not root:
                    node = above.parent
            else:
                ended = ENDS.get(tag, set())
                while node.tag == "p" or node.tag in ended:
                    node = node.parent
                node = Node(tag, node, node.outside or is_outside(tag, attributes))
            link_depth = 0
        elif tag not in VOID and not closing and is_outside("", attributes) and not attributes.endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = skip_to = end.end() if end else at
    if at < len(page):
        texts.append(page[at:])
    end_block()
    return out


def lies_in(node: Node | None, container: Node) -> bool:
    while node is not None and node is not container:
        node = node.parent
    return node is container


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    blocks = [block for block in text_blocks(page or "") if not block[0].outside]
    blocks = [block for block in blocks if block[0].region] or blocks
    region_points: dict[int, float] = {}
    for node, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        above = node.parent if node.tag in TEXTS else node
        node.points, node.length, node.linked = node.points + points, node.length + len(text), node.linked + linked
        region_points[id(node.region)] = region_points.get(id(node.region), 0) + points
        for share in (1.0, 0.5):
            if above is None:
                break
            above.score += points * share
            above = above.parent
    scored = {id(n): n for node, _, _ in blocks for n in (node, node.parent, node.parent and node.parent.parent) if n}
    best = max(scored.values(), key=lambda n: n.score, default=None)
    if best is None or best.score <= 0:
        return ""

    if best.region:
        # Articles beside or in the best part, such as further parts of it, need a good share of its points.
        least = 0.2 * region_points.get(id(best.region), 0)
        return "\n".join(text for node, text, linked in blocks
                         if (node.region is best.region or best.region.tag == "main" and region_points[id(node.region)] >= least)
                         and (linked <= len(text) / 2 or node.tag in HEADINGS or lies_in(node, best)))

    def good(sibling: Node) -> bool:
        if sibling.tag in HEADINGS or sibling.tag == "p":
            return sibling.linked <= sibling.length / 2
        return max(sibling.score, sibling.points if sibling.tag in TEXTS else 0) >= 0.2 * best.score

    def kept(node: Node | None) -> bool:
        while node is not None:
            if node is best or (node.parent is best.parent and best.parent is not None and good(node)):
                return True
            node = node.parent
        return False

    return "\n".join(text for node, text, _ in blocks if kept(node))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row with a page_id; the text is empty if the html is null or holds none.

    White space inside a block is one space.  Repeated rows are extracted each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                texts = [main_text(page) for page in rows["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return identified(pages, "page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_lines_table(spark, sf_dir, "pages"))
