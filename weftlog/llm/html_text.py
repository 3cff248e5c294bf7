"""Main text of web pages, found by agreement among the pages of a host.

Each page votes for the container that holds most of its running text, written as a path of
tags and classes without numbers.  Spark sums the votes per host, and every page is then
read at its host's winning path.  Menus, headers, footers, sidebars, notices, adverts,
forms, comments and scripts are left out by tag and role.  Words in a class or id are a weaker
sign: they count if the name says nothing else or the text is mostly links, and none makes a
page lose its article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftlog.llm.common import materialise
from weftlog.sources import read_table

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_RAW = {"script", "style", "title", "textarea"}
_DROPPED = {"head", "nav", "footer", "aside", "form", "noscript", "template", "iframe", "select", "button", "svg", "dialog",
            "menu", "object", "canvas", "audio", "video"}
_CONTAINERS = _DROPPED | {"html", "body", "main", "article", "section", "div", "header", "table", "tbody", "tr", "td", "th",
                          "ul", "ol", "dl", "blockquote", "figure", "details", "fieldset", "center"}
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "address", "figcaption",
                         "caption", "summary", "thead", "tfoot", "option", "legend"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
# Words in a class or id that mark a container as something else than the article: wherever they
# stand, and only where the name says nothing else, apart from words of layout.
_ALWAYS_ASIDE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "cookie", "cookies", "gdpr", "disqus",
                 "newsletter", "breadcrumb", "breadcrumbs", "navbar", "masthead"}
_ASIDE = {"sponsor", "promo", "promotion", "banner", "sidebar", "menu", "nav", "navigation", "footer", "comment", "comments", "responses",
          "kommentare", "commentaires", "comentarios", "consent", "notice", "popup", "modal", "overlay", "subscribe", "signup", "login",
          "share", "sharing", "social", "related", "recommended", "pagination", "pager", "widget", "toolbar", "skip", "form"}
_LAYOUT = {"area", "bar", "block", "bottom", "box", "buttons", "container", "content", "inner", "item", "left", "links", "list", "main",
           "outer", "page", "post", "right", "section", "site", "thread", "top", "wrap", "wrapper"}
_NOT, _PERHAPS, _SURELY = 0, 1, 2


class Page:
    """The blocks of a page, and the tree of the containers that they lie in.

    Containers that are alike, with the same tags and classes from the root on, are one node of
    the tree.  ``blocks`` has ``(node, text, share of link text, whether a title)`` of each block.
    A node's number is larger than its parent's, so sums go up the tree in one backward pass.
    """

    def __init__(self):
        self.names, self.parents, self.nodes = [""], [-1], {}
        self.blocks: list[tuple[int, str, float, bool]] = []

    def node(self, parent: int, name: str) -> int:
        number = self.nodes.setdefault((parent, name), len(self.names))
        if number == len(self.names):
            self.names.append(name)
            self.parents.append(parent)
        return number

    def steps(self, node: int) -> list[int]:
        """The nodes from the root down to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parents[node]
        return found[::-1]

    def path(self, node: int) -> str:
        return "/".join(self.names[k] for k in self.steps(node))

    def find(self, path: str) -> int | None:
        node = 0
        for name in path.split("/")[1:]:
            node = self.nodes.get((node, name))
            if node is None:
                break
        return node

    def texts(self, top: int) -> list[str]:
        """The blocks inside the node ``top``."""
        inside = [False] * len(self.names)
        for k, parent in enumerate(self.parents):
            inside[k] = k == top or parent >= 0 and inside[parent]
        return [text for node, text, *_ in self.blocks if inside[node]]


def _marks(names: str, inside_article: bool) -> int:
    """Whether the classes and id of a container speak for leaving it out."""
    found = _NOT
    for name in names.split():
        words = {w.lower() for w in _WORD.findall(name)}
        aside = words & _ASIDE or not inside_article and "header" in words
        if words & _ALWAYS_ASIDE or aside and words <= _ASIDE | _LAYOUT | {"header"}:
            return _SURELY
        found = _PERHAPS if aside else found
    return found


def _describe(tag: str, attributes: str, inside_article: bool) -> tuple[str, bool, int]:
    """A container's part of the path, whether it is left out, and whether its class or id speaks for that."""
    if len(attributes) < 3:
        return tag, tag in _DROPPED or tag == "header" and not inside_article, _NOT
    values = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    dropped = (tag in _DROPPED or values.get("role", "").lower() in _ROLES or "hidden" in values
               or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
               or tag == "header" and not inside_article)
    marked = _marks(f"{values.get('class', '')} {values.get('id', '')}", inside_article)
    classes = re.sub(r"\d+", "0", values.get("class", "")).split()
    name = ".".join([tag, *sorted(classes)]).replace("/", ":")
    return name, dropped and tag not in ("html", "body"), _NOT if tag in ("html", "body", "main", "article") else marked


def _sum_up(values: list[int], parents: list[int]) -> list[int]:
    """Each node's value and those of all nodes below it; a parent's number is the smaller one."""
    sums = list(values)
    for k in range(len(sums) - 1, 0, -1):
        sums[parents[k]] += sums[k]
    return sums


def _running(text: str, linked: float, title: bool = False) -> int:
    return 0 if title else int(len(text) * (1 - linked))


def _outside_asides(blocks: list[tuple[int, str, float, bool]], around: list[int], outer: list[int], marks: list[int],
                    article: int | None) -> list[bool]:
    """Which blocks lie outside marked containers.

    ``around`` has the innermost marked container of each block, 0 for none, and ``outer`` that of
    each marked container.  One that its name (``marks``) only perhaps marks stays unless half of
    its text is links.  Any other is only a wrapper, and its text stays, if it holds most of the
    running text and also the page's ``article`` (given by the marked container around it).  On
    pages without one, it must hold a title or nearly all running text.
    """
    lengths, sizes, titles, articles = ([0] * len(outer) for _ in range(4))
    for (_, text, linked, title), k in zip(blocks, around):
        lengths[k] += 0 if title else len(text)
        sizes[k] += _running(text, linked, title)
        titles[k] += title
    articles[article or 0] = 1
    lengths, sizes, titles, articles = (_sum_up(values, outer) for values in (lengths, sizes, titles, articles))
    stays = [True] * len(outer)
    for k in range(1, len(outer)):
        holds_article = articles[k] if article is not None else titles[k] or 20 * sizes[k] >= 19 * sizes[0]
        wraps = 2 * sizes[k] > sizes[0] and bool(holds_article)
        stays[k] = stays[outer[k]] and (wraps or marks[k] == _PERHAPS and 2 * sizes[k] >= lengths[k])
    return [stays[k] for k in around]


def read_page(html: str | None) -> Page:
    """The page's blocks that are not left out.  The time is in proportion to its length, however deep it is nested."""
    html, page = html or "", Page()
    stack: list[tuple[str, int, bool, int, bool]] = [("", 0, False, 0, False)]  # tag, node, left out, marked container, in an article
    opened: Counter[str] = Counter()
    around, outer, marks = [], [0], [_NOT]
    text, linked, in_link, at, title = [], 0, False, 0, False
    articles: dict[str, int] = {}

    def close_block() -> None:
        nonlocal linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            page.blocks.append((stack[-1][1], whole, min(1.0, linked / len(whole)), title))
            around.append(stack[-1][3])
        text.clear()
        linked = 0

    while at < len(html):
        mark = _MARKUP.search(html, at)
        piece = html[at : mark.start() if mark else len(html)]
        if piece and not stack[-1][2]:
            text.append(piece)
            linked += len(piece) * in_link
        if not mark:
            break
        at = mark.end()
        tag = (mark[2] or "").lower()
        if tag in _RAW and not mark[1]:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif tag == "a":
            in_link = not mark[1]
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            close_block()
            in_link, title = False, tag == "h1" and not mark[1]
            if tag in _CONTAINERS and mark[1]:
                while opened[tag]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == tag:
                        break
            elif tag in _CONTAINERS:
                if tag == "body" and opened["head"]:  # an unclosed head ends here
                    stack = [s for s in stack if s[0] != "head"]
                    opened["head"] = 0
                _, parent, left_out, marked_in, in_article = stack[-1]
                name, dropped, marked = _describe(tag, mark[3], in_article)
                if marked:
                    outer.append(marked_in)
                    marks.append(marked)
                    marked_in = len(outer) - 1
                is_article = tag in ("main", "article")
                stack.append((tag, page.node(parent, name), dropped or left_out, marked_in, in_article or is_article))
                opened[tag] += 1
                if is_article and not stack[-1][2]:
                    articles.setdefault(tag, marked_in)
    close_block()
    stays = _outside_asides(page.blocks, around, outer, marks, articles.get("main", articles.get("article")))
    page.blocks = [block for block, kept in zip(page.blocks, stays) if kept]
    return page


def _widen(page: Page, best: int) -> int:
    """The container of the whole article, of which ``best`` holds the most.

    That is the nearest article or main around it.  Beyond, and on pages without either, a parent
    is taken if all it adds is a title, text of its own or, outside articles, sections of running text.
    """
    tags = [name.split(".")[0] for name in page.names]
    steps = page.steps(best)
    depth = max((k for k, node in enumerate(steps) if tags[node] in ("article", "main")), default=None)
    sections = () if depth is not None else ("section", "header", "table", "ul", "ol", "dl", "blockquote", "figure")
    steps = steps if depth is None else steps[: depth + 1]
    # For each node, the one on the way to ``best`` that it hangs on, and the branch there that it is in.
    place = {node: k for k, node in enumerate(steps)}
    joint, branch = [0] * len(tags), [0] * len(tags)
    for k, parent in enumerate(page.parents):
        joint[k] = place.get(k, joint[parent])
        branch[k] = k if k in place or parent in place else branch[parent]
    adds, stops = set(), set()
    for node, _, linked, title in page.blocks:
        adds.add(joint[node])
        if not (title or linked < 0.5 and (node in place or tags[branch[node]] in sections)):
            stops.add(joint[node])
    widest = len(steps) - 1
    for k in range(len(steps) - 2, -1, -1):
        if k in stops:
            break
        widest = k if k in adds else widest
    return steps[widest]


def vote(page: Page) -> tuple[str, int]:
    """The path of the container of a page's article, and its characters of running text.

    It is found from the deepest container with four fifths of the page's running text.
    """
    own = [0] * len(page.names)
    for node, text, linked, _ in page.blocks:
        own[node] += _running(text, linked)
    sizes = _sum_up(own, page.parents)
    best = 0
    for node in range(1, len(sizes)):  # at most one child has four fifths, unless there is no running text
        if page.parents[node] == best and sizes[0] and 5 * sizes[node] >= 4 * sizes[0]:
            best = node
    best = _widen(page, best)
    return page.path(best), sizes[best]


def main_text(html: str | None, winner: str | None) -> str:
    """The page's blocks under ``winner``, or under its own choice if it has no such container."""
    page = read_page(html)
    top = page.find(winner) if winner is not None else None
    return "\n".join((page.texts(top) if top is not None else []) or page.texts(page.find(vote(page)[0])))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with ``text``, the page's main text, in place of ``html``.

    Blocks stand on a line each, with single spaces inside.  Pages without html have an empty
    text; pages without a url form a host of their own.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.withColumn("_host", host)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = zip(*(vote(read_page(h.as_py())) for h in batch["html"])) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch["_host"], pa.array(paths, pa.string()), pa.array(sizes, pa.int64())],
                                             ["_host", "path", "size"])

    ballots = pages.select("_host", "html").mapInArrow(votes, "_host string, path string, size long").where("size > 0")
    sums = ballots.groupBy("_host", "path").agg(F.sum("size").alias("size"))
    winners = materialise(sums.groupBy("_host").agg(F.max_by("path", F.struct("size", "path")).alias("_path")), "html")
    read = F.pandas_udf(lambda html, path: html.combine(path, main_text).astype(object), "string")
    joined = pages.join(winners, "_host", "left").withColumn("text", read("html", "_path"))
    return joined.drop("_host", "_path", "html")


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the folder's ``pages``, and its length in characters."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
