"""Main text of web pages by consensus of each host's pages.

Pages of one host share templates. Each page scores its containers (running text
counts for a container, links and boilerplate inside it count against it), and votes
for the best one's path: tags with their classes, digits removed, so that numbered
classes agree. A second pass extracts every page from the path its host chose, or from a
container around it that scores higher, as where an article goes on outside the usual one. A page
on which that holds less than half of what its own best container scores uses its own.

Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are known by
tag, class, id or role and never extracted. Classes that only
mention such a part, as wrappers with "has-sidebar" do, do not condemn what holds most of the page's text. An article
that starts without a heading gets the one shortly before it, with the lines between them, as where title and date stand in
parts of their own or in a header beside the article; headers with menus, and those of the whole page, are the site's. Character
references are decoded, white space (line breaks included) inside a block becomes one
space, and blocks are joined by line feeds. Null and empty pages have an empty text;
pages without a host vote together.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismic_spark.llm.arrow_text import with_arrow_columns
from seismic_spark.session import fresh_dir

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not text of the page.
UNSEEN = frozenset("script style template noscript iframe svg math object textarea title select button audio video canvas".split())
#: Of these, the ones in which nothing but their closing tag is markup.
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I) for tag in "script style noscript iframe textarea title".split()}
#: Elements that hold other blocks and so form paths.
CONTAINERS = frozenset("body div section article main table tr td ul ol dl aside nav header footer form menu dialog figure details fieldset center".split())
#: Elements that hold running text.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote dt dd th td figcaption address summary caption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BREAKS = CONTAINERS | TEXT_BLOCKS | {"hr", "html", "head", "tbody", "thead", "tfoot", "option", "legend"}
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
#: Words in a class, id or role that mark boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation navigation-bar
    newsletter notice notices notification pager pagination popup promo promoted promotion related replies search share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets""".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    container: int
    text: str
    link_chars: int
    element: str
    boilerplate: bool
    title: bool = False  # boilerplate only for standing in a header, which may be the article's


@dataclass
class Containers:
    """The tree of a page's containers, as numbers; those with equal paths are one.

    Parents have smaller numbers than what is in them. Number 0 is the page.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    labels: list[str] = field(default_factory=lambda: [""])
    depths: list[int] = field(default_factory=lambda: [0])
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)

    def inside(self, parent: int, label: str) -> int:
        """The container with this label in ``parent``, a new one the first time."""
        number = self.numbers.setdefault((parent, label), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.labels.append(label)
            self.depths.append(self.depths[parent] + 1)
        return number

    def around(self, number: int) -> list[int]:
        """The container itself and all that hold it, from the inside out."""
        found = [number]
        while found[-1]:
            found.append(self.parents[found[-1]])
        return found

    def path(self, number: int) -> str:
        return "/".join(self.labels[n] for n in reversed(self.around(number)))

    def find(self, path: str) -> int | None:
        number: int | None = 0
        for label in path.split("/")[1:]:
            number = None if number is None else self.numbers.get((number, label))
        return number

    def nearest(self, marked: set[int]) -> list[int]:
        """For each container the innermost of the ``marked`` ones that it is or lies in, else -1."""
        found = [0 if 0 in marked else -1]
        for number in range(1, len(self.parents)):
            found.append(number if number in marked else found[self.parents[number]])
        return found


class Page(NamedTuple):
    blocks: list[Block]
    containers: Containers


@dataclass
class Suspect:
    """A header, or a container with a boilerplate word in a class, id or role, and the running text in it.

    ``named`` if a whole name says so, as "sidebar" does and "no-sidebar" does not; ``header`` if nothing
    but a header is named, which an article can have too.
    """

    outer: int
    tag: str
    named: bool
    header: bool
    headline: bool = False
    menu: bool = False
    chars: int = 0

    def is_boilerplate(self, page_chars: int) -> bool:
        """Not if it holds most of the page's running text; one that is named so must hold the headline too."""
        return self.tag == "header" or 2 * self.chars <= page_chars or (self.named and not self.headline)


@dataclass
class Open:
    """An element whose end has not come yet."""

    tag: str = ""
    container: int = 0
    boilerplate: bool = False
    suspect: int = -1
    in_article: bool = False
    in_main: bool = False


def _suspect(tag: str, names: list[str], around: Open) -> Suspect | None:
    """Pages and articles are none, whatever their classes; articles in an article are comments or teasers."""
    if tag in ("body", "main") or (tag == "article" and not around.in_article):
        return None
    inner = around.in_article or around.in_main
    words = [{w.lower() for w in _WORDS.findall(name)} for value in names for name in value.split()]
    known = BOILERPLATE_WORDS - {"header"} if inner or tag == "header" else BOILERPLATE_WORDS
    said = set().union(*words) & known
    if not said and (inner or tag != "header"):
        return None
    return Suspect(around.suspect, "" if inner else tag, any(w and w <= known for w in words), said <= {"header"})


def _is_running(block: Block) -> bool:
    size = len(block.text)
    return not block.boilerplate and 2 * block.link_chars <= size and (block.element in TEXT_BLOCKS or size >= 80)


def _judged(blocks: list[Block], around: list[int], suspects: list[Suspect]) -> list[Block]:
    """The blocks with what their suspects make of them; ``around`` has the innermost suspect of each."""
    page_chars = 0  # of running text outside headers
    for block, innermost in zip(blocks, around, strict=True):
        chars = len(block.text) * _is_running(block)
        page_chars += chars
        if innermost >= 0:
            suspects[innermost].chars += chars
            suspects[innermost].headline |= block.element == "h1"
    for suspect in reversed(suspects):  # outer ones come before what is in them
        if suspect.tag == "header":
            page_chars -= suspect.chars
        if suspect.outer >= 0:
            outer = suspects[suspect.outer]
            outer.chars += suspect.chars * (suspect.tag != "header")
            outer.headline |= suspect.headline
            outer.menu |= suspect.menu
    verdicts: list[int] = []  # 0 text, 1 a header that may be the article's, 2 boilerplate
    for suspect in suspects:
        own = (1 if suspect.header and not suspect.menu else 2) if suspect.is_boilerplate(page_chars) else 0
        verdicts.append(max(own, verdicts[suspect.outer] if suspect.outer >= 0 else 0))
    found = [verdicts[i] if i >= 0 else 0 for i in around]
    return [b._replace(boilerplate=b.boilerplate or v > 0, title=not b.boilerplate and v == 1) for b, v in zip(blocks, found, strict=True)]


def page_blocks(page: str) -> Page:
    """The page's blocks of text in order, each with the container that holds it."""
    containers = Containers()
    blocks: list[Block] = []
    stack = [Open()]
    opened: Counter[str] = Counter()
    suspects: list[Suspect] = []
    around: list[int] = []  # innermost suspect of each block
    last_ends: dict[str, int] = {}
    parts: list[str] = []
    links, in_link, element, at, skip = 0, False, "", 0, ""

    def flush() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(stack[-1].container, text, links, element, stack[-1].boilerplate))
            around.append(stack[-1].suspect)
        parts.clear()
        links = 0

    def ends_later(tag: str) -> bool:
        if tag not in last_ends:
            last_ends[tag] = max((m.start() for m in re.finditer(f"</{tag}", page, re.I)), default=-1)
        return last_ends[tag] >= at

    while found := _MARKUP.search(page, at):
        if found.start() > at and not skip:
            piece = html.unescape(page[at : found.start()])
            parts.append(piece)
            links += len(piece) * in_link
        at = found.end()
        tag = (found[2] or "").lower()
        closing = bool(found[1])
        opening = not closing and tag in UNSEEN and not found[3].endswith("/")
        if opening and tag in _RAW_ENDS:
            end = _RAW_ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
        elif skip:
            skip = "" if closing and tag == skip else skip
        elif tag in UNSEEN:
            skip = tag if opening and ends_later(tag) else ""
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BREAKS:
            flush()
            in_link = False
            element = "" if closing else tag
            if tag not in CONTAINERS:
                continue
            if not closing:
                stack.append(_entered(tag, found[3], stack[-1], containers, suspects))
                opened[tag] += 1
            elif opened[tag]:
                while (left := stack.pop().tag) != tag:
                    opened[left] -= 1
                opened[tag] -= 1
    if not skip and at < len(page):
        parts.append(html.unescape(page[at:]))
    flush()
    return Page(_judged(blocks, around, suspects), containers)


def _entered(tag: str, attributes: str, outer: Open, containers: Containers, suspects: list[Suspect]) -> Open:
    names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)]
    classes = sorted(re.sub(r"[\d/]+", "", c) for k, value in names if k == "class" for c in value.split())
    suspect = _suspect(tag, [v for _, v in names], outer)
    if suspect:
        suspects.append(suspect)
    innermost = len(suspects) - 1 if suspect else outer.suspect
    if tag in BOILERPLATE_TAGS and innermost >= 0:
        suspects[innermost].menu = True
    return Open(
        tag,
        containers.inside(outer.container, ".".join([tag, *classes])),
        outer.boilerplate or tag in BOILERPLATE_TAGS,
        innermost,
        outer.in_article or tag == "article",
        outer.in_main or tag == "main",
    )


def container_scores(page: Page) -> dict[int, int]:
    """For every container with text: characters of running text in it, less those of links and boilerplate."""
    scores: dict[int, int] = {}
    for block in page.blocks:
        size = len(block.text)
        scores[block.container] = scores.get(block.container, 0) + (size if _is_running(block) else -size)
    for number in range(len(page.containers.parents) - 1, 0, -1):
        if number in scores:
            parent = page.containers.parents[number]
            scores[parent] = scores.get(parent, 0) + scores[number]
    return scores


def _best(page: Page, scores: dict[int, int]) -> int:
    """The container with the highest score; of equals the innermost, then the first."""
    return max(scores, key=lambda number: (scores[number], page.containers.depths[number], -number), default=0)


def best_container(page: Page) -> str:
    """The path of the page's best container."""
    return page.containers.path(_best(page, container_scores(page)))


def _title_blocks(page: Page, chosen: int, first: int) -> list[Block]:
    """The heading that belongs to an article starting at block ``first`` without one, and what stands between them.

    It is the one that shares the innermost container with the article; headers of the page's body are the site's.
    """
    containers = page.containers
    marked = {n for n in containers.around(chosen) if n}
    shared = containers.nearest(marked)
    whole_page = {n for n in marked if containers.labels[n].split(".")[0] == "body"}

    def usable(block: Block) -> bool:
        return not block.boilerplate or (block.title and shared[block.container] not in whole_page and shared[block.container] > 0)

    depth = [containers.depths[max(shared[b.container], 0)] for b in page.blocks[:first]]
    headings = [i for i, b in enumerate(page.blocks[:first]) if b.element in ("h1", "h2") and usable(b)]
    if not headings:
        return []
    start = max(headings, key=lambda i: (depth[i], page.blocks[i].element == "h1", -i))
    return [b for i, b in enumerate(page.blocks[start:first], start) if usable(b) and depth[i] >= depth[start]]


def main_text(html_text: str, consensus: str | None) -> str:
    """The text of the page's blocks inside the host's container or a better one around it, or inside its own best one."""
    page = page_blocks(html_text)
    scores = container_scores(page)
    chosen = _best(page, scores)
    usual = page.containers.find(consensus) if consensus is not None else None
    if usual in scores:
        host = max(page.containers.around(usual), key=lambda number: (scores[number], page.containers.depths[number]))
        if 2 * scores[host] >= max(scores[chosen], 1):
            chosen = host
    inside = page.containers.nearest({chosen})
    kept = [i for i, b in enumerate(page.blocks) if not b.boilerplate and inside[b.container] == chosen]
    blocks = [page.blocks[i] for i in kept]
    if blocks and blocks[0].element not in HEADINGS:
        blocks = _title_blocks(page, chosen, kept[0]) + blocks
    return "\n".join(b.text for b in blocks)


_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host_paths(pages: DataFrame) -> DataFrame:
    """``_host`` and ``_path``, the container that most pages of the host vote for (ties: the first in order)."""
    vote = lambda part: [pa.array([best_container(page_blocks(p or "")) for p in part.column("html").to_pylist()])]
    voted = with_arrow_columns(pages.select("_host", "html"), "html", [T.StructField("_path", T.StringType())], vote)
    votes = voted.groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("_votes"))
    order = Window.partitionBy("_host").orderBy(F.desc("_votes"), "_path")
    return votes.withColumn("_rank", F.row_number().over(order)).filter("_rank = 1").select("_host", "_path")


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Add the main text to rows with ``url`` and ``html``.

    The hosts' paths are written to the shared working folder first, so that Spark knows
    their size when it plans the join: few hosts are broadcast, many are joined by shuffle.
    """
    hosted = pages.drop("_host", "_path").withColumn("_host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)))
    folder = fresh_dir(pages.sparkSession, "host-paths")
    host_paths(hosted).write.parquet(folder)
    joined = hosted.join(pages.sparkSession.read.parquet(folder), "_host", "left").drop("_host")

    def extract(part: pa.RecordBatch) -> list[pa.Array]:
        rows = zip(part.column("html").to_pylist(), part.column("_path").to_pylist(), strict=True)
        return [pa.array([main_text(page or "", path) for page, path in rows], pa.string())]

    return with_arrow_columns(joined, "html", [T.StructField(name, T.StringType())], extract).drop("_path")
