"""Main text of web pages by minimum-cut labelling of their blocks."""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import slices, table
from eventide.workers import ship_by_value

ship_by_value(__name__)

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|title|textarea|select|svg|iframe|object|annotation|annotation-xml|canvas|audio|video"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>|<[!?/][^>]*+>""", re.S | re.I)
#: Elements that stand within a line of text; all others end the block before them.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp "
                    "small span strike strong sub sup time tt u var "
                    "math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an open element of the same kind ends, and those that such a search doesn't leave.
_ENDED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_SCOPES = frozenset("ul ol dl table div section article main body td th".split())

_BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button".split())
_CONTENT_TAGS = frozenset("article main".split())
#: Words in class, id and role that name a part of the page.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe signup login menu nav navigation navbar breadcrumb breadcrumbs pagination "
    "pager sidebar aside widget related recommended recommendations trending share sharing social footer footnav masthead "
    "header topbar comment comments disqus replies respond form search copyright disclaimer complementary contentinfo".split())
_CONTENT_NAMES = frozenset("article content entry post story main body text".split())
#: Words in ids that say where a part lies, not what it is about.
_LAYOUT_NAMES = frozenset("area bar bottom box button buttons container global inner left links list outer page primary right secondary "
                          "section site top wrap wrapper".split())
_ATTRIBUTE = re.compile(r"""([^\s"'=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S+))?""")
_HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
#: What follows in a name tells what an element has beside it or is about, not what it is.
_BESIDE = re.compile(r"(?<![A-Za-z])(?:has|with|without|no)(?=[-_A-Z]).*")
_ABOUT = re.compile(r"(?:category|tag)[-_]", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Capacities below this are rounding errors.
_NOTHING = 1e-9


def part_of_page(tag: str, attributes: str, inside: int) -> int:
    """-1 for boilerplate, 1 for content, else what the element around says (``inside``).

    What lies in boilerplate stays so. A header is boilerplate unless it belongs to an article. An element
    that is named as both says nothing, so its blocks are judged by themselves. Neither do names and styles of the
    whole page: a hidden one is shown by a script. Ids of headings are links to them and say nothing either; that of a section,
    or of anything in an article, may be made from its title and counts only if all of its words name parts of pages.
    """
    if inside < 0 or tag in _BOILERPLATE_TAGS:
        return -1
    if tag in ("body", "html"):
        return inside
    given = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
    if given.get("hidden", "false").lower() != "false" or _HIDDEN.search(given.get("style", "")):
        return -1
    words = [w for a in ("class", "id", "role") for w in given.get(a, "").split()]
    named = {w: {n.lower() for n in _NAME.findall(_BESIDE.sub("", w))} for w in words}
    if (own := given.get("id")) in named and own not in given.get("class", "").split():
        heading = re.fullmatch("h[1-6]", tag)
        if heading or (inside > 0 or tag == "section") and not named[own] <= _BOILERPLATE_NAMES | _CONTENT_NAMES | _LAYOUT_NAMES:
            del named[own]
    is_content = tag in _CONTENT_TAGS or any(n and n <= _CONTENT_NAMES for n in named.values())
    names = {n for w, own in named.items() if not (is_content and _ABOUT.match(w)) for n in own}
    boilerplate = names & _BOILERPLATE_NAMES | {tag} & {"header"}
    content = is_content or names & _CONTENT_NAMES
    if boilerplate:
        return inside if is_content or boilerplate == {"header"} and (inside > 0 or content) else -1
    return 1 if content else inside


def blocks(page: str) -> list[tuple[str, int, int, int, bool]]:
    """Text blocks of a page in order: ``(text, linked characters, part, parent, heading)``.

    Unclosed and stray tags are tolerated as browsers do: an open paragraph ends at the next block,
    and an end tag without its start is ignored.
    """
    found, pieces, linked = [], [], 0
    stack = [("", 0, 0)]  # tag, part, number of the element
    count, at = 0, 0

    def flush() -> None:
        nonlocal pieces, linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE)
                found.append((text, linked, stack[-1][1], stack[max(0, depth - 1)][2], stack[depth][0][:1] == "h"))
            pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if any(s[0] == "a" for s in stack[-4:]):
            linked += len(text)

    def close(depth: int) -> None:
        if any(s[0] not in _INLINE for s in stack[depth:]):
            flush()
        del stack[depth:]

    for match in _MARKUP.finditer(page + ">"):  # so that a tag cut off by the page's end is one, too
        if match.start() > at:
            add(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if tag in _INLINE and stack[depth][0] not in _INLINE:
                    break
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in _INLINE:
            flush()
            ends = ("p " + _ENDED_BY.get(tag, "")).split()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in ends:
                    close(depth)
                    break
                if stack[depth][0] in _SCOPES:
                    break
        if tag not in _VOID and not (match[4] or "").endswith("/"):
            count += 1
            stack.append((tag, part_of_page(tag, match[4] or "", stack[-1][1]), count))
    add(page[at:])
    flush()
    return found


def content_odds(text: str, linked: int, part: int, heading: bool, marked: bool = True) -> float:
    """Log-odds that a block is content, from its place, length, links and punctuation.

    Links tell menus from text, but say less within an article. On a page that marks no part as its content (``marked``),
    a short text with letters and without links is more likely content than not.
    """
    words = text.count(" ") + 1
    return (-1.0 + 3.0 * (part > 0) + 1.0 * (not marked and any(map(str.isalnum, text))) - 12.0 * (part < 0) + 1.2 * math.log1p(min(words, 60) / 5) + 0.8 * (text[-1] in ".!?:\"'”»…")
            + 0.5 * heading - (1.5 if part > 0 else 4.0) * min(1.0, linked / len(text)))


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    Positive ``odds`` are capacities from the source, negative ones to the sink, and ``edges`` join nodes
    both ways. Flow is raised along all shortest paths at once, until no path is left; on a page most paths
    are short, so the time grows about in step with the blocks.
    """
    spare, room = [max(0.0, o) for o in odds], [max(0.0, -o) for o in odds]
    around: list[dict[int, float]] = [{} for _ in odds]
    for a, b, capacity in edges:
        around[a][b] = around[a].get(b, 0.0) + capacity
        around[b][a] = around[b].get(a, 0.0) + capacity
    while True:
        steps = {i: 0 for i, s in enumerate(spare) if s > _NOTHING}
        sources, queue, last = list(steps), deque(steps), math.inf
        while queue:
            here = queue.popleft()
            if steps[here] >= last:
                break
            for there, capacity in around[here].items():
                if capacity > _NOTHING and there not in steps:
                    steps[there] = steps[here] + 1
                    queue.append(there)
                    if room[there] > _NOTHING:
                        last = steps[there]
        if last == math.inf:
            return [i in steps for i in range(len(odds))]
        ways = {i: list(around[i]) for i in steps}
        for source in sources:
            path = [source]
            while path and spare[source] > _NOTHING:
                here = path[-1]
                if room[here] > _NOTHING:
                    flow = min(room[here], spare[source], *(around[a][b] for a, b in zip(path, path[1:], strict=False)))
                    room[here] -= flow
                    spare[source] -= flow
                    for a, b in zip(path, path[1:], strict=False):
                        around[a][b] -= flow
                        around[b][a] += flow
                    path = [source]
                elif not ways[here]:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()
                elif around[here][there := ways[here][-1]] > _NOTHING and steps.get(there) == steps[here] + 1:
                    path.append(there)
                else:
                    ways[here].pop()


def main_text(page: str | None, next_to: float = 0.2, same_parent: float = 0.3) -> str:
    """The blocks labelled content, one per line.

    Each block's log-odds tie it to content or boilerplate. Neighbours in the page, and blocks of one
    parent element, resist being separated. The minimum cut is the cheapest labelling of all blocks.
    """
    found = blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, next_to))
        if block[3] in last:
            edges.append((last[block[3]], i, same_parent))
        last[block[3]] = i
    marked = any(part > 0 for _, _, part, _, _ in found)
    labels = minimum_cut([content_odds(t, n, part, head, marked) for t, n, part, _, head in found], edges)
    return "\n".join(block[0] for block, content in zip(found, labels, strict=True) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_html"):
            texts = [main_text(page) for page in part.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("_row"), pa.array(texts, pa.string())], names=["_row", "text"])


def extract_text(pages: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add each page's main ``text`` to the columns ``keep`` (default: all but the page's source).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out. Character
    references are decoded and white space within a block becomes one space. A null or empty
    page has an empty text. Pages of any length are read whole, each in one task. An existing column ``text`` is replaced.
    """
    kept = [c for c in (pages.columns if keep is None else keep) if c not in ("text", html_col)]
    rows = pages.select(F.struct(*kept).alias("_row"), F.col(html_col).cast("string").alias("_html"))
    found = rows.mapInArrow(_extract, rows.select("_row").schema.add("text", "string"))
    return found.select(*[F.col("_row").getField(c).alias(c) for c in kept], "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_text(table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
