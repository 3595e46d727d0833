"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is a row of text blocks. A classifier fitted on the pages that mark their article, and the marks around a block, give it
a weight towards content or boilerplate, the capacity of its edge to the source or the sink. Blocks next to each other, and neighbours under one container, are tied
by smoothness edges. The minimum cut is the labelling that goes against the least weight in total.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Elements whose content is no running text
UNREAD = set("script style title noscript template iframe svg object textarea select option button".split())
ONE_LEVEL = set("button select option".split())
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/><]*)|[^<]+|<", re.S)
STOP = re.compile(r"[>\"']")
NEXT_TAG = re.compile(r"<[/!a-zA-Z]|\Z")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math mfrac mi mn mo "
             "mrow msqrt mstyle msub msup mtext q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("html body main article section div nav header footer aside form ul ol dl table figure details dialog "
                 "menu fieldset blockquote center".split())
BOILERPLATE_TAGS = set("nav footer aside form dialog menu fieldset".split())
BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disclaimer disqus footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion "
    "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar "
    "widget".split())
# Words that say where or how a part stands, and leave the meaning of the words beside them as it is
PLACE_NAMES = set(
    "area article articles bar block body bottom box btn button buttons card column container content desktop fixed form "
    "global group header holder inline inner item items left link links list main mobile module outer overlay page panel "
    "post posts reader readers region right row section site slot sticky stories story text thread title top unit user "
    "users view wrap wrapper zone".split())
# Names of page parts that are never a subject, so that any word may stand before them
PART_NAMES = set("advert adverts advertisement breadcrumbs disqus footer masthead nav navbar sidebar".split())
CONTENT_NAMES = set("article content entry main post story".split())
CERTAIN = 20.0
# Weights of a block's length, linked share, paragraph tag, heading tag, and of every block, before any page was seen
START = (1.0, -4.0, 1.0, 0.5, -1.0)
STEPS = 10  # lengths (up to 40 words) and linked shares are counted in this many steps


@dataclass
class Block:
    text: str
    words: int
    linked: float
    kind: str
    around: float
    container: int

    def cell(self) -> tuple[int, int, int]:
        """Its features in whole steps: length, linked share, and 1 for a paragraph or 2 for a heading."""
        return (min(self.words, 40) * STEPS // 40, round(self.linked * STEPS),
                1 if self.kind == "p" else 2 if re.fullmatch("h[1-6]", self.kind) else 0)


def features(cell: tuple[int, int, int]) -> tuple[float, ...]:
    length, linked, kind = cell
    return length * 4 / STEPS, linked / STEPS, float(kind == 1), float(kind == 2), 1.0


def _marks(attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role names boilerplate, and whether one names content.

    ``cookie-notice`` and ``top-ad`` are boilerplate; ``market-share`` and ``search-theory`` are subjects.
    """
    boilerplate = content = False
    for found in NAMED.findall(attributes) if "=" in attributes else ():
        for name in "".join(found).split():
            parts = [p.lower() for p in PART.findall(name)]
            own = set(parts)
            boilerplate |= bool(own & BOILERPLATE_NAMES) and (own <= BOILERPLATE_NAMES | PLACE_NAMES
                                                             or parts[-1] in PART_NAMES)
            content |= bool(own & CONTENT_NAMES)
    return boilerplate, content


def tokens(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """The page's text and tags in order, as ``(text, tag, closing, attributes)``.

    Elements of ``UNREAD`` are left out with their content. One that is never closed, or whose end belongs to a later one,
    loses only the text up to the next tag. A ``>`` in quotes ends no tag, unless the quotes leave the tag without an end.
    Each quoted stretch is looked at once, so time grows linearly with the page.
    """
    ends: dict[int, int] = {}
    closings: dict[str, int] = {}
    openings: dict[str, int] = {}

    def end_of_tag(at: int) -> int:
        passed = []
        while True:
            stop = STOP.search(page, at)
            at = stop.start() if stop else len(page)
            if at in ends or stop is None or stop[0] == ">":
                found = ends.get(at, at if stop else -1)
                break
            passed.append(at)
            at = page.find(stop[0], at + 1) + 1
            if at == 0:
                found = -1
                break
        ends.update(dict.fromkeys(passed, found))
        return found

    def following(known: dict[str, int], tag: str, mark: str, at: int) -> int:
        if known.get(tag, -1) < at:
            found = re.compile(mark + tag + r"(?=[\s/>])", re.I).search(page, at)
            known[tag] = found.start() if found else len(page)
        return known[tag]

    at, plain = 0, -1
    while at < len(page):
        m = TOKEN.match(page, at)
        at = m.end()
        if m[2] is None:
            if m[0][:2] not in ("<!", "<?"):
                yield m[0], "", False, ""
            continue
        end = end_of_tag(at)
        if end < 0:
            if plain < at:
                plain = page.find(">", at) % (len(page) + 1)  # the page's end if there is none
            end = plain
        tag, attributes, at = m[2].lower(), page[at:end], end + 1
        if tag not in UNREAD:
            yield "", tag, bool(m[1]), attributes
        elif not m[1] and not attributes.endswith("/"):
            close = following(closings, tag, "</", at)
            if close == len(page) or tag in ONE_LEVEL and following(openings, tag, "<", at) < close:
                at = NEXT_TAG.search(page, at).start()
            else:
                at = close


def blocks(page: str) -> list[Block]:
    """Text blocks in page order. Unclosed and stray tags are tolerated."""
    out: list[Block] = []
    stack = [("", 0.0, 0)]  # tag, weight of what stands inside, number
    parts: list[str] = []
    linked, in_link, kind, containers = 0, False, "", 0

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, text.count(" ") + 1, min(1.0, linked / len(text)), kind, *stack[-1][1:]))
        parts.clear()
        linked = 0

    for text, tag, closing, attributes in tokens(page):
        if not tag:
            parts.append(text)
            linked += len(text) * in_link
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not closing
            continue
        end()
        in_link, kind = False, "" if closing else tag
        if tag not in CONTAINERS:
            continue
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
            continue
        containers += 1
        around, (boilerplate, content) = stack[-1][1], _marks(attributes)
        if tag in BOILERPLATE_TAGS or tag not in ("html", "body", "main") and boilerplate or tag == "header" and around <= 0:
            around = -CERTAIN
        elif around >= 0 and (tag in ("article", "main") or content):
            around = max(around, CERTAIN if tag == "article" else 3.0)
        stack.append((tag, around, containers))
    end()
    return out


def fit_weights(counts: dict[tuple[int, int, int], tuple[int, int]], rounds: int = 30) -> tuple[float, ...]:
    """Logistic regression of blocks in and out of articles, from their numbers for each cell of features.

    Both sides count alike. The weights are drawn towards ``START`` as by a few blocks, and stay there unless pages show both
    sides.
    """
    n = np.array(list(counts.values()), float).reshape(-1, 2)
    if not n.sum(0).all():
        return START
    n *= min(20.0, n.sum()) / 2 / n.sum(0)
    x, total, start = np.array([features(c) for c in counts]), n.sum(1), np.array(START)
    w = start.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (total * p - n[:, 1]) + (w - start)
        w = w - np.linalg.solve((x.T * (total * p * (1 - p))) @ x + np.eye(len(w)), slope)
    return tuple(w)


def ties(row: list[Block]) -> dict[tuple[int, int], float]:
    """Smoothness edges: neighbours in the page, more strongly within a container, and neighbours in a container."""
    out: dict[tuple[int, int], float] = defaultdict(float)
    last: dict[int, int] = {}
    for i, block in enumerate(row):
        if i:
            out[i - 1, i] += 0.4
        if block.container in last:
            out[last[block.container], i] += 0.6
        last[block.container] = i
    return out


def minimum_cut(weights: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node stays with the source, where positive weights pull; with equal cuts, as few as possible do.

    A node whose weight exceeds all its edges is decided at once, and its edges then pull at its neighbours. Flow is
    pushed along shortest paths through what is left.
    """
    near: list[dict[int, float]] = [{} for _ in weights]
    for (i, j), c in edges.items():
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + c
    weights, side = list(weights), [None] * len(weights)
    todo = deque(range(len(weights)))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(weights[i]) > sum(near[i].values()) + 1e-9:
            side[i] = weights[i] > 0
            for j, c in near[i].items():
                weights[j] += c if side[i] else -c
                del near[j][i]
                todo.append(j)
            near[i] = {}
    open_ = [i for i, s in enumerate(side) if s is None]
    while True:
        came: dict[int, int] = {i: i for i in open_ if weights[i] > 1e-9}
        queue, sink = deque(came), None
        while queue and sink is None:
            i = queue.popleft()
            for j, c in near[i].items():
                if c > 1e-9 and j not in came:
                    came[j] = i
                    if weights[j] < -1e-9:
                        sink = j
                        break
                    queue.append(j)
        if sink is None:
            return [i in came if s is None else s for i, s in enumerate(side)]
        path = [sink]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(weights[path[-1]], -weights[sink], *(near[b][a] for a, b in zip(path, path[1:])))
        weights[path[-1]] -= flow
        weights[sink] += flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow


def main_text(page: str | None, weights: tuple[float, ...] = START) -> str:
    """The content blocks, joined by one space."""
    row = blocks(page) if isinstance(page, str) else []
    costs = [b.around + sum(w * x for w, x in zip(weights, features(b.cell()))) for b in row]
    return " ".join(b.text for b, keep in zip(row, minimum_cut(costs, ties(row))) if keep)


def block_weights(pages: DataFrame, source: str = "html") -> tuple[float, ...]:
    """Weights learned from all pages that mark their article: its blocks against those of menus, notices and the like.

    Tasks count blocks by feature steps, so only a table of fixed size reaches the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for b in batches:
            for page in b[source]:
                row = blocks(page) if isinstance(page, str) else []
                if any(x.around >= CERTAIN for x in row):
                    found.update((*x.cell(), int(x.around > 0)) for x in row if abs(x.around) >= CERTAIN)
        yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["length", "linked", "kind", "inside", "n"])

    counts: dict[tuple[int, int, int], list[int]] = defaultdict(lambda: [0, 0])
    for r in (pages.select(source).mapInPandas(count, "length int, linked int, kind int, inside int, n long")
              .groupBy("length", "linked", "kind", "inside").agg(F.sum("n").alias("n"))
              .orderBy("length", "linked", "kind", "inside").collect()):
        counts[r.length, r.linked, r.kind][r.inside] = r.n
    return fit_weights(counts)


def extract_text(pages: DataFrame, source: str = "html", target: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``source`` column in ``target``, which replaces one of that name.

    Character references are decoded and white space within a block becomes one space. A null, empty or contentless
    page has an empty text. Text after an unclosed tag is kept, but an unclosed comment reaches to the end of its page.
    """
    kept = pages.drop(target) if target != source else pages
    columns = [c for c in kept.columns if c != source]
    fields = "".join(f"`{c}` {kept.schema[c].dataType.simpleString()}, " for c in columns)
    weights = block_weights(pages, source)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[columns].assign(**{target: [main_text(p, weights) for p in b[source]]})

    return kept.mapInPandas(run, f"{fields}`{target}` string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    found = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
