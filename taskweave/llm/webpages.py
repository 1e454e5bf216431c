"""Main text of web pages by a graphical model over the element tree.

Every element is content or not. A potential of its own speaks for each state,
from its tag, its class and id words and its text; a potential of every
parent-child pair ties neighbours together. The tree has no loops, so one pass
of messages up and one down give exact probabilities. Both kinds of potentials
are counted on pages whose own markup labels them: those with an ``article`` or
``main`` element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.llm.storage import widened
from taskweave.llm.units import slices

#: Pages that the potentials are counted on, and the longest of them in characters.
SAMPLE, LONGEST = 2000, 200_000

#: Elements whose text is never shown as prose.
HIDDEN = frozenset("script style noscript template iframe object svg math canvas textarea select option title".split())
#: Their text runs to the closing tag, whatever it holds.
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr").split())
#: Start tags that close an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Words of tags, classes and ids that start out as signs of content and of anything else.
CONTENT_WORDS = frozenset("article main content post entry story body text headline".split())
OTHER_WORDS = frozenset(("nav menu header footer aside sidebar ad ads advert advertisement banner promo sponsored "
                         "cookie notice consent popup modal newsletter subscribe form comment comments reply replies "
                         "related share social breadcrumb breadcrumbs pagination widget login search dialog").split())
ROOTS = frozenset(("article", "main"))
#: Belief in the signs above, in counted elements, before any page is seen.
BELIEF = 100.0
#: Tags that any part of a page uses. Like the amount of text, they only lean towards a state.
COMMON = INLINE | frozenset(("#page html body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th "
                             "figure figcaption blockquote pre center").split())
#: Most that such a sign, and any other, can say (log odds), and the least log potential of a pair.
LEANING, SAYING, LEAST_PAIR = 0.25, 6.0, -2.5

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Page(NamedTuple):
    """Elements in page order (the first is the page) and the blocks of text between block tags."""

    parents: list[int]
    tags: list[str]
    signs: list[tuple[str, ...]]
    blocks: list[list[tuple[int, str]]]


def parse(source: str) -> Page:
    """Read a page into its element tree; missing and stray closing tags are forgiven.

    A tag that is cut off ends with the page, and a quote that is never closed
    ends with its tag. Time grows in proportion to the page.
    """
    parents, tags, signs = [-1], ["#page"], [("#page",)]
    stack, blocks, block, at = [0], [], [], 0
    nearest, opened = [0], Counter()  # for each open element the depth of the nearest that is more than a style

    def text(piece: str) -> None:
        if piece:
            block.append((stack[-1], piece))

    def close(depth: int) -> None:
        nonlocal block
        if any(tags[i] not in INLINE for i in stack[depth:]):
            blocks.append(block)
            block = []
        opened.subtract(tags[i] for i in stack[depth:])
        del stack[depth:], nearest[depth:]

    while found := _TOKEN.search(source, at):
        text(source[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if opened[tag]:
                close(next(d for d in range(len(stack) - 1, 0, -1) if tags[stack[d]] == tag))
            continue
        if tag not in INLINE:
            closing = {"p"} | CLOSES.get(tag, set())
            depth = nearest[-1]
            if depth and tags[stack[depth]] in closing:
                close(depth)
            blocks.append(block)
            block = []
        if tag == "br" or tag == "hr":
            text(" ")
        if tag in VOID:
            continue
        words = [w for m in _NAMED.finditer(found[3]) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if w]
        parents.append(stack[-1])
        tags.append(tag)
        signs.append((tag, *("." + w for w in words)))
        nearest.append(nearest[-1] if tag in INLINE else len(stack))
        stack.append(len(tags) - 1)
        opened[tag] += 1
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(source, at)
            at = end.start() if end else len(source)
    text(source[at:])
    blocks.append(block)
    return Page(parents, tags, signs, [b for b in blocks if b])


def _owners(page: Page) -> tuple[list[int], list[bool]]:
    """For text in each element the nearest element that is more than a change of style, and whether it is linked."""
    owners, linked = [0], [False]
    for i in range(1, len(page.tags)):
        style = page.tags[i] in INLINE
        owners.append(owners[page.parents[i]] if style else i)
        linked.append(style and (page.tags[i] == "a" or linked[page.parents[i]]))
    return owners, linked


def _evidence(page: Page, owners: list[int], linked: list[bool]) -> list[list[str]]:
    """Signs of each element: its tag and names, how long its own text is and how much of it is links."""
    length, links = Counter(), Counter()
    for block in page.blocks:
        for node, piece in block:
            size = len(piece.strip())
            length[owners[node]] += size
            links[owners[node]] += size * linked[node]
    return [[*signs, *((f"#length{min(8, length[i].bit_length())}", f"#links{4 * links[i] // length[i]}") if length[i] else ())]
            for i, signs in enumerate(page.signs)]


def markup_labels(page: Page) -> list[bool] | None:
    """Which elements the page's own markup calls content; None if it has no main element."""
    if not ROOTS & set(page.tags):
        return None
    labels = [False]
    for i in range(1, len(page.tags)):
        words = {s.lstrip(".") for s in page.signs[i]}
        inside = labels[page.parents[i]] or page.tags[i] in ROOTS
        labels.append(inside and not words & OTHER_WORDS and page.tags[i] not in HIDDEN)
    return labels


class Model(NamedTuple):
    """Log odds of content by sign, and log potentials of (parent, child) states."""

    signs: dict[str, float]
    pairs: tuple[tuple[float, float], tuple[float, float]]

    def content(self, page: Page) -> list[float]:
        """Each element's probability of being content: messages up the tree, then down."""
        count = len(page.tags)
        odds = [max(-12.0, min(12.0, sum(self.signs.get(s, 0.0) for s in signs))) for signs in _evidence(page, *_owners(page))]
        step = [[math.exp(x) for x in row] for row in self.pairs]
        below = [(1.0, math.exp(o)) for o in odds]
        up = [(1.0, 1.0)] * count
        for i in range(count - 1, 0, -1):  # children come after their parents
            no, yes = below[i]
            a, b = step[0][0] * no + step[0][1] * yes, step[1][0] * no + step[1][1] * yes
            up[i] = (a / (a + b), b / (a + b))
            p = page.parents[i]
            x, y = below[p][0] * up[i][0], below[p][1] * up[i][1]
            below[p] = (x / (x + y), y / (x + y))
        full = [below[0]] * count
        for i in range(1, count):
            p = page.parents[i]
            no, yes = full[p][0] / max(up[i][0], 1e-300), full[p][1] / max(up[i][1], 1e-300)
            x = below[i][0] * (no * step[0][0] + yes * step[1][0])
            y = below[i][1] * (no * step[0][1] + yes * step[1][1])
            full[i] = (x / (x + y), y / (x + y))
        return [yes for _, yes in full]

    def text(self, source: str | None) -> str:
        """The main text of a page: one line for each block, empty if there is none."""
        page = parse(source or "")
        likely, shown, owners = self.content(page), [True] * len(page.tags), _owners(page)[0]
        for i in range(1, len(shown)):
            shown[i] = shown[page.parents[i]] and page.tags[i] not in HIDDEN
        lines = []
        for block in page.blocks:
            line = " ".join(html.unescape("".join(
                piece for node, piece in block if shown[node] and likely[owners[node]] > 0.5)).split())
            if line:
                lines.append(line)
        return "\n".join(lines)


def _counted(sources: list[str]) -> tuple[Counter, Counter]:
    """How often each sign, and each pair of states, occurs on pages that label themselves."""
    signs, pairs = Counter(), Counter()
    for source in sources:
        page = parse(source)
        labels = markup_labels(page)
        if labels:
            for i, found in enumerate(_evidence(page, *_owners(page))):
                signs.update((s, labels[i]) for s in found)
                if i:
                    pairs[labels[page.parents[i]], labels[i]] += 1
    return signs, pairs


def train(pages: DataFrame) -> Model:
    """Count the potentials on at most ``SAMPLE`` distinct pages (html) with a main element, picked by a hash.

    Longer pages and nulls are not learnt from. Without any page the built-in
    signs decide alone. The hashes are picked first, so only those pages move.
    """
    labelled = (pages.where(f"length(html) <= {LONGEST}").where(F.col("html").rlike(rf"(?i)<({'|'.join(sorted(ROOTS))})[\s/>]"))
                .select("html", F.xxhash64("html").alias("key")))
    last = labelled.select("key").distinct().orderBy("key").limit(SAMPLE).agg(F.max("key")).first()[0]
    picked = labelled.where(F.col("key") <= F.lit(last)).groupBy("key").agg(F.min("html").alias("html")).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            signs, pairs = _counted(batch.column("html").to_pylist())
            rows = [(s, int(y), n) for (s, y), n in signs.items()] + [(f"{int(p)}", int(c) + 2, n) for (p, c), n in pairs.items()]
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["sign", "kind", "n"]) if rows else \
                pa.record_batch({"sign": pa.array([], pa.string()), "kind": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})

    rows = picked.mapInArrow(count, "sign string, kind long, n long").groupBy("sign", "kind").agg(F.sum("n").alias("n")).collect()
    signs = Counter({(r["sign"], r["kind"]): r["n"] for r in rows if r["kind"] < 2})
    pairs = Counter({(int(r["sign"]), r["kind"] - 2): r["n"] for r in rows if r["kind"] >= 2})
    total = [sum(n for (s, y), n in signs.items() if y == state) + 1 for state in (0, 1)]
    for words, state in ((CONTENT_WORDS, 1), (OTHER_WORDS | HIDDEN, 0)):
        for word in words:
            signs[word, state] += BELIEF
            signs["." + word, state] += BELIEF
    for state in (0, 1):
        pairs[state, state] += BELIEF
    odds = {}
    for sign, _ in list(signs):
        most = LEANING if sign in COMMON or sign[0] == "#" else SAYING
        value = math.log((signs[sign, 1] + 0.5) / total[1]) - math.log((signs[sign, 0] + 0.5) / total[0])
        odds[sign] = max(-most, min(most, value))
    steps = [[max(LEAST_PAIR, math.log((pairs[p, c] + 0.5) / (pairs[p, 0] + pairs[p, 1] + 1))) for c in (0, 1)] for p in (0, 1)]
    return Model(odds, tuple(map(tuple, steps)))


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """The main text of every row of ``pages`` (html, and any columns to carry along).

    Adds ``text``: blocks in page order joined by line feeds, white space within a
    block as one space, character references decoded. A null, empty or text-free
    page gives an empty string. A column of that name is replaced.
    """
    carried = pages.drop("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [model.text(source) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return carried.mapInArrow(apply, widened(carried, "text string"))
