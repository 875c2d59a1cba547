"""Main text of web pages by tag-path ratios.

Every text block has a root-to-leaf path of tags.  Text length and punctuation are summed per
path and divided by how often the path occurs: paragraphs of an article share one path with much
text, menus one with little.  The ratios are smoothed along the page, fused and thresholded.  The
blocks of the remaining paths show which element holds the article; its other blocks, such as
short list items and table cells, belong to the article as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.textbuffers import text_slices

#: Markup: comments, elements whose content is not text, tags (well quoted or not), declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|object)\b[^>]*+(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)(?P<rest2>[^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl table".split())
#: Elements that hold a part of an article, never all of it.
PARTS = HEADINGS | LISTS | frozenset("p li dt dd thead tbody tr section blockquote figure pre".split())
#: Elements whose content is not the article; the last two also wrap whole pages.
ASIDE_TAGS = frozenset("nav footer aside button dialog menu".split())
WRAPPERS = frozenset("head form".split())
#: Words in class, id or role that say the same.  The first two groups never name a whole page, however long their text.
DISCUSSION = frozenset("comment comments disqus replies respond".split())
INSERTED = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs consent contentinfo cookie cookies footer gdpr newsletter promo "
    "promoted related share sharing social sponsor sponsored subscribe".split())
ASIDE_NAMES = DISCUSSION | INSERTED | frozenset(
    "banner complementary masthead menu modal nav navbar navigation notice notices popup sidebar toolbar widget".split())
#: Words that may stand beside them in such a name.
LAYOUT_NAMES = frozenset(
    "area article articles bar blog body bottom box button buttons center code column container content entry footer form "
    "google header holder icons inline inner item items js left link links list main message outer overlay page panel post "
    "posts primary right row secondary section signup site slot stories sub text thread title top unit wrap wrapper".split())
#: An open element that one of these start tags closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")


#: Why an element may not be the article: its name has a word for it, it looks like an aside, it surely is one.
HINT, LIKELY, SURE = 1, 2, 3


def _aside_kind(tag: str, attributes: str, above: list[str]) -> int:
    if tag in ASIDE_TAGS or tag == "header" and (not above or above[-1] in ("html", "body", "form")):
        return SURE
    if tag in WRAPPERS:
        return LIKELY
    if tag == "header" and not ("article" in above or "main" in above):
        return HINT
    if tag in ("html", "body", "main", "article") or "=" not in attributes:
        return 0
    kind = 0
    for attribute, value in _NAMES.findall(attributes):
        is_id = attribute.lower() == "id"
        if is_id and tag in HEADINGS:  # made from the heading's text
            continue
        for name in value.strip("\"'").split():
            words = {w.lower() for w in _WORDS.findall(name) if len(w) > 1}
            if not words & ASIDE_NAMES:
                continue
            if not words <= ASIDE_NAMES | LAYOUT_NAMES or is_id and tag == "section" and not words & DISCUSSION:
                kind = max(kind, HINT)
            else:
                kind = max(kind, SURE if words & (DISCUSSION | INSERTED) else LIKELY)
    return kind


@dataclass
class Blocks:
    """Block elements of a page, each after the one around it, and their texts."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    kinds: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links

    def below(self, marked: Iterable[int]) -> list[bool]:
        """Whether each element is one of `marked` or stands in one."""
        found = [False] * len(self.tags)
        for i in marked:
            found[i] = True
        for i, parent in enumerate(self.parents):
            found[i] = found[i] or found[parent]
        return found

    def totals(self, amounts: Iterable[tuple[int, int]]) -> list[int]:
        """The sum of (element, amount) below each element."""
        sums = [0] * len(self.tags)
        for i, amount in amounts:
            sums[i] += amount
        for i in range(len(sums) - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        return sums


def text_blocks(page: str) -> Blocks:
    """Every text block of the page, those of menus, adverts and the like included."""
    blocks, parts, links = Blocks(), [], 0
    stack, open_ = [], [0]  # tags of the open block elements; their numbers, after the page's own
    anchors, at = 0, 0

    def text(piece: str) -> None:
        nonlocal links
        if piece:
            parts.append(piece)
            links += len(piece) * (anchors > 0)

    def flush() -> None:
        nonlocal links
        if parts and (joined := " ".join(html.unescape("".join(parts)).split())):
            blocks.texts.append((open_[-1], joined, min(links, len(joined))))
        parts.clear()
        links = 0

    for found in _MARKUP.finditer(page):
        text(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        closing = found["end"] or found["end2"]
        if tag in INLINE:
            if tag == "a":
                anchors = 0 if closing else 1
            elif tag == "br":
                text(" ")
            continue
        flush()
        if closing:
            if tag in stack:
                while stack.pop() != tag:
                    open_.pop()
                open_.pop()
            continue
        if stack and (stack[-1] == "p" or stack[-1] in _CLOSES.get(tag, ()) or stack[-1] in HEADINGS and tag in HEADINGS):
            stack.pop()
            open_.pop()
        if tag not in VOID:
            blocks.tags.append(tag)
            blocks.parents.append(open_[-1])
            blocks.kinds.append(_aside_kind(tag, found["rest"] or found["rest2"] or "", stack))
            stack.append(tag)
            open_.append(len(blocks.tags) - 1)
    text(page[at:])
    flush()
    return blocks


def _asides(blocks: Blocks) -> list[bool]:
    """Whether each element is, or stands in, one that is not the article.

    What holds <main> is no aside.  Nor is what only looks like one, if it holds the page's only
    <article>, or most of the text of the <article> or <main> around it.  Without any of these two
    on the page, most of the page's text counts; for forms it always does.
    """
    sure = blocks.below(i for i, kind in enumerate(blocks.kinds) if kind == SURE)
    likely = blocks.below(i for i, kind in enumerate(blocks.kinds) if kind >= LIKELY)
    plain = blocks.totals((i, len(text) - links) for i, text, links in blocks.texts if not sure[i])
    mains = blocks.totals((i, 1) for i, tag in enumerate(blocks.tags) if tag == "main")
    articles = blocks.totals((i, 1) for i, tag in enumerate(blocks.tags) if tag == "article" and not sure[i])
    marked = any(tag in ("article", "main") and not likely[i] for i, tag in enumerate(blocks.tags))
    around = [0] * len(blocks.tags)  # the nearest <article> or <main>
    for i, parent in enumerate(blocks.parents):
        around[i] = parent if blocks.tags[parent] in ("article", "main") else around[parent]

    def wraps_article(i: int) -> bool:
        most = 2 * plain[i] > plain[around[i]]
        return articles[i] == articles[0] == 1 or most and (around[i] > 0 or not marked or blocks.tags[i] in WRAPPERS)

    return blocks.below(i for i, kind in enumerate(blocks.kinds)
                        if kind >= LIKELY and not mains[i] and (kind == SURE or not wraps_article(i)))


def _seeds(blocks: Blocks, texts: list[tuple[int, str, int]], share: float, spread: float) -> list[bool]:
    """Whether the path of each text has a fused ratio of at least `share` of the best one."""
    numbers: dict[tuple[int, str], int] = {}
    paths: list[int] = []
    for parent, tag in zip(blocks.parents, blocks.tags):
        paths.append(numbers.setdefault((paths[parent] if paths else -1, tag), len(numbers)))
    of_text = np.array([paths[i] for i, _, _ in texts])
    facts = np.array([(len(text), len(_PUNCTUATION.findall(text)), 1, links) for _, text, links in texts], float)
    sums = np.stack([np.bincount(of_text, column, len(numbers)) for column in facts.T], axis=1)
    per_block = sums[of_text]
    plain = 1 - per_block[:, 3] / per_block[:, 0]
    ratios = per_block[:, :2] / per_block[:, 2:3]
    reach = np.arange(-2, 3)
    kernel = np.exp(-0.5 * (reach / spread) ** 2)
    smooth = [np.convolve(np.pad(r, 2, mode="edge"), kernel / kernel.sum(), "valid") for r in ratios.T]
    fused = np.minimum(smooth[0], 2 * ratios[:, 0] + 20) * (1 + smooth[1]) ** 0.5 * plain
    means = (np.bincount(of_text, fused, len(numbers)) / np.maximum(sums[:, 2], 1))[of_text]
    return (means >= share * means.max()).tolist()


def _containers(blocks: Blocks, texts: list[tuple[int, str, int]], seeds: list[bool]) -> list[int]:
    """The elements that hold the article: <article> if most of the seeds stand in such, else one around most of them.

    The latter grows to an element around it if at least half of the text that this adds are seeds;
    headings and links do not count.
    """
    weights = blocks.totals((i, len(text)) for (i, text, _), seed in zip(texts, seeds) if seed)
    middle = max(i for i, weight in enumerate(weights) if 2 * weight > weights[0])
    in_article = blocks.below(i for i, tag in enumerate(blocks.tags) if tag == "article")
    articles = [i for i, tag in enumerate(blocks.tags) if tag == "article" and weights[i] and not in_article[blocks.parents[i]]]
    if in_article[middle]:
        return articles
    prose = [(i, len(text), seed) for (i, text, links), seed in zip(texts, seeds)
             if blocks.tags[i] not in HEADINGS and 2 * links <= len(text)]
    every = blocks.totals((i, n) for i, n, _ in prose)
    good = blocks.totals((i, n) for i, n, seed in prose if seed)
    best = at = middle
    while at and blocks.tags[at] != "main":
        part = at == best and blocks.tags[at] in PARTS
        at = blocks.parents[at]
        if part or 2 * (good[at] - good[best]) >= every[at] - every[best]:
            best = at
    return [best, *articles]


def _mostly_links(blocks: Blocks, texts: list[tuple[int, str, int]], containers: list[int]) -> list[bool]:
    """Whether links hold most of each text; lists and tables in the containers are judged as a whole."""
    whole, tops = [0] * len(blocks.tags), set(containers)
    for i, (parent, tag) in enumerate(zip(blocks.parents, blocks.tags)):
        whole[i] = 0 if i in tops else whole[parent] or (i if tag in LISTS else 0)
    length, linked = [0] * len(whole), [0] * len(whole)
    for i, text, links in texts:
        length[whole[i]] += len(text)
        linked[whole[i]] += links
    return [2 * linked[whole[i]] > length[whole[i]] if whole[i] else 2 * links > len(text) for i, text, links in texts]


def main_text(page: str | None, share: float = 0.12, spread: float = 1.0) -> str:
    """The article's blocks, one per line; empty if the page has no text.

    Paths whose fused ratio is at least `share` of the best one show where the article is; `spread`
    is the width, in blocks, of the smoothing.  All that stands there belongs to it, however short,
    but for asides and what is mostly links.  Blocks of such paths elsewhere stay too, with the
    headings they stand among, unless the name of an element around them hints at an aside.
    """
    blocks = text_blocks(page or "")
    aside = _asides(blocks)
    texts = [t for t in blocks.texts if not aside[t[0]]]
    if not texts:
        return ""
    seeds = _seeds(blocks, texts, share, spread)
    containers = _containers(blocks, texts, seeds)
    inside = blocks.below(containers)
    around = blocks.totals((i, 1) for i in containers)
    hinted = blocks.below(i for i, kind in enumerate(blocks.kinds) if kind and not around[i])
    holders = {blocks.parents[i] for (i, _, _), seed in zip(texts, seeds) if seed and blocks.tags[i] not in HEADINGS}
    kept = []
    for (i, text, _), seed, linked in zip(texts, seeds, _mostly_links(blocks, texts, containers)):
        heading = blocks.tags[i] in HEADINGS
        if (seed or heading or not linked) if inside[i] else (seed or heading and blocks.parents[i] in holders) and not hinted[i]:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; a null page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    source = pages.selectExpr("cast(page_id as long) as page_id", "url", "html")
    return source.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
