"""The main text of web pages: the run of words and tags with the highest score.

A page is read as a sequence of words and tags.  Words score positive, tags negative, and one linear
scan finds the contiguous run with the highest sum.  What a tag costs is learnt from pages that mark their
article with an element of its own; most pages of a site do, and the others are read by the same weights.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements of HTML that stand on lines of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary"
    " table tbody td tfoot th thead tr ul".split()
)
# Elements of HTML without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements of HTML that hold plain characters up to their end tag.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements that hold no part of an article.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe math menu nav noembed noframes noscript object script search select style svg"
    " template textarea title video".split()
)
# Words in class, id and role of elements that hold no part of an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright disqus footer masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promotion related replies"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
#: Words that turn such a name round, as in "no-sidebar".
TURNED = frozenset("has no with without".split())
PAGE_HEADERS = frozenset(["header", "page-header", "site-header", "top-header"])

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|(?!["'])[^\s>]*+))*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.X,
)
NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Words that the most and the least telling tag cost.
DEAREST, CHEAPEST = 3.0, 0.01


def beside_article(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element holds menus, adverts, comments and the like."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main") or "=" not in rest:
        return False
    for found in NAMES.findall(rest):
        for label in "".join(found).split():
            words = {w.lower() for w in NAME_WORDS.findall(label)}
            if words & ASIDE_WORDS and not words & TURNED or not in_article and label.lower() in PAGE_HEADERS:
                return True
    return False


def read_page(page: str) -> Iterator[tuple[str, str, bool, int]]:
    """(tag, text, beside, article) in page order: a tag's name, or text; article numbers the outermost element that marks one, from 1.

    An article is an ``article`` element, or one with the role or name ``main``, told apart by the sign.
    """
    open_elements: list[tuple[str, int, int]] = []  # name; 0, 1 in a form only, 2 beside the article; article
    names: Counter = Counter()
    marked = 0

    def close(upto: int) -> None:
        for name, _, _ in open_elements[upto:]:
            names[name] -= 1
        del open_elements[upto:]

    at = 0
    while at < len(page):
        beside, article = open_elements[-1][1:] if open_elements else (0, 0)
        stop = page.find("<", at)
        if stop != at:
            stop = len(page) if stop < 0 else stop
            yield "", page[at:stop], beside > 0, article
            at = stop
            continue
        tag = MARKUP.match(page, at)
        if not tag:
            yield "", "<", beside > 0, article
            at += 1
            continue
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            yield "/" + name, "", beside > 0, article
            if names[name]:
                if name in BLOCKS or name in ASIDE:
                    while open_elements[-1][0] != name:
                        close(len(open_elements) - 1)
                    close(len(open_elements) - 1)
                elif open_elements[-1][0] == name:
                    close(len(open_elements) - 1)
            continue
        if name == "body" and names["head"]:
            close(next(k for k, x in enumerate(open_elements) if x[0] == "head"))
        elif name in BLOCKS:
            # a paragraph ends where a block begins, a list item or table cell where the next one does
            top = len(open_elements)
            while top and open_elements[top - 1][0] not in BLOCKS:
                top -= 1
            if top and open_elements[top - 1][0] in (("p", name) if name in ("li", "dt", "dd", "td", "th", "tr", "option") else ("p",)):
                close(top - 1)
        beside, article = open_elements[-1][1:] if open_elements else (0, 0)
        if name in ("article", "main") and beside == 1:
            beside = 0  # some pages are one large form
        if beside < 2 and beside_article(name, tag["rest"], article != 0):
            beside = max(beside, 1 if name == "form" else 2)
        if not beside and (name == "article" and article <= 0 or name == "main" and not article):
            marked += 1
            article = marked if name == "article" else -marked
        yield name, "", beside > 0, article
        if name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
        if name not in VOID:
            open_elements.append((name, beside, article))
            names[name] += 1


def own_article(parts: list[tuple[str, str, bool, int]]) -> int:
    """The number of the only ``article`` with words, else of the only ``main``; 0 if the page marks none or several."""
    filled = {article for _, text, beside, article in parts if article and not beside and text and not text.isspace()}
    for kind in ([a for a in filled if a > 0], [a for a in filled if a < 0]):
        if kind:
            return kind[0] if len(kind) == 1 else 0
    return 0


def best_run(scores: list[float]) -> tuple[int, int]:
    """First and last + 1 of the run with the highest sum; of equal ones the first."""
    best, found, total, first = 0.0, (0, 0), 0.0, 0
    for at, score in enumerate(scores):
        if total <= 0:
            total, first = 0.0, at
        total += score
        if total > best:
            best, found = total, (first, at + 1)
    return found


def main_text(page: str, costs: dict[str, float]) -> str:
    """Blocks of the best run, joined by line ends."""
    parts = list(read_page(page))
    own = own_article(parts)
    scores = []
    for tag, text, beside, article in parts:
        inside = own and article == own
        if tag:
            scores.append(-CHEAPEST if inside or beside else -costs.get(tag.lstrip("/"), 1.0))
        elif beside:
            scores.append(0.0)
        else:
            # scripts without spaces have long words
            words = sum(1 + len(word) // 12 for word in text.split())
            scores.append(float(words if inside or not own else -words))
    first, last = best_run(scores)
    blocks: list[list[str]] = [[]]
    for tag, text, beside, _ in parts[first:last]:
        if tag.lstrip("/") in BLOCKS:
            blocks.append([])
        elif tag == "br":
            blocks[-1].append(" ")
        elif not beside:
            blocks[-1].append(text)
    lines = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages that mark one article to (tag, times inside it, times outside)."""
    for batch in batches:
        inside, outside = Counter(), Counter()
        for page in batch.column(0):
            parts = list(read_page(page.as_py()))
            if own := own_article(parts):
                for tag, _, beside, article in parts:
                    if tag and tag[0] != "/":
                        (inside if article == own and not beside else outside)[tag] += 1
        tags = [*(inside | outside)]
        yield pa.record_batch([pa.array(tags, pa.string()), pa.array([inside[t] for t in tags], pa.int64()), pa.array([outside[t] for t in tags], pa.int64())], names=["tag", "inside", "outside"])


def learn_costs(pages: DataFrame, html_col: str = "html", sample: int = 2000) -> dict[str, float]:
    """What each tag costs, in words: the log odds of standing outside the article, from ``sample`` different pages at most.

    Tags seen on no such page cost one word.
    """
    rows = pages.where(F.col(html_col) != "").select(F.col(html_col).alias("page")).withColumn("hash", F.xxhash64("page"))
    drawn = [r["hash"] for r in rows.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    if not drawn:
        return {}
    chosen = rows.where(F.col("hash") <= drawn[-1]).select("page").distinct()
    counts = chosen.mapInArrow(count_tags, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside"))
    return {tag: min(DEAREST, max(CHEAPEST, math.log((outside + 1) / (inside + 1)))) for tag, inside, outside in counts.collect()}


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", sample: int = 2000) -> DataFrame:
    """Per page: id, url, ``text`` (the main text, one line for each block) and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out, character
    references decoded and white space inside a block made one space.  Null and empty pages, and those without an
    article, have an empty text.  Repeated rows keep theirs each; other columns are not read.
    """
    costs = learn_costs(pages, html_col, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(page.as_py() or "", costs) for page in part.column(2)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["key", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("key"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("page"))
    found = rows.mapInArrow(run, "key long, url string, text string")
    return found.select(F.col("key").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
