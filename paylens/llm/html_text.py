"""The main text of web pages, found by the distribution of text over lines."""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE_CHARS = 80

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.S | re.I)

# Elements that begin and end a line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, of what surrounds an article.
_APART = frozenset("nav aside footer menu select button dialog head".split())
_NAMED = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|"
    r"complementary|contentinfo|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|"
    r"popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.I)
_HIDDEN = re.compile(r"\shidden(?:[\s=/]|$)|display\s*:\s*none", re.I)
# A reader's comment, not an article that has comments.
_COMMENT = re.compile(
    r"(?:class|id)\s*=\s*[\"']?[^\"'>]*?(?:comment(?!s)|(?<![\w-])comments(?![\w-]))", re.I)


def _surrounds(name: str, attributes: str, article: int) -> bool:
    """Whether an element looks like one of those around an article."""
    if name == "article":
        return bool(_COMMENT.search(attributes))
    return (name in _APART or name == "form" or name == "header" and not article
            or bool(attributes) and name not in ("html", "body", "main")
            and bool(_NAMED.search(attributes) or _HIDDEN.search(attributes)))


def page_lines(page: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Strip the markup: one line per block that has text, the characters of each
    outside links, and whether an article or main element holds it.

    What surrounds an article goes. An element that looks like such surroundings
    but holds an article, a main element or most of the page's text is a wrapper:
    only what surrounds the article within it goes. Articles in a nav, aside or the
    like are teasers if the page has others."""
    pieces: list[tuple[int, str, int, int, bool]] = []  # line, text, surroundings, in an article, in a link
    line = 0
    stack: list[tuple[str, int, int, bool]] = []  # name, surroundings, in a main (1) or article (2), in a link
    depth: dict[str, int] = {}
    around, article, link = 0, 0, False
    # per element that looks like surroundings: the next such one around it, its
    # text outside links, and whether it is or lies in one of _APART; 0 is the page
    outer, sizes, apart = [0], [0], [False]
    articles: list[int] = []  # the surroundings of each

    def add(piece: str) -> None:
        if piece:
            pieces.append((line, piece, around, article, link))
            if not link:
                sizes[around] += len(piece.strip())

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            line += 1
        elif name == "br":
            add(" ")
        if token[2]:
            if depth.get(name):
                while stack:
                    top = stack.pop()
                    depth[top[0]] -= 1
                    if top[0] == name:
                        break
                _, around, article, link = stack[-1] if stack else ("", 0, 0, False)
        elif name not in _VOID and not token[4].endswith("/"):
            if _surrounds(name, token[4], article):
                outer.append(around)
                sizes.append(0)
                apart.append(apart[around] or name in _APART)
                around = len(outer) - 1
            elif name in ("article", "main") and article < 2:
                articles.append(around)
            article = max(article, 2 if name == "article" else int(name == "main"))
            link = link or name == "a"
            stack.append((name, around, article, link))
            depth[name] = depth.get(name, 0) + 1
    add(page[at:])

    for k in range(len(outer) - 1, 0, -1):
        sizes[outer[k]] += sizes[k]
    most = [k == 0 or 2 * size > sizes[0] for k, size in enumerate(sizes)]
    kept = most.copy()
    for k in [k for k in articles if not apart[k]] or articles:
        while k and not kept[k]:
            kept[k], k = True, outer[k]
    for k in range(1, len(outer)):
        kept[k] = kept[k] and kept[outer[k]]

    texts: list[list[str]] = [[] for _ in range(line + 1)]
    plain, inside, certain = np.zeros(line + 1, dtype=int), np.zeros(line + 1, dtype=bool), False
    for i, piece, k, within, linked in pieces:
        if kept[k]:
            texts[i].append(piece)
            inside[i] = within > 0
            if not linked:
                plain[i] += len(piece.strip())
                certain = certain or within > 0 and most[k] and not piece.isspace()
    lines = [" ".join(html.unescape("".join(x)).split()) for x in texts]
    sizes = np.array([len(x) for x in lines])
    # articles of links or in small surroundings may be teasers beside a text without such marks
    if not certain and sizes[inside].sum() < sizes[~inside].sum():
        inside[:] = False
    filled = sizes > 0
    return [x for x in lines if x], plain[filled], inside[filled]


def main_text(page: str, window: int = WINDOW, surge: int = SURGE_CHARS) -> str:
    """The lines between the surges and dives of the page's text.

    Text is summed over `window` lines from each line on; link text counts only inside
    an article or main element. Text surges where the sum passes `surge` characters and
    dives where the sum falls to nothing. Where such a stretch lies in articles, it is
    widened to all their lines, short ones and links too, and text beside them goes."""
    lines, plain, inside = page_lines(page)
    if not lines:
        return ""
    weights = np.where(inside, [len(x) for x in lines], plain)
    sums = np.convolve(weights, np.ones(window, dtype=int))[window - 1 :]
    # a page whose text nowhere reaches the bound has its peak as the surge
    surge = min(surge, int(sums.max()))
    chosen = np.zeros(len(lines), dtype=bool)
    on = False
    for i, total in enumerate(sums):
        chosen[i] = on = total > 0 and (on or total >= surge)
    stretch = np.cumsum(np.r_[True, inside[1:] != inside[:-1]])
    articles = np.unique(stretch[chosen & inside])
    kept = np.isin(stretch, articles) if len(articles) else chosen
    return "\n".join(line for line, k in zip(lines, kept) if k)


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of pages and `text`, the main text of `html`: one line per
    block, character references decoded, white space within a block made one
    blank. A missing or empty page has an empty text; a column `text` is
    replaced. Each page is read whole and on its own."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))
