"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block-level tags.  Each block is described
by its number of words and the share of them inside links, the same for its
neighbours, and whether it stands in an article or in a part that belongs to
the site rather than the text.  A decision tree trained on the labelled
examples below tells text from the rest (after Kohlschuetter et al., 2010).

Blocks keep their page order.  Character references are decoded and white
space becomes one blank.  Null and empty pages have an empty text.

Buttons, menus of choices, drawings and templates are left out if they have an
end tag.  One that is never closed hides nothing, so it cannot take the rest of
the page with it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ("words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after", "in_article", "in_site_part")

# Examples made up for training: the features above, then 1 for main text.
EXAMPLES = (
    (6, 0.0, 0, 0.0, 40, 0.0, 1, 0, 1), (1, 0.0, 30, 0.0, 2, 0.0, 1, 0, 1), (120, 0.0, 8, 0.0, 90, 0.1, 1, 0, 1),
    (3, 1.0, 60, 0.0, 45, 0.0, 1, 0, 1), (12, 0.5, 3, 1.0, 4, 1.0, 1, 0, 1), (2, 0.0, 1, 1.0, 1, 1.0, 1, 0, 1),
    (5, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (45, 0.2, 0, 0.0, 0, 0.0, 1, 0, 1), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (1, 1.0, 1, 1.0, 6, 0.0, 0, 1, 0), (40, 0.0, 1, 1.0, 8, 0.0, 0, 1, 0),
    (90, 0.1, 30, 0.0, 70, 0.0, 0, 1, 0), (8, 0.0, 80, 0.0, 0, 0.0, 0, 1, 0), (12, 0.3, 9, 0.0, 5, 1.0, 0, 1, 0),
    (25, 0.0, 60, 0.0, 60, 0.0, 1, 1, 0), (3, 1.0, 60, 0.0, 60, 0.0, 1, 1, 0), (70, 0.0, 4, 0.0, 5, 0.0, 1, 1, 0),
    (8, 0.0, 0, 0.0, 60, 0.0, 0, 0, 1), (7, 0.0, 3, 1.0, 35, 0.0, 0, 0, 1), (60, 0.0, 8, 0.0, 40, 0.1, 0, 0, 1),
    (35, 0.1, 60, 0.0, 3, 1.0, 0, 0, 1), (18, 0.0, 45, 0.0, 50, 0.0, 0, 0, 1), (6, 0.0, 45, 0.0, 50, 0.0, 0, 0, 1),
    (150, 0.1, 2, 1.0, 2, 1.0, 0, 0, 1), (24, 0.2, 0, 0.0, 0, 0.0, 0, 0, 1), (5, 0.0, 70, 0.0, 28, 0.0, 0, 0, 1),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (6, 1.0, 45, 0.0, 6, 1.0, 0, 0, 0), (9, 0.9, 6, 1.0, 50, 0.0, 0, 0, 0),
    (30, 0.8, 25, 0.9, 20, 0.7, 0, 0, 0), (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0), (4, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0),
    (60, 0.9, 4, 1.0, 30, 0.0, 0, 0, 0), (2, 0.0, 1, 1.0, 1, 0.0, 0, 0, 0), (5, 0.6, 50, 0.0, 40, 0.0, 0, 0, 0),
    (3, 1.0, 60, 0.0, 90, 0.0, 1, 0, 1), (1, 1.0, 0, 0.0, 120, 0.0, 1, 0, 1), (4, 0.8, 70, 0.0, 55, 0.0, 1, 0, 1),
    # Outside an article, short blocks are told by what is around them.
    (2, 0.0, 60, 0.0, 55, 0.0, 0, 0, 1), (1, 0.0, 80, 0.0, 70, 0.1, 0, 0, 1), (3, 0.0, 25, 0.0, 90, 0.0, 0, 0, 1),
    (2, 0.0, 0, 0.0, 45, 0.0, 0, 0, 1), (4, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (3, 0.0, 40, 0.0, 0, 0.0, 0, 0, 1),
    (1, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (2, 1.0, 60, 0.0, 1, 1.0, 0, 0, 0), (1, 1.0, 80, 0.0, 0, 0.0, 0, 0, 0),
    (3, 1.0, 0, 0.0, 50, 0.0, 0, 0, 0), (4, 1.0, 40, 0.0, 60, 0.0, 0, 0, 0), (1, 1.0, 2, 0.0, 1, 0.0, 0, 0, 0),
    (18, 0.0, 1, 1.0, 1, 1.0, 0, 0, 1), (26, 0.1, 3, 1.0, 0, 0.0, 0, 0, 1), (45, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1),
    (9, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (11, 0.0, 1, 1.0, 2, 1.0, 0, 0, 0), (7, 0.0, 4, 1.0, 1, 1.0, 0, 0, 0),
)

RAW = "script|style|title|noscript|textarea|iframe"
"""Elements whose content is no markup and runs to their end tag or the end of the page."""
UNSHOWN = frozenset("button select svg template".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SITE_TAGS = frozenset("aside dialog footer form menu nav".split())
SITE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo recommended related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
"""Words in an element's class, id or role that can mark a part of the site."""
PLACE_WORDS = frozenset(
    "area bar block bottom box container content fixed float footer global header inner item items left list main menu outer page panel "
    "post primary right row secondary section site slot sticky text thread title top unit wrap wrapper".split()
)
"""Words that may stand beside them.  With any other word, as in
``social-science-article``, a name says nothing about the site."""
WITH_ARTICLES = frozenset("aside comment comments disqus recommended related replies respond sidebar widget".split())
"""Site parts that may hold elements called article."""

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))|<[!?][^>]*>?"
    # A drawing as a whole: a title or style inside it is ordinary markup.
    r"|<svg(?=[\s/>])[^>]*+(?:(?<=/)>|(?<!/)>(?:[^<]++|<(?!/?svg[\s/>]))*+</svg\s*>)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(?P<end2>/?)(?P<tag2>[a-z][a-z0-9:-]*)[^>]*>?""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _site_part(tag: str, more: str, in_article: bool) -> str | None:
    """The word that makes an element a part of the site, if any."""
    if tag in SITE_TAGS or tag == "header" and not in_article:
        return tag
    if not more or tag in ("html", "body", "main"):
        return None
    for value in _NAMES.findall(more):
        for one in value.strip("\"'").split():
            names = [w.lower() for w in _WORD.findall(one)]
            marks = [w for w in names if w in SITE_WORDS and not (in_article and w == "header")]
            if marks and all(w in SITE_WORDS or w in PLACE_WORDS for w in names):
                return marks[0]
    return None


def blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """The text blocks of a page: text, words, words in links, in an article,
    in a site part."""
    found, text, link_words, opened, forms = [], [], 0, Counter(), 0
    stack: list[tuple[str, bool, str | int | None]] = [("", False, None)]  # tag, in an article, site part or number of the form
    unshown: list[tuple] = []  # for each open unshown element, what was there before it

    def close(tag: str, ended: bool = False) -> None:
        """Close the innermost ``tag``.  Without an end tag of its own it must
        lie within the innermost unshown element."""
        nonlocal text, link_words
        if opened[tag] <= (unshown[-1][-1].get(tag, 0) if unshown and not ended else 0):
            return
        name = None
        while name != tag:
            name = stack.pop()[0]
            opened[name] -= 1
            if name in UNSHOWN:
                blocks_before, text_before, pieces, words_before, _ = unshown.pop()
        if ended and tag in UNSHOWN:
            del found[blocks_before:], text_before[pieces:]
            text, link_words = text_before, words_before

    def flush() -> None:
        nonlocal text, link_words
        words = "".join(text).split()
        if words:
            _, article, part = stack[-1]
            found.append((" ".join(words), len(words), min(link_words, len(words)), int(article), part))
        text, link_words = [], 0  # a new list: an unshown element may go back to the old one

    def show(piece: str) -> None:
        nonlocal link_words
        if piece:
            text.append(piece := html.unescape(piece))
            if opened["a"]:
                link_words += len(piece.split())

    at = 0
    for token in _TOKEN.finditer(page):
        show(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            text.append(" ")
        if tag in EMPTY:
            continue
        if token["end"] or token["end2"]:
            close(tag, ended=True)
            continue
        if tag in BLOCKS:
            close("p")
        if tag in ("a", "li"):
            if tag == "a":
                close("a")
        _, article, part = stack[-1]
        if tag in UNSHOWN:
            if tag in ("button", "select") and opened[tag]:  # these do not nest
                close(tag)
                _, article, part = stack[-1]
            unshown.append((len(found), text, len(text), link_words, {name: opened[name] for name in ("a", "p")}))
            stack.append((tag, article, part))
            opened[tag] += 1
            continue
        if tag in ("article", "main") and part not in WITH_ARTICLES:
            article, part = True, None  # an unclosed part of the site ends here
        if part is None or isinstance(part, int):
            part = _site_part(tag, token["more"] or "", article) or part
            if part == "form" and tag == "form":
                part = forms = forms + 1
        stack.append((tag, article, part))
        opened[tag] += 1
    show(page[at:])
    flush()
    # A form around most of the page is no form to fill in.
    inside = Counter()
    for _, words, _, _, part in found:
        inside[part] += words
    around = {part for part, words in inside.items() if isinstance(part, int) and 2 * words > inside.total()}
    return [(*block, int(part is not None and part not in around)) for *block, part in found]


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: ``(feature, limit, below, above)`` or a label."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            best = min(best, (impurity, feature, float(limit)))
    _, feature, limit = best
    below = rows[:, feature] <= limit
    if below.all() or not below.any():
        return int(labels.mean() >= 0.5)
    return feature, limit, grow(rows[below], labels[below]), grow(rows[~below], labels[~below])


@lru_cache(maxsize=1)
def trained_tree():
    table = np.array(EXAMPLES, float)
    return grow(table[:, :-1], table[:, -1])


def main_text(page: str) -> str:
    """The text blocks that the tree accepts, joined by empty lines."""
    tree, found = trained_tree(), blocks(page)
    shares = [(words, linked / words) for _, words, linked, _, _ in found]
    around = [(0, 0.0), *shares, (0, 0.0)]
    kept = []
    for i, (text, _, _, article, part) in enumerate(found):
        row = (*around[i + 1], *around[i], *around[i + 2], article, part)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return "\n\n".join(kept)


@F.arrow_udf(T.StringType())
def extract_text(pages: pa.Array) -> pa.Array:
    """The main text of each page."""
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", extract_text("html").alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars")
    )
