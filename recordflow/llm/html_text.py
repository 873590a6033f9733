"""Main text of web pages, by deducing what their site's template puts on them.

Pages are split into tokens: start tags with their place in the page, and blocks of text.
Tokens of a host that occur equally often on each of its pages share an occurrence vector and
form an equivalence class. A class that holds tags and spans enough pages is a piece of the
template, so the texts in it are constant parts of the template: a notice on every page, or a
promotion with its own box on some. The classes nest as their tags do. What is left are the
template's slots, and of these the ones in menus, forms, adverts and the like are dropped by
the tags and class names around them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import documents, store, text_of

# Pages of a host on which a class must occur. Fewer could share a sentence by chance.
MIN_PAGES = 10

# A token of a page: a tag ends outside of quotes, or at the first `>` where quotes have no meaning.
TOKEN, PLAIN_TOKEN = (
    re.compile(rf"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)({attributes})>|<[!?][^>]*>|[^<]+|<", re.DOTALL)
    for attributes in ("""(?:"[^"]*"|'[^']*'|[^>"']++)*+""", "[^>]*"))
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template".split())
# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split())
# Elements that are never main text.
ASIDE = frozenset("head nav header footer aside form button select iframe svg object menu dialog".split())
# Words in class names, ids and roles that say the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer header menu nav navbar navigation newsletter notice popup promo promotion related "
    "share sharing sidebar social sponsor sponsored subscribe widget".split())
WHOLE = frozenset(("html", "body", "article", "main"))
# Asides by their tag that may still be wrapped around a page's article. The others cannot hold it.
WRAPPERS = frozenset(("form", "head"))


def is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if name in WHOLE or "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    return any(not ASIDE_NAMES.isdisjoint(re.split("[-_]+", one)) for one in names.split())


def article_wrappers(outer: list[int], articles: list[tuple[str, int]], blocks: list[tuple[str, int, int]]) -> set[int]:
    """The asides that hold the page's main or article element, so are none; and 0, for no aside.

    `outer` has the aside around each aside, `articles` the name and the aside of each article,
    and `blocks` the text, article and aside of each block. A main element is always the page's
    own. If all article elements are in asides, the least deep one, of these the longest, is
    the page's own if it has more text than the page (or its main element) has outside of
    asides. Otherwise it is a comment or a teaser beside a text without an article element.
    """
    wrappers = {0}

    def around(aside: int) -> list[int]:
        found = []
        while aside not in wrappers:
            found.append(aside)
            aside = outer[aside]
        return found

    for name, aside in articles:
        if name == "main":
            wrappers.update(around(aside))
    own = [(i, aside) for i, (name, aside) in enumerate(articles, 1) if name == "article"]
    if not own or any(aside in wrappers for _, aside in own):
        return wrappers
    has_main = any(name == "main" for name, _ in articles)
    sizes = Counter()
    for text, article, aside in blocks:
        if aside in wrappers:
            sizes[0] += len(text) if article or not has_main else 0
        elif article and aside == articles[article - 1][1]:
            sizes[article] += len(text)
    depth = []  # of each aside, counted from the nearest wrapper
    for i, around_it in enumerate(outer):
        depth.append(0 if i in wrappers else depth[around_it] + 1)
    article, aside = min(own, key=lambda one: (depth[one[1]], -sizes[one[0]]))
    if sizes[article] > sizes[0]:
        wrappers.update(around(aside))
    return wrappers


def read_page(html: str) -> tuple[list[int], list[tuple[str, bool]]]:
    """The page's start tags, each as a hash of its name and the elements around it, and its blocks of text.

    Blocks in asides are left out; an element around the page's article is no aside. A block's
    second value says whether it is in an article. Badly formed pages take no longer than others:
    from a quote on that never ends, tags end at the first `>`, and after the last one all is text.
    """
    tags: list[int] = []
    blocks: list[tuple[str, int, int]] = []  # text, article, aside
    line: list[str] = []
    stack: list[tuple[str, int, int, int]] = []  # name, aside, article, path
    opened: Counter = Counter()
    # Asides and articles are numbered from 1. An aside of -1 cannot hold the page's article.
    outer, articles = [0], []
    aside = article = 0
    path = 0

    def end_block() -> None:
        if line:
            if text := " ".join("".join(line).split()):
                blocks.append((text, article, aside))
            line.clear()

    def close(name: str, within: frozenset = frozenset()) -> None:
        """Leave the innermost element of this name, unless one of `within` lies inside it."""
        nonlocal aside, article, path
        if not opened[name]:
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] == name:
                opened.subtract(one[0] for one in stack[i:])
                del stack[i:]
                _, aside, article, path = stack[-1] if stack else ("", 0, 0, 0)
                return
            if stack[i][0] in within:
                return

    at, last, token = 0, html.rfind(">"), TOKEN
    while at <= last:
        match = token.match(html, at)
        if match[0] == "<" and token is TOKEN and PLAIN_TOKEN.match(html, at)[2]:
            token = PLAIN_TOKEN
            match = token.match(html, at)
        at = match.end()
        name = match[2]
        if name is None:
            if aside >= 0 and (match[0][:2] not in ("<!", "<?")):
                line.append(unescape(match[0]))
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        if match[1]:
            close(name)
            continue
        if name in RAW:
            end = re.compile(f"</{name}\\b", re.IGNORECASE).search(html, at)
            at = html.find(">", end.end()) + 1 if end else 0
            at = at or len(html)
            continue
        if name in VOID:
            continue
        if name in ("li", "td", "th", "tr", "option", "dt", "dd"):
            close(name, frozenset(("ul", "ol", "table", "select", "dl")))
        elif name not in INLINE:  # a block ends a paragraph that is still open
            close("p", frozenset(("div", "td", "li", "section", "article", "main", "body", "aside", "button")))
        if aside >= 0 and is_aside(name, match[3]):
            if name in ASIDE and name not in WRAPPERS:
                aside = -1
            else:
                outer.append(aside)
                aside = len(outer) - 1
        if aside >= 0 and name in ("article", "main"):
            articles.append((name, aside))
            article = len(articles)
        path = (path * 0x9E3779B97F4A7C15 + zlib.crc32(name.encode("utf-8", "surrogatepass")) + 1) % 2**63
        stack.append((name, aside, article, path))
        opened[name] += 1
        tags.append(path)
    if aside >= 0:
        line.append(unescape(html[at:].partition("<!--")[0]))
    end_block()
    wrappers = article_wrappers(outer, articles, blocks)
    return tags, [(text, article > 0) for text, article, aside in blocks if aside in wrappers]


def main_blocks(blocks: list[tuple[str, bool]]) -> list[str]:
    """The blocks in the page's article, or all if none is."""
    return [text for text, inside in blocks if inside] or [text for text, _ in blocks]


def token_key(token: str) -> int:
    return int.from_bytes(blake2b(token.encode("utf-8", "surrogatepass"), digest_size=8).digest(), signed=True)


def template_texts(pages: DataFrame) -> DataFrame:
    """`template_host` and `template`: keys of the constant texts of each host's template.

    `pages` has `host` and `html`. Only sums over pages meet for a token, never the pages.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                tags, blocks = read_page(html)
                if not tags and not blocks:
                    continue
                # Near copies of a page carry the same article: they are one page.
                page = token_key("\n".join(main_blocks(blocks)))
                # The page as a whole is a tag too: it occurs once on each.
                rows += [(host, page, t, True, n) for t, n in Counter([0, *tags]).items()]
                rows += [(host, page, token_key(t), False, n) for t, n in Counter(b for b, _ in blocks).items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "is_tag", "n"])

    found = pages.where("host <> ''").select(F.xxhash64("host").alias("host"), "html").mapInPandas(
        tokens, "host LONG, page LONG, token LONG, is_tag BOOLEAN, n LONG")
    found = found.groupBy("host", "page", "token", "is_tag").agg(F.max("n").alias("n"))
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector")
    counted = found.groupBy("host", "token", "is_tag").agg(vector, F.count(F.lit(1)).alias("pages"))
    counted = counted.where(F.col("pages") >= MIN_PAGES)
    classes = counted.groupBy("host", "vector").agg(
        F.bool_or("is_tag").alias("has_tags"), F.collect_list(F.when(~F.col("is_tag"), F.col("token"))).alias("texts"))
    return (
        classes.where("has_tags AND size(texts) > 0").groupBy(F.col("host").alias("template_host"))
        .agg(F.flatten(F.collect_list("texts")).alias("template"))
    )


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, url, `text` and `n_chars` (code points of the text).

    If the page has an article or main element, only text in it counts. Character references
    are decoded, white space in a block becomes one space, and blocks are joined by a space in
    page order. Null or empty pages have an empty text. A page without a host, or of a host
    with few pages, is read without a template. Repeated rows each get a row. Other columns
    are not read. An empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(text_of(pages[url_col]), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    known = pages.select(
        F.col(id_col).alias("page"), F.col(url_col).alias("page_url"), host.alias("host"), text_of(pages[html_col]).alias("html"))
    templates = store(template_texts(known), "page-templates")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages_html, constant in batches:
            texts = []
            for html, template in zip(pages_html, constant, strict=True):
                blocks = main_blocks(read_page(html)[1])
                if template is not None and len(template):
                    drop = set(template.tolist())
                    blocks = [b for b in blocks if token_key(b) not in drop]
                texts.append(" ".join(blocks))
            yield pd.Series(texts, dtype=object)

    joined = known.join(templates, F.xxhash64("host") == F.col("template_host"), "left")
    return joined.select(F.col("page").alias(id_col), F.col("page_url").alias(url_col), extract("html", "template").alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(documents(spark, data_dir, "pages"))
