"""Main text of web pages, by wrappers inferred from pages of the same site.

A page is a string of tokens: tags with their class, and text.  Pages of one
host come from few templates, so their strings align.  Inference folds one
page after the other into a union-free regular expression: tokens that all
pages share stay, and where pages differ, what stands between becomes a text
slot, an optional group, or a repeated group of optional tokens.  The element
around the slot with most text that changes from page to page is the main
one.  The expression finds it in every page of the host.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.llm.components import stored
from centrum.sources.tables import table

SAMPLE = 12
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe|button)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?[a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hold others, whose end tags can be relied on.
HOLDERS = {"article", "aside", "body", "div", "footer", "form", "header", "main", "nav", "section", "table", "td", "ul", "ol"}
#: Elements inside a line; all others begin a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = {"nav", "footer", "aside", "form", "header"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
TEXT = "#"

Token = tuple[str, str]


def page_tokens(page: str) -> list[Token]:
    """(kind, text): kind is a tag name with its class, id and role, or ``#`` for text.  Scripts, styles and comments are left out."""
    out = []
    for m in TOKENS.finditer(page):
        if m[2]:
            names = " ".join("".join(n) for n in NAMED.findall(m[3])) if "=" in m[3] else ""
            out.append((m[2].lower() + ("." + names if names else ""), ""))
        elif m[0][0] != "<" or m[0] == "<":
            out.append((TEXT, m[0]))
    return out


def tag_name(kind: str) -> str:
    return kind.lstrip("/").partition(".")[0]


def beside_the_text(kind: str) -> bool:
    """Whether an element is a menu, advert or the like by its tag or names."""
    name, _, names = kind.partition(".")
    return name in ASIDE or name in HOLDERS and bool(ASIDE_NAMES.search(names))


def infer_wrapper(pages: list[list[Token]]) -> tuple[list[list[str]], int]:
    """A wrapper for pages of one site, and which of its parts opens the main element (-1 if none does).

    Even parts hold one tag that every page has once, in the same order; odd
    parts hold the tokens that occur between them.  An odd part stands for a
    repeated group of these tokens, each optional.
    """
    once = [{k for k, n in Counter(k for k, _ in page).items() if n == 1 and tag_name(k) in HOLDERS} for page in pages]
    fixed = [k for k, _ in pages[0] if k in set.intersection(*once)]
    for page in pages[1:]:  # drop tags that stand in another order
        place = {k: i for i, (k, _) in enumerate(page)}
        kept: list[str] = []
        for kind in fixed:
            if not kept or place[kind] > place[kept[-1]]:
                kept.append(kind)
        fixed = kept
    parts: list[list[str]] = [[]]
    for kind in fixed:
        parts += [[kind], []]
    amount, seen = Counter(), [Counter() for _ in parts]
    for page in pages:
        at = 0
        for kind, text in page:
            if at + 1 < len(parts) and kind == parts[at + 1][0]:
                at += 2
            elif kind not in parts[at]:
                parts[at].append(kind)
            if kind == TEXT:
                seen[at][text] += 1
    open_: list[int] = []
    main, most = -1, 0
    for at, part in enumerate(parts):
        if at % 2:
            kind = part[0]
            if not kind.startswith("/"):
                open_.append(at)
            elif any(parts[i][0].partition(".")[0] == kind[1:] for i in open_):
                while parts[open_.pop()][0].partition(".")[0] != kind[1:]:
                    pass
        elif open_ and not any(beside_the_text(parts[i][0]) for i in open_):
            # text that stands on every page is part of the template
            amount[open_[-1]] += sum(len(t) * n for t, n in seen[at].items() if n < len(pages) or len(pages) == 1)
            if amount[open_[-1]] > most:
                main, most = open_[-1], amount[open_[-1]]
    return parts, main


class Wrapper:
    """A wrapper as a regular expression over tokens, one character for each kind."""

    def __init__(self, parts: list[list[str]], main: int) -> None:
        kinds = sorted({k for part in parts for k in part})
        self.letters = {k: chr(0x4E00 + i) for i, k in enumerate(kinds)}
        coded = ["".join(self.letters[k] for k in part) for part in parts]
        # a repeated group of optional tokens, (a?b?c?)*, is the same as any run of them
        groups = [c if i % 2 else f"[{c}]*" if c else "" for i, c in enumerate(coded)]
        if main >= 0:
            groups[main] = "(" + groups[main]
            close = "/" + tag_name(parts[main][0])
            end = next((i for i in range(main + 2, len(parts), 2) if parts[i][0] == close), len(parts) - 1)
            groups[end] += ")"
        self.pattern, self.main = re.compile("".join(groups)), main

    def main_tokens(self, tokens: list[Token]) -> list[Token]:
        """The tokens of the main element; all tokens if the page does not fit."""
        found = self.main >= 0 and self.pattern.fullmatch("".join(self.letters.get(k, "?") for k, _ in tokens))
        return tokens[found.start(1) : found.end(1)] if found else main_element(tokens)


def main_element(tokens: list[Token]) -> list[Token]:
    """Without a wrapper that fits: the article or main element if there is one, else the whole page."""
    for name in ("article", "main"):
        at = [i for i, (k, _) in enumerate(tokens) if tag_name(k) == name]
        if at:
            return tokens[at[0] : at[-1] + 1]
    return tokens


def block_text(tokens: list[Token]) -> str:
    """The text outside menus, adverts and the like: blocks joined by an empty line, white space in them made one space."""
    blocks, line = [], []
    skipped: list[str] = []  # open elements from the first one to skip on

    def end() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            blocks.append(text)
        line.clear()

    for i, (kind, text) in enumerate(tokens):
        name = tag_name(kind)
        if kind == TEXT:
            if not skipped:
                line.append(text)
            continue
        if name in HOLDERS:
            if kind.startswith("/"):
                if name in skipped:
                    while skipped.pop() != name:
                        pass
            elif skipped or i and beside_the_text(kind) and not (name == "header" and tag_name(tokens[0][0]) == "article"):
                skipped.append(name)
        if name == "br":
            line.append(" ")
        elif name not in INLINE:
            end()
    end()
    return "\n\n".join(blocks)


def extract_pages(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Each host's wrapper is inferred from up to ``sample`` pages, chosen by a
    hash; a page that does not fit it falls back to its article or main
    element.  Null or empty html gives an empty text.  Pages without a
    host in their url share one wrapper.  Ids may repeat; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html")).withColumn("host", host)
    order = Window.partitionBy("host").orderBy(F.xxhash64("url", "page_id"), "page_id")
    some = rows.where("html > ''").select("host", "url", "page_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)
    some = some.groupBy("host").agg(F.collect_list("page_id").alias("ids"))

    def infer(f: pd.DataFrame) -> pd.DataFrame:
        found = infer_wrapper([page_tokens(x) for x in f["html"]])
        return pd.DataFrame({"host": f["host"][:1], "wrapper": [json.dumps(found)]})

    some = stored(pages.sparkSession, some, "sampled-pages")
    sampled = rows.join(some, "host").where(F.array_contains("ids", F.col("page_id"))).select("host", "html")
    wrappers = stored(pages.sparkSession, sampled.groupBy("host").applyInPandas(infer, "host string, wrapper string"), "wrappers")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, Wrapper] = {}
        for f in frames:
            texts = []
            for page, wrapper in zip(f["html"], f["wrapper"], strict=True):
                if not page or not wrapper:
                    texts.append("")
                    continue
                if wrapper not in known:
                    known[wrapper] = Wrapper(*json.loads(wrapper))
                texts.append(block_text(known[wrapper].main_tokens(page_tokens(page))))
            f["text"], f["n_chars"] = texts, [*map(len, texts)]
            yield f[["page_id", "url", "text", "n_chars"]]

    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, data_dir, "pages"))
