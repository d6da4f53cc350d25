"""Main text of web pages: boilerplate goes by its element, or because a site repeats it.

Every page is read into its text blocks.  Each block knows the hashes of the
elements around it that may be template: containers such as lists, tables and
sections by their content, and elements with a telling class or id by that
name, whatever they hold.  Spark counts on how many different articles of a
host each occurs, near copies of an article counted once.  What recurs on a
large enough share of them is template and its blocks go.  Paragraphs and
headings of an article never count by themselves, so a sentence that many
articles share stays.  Where a host has too few articles for counting, elements
go whose classes all name boilerplate and that hold less than half of the page.

What an element holds decides where its kind does not: a form around the article
or around most paragraphs is a wrapper, and an article element with little of
the page's text is a teaser.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicorp.llm.groups import connected_components
from lexicorp.llm.simhash import fingerprint_links, fingerprint_of
from lexicorp.session import ensure_checkpoint_dir
from lexicorp.sources.tables import read_table

#: Different articles of a host on which an element must recur to be template.
TEMPLATE_ARTICLES = 3
#: Kinds of elements, kept in the two low bits of their hashes.
OUTSIDE, INSIDE, NAMED, PLAIN = 0, 1, 2, 3
#: Share of a host's different articles on which each kind must recur besides: around the article, in it, or named as boilerplate.
TEMPLATE_SHARES = {OUTSIDE: 0.5, INSIDE: 0.9, NAMED: 0.1}

#: Least share of a page's text that its article and main elements hold; with less, the whole page counts.
MAIN_SHARE = 0.2

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
BOILERPLATE = set(
    "aside button dialog footer head header iframe menu nav noscript object script select style svg template "
    "textarea".split()
)
CONTAINERS = set("div dl details fieldset figure ol section table ul".split())
MAIN = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that count like containers outside an article.
LINES = HEADINGS | {"p"}
#: Classes, ids and roles that boilerplate often has.
MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Those of them that mean nothing else, for hosts with too few articles.
PLAIN_MARKS = MARKS - set("menu notice notices promo promotion related search share social".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
BLOCKS = "array<struct<text: string, around: array<bigint>>>"


@dataclass
class _Element:
    tag: str
    dropped: bool
    main: bool
    first: int
    name: str = ""
    plain: bool = False
    form: int = 0
    parts: list[str] = field(default_factory=list)


@dataclass
class _Block:
    text: str
    main: bool
    paragraph: bool
    forms: list[int]
    around: list[int] = field(default_factory=list)


def _words(attributes: str) -> set[str]:
    """The whole classes, ids and roles of an element."""
    found = NAMES.findall(attributes) if "=" in attributes else ()
    return {word for value in found for word in "".join(value).lower().split()}


def _hash(text: str, kind: int) -> int:
    return ((xxhash.xxh64_intdigest(text) - (1 << 63)) & ~3) | kind


#: Stands for every element of plain boilerplate classes.
PLAIN_ELEMENT = _hash("", PLAIN)


def _size(blocks: list[_Block]) -> int:
    return sum(len(b.text) for b in blocks)


def _outside_forms(blocks: list[_Block], wrappers: set[int]) -> list[_Block]:
    """The blocks without those in forms; ``wrappers``, and a form that holds most paragraphs, stay."""
    forms = {f for b in blocks for f in b.forms}
    if not forms:
        return blocks
    paragraphs = [b for b in blocks if b.paragraph]
    most = {f for f in forms if 2 * _size([b for b in paragraphs if f in b.forms]) > _size(paragraphs)}
    return [b for b in blocks if (wrappers | most).issuperset(b.forms)]


def text_blocks(html: str | None) -> list[tuple[str, list[int]]]:
    """The blocks of a page in order, each with the hashes of what may be template around it.

    A line ends with a newline.  It is one block, or several if a part of it
    is in an inline element that may be template.

    Text counts if it is inside an article or main element, or anywhere in a
    page without either or with little text in them, and not inside boilerplate.
    Headings and paragraphs of an article's own header count.  Elements left open end
    with the element around them, and a paragraph or list item at the next.
    """
    html = html or ""
    blocks: list[_Block] = []
    plain: list[tuple[int, int]] = []  # where elements of plain boilerplate classes begin and end
    stack, pending, in_line, forms = [_Element("", False, False, 0)], [], False, 0
    wrappers: set[int] = set()  # forms around an article

    def add(text: str) -> None:
        own = [e.form for e in stack if e.form]
        blocks.append(_Block(text, stack[-1].main, any(e.tag in LINES for e in stack), own))

    def flush(ends_line: bool = True) -> None:
        nonlocal in_line
        text = "".join(pending)
        pending.clear()
        text = " ".join(text.split()) if ends_line and not in_line else re.sub(r"\s+", " ", text)
        if text:
            add(text if in_line or not ends_line else text + "\n")
            stack[-1].parts.append(text)
        if in_line and ends_line:
            add("\n")
        in_line = not ends_line and (in_line or bool(text))

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].name and stack[-1].tag in INLINE:
                flush(ends_line=False)
            element = stack.pop()
            inner = f"<{element.tag}>" + "\n".join(element.parts)
            found = []
            if element.tag in CONTAINERS or (element.tag in LINES and not element.main):
                found.append(_hash(inner, INSIDE if element.main else OUTSIDE))
            if element.name:
                found.append(_hash(element.name, NAMED))
            if found and not element.dropped:
                for block in blocks[element.first :]:
                    block.around.extend(found)
            if element.plain and not element.dropped:
                plain.append((element.first, len(blocks)))
            stack[-1].parts.append(inner)

    def open_at(tags: set[str], stop: set[str]) -> int:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                return depth
            if stack[depth].tag in stop:
                break
        return 0

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at and not stack[-1].dropped:
            pending.append(unescape(html[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pending.append(" ")
        if tag not in INLINE and tag != "br":
            flush()
        if token["end"]:
            if depth := open_at({tag}, MAIN if tag in INLINE or tag == "p" else set()):
                close(depth)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE and (depth := open_at({"p"}, CONTAINERS | MAIN | BOILERPLATE)):
            close(depth)
        if tag in ("li", "dt", "dd", "tr", "td", "th") and (depth := open_at({tag}, CONTAINERS | MAIN)):
            close(depth)
        above = stack[-1]
        title = tag in LINES and above.tag == "header" and above.main
        dropped = (above.dropped and not title) or tag in BOILERPLATE
        words = set() if dropped or tag in ("html", "body") else _words(token["attributes"])
        marks = words & MARKS
        if tag in MAIN and not above.main:
            marks = set()
            for element in stack:  # what holds the article is no boilerplate by its name
                element.name, element.plain = "", False
                wrappers.add(element.form)
        name = " ".join([tag, *sorted(marks)]) if marks else ""
        if name and tag in INLINE:
            flush(ends_line=False)
        stack.append(_Element(tag, dropped, above.main or tag in MAIN, len(blocks), name, bool(name) and words <= PLAIN_MARKS))
        if tag == "form":
            forms += 1
            stack[-1].form = forms
    if not stack[-1].dropped:
        pending.append(unescape(html[at:]))
    flush()
    close(1)
    for first, end in plain:
        if 2 * _size(blocks[first:end]) < _size(blocks):
            for block in blocks[first:end]:
                block.around.append(PLAIN_ELEMENT)
    blocks = _outside_forms(blocks, wrappers)
    main = [b for b in blocks if b.main]
    if _size(main) >= MAIN_SHARE * _size(blocks):
        blocks = main or blocks
    return [(b.text, b.around) for b in blocks]


def page_blocks(html: Column) -> Column:
    """The text blocks of each page; none for a null or empty one."""

    @F.pandas_udf(BLOCKS)
    def read(pages: pd.Series) -> pd.Series:
        return pd.Series([[{"text": t, "around": a} for t, a in text_blocks(page)] for page in pages], dtype=object)

    return read(html)


def page_outlines(html: Column) -> Column:
    """The fingerprint of each page's text, and the hashes of what may be template on it."""

    @F.pandas_udf("fingerprint bigint, containers array<bigint>")
    def outline(pages: pd.Series) -> pd.DataFrame:
        found = [text_blocks(page) for page in pages]
        return pd.DataFrame(
            {
                "fingerprint": pd.Series([fingerprint_of("".join(t for t, _ in blocks)) for blocks in found], dtype="int64"),
                "containers": pd.Series([list({a for _, around in blocks for a in around}) for blocks in found], dtype=object),
            }
        )

    return outline(html)


def host_of(url: Column) -> Column:
    """The host of an address in lower case, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _host_sizes(seen: DataFrame, article: str) -> DataFrame:
    """``host, articles``: the number of different articles of each host."""
    return seen.select("host", article).distinct().groupBy("host").agg(F.count("*").alias("articles"))


def _recurring(seen: DataFrame, article: str, least: int, shares: dict[int, float]) -> DataFrame:
    """``host, container`` of what recurs on ``least`` different articles of a host and on its kind's share of them."""
    share = F.element_at(
        F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("container").bitwiseAND(F.lit(3)).cast("int")
    )
    return (
        seen.select("host", article, F.explode("containers").alias("container"))
        .distinct()
        .groupBy("host", "container")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
        .join(_host_sizes(seen, article), "host")
        .where(F.col("n") >= share * F.col("articles"))
        .select("host", "container")
    )


def _joined(blocks: Column | str) -> Column:
    """The text of blocks, one line each, without the gaps that dropped parts leave."""
    text = F.array_join(F.transform(blocks, lambda b: b["text"]), "")
    return F.trim(F.regexp_replace(F.regexp_replace(text, " {2,}", " "), " ?\n[ \n]*", "\n"), F.lit(" \n"))


def main_texts(pages: DataFrame, template_articles: int = TEMPLATE_ARTICLES) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    A null or empty page has an empty text.  Copies and near copies of one
    article count once when containers are counted, so copied pages keep their
    text.  Pages without a host share the empty one.  Repeated rows each get a row.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    seen = (
        pages.select("page_id", host_of(F.col("url")).alias("host"), page_outlines(F.col("html")).alias("outline"))
        .select("page_id", "host", "outline.*")
        .checkpoint()
    )
    # Only hosts where something recurs need their near copies found.
    often = _recurring(seen, "fingerprint", template_articles, dict.fromkeys(TEMPLATE_SHARES, 0.0))
    concerned = seen.join(often.select("host").distinct(), "host", "left_semi").checkpoint()
    prints = concerned.select("fingerprint", F.col("fingerprint").alias("rep")).distinct()
    near = connected_components(fingerprint_links(prints))
    grouped = concerned.join(near, concerned["fingerprint"] == near["node"], "left").withColumn(
        "article", F.coalesce("component", "fingerprint")
    )
    template = _recurring(grouped, "article", template_articles, TEMPLATE_SHARES)
    few = _host_sizes(seen, "fingerprint").where(F.col("articles") < template_articles)
    plain = seen.where(F.array_contains("containers", PLAIN_ELEMENT)).join(few, "host", "left_semi")
    dropped = (
        concerned.select("page_id", "host", F.explode("containers").alias("container"))
        .join(template, ["host", "container"])
        .select("page_id", "container")
        .union(plain.select("page_id", F.lit(PLAIN_ELEMENT)))
        .groupBy("page_id")
        .agg(F.collect_set("container").alias("dropped"))
    )
    kept = F.filter("blocks", lambda b: F.coalesce(~F.arrays_overlap(b["around"], "dropped"), F.lit(True)))
    return (
        pages.select("page_id", "url", page_blocks(pages["html"]).alias("blocks"))
        .join(dropped, "page_id", "left")
        .select("page_id", "url", _joined(kept).alias("text"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_texts(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
