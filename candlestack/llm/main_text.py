"""Main text of web pages by deducing each site's template.

Tokens of a page are its elements, named by their path, and its stretches of
text between two tags, with digits masked. Over all pages of a host, tokens
with the same occurrence vector (as often on every page) form an equivalence
class. Classes of several tokens that stand once on most pages are the
template, and they nest as their paths do. Vectors are compared by a random
projection that can be summed, so no host's pages ever have to meet in one
task.

What the template leaves open are its slots. The innermost slot that holds
most of a host's own text is the article; text of the article that belongs to
the template itself, such as a reprint notice, is left out. Names of elements
decide only about parts of a page that do not hold most of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from candlestack.llm.tables import join_groups, read_table, stored
from candlestack.llm.words import portions

#: Tokens on fewer than this share of a host's pages are not looked at.
SUPPORT = 0.1
#: A class needs this many tokens to be part of the template.
CLASS_TOKENS = 2
#: Text is part of the template only on hosts with this many pages, and on this share of them.
NOTICE_PAGES = 5
NOTICE_SUPPORT = 0.8
#: Share of a host's own text that the article's slot must hold.
MOST_TEXT = 0.8
#: A slot with more than this share of its text in links is a list of links.
MOST_LINKS = 0.6
#: Elements nested deeper than this are not told apart; their text is kept with the element around them.
DEPTH = 64

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of an article.
FURNITURE = set("head nav footer aside button select menu dialog".split())
#: Elements that show where an article is.
LANDMARKS = set("article main h1".split())
#: Elements that hold a stretch of text and not a whole article.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table tbody tr td th figure figcaption".split())
#: Words in an element's class, id or role that suggest page furniture.
NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe widget".split()
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|math)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Text(NamedTuple):
    """A stretch of text: the path of elements around it, its block, and whether it is a link's."""

    path: str
    block: int
    link: bool
    text: str


def _step(name: str, rest: str) -> str:
    """An element's name with the words of its class, id and role; numbers are left out."""
    words = re.findall(r"[a-z]+", " ".join("".join(m[1:]) for m in ATTRIBUTE.findall(rest)).lower()) if "=" in rest else ()
    return ".".join([name, *dict.fromkeys(words)])


def parse(page: str) -> tuple[list[Text], list[str]]:
    """Texts of a page in order, and the path of every block element."""
    texts, elements = [], []
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()
    block, at, links = 0, 0, 0

    def text(stop: int) -> None:
        if stop > at:
            texts.append(Text(stack[-1][1] if stack else "", block, links > 0, html.unescape(page[at:stop])))

    for m in TOKEN.finditer(page):
        text(m.start())
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            texts.append(Text(stack[-1][1] if stack else "", block, links > 0, " "))
        elif name == "a":
            links = 0 if m["end"] else 1
        elif name and name not in INLINE:
            block += 1
            if m["end"]:
                links = 0
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif name not in VOID:
                while stack and (stack[-1][0] == "p" or stack[-1][0] == name in ("li", "tr", "td", "th", "dt", "dd", "option")):
                    opened[stack.pop()[0]] -= 1
                path = stack[-1][1] if stack else ""
                if len(stack) < DEPTH:
                    path = f"{path}/{_step(name, m['rest'])}"
                stack.append((name, path))
                opened[name] += 1
                elements.append(path)
    text(len(page))
    return texts, elements


class Template(NamedTuple):
    """A host's template: the article's slot, lists of links, elements to keep whatever their names, and its own text."""

    article: str = ""
    links: list[str] = []
    trusted: list[str] = []
    notices: list[int] = []


def _prefixes(path: str) -> list[str]:
    """The elements around and at a path, outermost first."""
    steps = path.split("/")
    return ["/".join(steps[:i]) for i in range(1, len(steps) + 1)]


def _suspect(path: str) -> bool:
    """Whether an element's name suggests furniture."""
    name, *words = path.rpartition("/")[2].split(".")
    return name == "form" or name not in ("html", "body", *LANDMARKS) and not NAMES.isdisjoint(words)


def is_furniture(path: str, trusted: Iterable[str] = ()) -> bool:
    """Whether the path leads through an element that articles do not contain."""
    in_article = False
    for element in _prefixes(path):
        name = element.rpartition("/")[2].partition(".")[0]
        if name in FURNITURE or name == "header" and not in_article or _suspect(element) and element not in trusted:
            return True
        in_article |= name in ("article", "main")
    return False


def _phrase(text: str) -> int:
    """Code of a stretch of text; numbers in it may differ. 0 for white space."""
    words = " ".join(text.split())
    return xxhash.xxh3_64_intdigest(re.sub(r"\d+", "0", words)) - (1 << 63) or 1 if words else 0


def page_tokens(page: str) -> dict[tuple[str, int], list[int]]:
    """A page's tokens, (path, 0) for elements and (path, code) for text: occurrences, length of own text, of it in links."""
    texts, elements = parse(page)
    tokens = {("", 0): [1, 0, 0]}
    for path in elements:
        tokens.setdefault((path, 0), [0, 0, 0])[0] += 1
    for t in texts:
        if phrase := _phrase(t.text):
            size = len(t.text.strip())
            token = tokens.setdefault((t.path, phrase), [0, 0, 0])
            token[0] += 1
            for total in (token, tokens[t.path, 0]):
                total[1] += size
                total[2] += size * t.link
    return tokens


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, host, html) to each host's tokens with their projected occurrence vector and counts."""
    names = ["host", "path", "phrase", "vector", "pages", "n", "size", "linked"]
    for batch in (part for whole in batches for part in portions(whole, 2)):
        total: dict[tuple[str, str, int], list[int]] = {}
        for row, host, page in zip(*(c.to_pylist() for c in batch.columns)):
            for (path, phrase), counts in page_tokens(page or "").items():
                sums = total.setdefault((host, path, phrase), [0] * 5)
                for i, value in enumerate((hash((row, counts[0])) % (1 << 31), 1, *counts)):
                    sums[i] += value
        if total:
            columns = [*zip(*total)], [*zip(*total.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns[0], *columns[1])], names=names)


def deduce(tokens: list[dict], host_pages: int) -> Template:
    """The template that a host's tokens show."""
    classes: dict[int, list[dict]] = {}
    for t in tokens:
        classes.setdefault(t["vector"], []).append(t)
    valid = [c for c in classes.values() if len(c) >= CLASS_TOKENS or host_pages == 1]
    template = [t for c in valid for t in c if t["n"] == t["pages"] and 2 * t["pages"] > host_pages]
    elements = [t for t in tokens if t["phrase"] == 0]

    def held(elements: list[dict]) -> dict[str, list[int]]:
        """Text and link text of each element with all that nests in it."""
        total: dict[str, list[int]] = {}
        for t in elements:
            for around in _prefixes(t["path"]):
                sums = total.setdefault(around, [0, 0])
                sums[0] += t["size"]
                sums[1] += t["linked"]
        return total

    # An element that holds most of the text is no furniture, unless the article shows elsewhere.
    everything = held([t for t in elements if not FURNITURE.intersection(step.partition(".")[0] for step in t["path"].split("/"))])
    landmarks = {around for t in elements if t["path"].rpartition("/")[2].partition(".")[0] in LANDMARKS for around in _prefixes(t["path"])}
    own = everything.get("", [0, 0])
    trusted = [
        p for p, (size, linked) in everything.items()
        if _suspect(p) and 2 * (size - linked) > own[0] - own[1] and (p in landmarks or not landmarks)
    ]
    inside = held([t for t in elements if not is_furniture(t["path"], trusted)])
    links = [p for p, (size, linked) in inside.items() if p and linked > MOST_LINKS * size]
    most = max((size for p, (size, _) in inside.items() if p not in links), default=0)
    titles = [p for p in inside if p.rpartition("/")[2].partition(".")[0] == "h1"]
    slots = [
        p for p in (t["path"] for t in template if t["phrase"] == 0)
        if p in inside and p not in links and inside[p][0] >= MOST_TEXT * most > 0
        and p.rpartition("/")[2].partition(".")[0] not in TEXT_BLOCKS and all(t.startswith(p + "/") for t in titles)
    ]
    article = max(slots, key=lambda p: (p.count("/"), p), default="")

    notices = [
        t for t in template
        if t["phrase"] and host_pages >= NOTICE_PAGES and t["pages"] >= NOTICE_SUPPORT * host_pages
        and (t["path"] + "/").startswith(article + "/") and not re.search(r"/h[1-6][^/]*$", t["path"])
    ]
    # On a host whose pages are copies of each other, the articles themselves repeat.
    if 2 * sum(t["size"] for t in notices) > inside.get(article, [0])[0]:
        notices = []
    return Template(article, links, trusted, [t["phrase"] for t in notices])


def _deduce(key: tuple, tokens: pa.Table) -> pa.Table:
    rows = tokens.to_pylist()
    found = deduce(rows, rows[0]["host_pages"])
    strings = pa.list_(pa.string())
    return pa.table({
        "host": [key[0].as_py()], "host_pages": [rows[0]["host_pages"]], "article": [found.article],
        "links": pa.array([found.links], strings), "trusted": pa.array([found.trusted], strings), "notices": pa.array([found.notices], pa.list_(pa.int64())),
    })


def templates(pages: DataFrame) -> DataFrame:
    """One template per host of ``pages`` (host, html)."""
    sums = ("vector", "pages", "n", "size", "linked")
    tokens = pages.select(F.xxhash64("html"), "host", "html").mapInArrow(_tokens, "host string, path string, phrase bigint, " + ", ".join(f"{c} bigint" for c in sums))
    tokens = tokens.groupBy("host", "path", "phrase").agg(*(F.sum(c).alias(c) for c in sums))
    hosts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    support = F.when(F.col("phrase") == 0, SUPPORT).otherwise(NOTICE_SUPPORT)
    common = tokens.join(hosts, "host").where(F.col("pages") >= support * F.col("host_pages"))
    return common.groupBy("host").applyInArrow(_deduce, "host string, host_pages bigint, article string, links array<string>, trusted array<string>, notices array<bigint>")


def article_text(page: str, template: Template = Template()) -> str:
    """Text in the article's slot, one line per block. A page without that slot is its own template."""
    texts, elements = parse(page)
    if not template.article or template.article not in elements:
        rows = [{"path": p, "phrase": c, "vector": n, "pages": 1, "n": n, "size": size, "linked": linked} for (p, c), (n, size, linked) in page_tokens(page).items()]
        template = deduce(rows, 1)._replace(notices=template.notices)
    skipped = tuple(p + "/" for p in template.links)
    notices = set(template.notices)
    keep: dict[str, bool] = {}
    blocks: dict[int, list[str]] = {}
    for t in texts:
        if t.path not in keep:
            path = t.path + "/"
            keep[t.path] = path.startswith(template.article + "/") and not path.startswith(skipped) and not is_furniture(t.path, template.trusted)
        if keep[t.path]:
            blocks.setdefault(t.block, []).append(t.text)
    if notices:
        blocks = {b: block for b, block in blocks.items() if 2 * sum(len(t) for t in block if _phrase(t) in notices) <= sum(map(len, block))}
    lines = (" ".join("".join(b).split()) for b in blocks.values())
    return "\n".join(line for line in lines if line)


@F.arrow_udf(StringType())
def _extract(pages: pa.Array, articles: pa.Array, links: pa.Array, trusted: pa.Array, notices: pa.Array) -> pa.Array:
    rows = zip(*(c.to_pylist() for c in (pages, articles, links, trusted, notices)))
    return pa.array([article_text(page or "", Template(*found)) for page, *found in rows], pa.string())


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the article's text in a column ``main_text``.

    Pages without a host in their URL share one template. A page that lacks
    its template's article is read by a template of its own. A null page has
    an empty text. Repeated rows are kept, and so are all other columns but
    an earlier ``main_text``.
    """
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    found = stored(templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))))
    found = found.select(*(F.col(c).alias(f"_{c}") for c in found.columns))
    rows = pages.select(host.alias("_host"), F.struct("*").alias("page"))
    joined = join_groups(rows, found, "_host", "_host_pages", max(1, pages.count()))
    others = [F.col("page")[c].alias(c) for c in pages.columns if c != "main_text"]
    return joined.select(*others, _extract(F.col("page")[html_col], "_article", "_links", "_trusted", "_notices").alias("main_text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = with_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    text = F.col("main_text")
    return found.select("page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))
