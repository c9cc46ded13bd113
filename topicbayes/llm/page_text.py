"""Main text of web pages, without the templates of their sites.

Sites repeat the same elements on page after page. Every container element of a
page is hashed with all that it holds; Spark counts the hashes for each host, and
elements that stand on a good share of a host's different pages are deleted. What a
template fills anew on every page, such as menus, adverts or reader comments, is told
by its tag, role or class. Paragraphs and headings are never deleted for recurring:
articles quote, and carry licence lines. Nor is anything in an article, such as a list
of ingredients that many recipes share, nor an article inside a recurring element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.packing import slices
from topicbayes.llm.storage import stored
from topicbayes.sources.tables import spread

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary
table tbody td tfoot th thead title tr ul""".split())
# Elements whose subtrees can be part of a template.
CONTAINERS = frozenset("aside center div dl fieldset figure footer form header nav ol section table ul".split())
ARTICLES = frozenset(("article", "main"))
# Elements whose class says nothing about being noise.
UNMARKED = frozenset(("html", "body", "h1", "h2", "h3", "h4", "h5", "h6"))

# Elements, roles, and words of classes or ids that mark what is not the article.
NOISE_TAGS = frozenset("""aside audio button canvas dialog footer form head header iframe menu nav noscript
object script select style svg template textarea title video""".split())
NOISE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
NOISE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup
promo share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Those that articles use for other things too, and words that say nothing of their own:
# a name made of such words alone marks noise inside an article, others do not.
AMBIGUOUS_WORDS = frozenset("banner cookie cookies footer header menu notice notices share sharing social".split())
FILLING_WORDS = frozenset("""area bar block box buttons container content group inner item items js links list
outer panel section signup slot top unit wrap wrapper""".split())

# A new element of the first kind ends an open one of the second, up to the given limits.
_ROWS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
         "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
         "option": (("option",), ("select",))}


# Comments, tags (a quoted ">" does not end one) and other markup; what the page's
# end cuts off is markup too.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)[^>]*+(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
# Elements whose content is text up to their own end tag.
_RAW = {t: re.compile(rf"</{t}(?=[\s/>]|\Z)", re.I) for t in ("script", "style", "textarea", "title")}


class _Open:
    """An element whose end has not come yet."""

    __slots__ = ("tag", "noise", "article", "first", "digest")

    def __init__(self, tag: str, noise: bool, article: int, first: int):
        # article: how many articles the element is in, itself included
        self.tag, self.noise, self.article, self.first = tag, noise, article, first
        self.digest = xxhash.xxh3_64(tag)


class PageReader:
    """Collects a page's text blocks and the hashes of its container elements;
    blocks under an element whose hash is in ``templates`` are dropped, except those of
    articles that begin inside it."""

    def __init__(self, templates: frozenset[int] = frozenset()):
        self._templates, self.subtrees = templates, set()
        self._blocks: list[tuple[str, int]] = []
        self._text: list[str] = []
        self._open = [_Open("", False, 0, 0)]
        self._articles = False

    def read(self, html: str | None) -> PageReader:
        html, at = html or "", 0
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self._data(html[at:found.start()])
            at = found.end()
            if tag := found["tag"] or found["tag2"]:
                tag = tag.lower()
                if found["end"] or found["end2"]:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, found["attrs"] or "")
                    if tag in _RAW:
                        end = _RAW[tag].search(html, at)
                        at = end.start() if end else len(html)
        self._data(html[at:])
        while len(self._open) > 1:
            self._end()
        self._flush()
        return self

    def text(self) -> str:
        """Blocks in page order: those of articles, if the page has any."""
        return "\n".join(text for text, article in self._blocks if article or not self._articles)

    def _start_tag(self, tag: str, attrs: str) -> None:
        if tag in BLOCKS:
            self._flush()
            self._close_open(("p",), ("button", "table", "td", "article", "section", "div"))
        if tag in _ROWS:
            self._close_open(*_ROWS[tag])
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            return
        outer = self._open[-1]
        article = tag in ARTICLES
        noise = tag in NOISE_TAGS or attrs != "" and tag not in UNMARKED and _marked(attrs, outer.article > 0)
        if article and not noise:
            self._articles = True
        # An article stands on its own, even inside an unclosed menu or advert.
        inside = noise if article and not outer.article else outer.noise or noise
        self._open.append(_Open(tag, inside, outer.article + article, len(self._blocks)))

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._flush()
        if any(e.tag == tag for e in self._open):
            while self._open[-1].tag != tag:
                self._end()
            self._end()

    def _data(self, data: str) -> None:
        self._open[-1].digest.update(data.encode("utf-8", "surrogatepass"))
        if not self._open[-1].noise:
            self._text.append(unescape(data))

    def _close_open(self, tags: tuple[str, ...], limits: tuple[str, ...]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in tags:
                while len(self._open) > i:
                    self._end()
                return
            if self._open[i].tag in limits:
                return

    def _end(self) -> None:
        if self._open[-1].tag in BLOCKS:
            self._flush()
        element = self._open.pop()
        digest = element.digest.intdigest() - 2**63
        self._open[-1].digest.update(element.digest.digest())
        if element.tag in CONTAINERS:
            self.subtrees.add(digest)
            if digest in self._templates and not element.article:
                self._flush()
                self._blocks[element.first:] = [b for b in self._blocks[element.first:] if b[1]]

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self._blocks.append((text, self._open[-1].article))


def _marked(attrs: str, in_article: bool) -> bool:
    """Whether a role, class or id says that an element is not the article. Inside an
    article an ambiguous word needs more: "share-bar" is noise, "market-share" is not."""
    for name, *values in _ATTRIBUTE.findall(attrs):
        value = unescape("".join(values)).lower()
        if name.lower() == "role":
            if value in NOISE_ROLES:
                return True
            continue
        for part in value.split():
            words = set(re.split(r"[^a-z0-9]+", part))
            clear = NOISE_WORDS - AMBIGUOUS_WORDS if in_article else NOISE_WORDS
            whole = all(w in NOISE_WORDS or w in FILLING_WORDS or not w or w.isdigit() for w in words)
            if words & clear or whole and words & NOISE_WORDS:
                return True
    return False


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1, key: str = "page_id",
                      url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` for every page; an element counts as a template if
    at least ``min_pages`` pages of its host have it, and ``min_share`` of them all.

    A null or empty page has the text "". Pages without a host (null or relative
    url) keep their recurring elements. Pages of a host with the same text count as
    one, whether a row is repeated or a page is served at several urls.
    """
    rows = spread(pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                               F.col(html).cast("string").alias("html")), "key")
    rows = rows.select("key", "url", F.xxhash64("url", "html").alias("page"),
                       F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"),
                       "html")
    found = rows.where("host <> ''").mapInArrow(_subtrees, "page long, host string, content long, subtrees array<long>")
    found = stored(found, "subtrees")
    hosts = found.groupBy("host").agg(F.count_distinct("content").alias("pages"))
    found = found.select("page", "host", "content", F.explode("subtrees").alias("subtree"))
    templates = (found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("n")).where(F.col("n") >= min_pages)
                 .join(hosts, "host").where(F.col("n") >= min_share * F.col("pages")).select("host", "subtree"))
    deleted = (found.join(templates, ["host", "subtree"]).groupBy("page")
               .agg(F.collect_set("subtree").alias("templates")))
    return (rows.drop("host").join(stored(deleted, "templates"), "page", "left")
            .select("key", "url", "html", "templates").mapInArrow(_texts, "key long, url string, text string"))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for few in slices(batch):
            read = [PageReader().read(html) for html in few.column("html").to_pylist()]
            contents = [xxhash.xxh3_64_intdigest(r.text().encode("utf-8", "surrogatepass")) - 2**63 for r in read]
            yield pa.RecordBatch.from_arrays(
                [few.column("page"), few.column("host"), pa.array(contents, pa.int64()),
                 pa.array([list(r.subtrees) for r in read], pa.list_(pa.int64()))],
                names=["page", "host", "content", "subtrees"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for few in slices(batch):
            texts = [PageReader(frozenset(templates or ())).read(html).text()
                     for html, templates in zip(few.column("html").to_pylist(), few.column("templates").to_pylist())]
            yield pa.RecordBatch.from_arrays([few.column("key"), few.column("url"), pa.array(texts, pa.string())],
                                              names=["key", "url", "text"])
