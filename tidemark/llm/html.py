"""Main text of web pages without their site's template.

Menus, notices and boxes are the same on many pages of a site, while articles
differ. Every element that holds others is hashed with all it contains, and
the hashes are counted for each host. A subtree found on a SHARE of its host's
pages, and on LEAST_PAGES at least, is deleted wherever it occurs there. What a
few articles of a large site quote stays. Pages with the same text count as one, so that copies of an article don't look like a template, and
headings and paragraphs are never deleted for recurring.

What changes from page to page but is no article text either (adverts, forms,
reader comments) is known by element names, roles and classes. Sites also give
such names to what surrounds an article, so an element isn't skipped if it
holds the article or most of the page's text. If a page marks an article or
main part that holds most of the text left, only such parts count, with the
headings and lead before them. Marks on less, such as teasers, decide nothing.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.tables import table_path

#: A subtree on this part of its host's pages, and on so many at least, is the
#: site's template. Below COMMON it may also be a story with several addresses.
SHARE, LEAST_PAGES, COMMON = 0.1, 3, 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>|<[!?][^>]*>",
    re.S,
)
_NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I | re.S)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title iframe noscript xmp".split())
_NO_TEXT = frozenset("head button select menu template svg object audio video canvas".split())
_BESIDE = frozenset("nav footer aside dialog".split())
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre caption figcaption summary".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROOTS = frozenset("html body main article".split())
_ENDS_BEFORE = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
_COMMENTS = re.compile(r"comments?(?:[-_]?(?:area|body|content|form|list|section|text|thread|wrapper))?|comment[-_]\d+|disqus(?:_thread)?|respond", re.I)
_CLASSES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|ad[-_](?:banner|box|container|slot|unit|wrapper)|banner|cookies?|consent|cookie[-_](?:banner|bar|consent|notice)|"
    r"notice|sidebar|menu|nav|navbar|navigation|breadcrumbs?|share|sharing|(?:share|social)[-_](?:bar|buttons|icons|links)|social|related|"
    r"related[-_](?:articles|links|posts)|newsletter|newsletter[-_](?:box|form|signup)|subscribe|popup|modal|masthead|footer|widget",
    re.I,
)
#: What an element's own tag says of its text: none for an article at all,
#: none unless the article is in it, or none unless most of the text is.
NEVER, BESIDE, NAMED = 1, 2, 3


def _unwanted(tag: str, attributes: str, in_main: bool) -> int:
    """NEVER, BESIDE or NAMED, or 0 for an element like any other."""
    if tag in _NO_TEXT:
        return NEVER
    if tag in _BESIDE or tag == "header" and not in_main:
        return BESIDE
    if tag in _ROOTS:
        return 0
    found = NAMED if tag == "form" else 0
    for kind, *value in _NAMED.findall(attributes) if attributes else ():
        names = "".join(value).split()
        if any(n.lower() in _ROLES for n in names) if kind.lower() == "role" else any(_COMMENTS.fullmatch(n) for n in names):
            return BESIDE
        if kind.lower() != "role" and any(_CLASSES.fullmatch(n) for n in names):
            found = NAMED
    return found


_PAGE = "", -1, 0, 0, False


class Page:
    """One pass over a page: its text blocks and its subtrees.

    ``blocks`` has the pieces of text, the enclosing subtree, the rank of the
    part around it (2 in an article, 1 in the main part) and whether it is a
    heading. A piece has its text, its part and whether it is in a link.
    ``parts`` has parent, kind and rank of elements that may have to be
    skipped, and of articles and main parts (kind 0); the first is the page. ``subtrees`` has start, end and parent for
    each element that holds others.
    """

    def __init__(self, html: str):
        self.html, self.blocks, self.subtrees, self.parts = html, [], [], [(0, 0, 0)]
        self._stack: list[tuple[str, int, int, int, bool]] = []  # tag, subtree or -1, part or -1 (never text), rank, in a link
        self._text: list[tuple[str, int, bool]] = []
        at = 0
        while found := _TOKEN.search(html, at):
            self._add(html[at : found.start()])
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if not tag:
                continue
            if found[1] or found[4]:
                self._close(tag, found.start(), at)
                continue
            if tag in _RAW:
                end = re.compile(rf"</{tag}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            self._open(tag, found[3] or found[6] or "", found.start())
        self._add(html[at:])
        self._flush()
        for _, subtree, *_ in self._stack:
            if subtree >= 0:
                self.subtrees[subtree][1] = len(html)

    def _add(self, text: str) -> None:
        _, _, part, _, linked = self._stack[-1] if self._stack else _PAGE
        if text and part >= 0:
            self._text.append((text, part, linked))

    def _flush(self) -> None:
        if any(not text.isspace() for text, _, _ in self._text):
            inside = next((s for _, s, *_ in reversed(self._stack) if s >= 0), -1)
            heading = any(tag in _HEADINGS for tag, *_ in self._stack)
            self.blocks.append((self._text, inside, self._stack[-1][3] if self._stack else 0, heading))
        self._text = []

    def _part(self, tag: str, attributes: str, around: int, rank: int) -> int:
        """The part that an element's text belongs to, a new one if need be."""
        kind = _unwanted(tag, attributes, rank > 0) if around >= 0 else NEVER
        if kind == NEVER:
            return -1
        own_rank = {"article": 2, "main": 1}.get(tag, 0)
        if not kind and not own_rank:
            return around
        self.parts.append((around, kind, own_rank))
        return len(self.parts) - 1

    def _pop(self, depth: int, end: int) -> None:
        self._flush()
        for _, subtree, *_ in self._stack[depth:]:
            if subtree >= 0:
                self.subtrees[subtree][1] = end
        del self._stack[depth:]

    def _open(self, tag: str, attributes: str, start: int) -> None:
        if tag in _EMPTY:
            if tag not in _INLINE:
                self._add(" ") if tag == "br" else self._flush()
            return
        _, _, around, rank, linked = self._stack[-1] if self._stack else _PAGE
        if tag in _INLINE:
            part = self._part(tag, attributes, around, rank)
            if part != around or tag == "a":  # others make no difference to their text
                self._stack.append((tag, -1, part, rank, linked or tag == "a"))
            return
        for depth in range(len(self._stack) - 1, -1, -1):  # elements that end where this one begins
            name = self._stack[depth][0]
            if name == "p" or name in _ENDS_BEFORE.get(tag, "").split():
                self._pop(depth, start)
            elif name not in _INLINE:
                break
        self._flush()
        _, _, around, rank, linked = self._stack[-1] if self._stack else _PAGE
        subtree = -1
        if tag not in _TEXT_BLOCKS and tag not in _ROOTS and around >= 0:
            subtree = len(self.subtrees)
            self.subtrees.append([start, start, next((s for _, s, *_ in reversed(self._stack) if s >= 0), -1)])
        part = self._part(tag, attributes, around, rank)
        self._stack.append((tag, subtree, part, 2 if tag == "article" else max(rank, int(tag == "main")), linked))

    def _close(self, tag: str, start: int, end: int) -> None:
        for depth in range(len(self._stack) - 1, -1, -1):
            name = self._stack[depth][0]
            if name == tag:
                if tag in _INLINE:
                    del self._stack[depth:]
                else:
                    self._pop(depth, end)
                return
            if tag in _INLINE and name not in _INLINE:
                return

    def hashes(self) -> list[int]:
        """A hash of each subtree with everything in it, white space apart."""
        import xxhash

        digest = xxhash.xxh3_64_intdigest
        return [digest(" ".join(self.html[a:b].split())) - 2**63 for a, b, _ in self.subtrees]

    def _skipped(self, blocks: list) -> tuple[list[bool], int]:
        """For each part whether its text is left out, and the highest rank of
        a part with most of the text that is left (0 if there is none). Sizes are those of text
        outside of links, as menus can be longer than an article."""
        own = [0] * len(self.parts)
        for pieces, *_ in blocks:
            for text, part, linked in pieces:
                own[part] += 0 if linked else len(text.strip())

        def sizes(skipped):
            size = [0 if gone else n for n, gone in zip(own, skipped)]
            for part in range(len(size) - 1, 0, -1):
                size[self.parts[part][0]] += size[part]
            return size

        def spread(skipped):
            for part in range(1, len(skipped)):
                skipped[part] |= skipped[self.parts[part][0]]
            return skipped

        size, holds = sizes([False] * len(own)), [False] * len(own)
        for part in range(len(own) - 1, 0, -1):
            parent, kind, _ = self.parts[part]
            holds[parent] |= holds[part] or not kind and 2 * size[part] > size[0]
        skipped = spread([kind == BESIDE and not held for (_, kind, _), held in zip(self.parts, holds)])
        size = sizes(skipped)
        named = [kind == NAMED and not held and 2 * n <= size[0] for (_, kind, _), held, n in zip(self.parts, holds, size)]
        skipped = spread([a or b for a, b in zip(skipped, named)])
        size = sizes(skipped)
        return skipped, max((rank for (_, _, rank), gone, n in zip(self.parts, skipped, size) if not gone and 2 * n > size[0]), default=0)

    def _own_text(self) -> list[int]:
        """How much of the page's text outside links each subtree holds, apart
        from what names mark as no part of the article; all of it comes last."""
        size, (skipped, _) = [0] * (len(self.subtrees) + 1), self._skipped(self.blocks)
        for pieces, subtree, *_ in self.blocks:
            size[subtree] += sum(len(text.strip()) for text, part, linked in pieces if not linked and not skipped[part])
        for n in range(len(self.subtrees) - 1, -1, -1):
            size[self.subtrees[n][2]] += size[n]
        return size

    def text(self, template: frozenset[int] | set[int] = frozenset(), shared: frozenset[int] | set[int] = frozenset()) -> str:
        """The article's blocks outside of subtrees whose hash is given. One in
        ``shared`` stays, with all in it, if it holds most of the page's text."""
        gone: list[bool] = []
        if template or shared:
            size, held = self._own_text() if shared else [], []
            for n, ((_, _, parent), found) in enumerate(zip(self.subtrees, self.hashes())):
                held.append(parent >= 0 and held[parent] or found in shared and 2 * size[n] > size[-1])
                gone.append(parent >= 0 and gone[parent] or found in template or found in shared and not held[n])
        left = [block for block in self.blocks if not (gone and block[1] >= 0 and gone[block[1]])]
        skipped, least = self._skipped(left)
        blocks = []
        for pieces, _, rank, heading in left:
            text = " ".join(unescape("".join(t for t, part, _ in pieces if not skipped[part])).split())
            if text:
                blocks.append((text, rank, heading))
        first = next((n for n, (_, rank, _) in enumerate(blocks) if rank >= least), 0)
        lead = next((n for n, (_, rank, heading) in enumerate(blocks[:first]) if rank or heading), first)
        return "\n\n".join(text for n, (text, rank, _) in enumerate(blocks) if rank >= least or lead <= n < first)


def template_subtrees(pages: DataFrame, share: float = SHARE) -> DataFrame:
    """For each page (``key``) the hashes of its subtrees that recur on a
    ``share`` of the pages of its ``host``: those on at least COMMON of them in
    ``template``, the others in ``shared``. ``pages`` has ``key``, ``host`` and
    ``html``. A null subtree stands for the page itself, so that one grouping
    counts both."""

    def list_subtrees(batches):
        import xxhash

        for batch in batches:
            contents, subtrees = [], []
            for html in batch.column(2).to_pylist():
                page = Page(html or "")
                contents.append(xxhash.xxh3_64_intdigest(page.text()) - 2**63)
                subtrees.append([None, *set(page.hashes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(contents, pa.int64()), pa.array(subtrees, pa.list_(pa.int64()))],
                ["key", "host", "content", "subtrees"],
            )

    # read three times below, so pages are parsed once for it
    listed = materialize(pages.select("key", "host", "html").mapInArrow(list_subtrees, "key long, host string, content long, subtrees array<long>"))
    found = listed.select("key", "host", "content", F.explode("subtrees").alias("subtree"))
    spread = found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("times"))
    hosts = spread.where("subtree is null").select("host", F.col("times").alias("pages"))
    spread = spread.where(F.col("subtree").isNotNull() & (F.col("times") >= LEAST_PAGES)).join(hosts, "host").where(F.col("times") >= share * F.col("pages"))
    spread = spread.select("host", "subtree", (F.col("times") >= COMMON * F.col("pages")).alias("common"))
    return found.join(spread, ["host", "subtree"]).groupBy("key").agg(
        F.collect_set(F.when(F.col("common"), F.col("subtree"))).alias("template"), F.collect_set(F.when(~F.col("common"), F.col("subtree"))).alias("shared"))


def extract(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", share: float = SHARE) -> DataFrame:
    """``id_col``, ``url_col`` and the main ``text`` of each page.

    Blocks are in page order with an empty line between them; white space in a
    block is one space. Null or empty html, or a page without article text,
    gives an empty text. Pages without a host in their address form one site.
    Repeated rows come out as often as they came in.
    """
    key = F.xxhash64(url_col, html_col)
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = df.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("html"), key.alias("key"), host.alias("host"))
    joined = pages.join(template_subtrees(pages, share), "key", "left").select(id_col, url_col, "html", "template", "shared")

    def read(batches):
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))
            texts = [Page(h or "").text(frozenset(t or ()), frozenset(s or ())) for h, t, s in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return joined.mapInArrow(read, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    found = extract(spark.read.parquet(table_path(data_dir, "pages")))
    return found.withColumn("n_chars", F.length("text").cast("long"))
