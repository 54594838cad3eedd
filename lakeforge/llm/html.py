"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their element trees are aligned by simple tree matching
and merged into one tree, the host's wrapper: elements that say the same on all pages belong
to the template, those that vary are slots. The content region is the innermost container
that holds all of the varying prose, clutter aside; each page's text is then read from that
region, without the menus, adverts, forms and the like that lie inside it, and without the
blocks that most pages of the host repeat word for word.

Wrappers are merged per batch, then per group of batches, then per host, so that a host
with very many pages is spread over tasks; a wrapper is as small as a page's outline.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.graph import materialize
from lakeforge.sources.tables import read_table

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"
                 r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg".split())
BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header html legend li main nav ol p pre
    section summary table tbody tfoot thead tr ul""".split())
CONTAINERS = set("html body div main article section table tbody tr td center".split())
#: An opening tag ends these open elements, up to the named boundary.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}),
        "th": ({"td", "th"}, {"tr"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
#: Elements that hold no main text, unless most of a host's prose lies in them.
CLUTTER_TAGS = RAW | set("nav footer aside form button select dialog head".split())
#: Words of a class, id or role that mark menus, notices, adverts, comments and the like.
CLUTTER_WORDS = set("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer masthead menu
    modal nav navbar navigation newsletter notice notices notification pagination popup promo
    promotion related search share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget""".split())


MAX_DEPTH = 100
#: A block is the template's if at least so many different pages of a host, and most of them, have it.
TEMPLATE_PAGES = 3


# Pages of a host repeat the same few attributes, so their labels are worked out once.
@lru_cache(maxsize=512)
def label_of(attributes: str) -> str:
    """Class, id and role of an opening tag, with numbers made alike."""
    return re.sub(r"\d+", "0", " ".join(a or b or c for a, b, c in
                                        LABEL.findall(attributes)).lower())


@lru_cache(maxsize=4096)
def names_clutter(label: str) -> bool:
    return not CLUTTER_WORDS.isdisjoint(re.split(r"[^a-z]+", label))


@dataclass(slots=True)
class Element:
    tag: str
    label: str = ""
    parts: list[Element | str] = field(default_factory=list)

    @property
    def key(self) -> str:
        return f"{self.tag}.{self.label}" if self.label else self.tag

    def clutter(self, in_article: bool) -> bool:
        """Whether tag or name speak of clutter; one that holds most prose is kept all the same."""
        return self.tag not in ("html", "body") and (
            self.tag in CLUTTER_TAGS or (self.tag == "header" and not in_article)
            or names_clutter(self.label))

    def contains(self, in_article: bool) -> bool:
        """Whether a wrapper has a node for this element, not only its text."""
        return (self.tag in CONTAINERS or self.clutter(in_article)
                or any(isinstance(p, Element) and p.tag in BLOCKS for p in self.parts))


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags are mended as browsers do."""
    root = Element("html")
    open_, at, buried = [root], 0, 0
    while match := TAG.search(page, at):
        if match.start() > at:
            open_[-1].parts.append(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if buried and tag not in VOID:
                buried -= 1
                continue
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag == tag:
                    del open_[depth:]
                    break
            continue
        if tag == "html":
            continue
        if tag in BLOCKS:  # a block ends an open paragraph and the inline elements in it
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag == "p":
                    del open_[depth:]
                    break
                if open_[depth].tag in BLOCKS or open_[depth].tag in ("td", "th"):
                    break
        if tag in ENDS:
            ended, within = ENDS[tag]
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth].tag in within:
                    break
                if open_[depth].tag in ended:
                    del open_[depth:]
                    break
        element = Element(tag, label_of(match[3]) if match[3] and tag not in VOID else "")
        open_[-1].parts.append(element)
        if tag in RAW and not match[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not match[3].endswith("/"):
            # Elements nested deeper than this leave their text to the one around them.
            if len(open_) < MAX_DEPTH:
                open_.append(element)
            else:
                buried += 1
    open_[-1].parts.append(page[at:])
    return root


# A wrapper node is [key, pages, mark, characters, children]; the mark is a checksum of the
# text, or 0 once the text has varied.
def outline(element: Element, in_article: bool = False, in_clutter: bool = False) -> list:
    """A page's own wrapper: its containers, with the prose that lies directly in each.

    Links in clutter are no prose.
    """
    in_article |= element.tag in ("article", "main")
    children, mark, chars = [], 1, 0
    for part in element.parts:
        if isinstance(part, str):
            text = part.strip()
        elif part.tag in RAW or (in_clutter and part.tag == "a"):
            continue
        elif in_clutter or part.contains(in_article):
            own = outline(part, in_article, in_clutter or part.clutter(in_article))
            children = merge_children(children, [own], same_page=True)
            continue
        else:
            text = " ".join(blocks(part, in_article))
        mark, chars = crc32(text.encode("utf-8", "surrogatepass"), mark), chars + len(text)
    return [element.key, 1, mark or 1, chars, children]


def matching(left: list, right: list) -> int:
    """Simple tree matching: the most nodes that two trees have in common, in order."""
    if left[0] != right[0]:
        return 0
    return 1 + _match_table(left[4], right[4])[-1][-1]


def _match_table(left: list, right: list) -> list[list[int]]:
    table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j],
                                      table[i][j] + matching(a, b))
    return table


def merge_children(left: list, right: list, same_page: bool = False) -> list:
    """Both lists' nodes in order, matched ones merged."""
    table, i, j, merged = _match_table(left, right), len(left), len(right), []
    while i or j:
        if i and table[i][j] == table[i - 1][j]:
            i -= 1
            merged.append(left[i])
        elif j and table[i][j] == table[i][j - 1]:
            j -= 1
            merged.append(right[j])
        else:
            i, j = i - 1, j - 1
            merged.append(merge(left[i], right[j], same_page))
    return merged[::-1]


def merge(left: list, right: list, same_page: bool = False) -> list:
    """One wrapper for the pages of both; repeated siblings of one page are one slot."""
    mark = left[2] if left[2] == right[2] else 0
    if same_page:
        mark = crc32(b"%d %d" % (left[2], right[2])) or 1
    return [left[0], left[1] + (0 if same_page else right[1]), mark, left[3] + right[3],
            merge_children(left[4], right[4], same_page)]


def content_path(wrapper: list) -> tuple[list[str], list[str]]:
    """Keys from the root to the content region, and on to where most of the prose lies.

    Elements on the way are content whatever their tag or name; other clutter counts for nothing.
    """
    def prose(node: list) -> int:
        # Text that few pages share is theirs, not the template's.
        varies = not only_varying or node[2] == 0 or node[1] == 1 or 2 * node[1] <= wrapper[1]
        return varies * node[3] + sum(prose(c) for c in node[4])

    def content(node: list, in_article: bool) -> int:
        tag, _, label = node[0].partition(".")
        whole = prose(node)
        if 2 * whole <= total and Element(tag, label).clutter(in_article):
            return 0
        in_article |= is_article(node[0])
        return whole - sum(prose(c) - content(c, in_article) for c in node[4])

    # Where nothing varies, the host's pages are copies of each other.
    only_varying = True
    only_varying = prose(wrapper) > 0
    total = prose(wrapper)
    region, node, in_article = [wrapper[0]], wrapper, False
    while node[4]:
        inner = max(node[4], key=lambda c: content(c, in_article))
        held = content(inner, in_article)
        if not held or held < content(node, in_article):
            break
        region.append(inner[0])
        node = inner
        in_article |= is_article(node[0])
    most = []
    while node := next((c for c in node[4] if 2 * prose(c) > total), None):
        most.append(node[0])
    return region, most


def is_article(key: str) -> bool:
    return key.partition(".")[0] in ("article", "main")


def blocks(element: Element, in_article: bool = False, most: Sequence[str] = ()) -> list[str]:
    """Texts of the element's blocks in page order, without clutter.

    ``most`` has the keys of elements, each within the one before, that are not clutter.
    """
    return [text for _, text in keyed_blocks(element, in_article, most)]


def keyed_blocks(element: Element, in_article: bool = False, most: Sequence[str] = (),
                 with_clutter: bool = False) -> list[tuple[str, str]]:
    """Key and text of each of the element's blocks; those of clutter, if wanted, come early."""
    found: list[tuple[str, str]] = []
    inline: list[str] = []

    def close(key: str) -> None:
        if text := " ".join(entities.unescape("".join(inline)).split()):
            found.append((key, text))
        inline.clear()

    def read(element: Element, key: str, in_article: bool, most: Sequence[str]) -> None:
        in_article |= element.tag in ("article", "main")
        for part in element.parts:
            if isinstance(part, str):
                inline.append(part)
                continue
            further = most[1:] if (known := len(most) > 0 and part.key == most[0]) else ()
            if part.clutter(in_article) and not known:
                if with_clutter:
                    found.extend(keyed_blocks(part, in_article, with_clutter=True))
                continue
            if part.tag in BLOCKS:
                close(key)
                read(part, part.key, in_article, further)
                close(part.key)
            else:
                spaced = part.tag in ("br", "td", "th")
                inline.append(" " * spaced)
                read(part, key, in_article, further)
                inline.append(" " * spaced)

    read(element, element.key, in_article, most)
    close(element.key)
    return found


def block_id(key: str, text: str) -> int:
    """64 bits that stand for a block: its element and its text."""
    return int.from_bytes(blake2b(f"{key} {text}".encode("utf-8", "surrogatepass"),
                                  digest_size=8).digest(), "big", signed=True)


def main_text(page: str | None, path: Sequence[Sequence[str]],
              template: Collection[int] = ()) -> str:
    """The text of a page's content region, blocks parted by an empty line.

    Pages that lack the host's region are read by their own outline. Blocks of the template
    are left out, unless the page has no others.
    """
    root = parse(page or "")
    for way in (path, None):
        regions = [root]
        region, most = way or content_path(outline(root))
        for key in region[1:]:
            regions = [p for r in regions for p in r.parts
                       if isinstance(p, Element) and p.key == key]
        in_article = any(map(is_article, region))
        if found := [b for r in regions for b in keyed_blocks(r, in_article, most)]:
            break
    else:
        found = keyed_blocks(root)
    own = [b for b in found if block_id(*b) not in template] if len(template) else found
    return "\n\n".join(text for _, text in own or found)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)),
                      F.lit(""))


def template_blocks(pages: DataFrame) -> DataFrame:
    """``(on_host, template)``: ids of the blocks that most different pages of a host have.

    ``pages`` has ``host`` and ``blocks``, the sorted ids of a page's blocks; pages with the
    same blocks count once.
    """
    different = pages.distinct()
    counts = (different.select("host", F.explode("blocks").alias("block")).groupBy("host", "block")
              .agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES))
    hosts = different.groupBy(F.col("host").alias("on_host")).agg(F.count("*").alias("n_pages"))
    return (counts.join(hosts, (counts["host"] == hosts["on_host"]) & (2 * counts["n"] > hosts["n_pages"]))
            .groupBy("on_host").agg(F.collect_list("block").alias("template")))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``(of_host, path, template)`` for every host of ``(host, html)``: where its content lies,
    and the blocks that are not content."""
    def outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n, batch in enumerate(batches):
            wrappers: dict[str, list] = {}
            blocks_of = []
            for host, page in zip(batch["host"], batch["html"]):
                root = parse(page or "")
                own = outline(root)
                wrappers[host] = merge(wrappers[host], own) if host in wrappers else own
                blocks_of.append(sorted({block_id(*b) for b in keyed_blocks(root, with_clutter=True)}))
            yield pd.DataFrame({"host": list(batch["host"]), "lot": None, "wrapper": None,
                                "blocks": blocks_of})
            yield pd.DataFrame({"host": list(wrappers), "lot": [crc32(
                f"{n} {len(batch)} {batch['html'].iloc[0]}".encode("utf-8", "surrogatepass")) % 64]
                * len(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()],
                "blocks": None})

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for wrapper in sorted(rows["wrapper"]):
            wrapper = json.loads(wrapper)
            whole = merge(whole, wrapper) if whole else wrapper
        return rows[["host", "lot"]].head(1).assign(wrapper=json.dumps(whole))

    schema = "host string, lot int, wrapper string"
    read = materialize(pages.mapInPandas(outlines, f"{schema}, blocks array<long>"), "outlines")
    template = template_blocks(read.where("blocks is not null").select("host", "blocks"))
    wrappers = (read.where("wrapper is not null").drop("blocks")
                .groupBy("host", "lot").applyInPandas(combine, schema)
                .groupBy("host").applyInPandas(combine, schema))

    @F.pandas_udf("array<array<string>>")
    def region(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: content_path(json.loads(w)))

    return (wrappers.select(F.col("host").alias("of_host"), region("wrapper").alias("path"))
            .join(template, F.col("of_host") == F.col("on_host"), "left").drop("on_host"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, empty where a page has none or is null.

    Pages without a host share one wrapper; repeated pages are returned as often as they come.
    """
    keyed = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))
    wrappers = materialize(induce_wrappers(keyed.select("host", "html")), "wrappers")

    @F.pandas_udf("string")
    def text(pages: pd.Series, paths: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, list(path), () if template is None else set(template))
                          for page, path, template in zip(pages, paths, templates)], dtype=object)

    return keyed.join(wrappers, keyed["host"] == wrappers["of_host"]).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), text("html", "path", "template").alias("text"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
